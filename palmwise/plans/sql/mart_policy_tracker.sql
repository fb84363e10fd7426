WITH j AS (
    SELECT s.*, p.cpo_price, p.brent_crude_usd,
        p.cpo_price - p.brent_crude_usd * CAST(7.3 AS DECIMAL(2,1)) AS d
    FROM stg_indonesia_supply s LEFT JOIN stg_commodity_prices p ON s.month_date = p.month_date
)
SELECT month_date, market_year,
    CAST(round(production_1000mt * CAST(0.001 AS DECIMAL(4,3)), 3) AS DECIMAL(10,3)) AS production_mmt,
    CAST(round(industrial_consumption_1000mt * CAST(0.001 AS DECIMAL(4,3)), 3) AS DECIMAL(10,3)) AS biodiesel_allocation_mmt,
    CAST(round(exports_1000mt * CAST(0.001 AS DECIMAL(4,3)), 3) AS DECIMAL(10,3)) AS exports_mmt,
    CAST(round(ending_stocks_1000mt * CAST(0.001 AS DECIMAL(4,3)), 3) AS DECIMAL(10,3)) AS ending_stocks_mmt,
    biodiesel_share_pct, cpo_price, brent_crude_usd,
    CAST(round(d, 2) AS DECIMAL(12,2)) AS pogo_spread,
    CASE WHEN d < 0 THEN 'PROFITABLE' WHEN d < 150 THEN 'MARGINAL' ELSE 'COSTLY' END AS pogo_zone,
    CASE WHEN month_date >= DATE '2024-10-01' THEN 'B40' WHEN month_date >= DATE '2023-02-01' THEN 'B35'
         WHEN month_date >= DATE '2020-01-01' THEN 'B30' WHEN month_date >= DATE '2016-01-01' THEN 'B20'
         ELSE 'Pre-B20' END AS active_mandate
FROM j
