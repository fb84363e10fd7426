SELECT month_date, CAST(market_year AS INTEGER) AS market_year,
    CAST(production_1000mt AS DECIMAL(10,2)) AS production_1000mt,
    CAST(industrial_consumption_1000mt AS DECIMAL(10,2)) AS industrial_consumption_1000mt,
    CAST(exports_1000mt AS DECIMAL(10,2)) AS exports_1000mt,
    CAST(ending_stocks_1000mt AS DECIMAL(10,2)) AS ending_stocks_1000mt,
    CAST(biodiesel_share_pct AS DECIMAL(6,2)) AS biodiesel_share_pct
FROM indonesia_supply
