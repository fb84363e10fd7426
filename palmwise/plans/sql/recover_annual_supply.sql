SELECT month_date, market_year, production_1000mt, industrial_consumption_1000mt, exports_1000mt,
    ending_stocks_1000mt, biodiesel_share_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY production_1000mt ORDER BY month_date) AS rn FROM upsample_supply_monthly
) WHERE rn = 1
