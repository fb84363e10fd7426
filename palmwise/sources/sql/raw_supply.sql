-- Annual palm-oil balance of Indonesia from 2015.
SELECT market_year, production_1000mt, industrial_consumption_1000mt, exports_1000mt,
    ending_stocks_1000mt, biodiesel_share_pct
FROM supply_balance_wide
WHERE commodity_code = 4243000 AND country_code = 'ID' AND market_year >= 2015
