SELECT commodity_code, country_code, market_year, ending_stocks_1000mt,
    industrial_consumption_1000mt + exports_1000mt AS use_1000mt,
    CASE WHEN industrial_consumption_1000mt + exports_1000mt = 0 THEN NULL
         ELSE ending_stocks_1000mt * 100.0 / (industrial_consumption_1000mt + exports_1000mt) END AS stocks_to_use_pct
FROM supply_balance_wide
