SELECT c.commodity_code, c.country_code, c.market_year,
    c.production_1000mt - p.production_1000mt AS production_change,
    c.industrial_consumption_1000mt - p.industrial_consumption_1000mt AS industrial_consumption_change,
    c.exports_1000mt - p.exports_1000mt AS exports_change,
    c.ending_stocks_1000mt - p.ending_stocks_1000mt AS ending_stocks_change
FROM supply_balance_wide c
LEFT JOIN supply_balance_wide p
  ON c.commodity_code = p.commodity_code AND c.country_code = p.country_code AND c.market_year = p.market_year + 1
