-- Annual balance placed on the price spine at each 1 October, filled forward per column.
WITH spine AS (SELECT month_date FROM raw_prices),
placed AS (
    SELECT s.month_date, a.market_year, a.production_1000mt, a.industrial_consumption_1000mt,
        a.exports_1000mt, a.ending_stocks_1000mt, a.biodiesel_share_pct
    FROM spine s LEFT JOIN raw_supply a ON s.month_date = make_date(a.market_year, 10, 1)
)
SELECT month_date,
    last_value(market_year IGNORE NULLS) OVER w AS market_year,
    last_value(production_1000mt IGNORE NULLS) OVER w AS production_1000mt,
    last_value(industrial_consumption_1000mt IGNORE NULLS) OVER w AS industrial_consumption_1000mt,
    last_value(exports_1000mt IGNORE NULLS) OVER w AS exports_1000mt,
    last_value(ending_stocks_1000mt IGNORE NULLS) OVER w AS ending_stocks_1000mt,
    last_value(biodiesel_share_pct IGNORE NULLS) OVER w AS biodiesel_share_pct
FROM placed
WINDOW w AS (ORDER BY month_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
