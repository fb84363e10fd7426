WITH a AS (
    SELECT *, make_date(market_year, 10, 1) AS anchor,
        lead(make_date(market_year, 10, 1)) OVER (ORDER BY market_year) AS next_anchor
    FROM raw_supply
)
SELECT CAST(unnest(generate_series(CAST(anchor AS TIMESTAMP),
        CAST(coalesce(next_anchor - INTERVAL 1 MONTH, anchor) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_date,
    market_year, production_1000mt, industrial_consumption_1000mt, exports_1000mt, ending_stocks_1000mt, biodiesel_share_pct
FROM a
