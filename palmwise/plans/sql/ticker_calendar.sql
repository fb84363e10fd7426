-- Every month from each ticker's first quoted month to its last.
WITH b AS (
    SELECT ticker, CAST(date_trunc('month', min(quote_date)) AS DATE) AS lo, CAST(date_trunc('month', max(quote_date)) AS DATE) AS hi
    FROM latest_quotes GROUP BY ticker
)
SELECT ticker, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_date
FROM b
