WITH m AS (
    SELECT ticker, CAST(date_trunc('month', quote_date) AS DATE) AS month_date,
        avg(1.0 / close) FILTER (WHERE close IS NOT NULL AND close <> 0) AS mean_inv,
        arg_max(close, quote_date) FILTER (WHERE close IS NOT NULL) AS last_close
    FROM latest_quotes GROUP BY ALL
)
SELECT c.ticker, c.month_date,
    CASE WHEN c.ticker LIKE '%=X' THEN 'mean_inverse' ELSE 'last' END AS method,
    CASE WHEN c.ticker LIKE '%=X' THEN m.mean_inv
         WHEN c.ticker = 'ZS=F' THEN m.last_close / 100.0 ELSE m.last_close END AS value
FROM ticker_calendar c LEFT JOIN m ON c.ticker = m.ticker AND c.month_date = m.month_date
