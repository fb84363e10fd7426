WITH m AS (
    SELECT ticker, CAST(date_trunc('month', quote_date) AS DATE) AS month_date, avg(close) AS mean_close, count(close) AS days
    FROM latest_quotes GROUP BY ALL
)
SELECT c.ticker, c.month_date, m.mean_close, coalesce(m.days, 0) AS days
FROM ticker_calendar c LEFT JOIN m ON c.ticker = m.ticker AND c.month_date = m.month_date
