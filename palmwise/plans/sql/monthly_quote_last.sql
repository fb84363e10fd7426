WITH m AS (
    SELECT ticker, CAST(date_trunc('month', quote_date) AS DATE) AS month_date,
        arg_max(close, quote_date) FILTER (WHERE close IS NOT NULL) AS last_close,
        max(quote_date) FILTER (WHERE close IS NOT NULL) AS last_date
    FROM latest_quotes GROUP BY ALL
)
SELECT c.ticker, c.month_date, m.last_close, m.last_date
FROM ticker_calendar c LEFT JOIN m ON c.ticker = m.ticker AND c.month_date = m.month_date
