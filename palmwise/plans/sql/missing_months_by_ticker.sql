SELECT ticker, month_date FROM ticker_calendar
EXCEPT
SELECT ticker, CAST(date_trunc('month', quote_date) AS DATE) FROM latest_quotes
