SELECT ticker, count(*) AS days, min(quote_date) AS first_date, max(quote_date) AS last_date,
    count(*) FILTER (WHERE close IS NULL) AS null_closes, min(close) AS min_close, max(close) AS max_close,
    count(*) FILTER (WHERE epoch(fetched_at) > epoch(CAST(quote_date AS TIMESTAMP)) + 30 * 86400) AS late_fetches
FROM latest_quotes GROUP BY ticker
