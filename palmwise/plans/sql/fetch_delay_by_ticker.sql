-- Hours between a quote's day and each of its fetches.
WITH d AS (SELECT ticker, floor(epoch(fetched_at)) / 3600 - epoch(quote_date) / 3600 AS hours FROM quotes_daily)
SELECT ticker, count(*) AS fetches, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.95) AS p95_hours, quantile_cont(hours, 0.99) AS p99_hours
FROM d GROUP BY ticker
