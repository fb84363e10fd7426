SELECT ticker, count(close) AS n, avg(close) AS mean, stddev_samp(close) AS std, min(close) AS min,
    quantile_cont(close, 0.25) AS q25, quantile_cont(close, 0.5) AS median, quantile_cont(close, 0.75) AS q75, max(close) AS max
FROM latest_quotes WHERE close IS NOT NULL GROUP BY ticker
