WITH z AS (
    SELECT ticker, month_date, last_close,
        CASE WHEN count(last_close) OVER w = 36 AND count(*) OVER w = 36 AND stddev_samp(last_close) OVER w <> 0
             THEN round_even((last_close - avg(last_close) OVER w) / stddev_samp(last_close) OVER w * 10000, 0) / 10000
        END AS zscore
    FROM monthly_quote_last
    WINDOW w AS (PARTITION BY ticker ORDER BY month_date ROWS BETWEEN 35 PRECEDING AND CURRENT ROW)
)
SELECT *, CASE WHEN zscore IS NULL THEN 'INSUFFICIENT DATA' WHEN zscore > 1 THEN 'EXPENSIVE'
               WHEN zscore < -1 THEN 'CHEAP' ELSE 'FAIR' END AS cycle
FROM z
