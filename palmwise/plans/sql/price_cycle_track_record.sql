-- Price changes after each price-cycle label, every ticker's month joined with its month some months later.
WITH c AS (
    SELECT a.cycle, h.horizon_months, a.ticker, a.last_close AS earlier, b.last_close AS later, 100 * (b.last_close / a.last_close - 1) AS change
    FROM price_cycle_by_ticker a
    CROSS JOIN (VALUES (3), (6), (12)) AS h(horizon_months)
    JOIN price_cycle_by_ticker b ON b.ticker = a.ticker AND b.month_date = a.month_date + to_months(h.horizon_months)
    WHERE a.last_close > 0 AND b.last_close IS NOT NULL
)
SELECT cycle, horizon_months, count(*) AS cases, count(DISTINCT ticker) AS tickers, avg(change) AS mean_change_pct,
    median(change) AS median_change_pct, 100.0 * count(*) FILTER (WHERE later > earlier) / count(*) AS rises_pct
FROM c GROUP BY ALL
