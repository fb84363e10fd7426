WITH b AS (SELECT ticker, max(value) AS base FROM monthly_quotes_mixed WHERE month_date = DATE '2015-01-01' GROUP BY ticker)
SELECT m.ticker, m.month_date, m.value,
    round_even(m.value / nullif(b.base, 0) * 100 * 10000, 0) / 10000 AS indexed
FROM monthly_quotes_mixed m LEFT JOIN b ON m.ticker = b.ticker
