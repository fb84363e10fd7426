-- Palm oil price in local currency, its index and its change over twelve months beside the dollar price's.
WITH l AS (
    SELECT q.ticker, p.month_date, p.cpo_price, p.cpo_price * q.value AS local_price
    FROM monthly_quotes_mixed q JOIN raw_prices p USING (month_date) WHERE q.ticker LIKE '%=X'
)
SELECT l.ticker, l.month_date, l.local_price,
    round_even(l.local_price / nullif(b.local_price, 0) * 100, 4) AS indexed,
    100 * (l.local_price / nullif(y.local_price, 0) - 1) AS local_change_pct,
    100 * (l.cpo_price / nullif(p.cpo_price, 0) - 1) AS usd_change_pct
FROM l
LEFT JOIN l b ON b.ticker = l.ticker AND b.month_date = DATE '2015-01-01'
LEFT JOIN l y ON y.ticker = l.ticker AND y.month_date = l.month_date - INTERVAL 12 MONTH
LEFT JOIN raw_prices p ON p.month_date = l.month_date - INTERVAL 12 MONTH
