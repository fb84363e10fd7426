-- Unbroken sequences of spine months in one subsidy zone.
WITH m AS (
    SELECT month_date, pogo_zone, pogo_spread,
        round_even(cpo_price - lag(cpo_price) OVER o, 4) AS cpo_change,
        round_even(7.3 * brent_crude_usd - lag(7.3 * brent_crude_usd) OVER o, 4) AS gasoil_change,
        row_number() OVER o - row_number() OVER (PARTITION BY pogo_zone ORDER BY month_date) AS island
    FROM all_spreads WINDOW o AS (ORDER BY month_date)
),
s AS (
    SELECT min(month_date) AS first_month, max(month_date) AS last_month, pogo_zone, count(*) AS months,
        min(pogo_spread) AS min_spread, max(pogo_spread) AS max_spread
    FROM m GROUP BY pogo_zone, island
)
SELECT s.*, m.cpo_change, m.gasoil_change,
    CASE WHEN abs(m.cpo_change) > abs(m.gasoil_change) THEN 'PALM OIL' WHEN abs(m.cpo_change) < abs(m.gasoil_change) THEN 'GAS OIL'
         WHEN abs(m.cpo_change) = abs(m.gasoil_change) THEN 'BOTH' END AS driver
FROM s JOIN m ON m.month_date = s.first_month
