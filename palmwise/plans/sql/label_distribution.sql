WITH l AS (
    SELECT 'pogo_zone' AS column_name, pogo_zone AS label FROM all_spreads
    UNION ALL SELECT 'price_cycle_position', price_cycle_position FROM all_spreads
    UNION ALL SELECT 'substitution_risk', substitution_risk FROM all_spreads
),
c AS (SELECT column_name, label, count(*) AS months FROM l WHERE label IS NOT NULL GROUP BY ALL)
SELECT column_name, label, months, 100.0 * months / sum(months) OVER (PARTITION BY column_name) AS share_pct FROM c
