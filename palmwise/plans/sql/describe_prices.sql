WITH l AS (
    SELECT 'cpo_price' AS column_name, cpo_price AS v FROM raw_prices
    UNION ALL SELECT 'soyoil_price', soyoil_price FROM raw_prices
    UNION ALL SELECT 'sunflower_price', sunflower_price FROM raw_prices
    UNION ALL SELECT 'rapeseed_price', rapeseed_price FROM raw_prices
),
names(column_name) AS (VALUES ('cpo_price'), ('soyoil_price'), ('sunflower_price'), ('rapeseed_price')),
a AS (
    SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
        quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
    FROM l WHERE v IS NOT NULL GROUP BY 1
)
SELECT n.column_name, coalesce(a.n, 0) AS n, a.mean, a.std, a.min, a.q25, a.median, a.q75, a.max
FROM names n LEFT JOIN a ON n.column_name = a.column_name
