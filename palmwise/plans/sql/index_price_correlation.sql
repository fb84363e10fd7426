WITH l AS (
    SELECT 'cpo_price' AS price_column, fao_veg_oil_index AS x, cpo_price AS y FROM index_price_overlap
    UNION ALL SELECT 'soyoil_price', fao_veg_oil_index, soyoil_price FROM index_price_overlap
    UNION ALL SELECT 'sunflower_price', fao_veg_oil_index, sunflower_price FROM index_price_overlap
    UNION ALL SELECT 'rapeseed_price', fao_veg_oil_index, rapeseed_price FROM index_price_overlap
),
p AS (SELECT * FROM l WHERE x IS NOT NULL AND y IS NOT NULL),
names(price_column) AS (VALUES ('cpo_price'), ('soyoil_price'), ('sunflower_price'), ('rapeseed_price')),
a AS (SELECT price_column, count(*) AS pairs, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy FROM p GROUP BY 1)
SELECT n.price_column, coalesce(a.pairs, 0) AS pairs,
    CASE WHEN a.pairs >= 2 AND a.sx <> 0 AND a.sy <> 0 THEN a.c / (a.sx * a.sy) END AS correlation
FROM names n LEFT JOIN a ON n.price_column = a.price_column
