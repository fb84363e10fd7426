WITH spot AS (
    SELECT max(cpo_price) FILTER (WHERE month_date = DATE '2026-05-01') AS cpo_price,
        max(pogo_spread) FILTER (WHERE month_date = DATE '2026-05-01') AS pogo_spread,
        max(fao_veg_oil_index) FILTER (WHERE month_date = DATE '2026-05-01') AS fao_veg_oil_index,
        max(cpo_vs_soy_spread) FILTER (WHERE month_date = DATE '2026-05-01') AS cpo_vs_soy_spread,
        count(*) FILTER (WHERE cpo_zscore IS NULL) AS z_nulls,
        count(*) FILTER (WHERE industrial_consumption_1000mt IS NULL) AS i_nulls,
        count(*) FILTER (WHERE exports_1000mt IS NULL) AS e_nulls,
        count(*) FILTER (WHERE biodiesel_share_pct IS NULL) AS b_nulls
    FROM all_spreads
),
l AS (
    SELECT 'spot' AS check_type, 'cpo_price' AS column_name, 1139.94 AS expected, cpo_price AS actual FROM spot
    UNION ALL SELECT 'spot', 'pogo_spread', 467.97, pogo_spread FROM spot
    UNION ALL SELECT 'spot', 'fao_veg_oil_index', 185.00, fao_veg_oil_index FROM spot
    UNION ALL SELECT 'spot', 'cpo_vs_soy_spread', -635.32, cpo_vs_soy_spread FROM spot
    UNION ALL SELECT 'null_count', 'cpo_zscore', 35, z_nulls FROM spot
    UNION ALL SELECT 'null_count', 'industrial_consumption_1000mt', 9, i_nulls FROM spot
    UNION ALL SELECT 'null_count', 'exports_1000mt', 9, e_nulls FROM spot
    UNION ALL SELECT 'null_count', 'biodiesel_share_pct', 9, b_nulls FROM spot
)
SELECT check_type, column_name, CAST(expected AS DOUBLE) AS expected, CAST(actual AS DOUBLE) AS actual,
    CASE WHEN check_type = 'spot' AND actual IS NULL THEN 'missing'
         WHEN check_type = 'spot' AND abs(actual - expected) > 1.0 THEN 'fail'
         WHEN check_type = 'spot' THEN 'pass'
         WHEN actual = expected THEN 'pass' ELSE 'fail' END AS status
FROM l
