WITH r AS (
    SELECT file, month_date, arg_max(cpo_price, row_no) AS cpo_price, arg_max(soyoil_price, row_no) AS soyoil_price,
        arg_max(sunflower_price, row_no) AS sunflower_price, arg_max(rapeseed_price, row_no) AS rapeseed_price
    FROM (SELECT * FROM price_sheet_rows) GROUP BY file, month_date
),
l AS (
    SELECT file, month_date, 'cpo_price' AS price_column, cpo_price AS v FROM r
    UNION ALL SELECT file, month_date, 'soyoil_price', soyoil_price FROM r
    UNION ALL SELECT file, month_date, 'sunflower_price', sunflower_price FROM r
    UNION ALL SELECT file, month_date, 'rapeseed_price', rapeseed_price FROM r
)
SELECT month_date, price_column, count(*) AS editions, arg_min(v, file) AS first_value, arg_max(v, file) AS last_value,
    max(v) - min(v) AS max_change
FROM l WHERE v IS NOT NULL GROUP BY ALL
