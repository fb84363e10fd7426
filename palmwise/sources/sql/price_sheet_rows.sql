-- Each accepted workbook's own monthly rows, before editions are combined.
WITH cells AS (
    SELECT DISTINCT file, row_no, col_no, value FROM sheet_cells WHERE sheet = 'Monthly Prices'
),
hdr AS (
    SELECT DISTINCT file, col_no,
        CASE value
            WHEN 'Palm oil' THEN 'cpo_price'
            WHEN 'Soybean oil' THEN 'soyoil_price'
            WHEN 'Sunflower oil' THEN 'sunflower_price'
            WHEN 'Rapeseed oil' THEN 'rapeseed_price'
        END AS name
    FROM cells
    WHERE row_no = 4 AND value IN ('Palm oil', 'Soybean oil', 'Sunflower oil', 'Rapeseed oil')
),
accepted AS (
    SELECT file FROM hdr GROUP BY file HAVING count(DISTINCT name) = 4
),
periods AS (
    SELECT file, row_no, value AS period FROM cells WHERE col_no = 0 AND row_no > 5
),
vals AS (
    SELECT c.file, c.row_no, h.name,
        CASE WHEN regexp_full_match(c.value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(c.value AS DOUBLE) END AS price
    FROM cells c JOIN hdr h ON c.file = h.file AND c.col_no = h.col_no
    WHERE c.row_no > 5
),
rows AS (
    SELECT p.file, p.row_no,
        make_date(CAST(substr(p.period, 1, 4) AS INTEGER), CAST(substr(p.period, 6, 2) AS INTEGER), 1) AS month_date,
        max(v.price) FILTER (WHERE v.name = 'cpo_price') AS cpo_price,
        max(v.price) FILTER (WHERE v.name = 'soyoil_price') AS soyoil_price,
        max(v.price) FILTER (WHERE v.name = 'sunflower_price') AS sunflower_price,
        max(v.price) FILTER (WHERE v.name = 'rapeseed_price') AS rapeseed_price
    FROM periods p LEFT JOIN vals v ON p.file = v.file AND p.row_no = v.row_no
    WHERE regexp_full_match(p.period, '[0-9]{4}M(0[1-9]|1[0-2])') AND p.file IN (SELECT file FROM accepted)
    GROUP BY p.file, p.row_no, p.period
)
SELECT * FROM rows
WHERE month_date >= DATE '2015-01-01'
  AND NOT (cpo_price IS NULL AND soyoil_price IS NULL AND sunflower_price IS NULL AND rapeseed_price IS NULL)
