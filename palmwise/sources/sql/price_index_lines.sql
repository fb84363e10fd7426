-- Parsed data lines of the index files: period in field 1, vegetable-oil index in field 6.
WITH f AS (
    SELECT file, line_no, string_split(line, ',') AS parts FROM index_lines WHERE line_no > 3
),
p AS (
    SELECT file, line_no, parts[1] AS period, parts[6] AS idx FROM f
)
SELECT file, line_no,
    make_date(CAST(split_part(period, '-', 1) AS INTEGER), CAST(split_part(period, '-', 2) AS INTEGER), 1) AS month_date,
    CAST(idx AS DOUBLE) AS fao_veg_oil_index
FROM p
WHERE regexp_full_match(period, '[0-9]{4}-(0?[1-9]|1[0-2])')
  AND regexp_full_match(idx, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  AND make_date(CAST(split_part(period, '-', 1) AS INTEGER), CAST(split_part(period, '-', 2) AS INTEGER), 1) >= DATE '2015-01-01'
