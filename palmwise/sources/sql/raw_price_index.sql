-- Monthly index: the last parsed line, in file then line order, that has the month.
SELECT month_date, fao_veg_oil_index
FROM (
    SELECT *, row_number() OVER (PARTITION BY month_date ORDER BY file DESC, line_no DESC) AS rn
    FROM price_index_lines
)
WHERE rn = 1
