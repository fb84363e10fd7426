-- Data cells of every workbook's price sheet labelled with period and column header.
WITH g AS (
    SELECT DISTINCT ON (file, row_no, col_no) file, row_no, col_no, value
    FROM sheet_cells WHERE sheet = 'Monthly Prices'
),
h AS (SELECT file, col_no, value AS column_name FROM g WHERE row_no = 4 AND value <> ''),
p AS (SELECT file, row_no, value AS period FROM g WHERE col_no = 0 AND row_no > 5)
SELECT g.file, g.row_no, g.col_no, p.period, h.column_name, g.value
FROM g JOIN h ON g.file = h.file AND g.col_no = h.col_no
LEFT JOIN p ON g.file = p.file AND g.row_no = p.row_no
WHERE g.row_no > 5 AND g.col_no > 0
