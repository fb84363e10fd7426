-- Monthly price table: per month the row of the latest workbook (then latest row) that has it.
SELECT month_date, cpo_price, soyoil_price, sunflower_price, rapeseed_price
FROM (
    SELECT *, row_number() OVER (PARTITION BY month_date ORDER BY file DESC, row_no DESC) AS rn
    FROM price_sheet_rows
)
WHERE rn = 1
