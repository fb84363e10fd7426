-- Yearly export flows: the record with the largest quantity per reporter, partner and year.
WITH r AS (
    SELECT reporter_code, partner_code, CAST(period AS INTEGER) AS year, qty, fobvalue
    FROM trade_records WHERE status = 200 AND cmd_code = '151110'
),
best AS (
    SELECT *, row_number() OVER (
        PARTITION BY reporter_code, partner_code, year ORDER BY qty DESC NULLS LAST, fobvalue DESC NULLS LAST) AS rn
    FROM r
)
SELECT reporter_code, partner_code, year, qty / 1000.0 AS export_qty_tonnes, fobvalue AS export_value_usd,
    coalesce(qty / 1000.0 >= 500000, false) AS is_reliable
FROM best WHERE rn = 1
