-- Palm-oil exports of a calendar year by trade records and by the supply balance.
WITH kept AS (
    SELECT reporter_code, partner_code, cmd_code, TRY_CAST(period AS INTEGER) AS year, max(qty) AS kg
    FROM trade_records
    WHERE status = 200 AND cmd_code IN ('151110', '151190') AND partner_code <> 0 AND reporter_code IS NOT NULL AND TRY_CAST(period AS INTEGER) IS NOT NULL
    GROUP BY ALL HAVING max(qty) IS NOT NULL
),
t AS (SELECT reporter_code, year, count(DISTINCT partner_code) AS partners, sum(kg) / 1000 AS trade_tonnes FROM kept GROUP BY ALL),
names AS (
    SELECT CAST(json_extract(e, '$.reporterCode') AS INTEGER) AS reporter_code, lower(trim(json_extract_string(e, '$.reporterDesc'))) AS name
    FROM (SELECT unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS e FROM code_lists WHERE list_name = 'reporters')
),
pairs AS (
    SELECT DISTINCT n.reporter_code, p.Country_Code AS country_code FROM names n JOIN psd_rows p ON lower(trim(p.Country_Name)) = n.name
),
b AS (SELECT country_code, market_year, exports_1000mt AS e FROM supply_balance_wide WHERE commodity_code = 4243000)
SELECT t.reporter_code, pairs.country_code, t.year, partners, trade_tonnes,
    750 * before.e + 250 * own.e AS balance_tonnes,
    100 * trade_tonnes / nullif(750 * before.e + 250 * own.e, 0) AS coverage_pct
FROM t LEFT JOIN pairs USING (reporter_code)
LEFT JOIN b own ON own.country_code = pairs.country_code AND own.market_year = t.year
LEFT JOIN b before ON before.country_code = pairs.country_code AND before.market_year = t.year - 1
