-- Sums of a supply balance that must be equal, from the latest figure of every cell.
WITH f AS (
    SELECT Commodity_Code AS c, Country_Code AS k, Market_Year AS y, Attribute_ID AS a, arg_max(Value, row_no) AS v
    FROM psd_rows WHERE Value IS NOT NULL AND NOT isnan(Value) GROUP BY ALL
),
checks AS (
    SELECT * FROM (VALUES ('supply', 20, 0, 'e', 3), ('supply', 28, 0, 'e', 3), ('supply', 57, 0, 'e', 3), ('supply', 86, 0, 'a', 3),
        ('distribution', 88, 0, 'e', 3), ('distribution', 125, 0, 'e', 3), ('distribution', 176, 0, 'e', 3), ('distribution', 178, 0, 'a', 3),
        ('balance', 86, 0, 'e', 1), ('balance', 178, 0, 'a', 1),
        ('carry_in', 176, 1, 'e', 1), ('carry_in', 20, 0, 'a', 1)) AS t(check_name, a, later, side, n_expected)
),
s AS (
    SELECT c, k, y + later AS y, check_name, sum(v) FILTER (WHERE side = 'e') AS expected, sum(v) FILTER (WHERE side = 'a') AS actual,
        count(*) AS n, max(n_expected) + 1 AS wanted
    FROM f JOIN checks USING (a) GROUP BY ALL
)
SELECT c AS commodity_code, k AS country_code, y AS market_year, check_name, expected, actual, round_even(actual - expected, 2) AS difference
FROM s WHERE n = wanted
