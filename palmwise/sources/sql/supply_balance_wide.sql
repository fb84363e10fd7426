-- Latest file value per attribute for every commodity, country and marketing year.
WITH v AS (
    SELECT * FROM psd_rows WHERE Attribute_ID IN (28, 140, 88, 176) AND Value IS NOT NULL
),
last AS (
    SELECT Commodity_Code, Country_Code, Market_Year, Attribute_ID, arg_max(Value, row_no) AS value
    FROM v GROUP BY ALL
),
wide AS (
    SELECT Commodity_Code AS commodity_code, Country_Code AS country_code, Market_Year AS market_year,
        max(value) FILTER (WHERE Attribute_ID = 28) AS production_1000mt,
        max(value) FILTER (WHERE Attribute_ID = 140) AS industrial_consumption_1000mt,
        max(value) FILTER (WHERE Attribute_ID = 88) AS exports_1000mt,
        max(value) FILTER (WHERE Attribute_ID = 176) AS ending_stocks_1000mt
    FROM last GROUP BY ALL
)
SELECT *,
    CASE WHEN production_1000mt = 0 THEN NULL
         ELSE round_even(industrial_consumption_1000mt / production_1000mt * 100 * 100, 0) / 100 END AS biodiesel_share_pct
FROM wide
