WITH r AS (
    SELECT Commodity_Code, Country_Code, Market_Year, Attribute_ID, Calendar_Year, Month,
        arg_max(Value, row_no) AS value
    FROM psd_rows WHERE Value IS NOT NULL GROUP BY ALL
)
SELECT Commodity_Code AS commodity_code, Country_Code AS country_code, Market_Year AS market_year,
    Attribute_ID AS attribute_id, make_date(Calendar_Year, Month, 1) AS release, value,
    lag(value) OVER w AS previous_value, value - lag(value) OVER w AS change
FROM r
WINDOW w AS (PARTITION BY Commodity_Code, Country_Code, Market_Year, Attribute_ID ORDER BY Calendar_Year, Month)
