SELECT Commodity_Code AS commodity_code, Country_Code AS country_code, Market_Year AS market_year,
    Attribute_ID AS attribute_id, count(*) AS lines, count(DISTINCT (Calendar_Year, Month)) AS releases,
    arg_min(Value, row_no) AS first_value, arg_max(Value, row_no) AS last_value, min(Value) AS min_value, max(Value) AS max_value
FROM psd_rows WHERE Value IS NOT NULL GROUP BY ALL
