SELECT DISTINCT Commodity_Code AS commodity_code, Commodity_Description AS commodity_description
FROM psd_rows WHERE regexp_matches(Commodity_Description, 'palm', 'i')
