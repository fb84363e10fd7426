SELECT CAST(date_trunc('month', month_date) AS DATE) AS month_date, fao_veg_oil_index FROM raw_price_index
