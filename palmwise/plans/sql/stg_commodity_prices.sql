SELECT month_date,
    CAST(cpo_price AS DECIMAL(10,2)) AS cpo_price, CAST(soyoil_price AS DECIMAL(10,2)) AS soyoil_price,
    CAST(sunflower_price AS DECIMAL(10,2)) AS sunflower_price, CAST(rapeseed_price AS DECIMAL(10,2)) AS rapeseed_price,
    CAST(brent_crude_usd AS DECIMAL(10,2)) AS brent_crude_usd, CAST(soybean_futures_usd AS DECIMAL(10,4)) AS soybean_futures_usd
FROM commodity_prices
