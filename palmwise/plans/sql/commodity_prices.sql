-- Oil prices on their month spine plus month-end Brent and soybean futures.
WITH m AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month_date,
        arg_max(brent_crude_usd, date) FILTER (WHERE brent_crude_usd IS NOT NULL) AS brent_crude_usd,
        arg_max(soybean_futures_usd, date) FILTER (WHERE soybean_futures_usd IS NOT NULL) AS soybean_futures_usd
    FROM raw_daily GROUP BY 1
)
SELECT p.month_date, p.cpo_price, p.soyoil_price, p.sunflower_price, p.rapeseed_price,
    m.brent_crude_usd, m.soybean_futures_usd
FROM raw_prices p LEFT JOIN m ON p.month_date = m.month_date
