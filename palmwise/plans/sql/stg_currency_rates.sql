SELECT month_date,
    CAST(usd_myr AS DECIMAL(10,4)) AS usd_myr, CAST(usd_idr AS DECIMAL(12,2)) AS usd_idr,
    CAST(usd_inr AS DECIMAL(10,4)) AS usd_inr, CAST(usd_cny AS DECIMAL(10,4)) AS usd_cny,
    CAST(myr_indexed AS DECIMAL(10,4)) AS myr_indexed, CAST(idr_indexed AS DECIMAL(10,4)) AS idr_indexed
FROM currency_rates
