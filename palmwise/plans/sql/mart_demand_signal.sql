SELECT p.month_date, p.cpo_price, p.brent_crude_usd,
    CAST(round(p.brent_crude_usd * CAST(7.3 AS DECIMAL(2,1)), 2) AS DECIMAL(12,2)) AS gasoil_equiv_usd_per_tonne,
    a.pogo_spread, a.pogo_zone, a.cpo_zscore, a.price_cycle_position, a.fao_veg_oil_index,
    c.usd_myr, c.usd_idr, c.myr_indexed, c.idr_indexed
FROM stg_commodity_prices p
LEFT JOIN all_spreads a ON p.month_date = a.month_date
LEFT JOIN stg_currency_rates c ON p.month_date = c.month_date
