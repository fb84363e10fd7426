SELECT p.month_date, p.cpo_price, p.soyoil_price, p.sunflower_price, p.rapeseed_price,
    a.cpo_vs_soy_spread, a.cpo_vs_sunflower_spread, a.cpo_vs_rapeseed_spread, a.substitution_risk,
    a.pogo_spread, a.pogo_zone,
    CAST(round(CAST((a.cpo_vs_soy_spread + a.cpo_vs_sunflower_spread + a.cpo_vs_rapeseed_spread) / 3 AS DECIMAL(18,6)), 2) AS DECIMAL(12,2)) AS avg_substitute_spread
FROM stg_commodity_prices p LEFT JOIN all_spreads a ON p.month_date = a.month_date
