SELECT a.month_date, s.market_year,
    CAST(round(s.industrial_consumption_1000mt * CAST(0.001 AS DECIMAL(4,3)), 3) AS DECIMAL(10,3)) AS biodiesel_allocation_mmt,
    CAST(round(s.exports_1000mt * CAST(0.001 AS DECIMAL(4,3)), 3) AS DECIMAL(10,3)) AS exports_mmt,
    s.biodiesel_share_pct,
    CASE WHEN a.month_date >= DATE '2024-10-01' THEN 'B40' WHEN a.month_date >= DATE '2023-02-01' THEN 'B35'
         WHEN a.month_date >= DATE '2020-01-01' THEN 'B30' WHEN a.month_date >= DATE '2016-01-01' THEN 'B20'
         ELSE 'Pre-B20' END AS active_mandate,
    a.cpo_price, a.brent_crude_usd, a.pogo_spread, a.pogo_zone, a.cpo_zscore, a.price_cycle_position,
    a.fao_veg_oil_index, c.usd_myr, c.usd_idr, c.myr_indexed, c.idr_indexed,
    a.soyoil_price, a.sunflower_price, a.rapeseed_price,
    a.cpo_vs_soy_spread, a.cpo_vs_sunflower_spread, a.cpo_vs_rapeseed_spread, a.substitution_risk,
    CASE WHEN a.pogo_zone = 'PROFITABLE' AND a.substitution_risk = 'LOW' THEN 'STRONG TAILWIND'
         WHEN a.pogo_zone = 'COSTLY' AND a.substitution_risk = 'HIGH' THEN 'STRONG HEADWIND'
         WHEN a.pogo_zone = 'PROFITABLE' THEN 'MODERATE TAILWIND'
         WHEN a.substitution_risk = 'LOW' THEN 'MODERATE TAILWIND'
         WHEN a.pogo_zone = 'COSTLY' THEN 'MODERATE HEADWIND'
         WHEN a.substitution_risk = 'HIGH' THEN 'MODERATE HEADWIND'
         ELSE 'NEUTRAL' END AS overall_signal
FROM all_spreads a
LEFT JOIN stg_indonesia_supply s ON a.month_date = s.month_date
LEFT JOIN stg_currency_rates c ON a.month_date = c.month_date
