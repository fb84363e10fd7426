-- Master monthly table on the price spine with spreads, z-score and labels.
WITH j AS (
    SELECT p.month_date, p.cpo_price, p.soyoil_price, p.sunflower_price, p.rapeseed_price, p.brent_crude_usd,
        c.usd_myr, c.usd_idr, c.usd_inr, c.usd_cny, c.myr_indexed, c.idr_indexed,
        s.industrial_consumption_1000mt, s.exports_1000mt, s.biodiesel_share_pct, i.fao_veg_oil_index
    FROM commodity_prices p
    LEFT JOIN currency_rates c ON p.month_date = c.month_date
    LEFT JOIN indonesia_supply s ON p.month_date = s.month_date
    LEFT JOIN price_index i ON p.month_date = i.month_date
),
d AS (
    SELECT *,
        cpo_price - 7.3 * brent_crude_usd AS pogo_spread,
        CASE WHEN count(cpo_price) OVER w = 36 AND count(*) OVER w = 36 AND stddev_samp(cpo_price) OVER w <> 0
             THEN round_even((cpo_price - avg(cpo_price) OVER w) / stddev_samp(cpo_price) OVER w * 10000, 0) / 10000
        END AS cpo_zscore,
        round_even((cpo_price - soyoil_price) * 10000, 0) / 10000 AS cpo_vs_soy_spread,
        round_even((cpo_price - sunflower_price) * 10000, 0) / 10000 AS cpo_vs_sunflower_spread,
        round_even((cpo_price - rapeseed_price) * 10000, 0) / 10000 AS cpo_vs_rapeseed_spread
    FROM j
    WINDOW w AS (ORDER BY month_date ROWS BETWEEN 35 PRECEDING AND CURRENT ROW)
)
SELECT month_date, cpo_price, soyoil_price, sunflower_price, rapeseed_price, brent_crude_usd,
    usd_myr, usd_idr, usd_inr, usd_cny, myr_indexed, idr_indexed,
    pogo_spread,
    CASE WHEN pogo_spread IS NULL THEN 'UNKNOWN' WHEN pogo_spread < 0 THEN 'PROFITABLE'
         WHEN pogo_spread < 150 THEN 'MARGINAL' ELSE 'COSTLY' END AS pogo_zone,
    cpo_zscore,
    CASE WHEN cpo_zscore IS NULL THEN 'INSUFFICIENT DATA' WHEN cpo_zscore > 1 THEN 'EXPENSIVE'
         WHEN cpo_zscore < -1 THEN 'CHEAP' ELSE 'FAIR' END AS price_cycle_position,
    cpo_vs_soy_spread, cpo_vs_sunflower_spread, cpo_vs_rapeseed_spread,
    CASE WHEN cpo_vs_soy_spread IS NULL THEN 'UNKNOWN' WHEN cpo_vs_soy_spread > -50 THEN 'HIGH'
         WHEN cpo_vs_soy_spread > -100 THEN 'MODERATE' ELSE 'LOW' END AS substitution_risk,
    industrial_consumption_1000mt, exports_1000mt, biodiesel_share_pct, fao_veg_oil_index
FROM d
