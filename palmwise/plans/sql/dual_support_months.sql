SELECT month_date, cpo_vs_soy_spread, pogo_spread,
    coalesce(cpo_vs_soy_spread < -50 AND pogo_spread > 0, false) AS dual_support
FROM all_spreads
