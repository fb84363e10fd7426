SELECT month_date, idr_indexed, myr_indexed, idr_indexed - myr_indexed AS currency_gap,
    idr_indexed - myr_indexed > 0 AS idr_weaker
FROM currency_rates
