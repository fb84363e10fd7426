-- Subsidy per marketing year and mandate: palm oil's price above gas oil, times a twelfth of the yearly allocation.
WITH m AS (
    SELECT market_year, active_mandate, CAST(pogo_spread AS DOUBLE) AS spread, CAST(biodiesel_allocation_mmt AS DOUBLE) * 1000000 / 12 AS tonnes
    FROM mart_policy_tracker WHERE pogo_spread IS NOT NULL AND biodiesel_allocation_mmt IS NOT NULL
)
SELECT market_year, active_mandate, count(*) AS months, sum(tonnes) AS biodiesel_tonnes,
    coalesce(sum(spread * tonnes) FILTER (WHERE spread > 0), 0) AS subsidy_usd,
    coalesce(sum(spread * tonnes) FILTER (WHERE spread > 0), 0) / nullif(sum(tonnes), 0) AS subsidy_per_tonne
FROM m GROUP BY ALL
