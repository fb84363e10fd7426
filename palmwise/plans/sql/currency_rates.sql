-- Monthly mean of inverted daily rates on a dense calendar, with indices rebased to January 2015.
WITH inv AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month_date,
        CASE WHEN usd_myr = 0 THEN NULL ELSE 1.0 / usd_myr END AS usd_myr,
        CASE WHEN usd_idr = 0 THEN NULL ELSE 1.0 / usd_idr END AS usd_idr,
        CASE WHEN usd_inr = 0 THEN NULL ELSE 1.0 / usd_inr END AS usd_inr,
        CASE WHEN usd_cny = 0 THEN NULL ELSE 1.0 / usd_cny END AS usd_cny
    FROM raw_daily
),
agg AS (
    SELECT month_date, avg(usd_myr) AS usd_myr, avg(usd_idr) AS usd_idr, avg(usd_inr) AS usd_inr, avg(usd_cny) AS usd_cny
    FROM inv GROUP BY month_date
),
bounds AS (SELECT min(month_date) AS lo, max(month_date) AS hi FROM inv),
cal AS (
    SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_date
    FROM bounds WHERE lo IS NOT NULL
),
j AS (
    SELECT cal.month_date, agg.usd_myr, agg.usd_idr, agg.usd_inr, agg.usd_cny
    FROM cal LEFT JOIN agg ON cal.month_date = agg.month_date
),
base AS (
    SELECT max(usd_myr) AS b_myr, max(usd_idr) AS b_idr FROM j WHERE month_date = DATE '2015-01-01'
)
SELECT j.month_date, j.usd_myr, j.usd_idr, j.usd_inr, j.usd_cny,
    round_even(j.usd_myr / nullif(base.b_myr, 0) * 100 * 10000, 0) / 10000 AS myr_indexed,
    round_even(j.usd_idr / nullif(base.b_idr, 0) * 100 * 10000, 0) / 10000 AS idr_indexed
FROM j, base
