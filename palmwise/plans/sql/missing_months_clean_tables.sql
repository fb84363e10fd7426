WITH t AS (
    SELECT 'commodity_prices' AS table_name, month_date FROM commodity_prices
    UNION ALL SELECT 'currency_rates', month_date FROM currency_rates
    UNION ALL SELECT 'indonesia_supply', month_date FROM indonesia_supply
    UNION ALL SELECT 'price_index', month_date FROM price_index
    UNION ALL SELECT 'all_spreads', month_date FROM all_spreads
),
b AS (SELECT table_name, min(month_date) AS lo, max(month_date) AS hi FROM t GROUP BY 1),
cal AS (
    SELECT table_name, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_date
    FROM b
)
SELECT table_name, month_date FROM cal
EXCEPT
SELECT table_name, month_date FROM t
