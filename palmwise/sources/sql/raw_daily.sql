-- Raw daily table: latest close of the six core tickers, one column each.
WITH q AS (
    SELECT * FROM latest_quotes
    WHERE ticker IN ('MYRUSD=X', 'IDRUSD=X', 'INRUSD=X', 'CNYUSD=X', 'BZ=F', 'ZS=F')
      AND quote_date >= DATE '2015-01-01'
),
wide AS (
    SELECT quote_date AS date,
        max(close) FILTER (WHERE ticker = 'MYRUSD=X') AS usd_myr,
        max(close) FILTER (WHERE ticker = 'IDRUSD=X') AS usd_idr,
        max(close) FILTER (WHERE ticker = 'INRUSD=X') AS usd_inr,
        max(close) FILTER (WHERE ticker = 'CNYUSD=X') AS usd_cny,
        max(close) FILTER (WHERE ticker = 'BZ=F') AS brent_crude_usd,
        max(close) FILTER (WHERE ticker = 'ZS=F') / 100.0 AS soybean_futures_usd
    FROM q GROUP BY quote_date
)
SELECT * FROM wide
WHERE NOT (usd_myr IS NULL AND usd_idr IS NULL AND usd_inr IS NULL AND usd_cny IS NULL
           AND brent_crude_usd IS NULL AND soybean_futures_usd IS NULL)
