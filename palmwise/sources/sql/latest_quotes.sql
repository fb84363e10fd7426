-- Latest fetched version of every (quote_date, ticker); NaN closes are NULL.
SELECT quote_date, ticker, open, high, low, close, volume, fetched_at
FROM (
    SELECT quote_date, ticker, open, high, low,
        CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
        volume, fetched_at,
        row_number() OVER (
            PARTITION BY quote_date, ticker
            ORDER BY fetched_at DESC,
                CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
                volume DESC NULLS LAST,
                open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
        ) AS rn
    FROM quotes_daily
)
WHERE rn = 1
