SELECT ticker, month_date, last_close, recency FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY month_date DESC) AS INTEGER) AS recency FROM monthly_quote_last
) WHERE recency <= 12
