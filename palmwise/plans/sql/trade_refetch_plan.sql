-- Ranges of years that were asked for and never answered.
WITH r AS (
    SELECT *, status = 200 AND body IS NOT NULL AND coalesce(json_valid(body) AND json_type(body, '$.data') = 'ARRAY', false) AS answered
    FROM trade_responses WHERE period_from <= period_to
),
y AS (SELECT r.*, unnest(generate_series(period_from, period_to)) AS year FROM r),
open_years AS (SELECT reporter_code, partner_code, cmd_code, year FROM y GROUP BY ALL HAVING NOT bool_or(answered)),
ranges AS (
    SELECT reporter_code, partner_code, cmd_code, min(year) AS year_from, max(year) AS year_to
    FROM (SELECT *, year - row_number() OVER (PARTITION BY reporter_code, partner_code, cmd_code ORDER BY year) AS island FROM open_years)
    GROUP BY reporter_code, partner_code, cmd_code, island
)
SELECT g.reporter_code, g.partner_code, g.cmd_code, CAST(year_from AS INTEGER) AS year_from, CAST(year_to AS INTEGER) AS year_to,
    count(*) AS failed_requests, max(requested_at) AS last_failed_at
FROM ranges g JOIN r ON r.reporter_code = g.reporter_code AND r.partner_code = g.partner_code AND r.cmd_code = g.cmd_code
    AND r.period_from <= g.year_to AND r.period_to >= g.year_from
GROUP BY ALL
