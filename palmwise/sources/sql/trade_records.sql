-- Every record of every response body, typed.
WITH b AS (
    SELECT response_id, status,
        CAST(json_extract(body, '$.data') AS JSON[]) AS recs
    FROM trade_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
),
u AS (
    SELECT response_id, status, unnest(recs) AS r, generate_subscripts(recs, 1) - 1 AS record_no FROM b
)
SELECT response_id, status, CAST(record_no AS INTEGER) AS record_no,
    json_extract_string(r, '$.period') AS period,
    CAST(json_extract(r, '$.reporterCode') AS INTEGER) AS reporter_code,
    CAST(json_extract(r, '$.partnerCode') AS INTEGER) AS partner_code,
    json_extract_string(r, '$.partnerDesc') AS partner_desc,
    json_extract_string(r, '$.cmdCode') AS cmd_code,
    json_extract_string(r, '$.flowCode') AS flow_code,
    CAST(json_extract(r, '$.qty') AS DOUBLE) AS qty,
    CAST(json_extract(r, '$.altQty') AS DOUBLE) AS alt_qty,
    CAST(json_extract(r, '$.fobvalue') AS DOUBLE) AS fobvalue,
    CAST(json_extract(r, '$.isReported') AS BOOLEAN) AS is_reported,
    CAST(json_extract(r, '$.isAggregate') AS BOOLEAN) AS is_aggregate,
    json_extract_string(r, '$.classificationCode') AS classification_code
FROM u
