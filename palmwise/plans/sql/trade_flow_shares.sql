WITH named AS (SELECT * FROM trade_flows WHERE partner_code <> 0),
t AS (SELECT reporter_code, year, sum(export_qty_tonnes) AS reporter_total_tonnes FROM named GROUP BY ALL)
SELECT n.reporter_code, n.year, n.partner_code, n.export_qty_tonnes, t.reporter_total_tonnes,
    CASE WHEN t.reporter_total_tonnes = 0 THEN NULL ELSE n.export_qty_tonnes * 100.0 / t.reporter_total_tonnes END AS share_pct
FROM named n JOIN t ON n.reporter_code = t.reporter_code AND n.year IS NOT DISTINCT FROM t.year
