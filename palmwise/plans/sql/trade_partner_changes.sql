SELECT c.reporter_code, c.year, c.partner_code, c.export_qty_tonnes,
    p.export_qty_tonnes AS prev_export_qty_tonnes,
    c.export_qty_tonnes - p.export_qty_tonnes AS export_change_tonnes,
    c.share_pct, p.share_pct AS prev_share_pct,
    c.share_pct - p.share_pct AS share_change_pct
FROM trade_flow_shares c
LEFT JOIN trade_flow_shares p
  ON c.reporter_code = p.reporter_code AND c.partner_code = p.partner_code AND c.year = p.year + 1
