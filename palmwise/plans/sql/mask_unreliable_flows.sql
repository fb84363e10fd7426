SELECT reporter_code, partner_code, year, CASE WHEN is_reliable THEN export_qty_tonnes END AS export_qty_tonnes,
    export_value_usd, is_reliable
FROM trade_flows
