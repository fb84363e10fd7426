SELECT * EXCLUDE (status) FROM trade_records
