"""Declared schemas of the landed source tables and the stored tables.

Sources are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

PSD_ROWS = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("Commodity_Code", T.IntegerType()),
        T.StructField("Commodity_Description", T.StringType()),
        T.StructField("Country_Code", T.StringType()),
        T.StructField("Country_Name", T.StringType()),
        T.StructField("Market_Year", T.IntegerType()),
        T.StructField("Calendar_Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Attribute_ID", T.IntegerType()),
        T.StructField("Attribute_Description", T.StringType()),
        T.StructField("Unit_ID", T.IntegerType()),
        T.StructField("Unit_Description", T.StringType()),
        T.StructField("Value", T.DoubleType()),
    ]
)

QUOTES_DAILY = T.StructType(
    [
        T.StructField("quote_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SHEET_CELLS = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

INDEX_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TRADE_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("reporter_code", T.IntegerType()),
        T.StructField("partner_code", T.IntegerType()),
        T.StructField("cmd_code", T.StringType()),
        T.StructField("period_from", T.IntegerType()),
        T.StructField("period_to", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CODE_LISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SOURCES: dict[str, T.StructType] = {
    "psd_rows": PSD_ROWS,
    "quotes_daily": QUOTES_DAILY,
    "sheet_cells": SHEET_CELLS,
    "index_lines": INDEX_LINES,
    "trade_responses": TRADE_RESPONSES,
    "code_lists": CODE_LISTS,
}

# One element of the 'data' array of a trade API response body.
TRADE_RECORD = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("reporterCode", T.IntegerType()),
        T.StructField("partnerCode", T.IntegerType()),
        T.StructField("partnerDesc", T.StringType()),
        T.StructField("cmdCode", T.StringType()),
        T.StructField("flowCode", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("altQty", T.DoubleType()),
        T.StructField("fobvalue", T.DoubleType()),
        T.StructField("isReported", T.BooleanType()),
        T.StructField("isAggregate", T.BooleanType()),
        T.StructField("classificationCode", T.StringType()),
    ]
)

TRADE_BODY = T.StructType(
    [
        T.StructField("elapsedTime", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("data", T.ArrayType(TRADE_RECORD)),
    ]
)

# One page of an area code list response; reporter and partner entries use
# differently spelled keys, matched exactly.
CODE_LIST_ENTRY = T.StructType(
    [
        T.StructField("reporterCode", T.IntegerType()),
        T.StructField("reporterDesc", T.StringType()),
        T.StructField("PartnerCode", T.IntegerType()),
        T.StructField("PartnerDesc", T.StringType()),
    ]
)

CODE_LIST_BODY = T.StructType(
    [
        T.StructField("more", T.BooleanType()),
        T.StructField("results", T.ArrayType(CODE_LIST_ENTRY)),
    ]
)

# Raw-layer tables written by the source normalizers, as DDL.
RAW_TABLES: dict[str, str] = {
    "raw_prices": "month_date date, cpo_price double, soyoil_price double, sunflower_price double, rapeseed_price double",
    "raw_daily": (
        "date date, usd_myr double, usd_idr double, usd_inr double, usd_cny double, "
        "brent_crude_usd double, soybean_futures_usd double"
    ),
    "raw_supply": (
        "market_year int, production_1000mt double, industrial_consumption_1000mt double, "
        "exports_1000mt double, ending_stocks_1000mt double, biodiesel_share_pct double"
    ),
    "raw_price_index": "month_date date, fao_veg_oil_index double",
}

RAW_KEYS: dict[str, list[str]] = {
    "raw_prices": ["month_date"],
    "raw_daily": ["date"],
    "raw_supply": ["market_year"],
    "raw_price_index": ["month_date"],
}
