"""Source normalizer rules on hand-built rows (all values are made up for the test)."""

import datetime as dt
import json

import pytest

from palmwise.schemas import PSD_ROWS, QUOTES_DAILY, TRADE_RESPONSES
from palmwise.sources import normalize

D, T = dt.date, dt.datetime


def test_latest_fetch_wins_then_greatest_close(spark):
    rows = [
        (D(2015, 1, 5), "BZ=F", None, None, None, 50.0, 1, T(2015, 1, 6)),
        (D(2015, 1, 5), "BZ=F", None, None, None, None, 1, T(2015, 3, 1)),  # late fetch with NULL close still wins
        (D(2015, 1, 6), "ZS=F", None, None, None, 900.0, 1, T(2015, 1, 7)),
        (D(2015, 1, 6), "ZS=F", None, None, None, 950.0, 1, T(2015, 1, 7)),
        (D(2015, 1, 6), "ZS=F", None, None, None, float("nan"), 1, T(2015, 1, 7)),
        (D(2015, 1, 6), "MYRUSD=X", None, None, None, float("nan"), None, T(2015, 1, 7)),
        (D(2014, 12, 31), "MYRUSD=X", None, None, None, 0.3, None, T(2015, 1, 1)),
        (D(2015, 1, 7), "OTHER=X", None, None, None, 1.0, None, T(2015, 1, 8)),
    ]
    quotes = spark.createDataFrame(rows + rows[:2], QUOTES_DAILY)
    latest = {(r["quote_date"], r["ticker"]): r["close"] for r in normalize.latest_quotes(quotes).collect()}
    assert latest[(D(2015, 1, 5), "BZ=F")] is None and latest[(D(2015, 1, 6), "ZS=F")] == 950.0
    assert latest[(D(2015, 1, 6), "MYRUSD=X")] is None
    daily = {r["date"]: r for r in normalize.daily_quote_table(quotes).collect()}
    # 2015-01-05 has only a NULL winning close: the date is dropped; 2014 dates and other tickers are out.
    assert list(daily) == [D(2015, 1, 6)]
    assert daily[D(2015, 1, 6)]["soybean_futures_usd"] == pytest.approx(9.5) and daily[D(2015, 1, 6)]["usd_myr"] is None


def psd(row_no, year, attr, value, code=4243000, country="ID"):
    return (row_no, code, "Oil, Palm", country, "X", year, year, 7, attr, "a", 8, "(1000 MT)", value)


def test_supply_takes_latest_line_and_rounds_share_half_even(spark):
    rows = [
        psd(1, 2015, 28, 30000.0),
        psd(5, 2015, 28, 32000.0),
        psd(3, 2015, 28, 31000.0),
        psd(6, 2015, 28, None),  # missing values never win
        psd(2, 2015, 140, 3700.0),
        psd(4, 2016, 28, 0.0),
        psd(7, 2016, 140, 10.0),
        psd(8, 2014, 28, 1.0),
        psd(9, 2015, 28, 99999.0, country="MY"),
        psd(10, 2015, 125, 5.0),
    ]
    out = {r["market_year"]: r for r in normalize.supply_table(spark.createDataFrame(rows, PSD_ROWS)).collect()}
    assert sorted(out) == [2015, 2016]
    assert out[2015]["production_1000mt"] == 32000.0 and out[2015]["biodiesel_share_pct"] == 11.56
    assert out[2016]["biodiesel_share_pct"] is None and out[2016]["exports_1000mt"] is None


def response(rid, status, records, partner=9):
    body = None if records is None else json.dumps({"count": len(records), "data": records}) if records != "error" else json.dumps({"error": "rate limited"})
    return (rid, 1, partner, "151110", 2020, 2021, T(2024, 1, 1), status, body)


def rec(year, qty, value, cmd="151110", partner=9):
    return {"period": str(year), "reporterCode": 1, "partnerCode": partner, "cmdCode": cmd, "qty": qty, "fobvalue": value}


def test_trade_flows_keep_the_total_record(spark):
    rows = [
        response(1, 200, [rec(2020, 8500.0, 1.0), rec(2020, 1722560000.0, 2.0), rec(2020, 1722568000.0, 3.0), rec(2021, None, 7.0)]),
        response(2, 200, [rec(2020, 1722568000.0, 3.0), rec(2021, 400000000.0, 5.0), rec(2021, 400000000.0, 6.0), rec(2022, 1.0, 1.0, cmd="151190")]),
        response(3, 429, "error"),
        response(4, 500, None),
        response(5, 200, []),
    ]
    flows = {r["year"]: r for r in normalize.trade_flows(spark.createDataFrame(rows, TRADE_RESPONSES)).collect()}
    assert sorted(flows) == [2020, 2021]
    assert flows[2020]["export_qty_tonnes"] == 1722568.0 and flows[2020]["is_reliable"] is True
    assert flows[2021]["export_value_usd"] == 6.0 and flows[2021]["is_reliable"] is False
    records = normalize.trade_records(spark.createDataFrame(rows, TRADE_RESPONSES)).count()
    assert records == 8


def test_nan_is_missing_in_supply_values(spark):
    rows = [psd(1, 2015, 28, 100.0), psd(2, 2015, 28, float("nan")), psd(3, 2015, 140, float("nan"))]
    out = normalize.supply_table(spark.createDataFrame(rows, PSD_ROWS)).collect()
    assert out[0]["production_1000mt"] == 100.0 and out[0]["industrial_consumption_1000mt"] is None
