"""Outcome reports on small made-up rows, with the expected values written out."""

import datetime as dt

import pytest

from palmwise.plans import outcomes
from palmwise.schemas import PSD_ROWS


def month(n):
    return dt.date(2015 + n // 12, n % 12 + 1, 1)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_track_record_looks_ahead_by_calendar_months(spark):
    closes = [("A", 0, 100.0), ("A", 3, 110.0), ("A", 4, 50.0), ("A", 6, None), ("B", 0, 10.0), ("B", 3, 9.0), ("B", 12, 20.0), ("C", 0, 0.0), ("C", 3, 5.0)]
    table = spark.createDataFrame([(t, month(n), c, "FAIR" if n == 0 else "CHEAP") for t, n, c in closes], "ticker string, month_date date, last_close double, cycle string")
    got = rows(outcomes.price_cycle_track_record(table), "cycle", "horizon_months")
    assert [r[:4] for r in got] == [("FAIR", 3, 2, 2), ("FAIR", 12, 1, 1)]
    assert got[0][4:] == pytest.approx((0.0, 0.0, 50.0), abs=1e-9) and got[1][4:] == pytest.approx((100.0, 100.0, 100.0))


def test_palm_price_keeps_rows_without_a_base_or_a_year_before(spark):
    prices = spark.createDataFrame([(month(0), 500.0), (month(12), 600.0), (month(13), None)], "month_date date, cpo_price double")
    rates = [("MYRUSD=X", 0, 4.0), ("MYRUSD=X", 12, 5.0), ("MYRUSD=X", 13, 5.0), ("NEWUSD=X", 12, 2.0), ("BZ=F", 12, 60.0), ("MYRUSD=X", 14, 5.0)]
    mixed = spark.createDataFrame([(t, month(n), v) for t, n, v in rates], "ticker string, month_date date, value double")
    got = rows(outcomes.palm_price_by_currency(prices, mixed), "ticker", "month_date")
    assert [r[:4] for r in got] == [
        ("MYRUSD=X", month(0), 2000.0, 100.0),
        ("MYRUSD=X", month(12), 3000.0, 150.0),
        ("MYRUSD=X", month(13), None, None),
        ("NEWUSD=X", month(12), 1200.0, None),
    ]
    assert [r[4:] for r in got] == [(None, None), (pytest.approx(50.0), pytest.approx(20.0)), (None, None), (None, pytest.approx(20.0))]


def test_cheap_palm_oil_never_offsets_the_subsidy(spark):
    policy = [(2020, "B30", 12.0, 100.0), (2020, "B30", 12.0, -80.0), (2020, "B35", 12.0, -5.0), (2021, "B35", 0.0, 10.0), (2021, "B35", None, 10.0)]
    table = spark.createDataFrame(policy, "market_year int, active_mandate string, biodiesel_allocation_mmt double, pogo_spread double")
    assert rows(outcomes.mandate_subsidy_bill(table), "market_year", "active_mandate") == [
        (2020, "B30", 2, 2e6, 1e8, 50.0),
        (2020, "B35", 1, 1e6, 0.0, 0.0),
        (2021, "B35", 1, 0.0, 0.0, None),
    ]


def test_balances_are_completed_round_by_round(spark):
    # 2020 lacks its ending stocks, which 2021 carries in; 2021 lacks its production.
    figures = {2020: {20: 5, 28: 90, 57: 5, 88: 60, 125: 30}, 2021: {20: 10, 57: 1, 86: 111.5}, 2023: {140: 7}}
    lines = [(n, 1, "ID", year, a, float(v)) for n, (year, a, v) in enumerate((y, a, v) for y, f in figures.items() for a, v in f.items())]
    lines += [(-1, 1, "ID", 2020, 28, 1.0), (99, 1, "ID", 2020, 28, float("nan")), (100, 1, "ID", 2022, 28, None)]
    given = {"row_no": 0, "Commodity_Code": 1, "Country_Code": 2, "Market_Year": 3, "Attribute_ID": 4, "Value": 5}
    psd = spark.createDataFrame([tuple(line[given[f.name]] if f.name in given else None for f in PSD_ROWS.fields) for line in lines], PSD_ROWS)
    got = rows(outcomes.complete_supply_balance(psd).drop("commodity_code", "country_code"), "market_year", "attribute_id")
    assert [r for r in got if r[3] != "reported"] == [
        (2020, 86, 100.0, "supply", 1),
        (2020, 176, 10.0, "carry_in", 1),
        (2020, 178, 100.0, "distribution", 2),
        (2021, 28, 100.5, "supply", 1),
        (2021, 178, 111.5, "balance", 1),
    ]
    assert sorted(r[:3] for r in got if r[3] == "reported") == sorted((y, a, float(v)) for y, f in figures.items() for a, v in f.items())
