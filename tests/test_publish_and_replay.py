"""Publishing with data tests, replays of past runs, and reports on small made-up sources."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from palmwise import jobs
from palmwise.operators.quality import Check
from palmwise.operators.timeseries import number_runs
from palmwise.plans import marts, replay, reports, runs, trade
from palmwise.schemas import INDEX_LINES, PSD_ROWS, QUOTES_DAILY, SHEET_CELLS, TRADE_RESPONSES
from palmwise.sources.store import TableStore


def day(text):
    return dt.date.fromisoformat(text)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def clean_tables(spark, store):
    months = [day("2015-01-01"), day("2015-02-01")]
    store.replace("commodity_prices", spark.createDataFrame([(m, 700.0, 800.0, 810.0, 790.0, 60.0, 9.5) for m in months], ", ".join(f"{c} {'date' if c == 'month_date' else 'double'}" for c, _ in marts.STG_COMMODITY_PRICES)))
    store.replace("currency_rates", spark.createDataFrame([(months[0], 4.0, 14000.0, 66.0, 6.5, 100.0, 100.0), (months[1], None, 14100.0, 66.0, 6.5, None, 100.7)], ", ".join(f"{c} {'date' if c == 'month_date' else 'double'}" for c, _ in marts.STG_CURRENCY_RATES)))
    store.replace("indonesia_supply", spark.createDataFrame([(m, 2014, 1.0, 1.0, 1.0, 1.0, 10.0) for m in months], ", ".join(f"{c} {dict(month_date='date', market_year='int').get(c, 'double')}" for c, _ in marts.STG_INDONESIA_SUPPLY)))
    store.replace("price_index", spark.createDataFrame([(m, 150.0) for m in months], "month_date date, fao_veg_oil_index double"))
    from palmwise.plans.clean import all_spreads

    store.replace("all_spreads", all_spreads(*(store.read(n) for n in ("commodity_prices", "currency_rates", "indonesia_supply", "price_index"))))


def test_publish_reports_every_test_before_it_fails(spark, scratch):
    store = TableStore(spark, scratch)
    clean_tables(spark, store)
    report = {r["table_name"]: r for r in jobs.publish_marts(spark, "unused", store).collect()}
    assert len(report) == 8 and sum(r["tests"] for r in report.values()) == 39
    assert {n for n, r in report.items() if r["status"] == "fail"} == {"currency_rates"}
    assert {(r["rows"], r["run_status"]) for r in report.values()} == {(2, "failed")}
    with pytest.raises(runs.QualityFailed, match="usd_myr"):
        jobs.publish_or_fail(spark, "unused", store)
    passing = runs.publish_marts(store, [Check("all_spreads", "unique", "month_date"), Check("all_spreads", "accepted_values", "pogo_zone", ("LOW",))])
    assert rows(passing, "table_name") == [("all_spreads", 2, 2, 0, 1, "warn", "ok")]


def test_staging_views_are_found_by_later_sessions(spark, scratch):
    store = TableStore(spark, scratch)
    clean_tables(spark, store)
    runs.build_marts(store)
    # Another database name stands for a session that knows nothing of the first.
    later = TableStore(spark, scratch, database="a_later_session")
    assert later.table_name("stg_currency_rates") in later.attach()
    view = spark.table("a_later_session.stg_currency_rates")
    assert str(view.orderBy("month_date").first()["usd_idr"]) == "14000.00"
    later.upsert("currency_rates", spark.createDataFrame([(day("2015-03-01"), 14250.0)], "month_date date, usd_idr double"), ["month_date"])
    assert spark.table("a_later_session.stg_currency_rates").count() == 3


def workbook(file, months):
    head = [(file, "Monthly Prices", 4, i, name) for i, name in enumerate(["Palm oil", "Soybean oil", "Sunflower oil", "Rapeseed oil"], 1)]
    return head + [(file, "Monthly Prices", 6 + n, i, str(v)) for n, (m, *prices) in enumerate(months) for i, v in enumerate([m, *prices])]


def test_replayed_runs_see_only_what_had_arrived(spark):
    utc = dt.timezone.utc
    cells = workbook("sheet_2020_03_a.xlsx", [("2020M01", 700, 710, 1, 1), ("2020M02", 600, 640, 1, 1)])
    cells += workbook("sheet_2020_05_a.xlsx", [("2020M02", 500, 700, 1, 1)])
    cells += workbook("undated.xlsx", [("2020M02", 900, 910, 1, 1)])
    quotes = [
        (day("2020-02-20"), "BZ=F", 50.0, dt.datetime(2020, 3, 5, 5, 59, tzinfo=utc)),
        (day("2020-02-20"), "BZ=F", 100.0, dt.datetime(2020, 4, 5, 6, 0, tzinfo=utc)),
        (day("2020-02-21"), "BZ=F", None, dt.datetime(2020, 6, 30, tzinfo=utc)),
    ]
    lines = [("index_2020_04.csv", 4, "2020-02,1,1,1,1,150")]
    supply = [(1, 2019, 2020, 4, 28, 200.0), (2, 2019, 2020, 4, 140, 50.0), (3, 2019, 2020, 6, 140, 80.0)]
    sources = {
        "sheet_cells": spark.createDataFrame(cells, SHEET_CELLS),
        "quotes_daily": spark.createDataFrame([(d, t, None, None, None, c, None, f) for d, t, c, f in quotes], QUOTES_DAILY),
        "index_lines": spark.createDataFrame(lines, INDEX_LINES),
        "psd_rows": spark.createDataFrame([(n, 4243000, None, "ID", None, y, cy, m, a, None, 8, None, v) for n, y, cy, m, a, v in supply], PSD_ROWS),
    }
    got = replay.replay_runs(sources).select("run_month", "month_date", "cpo_price", "pogo_spread", "fao_veg_oil_index", "overall_signal", "final_signal", "revised")
    feb, tailwind = day("2020-02-01"), "STRONG TAILWIND"
    # All rows together: the undated workbook's 900 and the later oil price give 170 above gas oil, 10 below soy oil.
    assert rows(got, "run_month") == [
        (day("2020-03-01"), feb, 600.0, 600 - 7.3 * 50, None, "STRONG HEADWIND", "STRONG HEADWIND", False),
        (day("2020-04-01"), feb, 600.0, 600 - 7.3 * 50, 150.0, "STRONG HEADWIND", "STRONG HEADWIND", False),
        (day("2020-05-01"), feb, 500.0, 500 - 7.3 * 100, 150.0, tailwind, "STRONG HEADWIND", True),
        (day("2020-06-01"), feb, 500.0, 500 - 7.3 * 100, 150.0, tailwind, "STRONG HEADWIND", True),
    ]
    none = {name: df.limit(0) for name, df in sources.items()}
    assert replay.replay_runs(none).collect() == []
    alone = replay.replay_runs({**none, "sheet_cells": sources["sheet_cells"], "quotes_daily": sources["quotes_daily"].where("ticker is null or close = 50")})
    assert [(r["run_month"], r["biodiesel_share_pct"]) for r in alone.collect()] == [(day("2020-03-01"), None)]


def test_runs_of_rows_are_numbered_per_series(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), ("a", 3, None), ("a", 4, None), ("a", 5, "x"), ("b", 1, "x")], "k string, t int, v string")
    got = number_runs(df, "t", lambda previous: ~F.col("v").eqNullSafe(previous("v")), ["k"])
    numbers = [r["run"] for r in got.orderBy("k", "t").collect()]
    assert numbers[0] == numbers[1] < numbers[2] == numbers[3] < numbers[4]


def test_zone_spells_name_the_price_that_tipped_them(spark):
    months = [("2020-01-01", 500.0, 50.0, "MARGINAL"), ("2020-02-01", 620.0, 51.0, "COSTLY"), ("2020-04-01", 640.0, 50.0, "COSTLY"), ("2020-05-01", 630.0, 90.0, "PROFITABLE"), ("2020-06-01", None, 90.0, "UNKNOWN")]
    spreads = spark.createDataFrame([(day(m), c, b, z, None if c is None else c - 7.3 * b) for m, c, b, z in months], "month_date date, cpo_price double, brent_crude_usd double, pogo_zone string, pogo_spread double")
    got = rows(reports.pogo_zone_spells(spreads), "first_month")
    assert [(str(r[0]), str(r[1]), *r[2:4]) for r in got] == [
        ("2020-01-01", "2020-01-01", "MARGINAL", 1),
        ("2020-02-01", "2020-04-01", "COSTLY", 2),
        ("2020-05-01", "2020-05-01", "PROFITABLE", 1),
        ("2020-06-01", "2020-06-01", "UNKNOWN", 1),
    ]
    assert [r[6:] for r in got] == [(None, None, None), (120.0, 7.3, "PALM OIL"), (-10.0, 292.0, "GAS OIL"), (None, 0.0, None)]
    assert got[1][4:6] == (620 - 7.3 * 51, 640 - 7.3 * 50) and got[3][4:6] == (None, None)


def test_balances_are_checked_only_where_all_figures_exist(spark):
    figures = {20: 10.0, 28: 50.0, 57: 5.0, 86: 65.0, 88: 30.0, 125: 20.0, 176: 12.5, 178: 62.5}
    lines = [(2019, a, v) for a, v in figures.items()] + [(2020, 20, 12.0), (2022, 20, 1.0), (2019, 28, 51.0), (2019, 57, None), (2019, 57, float("nan"))]
    psd = spark.createDataFrame([(i, 1, None, "ID", None, y, 2020, 1, a, None, 8, None, v) for i, (y, a, v) in enumerate(lines)], PSD_ROWS)
    assert rows(reports.audit_supply_balance(psd).drop("commodity_code", "country_code"), "market_year", "check_name") == [
        (2019, "balance", 65.0, 62.5, -2.5),
        (2019, "distribution", 62.5, 62.5, 0.0),
        (2019, "supply", 66.0, 65.0, -1.0),
        (2020, "carry_in", 12.5, 12.0, -0.5),
    ]


def response(i, status, start, end, body=None, partner=156, reporter=360):
    at = dt.datetime(2024, 1, i, tzinfo=dt.timezone.utc)
    return (i, reporter, partner, "151110", start, end, at, status, body)


def test_unanswered_years_become_the_longest_ranges(spark):
    made = [
        response(1, 500, 2015, 2018),
        response(2, 200, 2016, 2016, '{"data": []}'),
        response(3, 429, 2018, 2019, '{"error": "rate"}'),
        response(4, 200, 2021, 2021, '{"count": 0}'),
        response(5, 200, 2022, 2022, '{"data": "[]"}'),
        response(6, 500, 2019, 2012),
        response(7, 500, 2016, 2016),
        response(8, 429, 2017, 2018, partner=699),
    ]
    plan = trade.refetch_plan(spark.createDataFrame(made, TRADE_RESPONSES))
    got = [(r["partner_code"], r["year_from"], r["year_to"], r["failed_requests"], r["last_failed_at"].day) for r in plan.orderBy("partner_code", "year_from").collect()]
    assert got == [(156, 2015, 2015, 1, 1), (156, 2017, 2019, 2, 3), (156, 2021, 2022, 2, 5), (699, 2017, 2018, 1, 8)]


def test_exports_are_compared_with_every_country_of_the_reporters_name(spark):
    def record(partner, code, year, qty):
        return {"period": year, "reporterCode": 360, "partnerCode": partner, "cmdCode": code, "qty": qty}

    records = [record(156, "151110", "2020", 9e6), record(156, "151110", "2020", 4e6), record(156, "151190", "2020", 1e6), record(699, "151190", "2020", 2e6)]
    records += [record(0, "151110", "2020", 9e9), record(156, "1511", "2020", 9e9), record(156, "151110", "2021", 3e6), record(702, "151110", "2020", None), record(156, "151110", None, 1e6)]
    made = spark.createDataFrame([response(1, 200, 2020, 2021, json.dumps({"data": records})), response(2, 200, 2020, 2020, json.dumps({"data": [{**record(1, "151110", "2020", 1e3), "reporterCode": 5}]}))], TRADE_RESPONSES)
    areas = spark.createDataFrame([("reporters", 360, " INDONESIA"), ("reporters", 5, "Nowhere"), ("partners", 5, "Indonesia")], "list_name string, code int, description string")
    exports = [("ID", "Indonesia", 2019, 10.0), ("ID", "Old name", 2020, 20.0), ("IX", "indonesia ", 2020, 1.0)]
    psd = spark.createDataFrame([(i, 4243000, None, c, n, y, 2020, 1, 88, None, 8, None, v) for i, (c, n, y, v) in enumerate(exports)], PSD_ROWS)
    assert rows(trade.reconcile_exports(made, areas, psd), "reporter_code", "country_code", "year") == [
        (5, None, 2020, 1, 1.0, None, None),
        (360, "ID", 2020, 2, 12000.0, 12500.0, 96.0),
        (360, "ID", 2021, 1, 3000.0, None, None),
        (360, "IX", 2020, 2, 12000.0, None, None),
        (360, "IX", 2021, 1, 3000.0, None, None),
    ]
