"""Edge cases of the column functions, signals and time-series operators on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from palmwise.functions import scalar, signals
from palmwise.operators import profile, relational, timeseries
from palmwise.params import MANDATES
from palmwise.plans import clean, reports

D = dt.date


def col_values(df, col):
    return [r[col] for r in df.collect()]


def test_invert_then_average(spark):
    daily = spark.createDataFrame(
        [(D(2015, 1, 5), 0.25, None, None, None), (D(2015, 1, 6), 0.5, None, None, None)],
        "date date, usd_myr double, usd_idr double, usd_inr double, usd_cny double",
    )
    out = clean.currency_rates(daily).collect()
    assert out[0]["usd_myr"] == pytest.approx(3.0)
    assert out[0]["myr_indexed"] == 100.0
    assert out[0]["idr_indexed"] is None


def test_resample_last_skips_trailing_null_and_fills_calendar(spark):
    df = spark.createDataFrame(
        [("A", D(2015, 1, 5), 5.0), ("A", D(2015, 1, 20), None), ("A", D(2015, 3, 2), 7.0)],
        "k string, d date, v double",
    )
    out = timeseries.resample_last(df, "d", ["v"], keys=["k"]).orderBy("month_date").collect()
    assert [(r["month_date"], r["v"]) for r in out] == [(D(2015, 1, 1), 5.0), (D(2015, 2, 1), None), (D(2015, 3, 1), 7.0)]


def test_pivot_last_takes_last_non_missing_in_order(spark):
    df = spark.createDataFrame([(2015, 28, 1.0, 1), (2015, 28, 2.0, 2), (2015, 28, None, 3)], "y int, a int, v double, o long")
    out = relational.pivot_last(df, ["y"], "a", "v", "o", {28: "prod", 88: "exports"}).collect()
    assert out[0]["prod"] == 2.0 and out[0]["exports"] is None


def test_annual_fill_skips_years_off_the_spine_and_fills_columns_independently(spark):
    months = [D(y, m, 1) for y in (2015, 2016, 2017) for m in range(1, 13) if not (y == 2016 and m == 10)]
    spine = spark.createDataFrame([(m,) for m in months], "month_date date")
    annual = spark.createDataFrame(
        [(2015, 10.0, 1.0), (2016, 20.0, None), (2017, 30.0, 3.0)], "market_year int, production double, exports double"
    )
    out = {r["month_date"]: r for r in timeseries.annual_to_monthly(annual, spine, "market_year", ["production", "exports"]).collect()}
    assert out[D(2015, 9, 1)]["production"] is None
    assert out[D(2016, 11, 1)]["production"] == 10.0 and out[D(2016, 11, 1)]["market_year"] == 2015
    assert out[D(2017, 10, 1)]["production"] == 30.0 and out[D(2017, 12, 1)]["exports"] == 3.0


def test_annual_fill_null_column_takes_previous_year(spark):
    spine = spark.createDataFrame([(D(2015, 10, 1),), (D(2016, 10, 1),), (D(2016, 11, 1),)], "month_date date")
    annual = spark.createDataFrame([(2015, 10.0, 1.0), (2016, 20.0, None)], "market_year int, production double, exports double")
    out = {r["month_date"]: r for r in timeseries.annual_to_monthly(annual, spine, "market_year", ["production", "exports"]).collect()}
    assert out[D(2016, 10, 1)]["market_year"] == 2016 and out[D(2016, 10, 1)]["exports"] == 1.0


def test_upsample_two_years_gives_thirteen_months(spark):
    annual = spark.createDataFrame([(2015, 1.0), (2016, 2.0)], "market_year int, v double")
    out = timeseries.upsample_monthly(annual, "market_year").orderBy("month_date").collect()
    assert len(out) == 13 and out[0]["month_date"] == D(2015, 10, 1) and out[-1]["month_date"] == D(2016, 10, 1)
    assert out[11]["v"] == 1.0 and out[12]["v"] == 2.0


def _months(n):
    return [D(2000 + i // 12, i % 12 + 1, 1) for i in range(n)]


def test_rolling_zscore_needs_full_window_of_values(spark):
    rows = [(m, float(i % 7) + (i / 100.0)) for i, m in enumerate(_months(40))]
    df = spark.createDataFrame(rows, "month_date date, v double")
    z = col_values(timeseries.rolling_zscore(df, "v", "month_date", "z").orderBy("month_date"), "z")
    assert all(x is None for x in z[:35]) and all(x is not None for x in z[35:])
    const = spark.createDataFrame([(m, 5.0) for m in _months(36)], "month_date date, v double")
    assert col_values(timeseries.rolling_zscore(const, "v", "month_date", "z"), "z")[-1] is None
    holed = spark.createDataFrame([(m, None if i == 10 else float(i)) for i, m in enumerate(_months(46))], "month_date date, v double")
    z = col_values(timeseries.rolling_zscore(holed, "v", "month_date", "z").orderBy("month_date"), "z")
    assert all(x is None for x in z[:46])


def test_rebase_without_base_month_keeps_rows(spark):
    df = spark.createDataFrame([(D(2016, 1, 1), 2.0), (D(2016, 2, 1), 3.0)], "month_date date, v double")
    out = timeseries.rebase_index(df, {"v": "idx"}, D(2015, 1, 1)).collect()
    assert len(out) == 2 and all(r["idx"] is None for r in out)


@pytest.mark.parametrize(
    "spread,label,decimal_label",
    [(-0.01, "PROFITABLE", "PROFITABLE"), (0.0, "MARGINAL", "MARGINAL"), (150.0, "COSTLY", "COSTLY"), (None, "UNKNOWN", "COSTLY")],
)
def test_pogo_zone(spark, spread, label, decimal_label):
    df = spark.createDataFrame([(spread,)], "s double")
    row = df.select(signals.pogo_zone("s").alias("a"), signals.pogo_zone("s", null_label=None).alias("b")).first()
    assert (row["a"], row["b"]) == (label, decimal_label)


@pytest.mark.parametrize("z,label", [(1.0, "FAIR"), (-1.0, "FAIR"), (1.0001, "EXPENSIVE"), (-1.5, "CHEAP"), (None, "INSUFFICIENT DATA")])
def test_price_cycle(spark, z, label):
    assert spark.createDataFrame([(z,)], "z double").select(signals.price_cycle("z")).first()[0] == label


@pytest.mark.parametrize("s,label", [(-49.99, "HIGH"), (-50.0, "MODERATE"), (-100.0, "LOW"), (None, "UNKNOWN")])
def test_substitution_risk(spark, s, label):
    assert spark.createDataFrame([(s,)], "s double").select(signals.substitution_risk("s")).first()[0] == label


def test_overall_signal_table(spark):
    expected = {
        ("PROFITABLE", "LOW"): "STRONG TAILWIND",
        ("PROFITABLE", "MODERATE"): "MODERATE TAILWIND",
        ("PROFITABLE", "UNKNOWN"): "MODERATE TAILWIND",
        ("PROFITABLE", "HIGH"): "MODERATE TAILWIND",
        ("MARGINAL", "LOW"): "MODERATE TAILWIND",
        ("MARGINAL", "MODERATE"): "NEUTRAL",
        ("MARGINAL", "UNKNOWN"): "NEUTRAL",
        ("MARGINAL", "HIGH"): "MODERATE HEADWIND",
        ("UNKNOWN", "LOW"): "MODERATE TAILWIND",
        ("UNKNOWN", "MODERATE"): "NEUTRAL",
        ("UNKNOWN", "UNKNOWN"): "NEUTRAL",
        ("UNKNOWN", "HIGH"): "MODERATE HEADWIND",
        ("COSTLY", "LOW"): "MODERATE TAILWIND",
        ("COSTLY", "MODERATE"): "MODERATE HEADWIND",
        ("COSTLY", "UNKNOWN"): "MODERATE HEADWIND",
        ("COSTLY", "HIGH"): "STRONG HEADWIND",
    }
    df = spark.createDataFrame(list(expected), "z string, r string")
    got = {(r["z"], r["r"]): r["s"] for r in df.select("z", "r", signals.overall_signal("z", "r").alias("s")).collect()}
    assert got == expected


def test_mandate_labels(spark):
    dates = [D(2015, 12, 1), D(2016, 1, 1), D(2023, 1, 1), D(2023, 2, 1), D(2024, 10, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = [r[0] for r in df.select(signals.label_regime("d", MANDATES)).collect()]
    assert got == ["Pre-B20", "B20", "B30", "B35", "B40"]


def test_two_rounding_rules(spark):
    df = spark.createDataFrame([(0.125,)], "x double")
    row = df.select(scalar.round_half_even("x", 2).alias("d"), F.round(F.col("x").cast("decimal(10,3)"), 2).alias("m")).first()
    assert row["d"] == 0.12 and float(row["m"]) == 0.13


def test_dirty_text_becomes_null(spark):
    df = spark.createDataFrame([("Note: footer",), ("…",), ("n/a",), ("NaN",), ("1d",), ("12.50",)], "t string")
    got = [r[0] for r in df.select(scalar.coerce_numeric("t")).collect()]
    assert got == [None, None, None, None, None, 12.5]
    periods = spark.createDataFrame([("2015M01",), ("2015M1",), ("2015M13",), ("Source: x",)], "p string")
    assert [r[0] for r in periods.select(scalar.parse_period("p")).collect()] == [D(2015, 1, 1), None, None, None]
    assert spark.createDataFrame([(0.0,)], "x double").select(scalar.invert_rate("x")).first()[0] is None


def test_reliability_flag(spark):
    df = spark.createDataFrame([(500000.0,), (499999.0,), (None,)], "t double")
    got = [r["is_reliable"] for r in relational.flag_reliable(df, "t", 500000.0).collect()]
    assert got == [True, False, False]


def test_dual_support_false_on_null(spark):
    df = spark.createDataFrame([(-60.0, 5.0), (-60.0, None), (None, 5.0), (-40.0, 5.0)], "s double, p double")
    assert [r[0] for r in df.select(signals.dual_support_flag("s", "p")).collect()] == [True, False, False, False]


def test_keep_max_per_key_never_sums(spark):
    df = spark.createDataFrame([("A", 8500.0, 1.0), ("A", 1722560000.0, 2.0), ("A", 1722568000.0, 3.0), ("A", None, 9.0)], "k string, q double, v double")
    out = relational.keep_max_per_key(df, ["k"], ["q", "v"]).collect()
    assert out == [("A", 1722568000.0, 3.0)] or out[0]["q"] == 1722568000.0


def test_partner_changes_match_the_previous_year_by_value(spark):
    flows = spark.createDataFrame(
        [
            (360, 2015, 0, 300.0),
            (360, 2015, 356, 100.0),
            (360, 2015, 699, 300.0),
            (360, 2016, 356, 150.0),
            (360, 2016, 699, 150.0),
            (360, 2016, 50, 100.0),
            (360, 2018, 356, 80.0),
            (458, 2016, 356, 40.0),
        ],
        "reporter_code int, year int, partner_code int, export_qty_tonnes double",
    )
    out = reports.trade_partner_changes(reports.trade_flow_shares(flows))
    got = {(r["reporter_code"], r["year"], r["partner_code"]): r for r in out.collect()}
    assert len(got) == 7 and (360, 2015, 0) not in got
    india = got[(360, 2016, 356)]
    assert india["prev_export_qty_tonnes"] == 100.0 and india["export_change_tonnes"] == 50.0
    assert india["prev_share_pct"] == pytest.approx(25.0) and india["share_change_pct"] == pytest.approx(37.5 - 25.0)
    new_partner = got[(360, 2016, 50)]
    assert new_partner["prev_export_qty_tonnes"] is None and new_partner["share_change_pct"] is None
    after_gap = got[(360, 2018, 356)]
    assert after_gap["share_pct"] == pytest.approx(100.0) and after_gap["export_change_tonnes"] is None
    other_reporter = got[(458, 2016, 356)]
    assert other_reporter["prev_share_pct"] is None and other_reporter["share_pct"] == pytest.approx(100.0)


def test_stocks_to_use_is_null_without_use(spark):
    wide = spark.createDataFrame(
        [(1, "ID", 2020, 30.0, 100.0, 50.0), (1, "ID", 2021, 30.0, 0.0, 0.0), (1, "ID", 2022, 30.0, None, 50.0)],
        "commodity_code int, country_code string, market_year int, ending_stocks_1000mt double, "
        "industrial_consumption_1000mt double, exports_1000mt double",
    )
    got = {r["market_year"]: r for r in reports.stocks_to_use_ratio(wide).collect()}
    assert got[2020]["use_1000mt"] == 150.0 and got[2020]["stocks_to_use_pct"] == pytest.approx(20.0)
    assert got[2021]["stocks_to_use_pct"] is None
    assert got[2022]["use_1000mt"] is None and got[2022]["stocks_to_use_pct"] is None


def test_select_rename_names_missing_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert relational.select_rename(df, {"b": "x", "a": "y"}).collect()[0].asDict() == {"x": 2, "y": 1}
    with pytest.raises(ValueError, match="d"):
        relational.select_rename(df, {"a": "x", "d": "y"})
    assert relational.select_rename(df, {"a": "x", "d": "y"}, required=["a"]).columns == ["x"]


def test_series_are_sorted_with_missing_values_last(spark):
    df = spark.createDataFrame([(None,), (3,), (1,)], "t int")
    assert [r["t"] for r in relational.sort_series(df, ["t"]).collect()] == [1, 3, None]


def test_coverage_counts_missing_values_and_spans_all_rows(spark):
    rows = [(dt.date(2020, 2, 1), None, 4.0), (dt.date(2020, 1, 1), 2.5, None), (dt.date(2021, 3, 1), None, -1.0)]
    df = spark.createDataFrame(rows, "m date, a double, b double")
    first, last = dt.date(2020, 1, 1), dt.date(2021, 3, 1)
    assert [tuple(r) for r in profile.coverage_profile(df, "t", F.col("m"), ["a", "b"]).collect()] == [
        ("t", "a", 3, 2, 2.5, 2.5, first, last),
        ("t", "b", 3, 1, -1.0, 4.0, first, last),
    ]
    assert profile.coverage_profile(df.limit(0), "t", F.col("m"), ["a"]).first()["rows"] == 0
