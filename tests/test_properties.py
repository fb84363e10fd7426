"""Properties: keyed runs equal single-series runs; results ignore input order and partitioning."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from palmwise import jobs
from palmwise.operators import timeseries
from palmwise.plans import clean, markets
from palmwise.sources import normalize
from palmwise.sources.scans import read_source


def same(a, b):
    return a.exceptAll(b.select(*a.columns)).count() == 0 and b.select(*a.columns).exceptAll(a).count() == 0


def test_keyed_zscore_equals_single_series_runs(spark, sf001):
    last = jobs.monthly_quote_last(spark, sf001)
    keyed = timeseries.rolling_zscore(last, "last_close", "month_date", "z", keys=["ticker"])
    for ticker in ("BZ=F", "MYRUSD=X"):
        single = timeseries.rolling_zscore(last.where(F.col("ticker") == ticker), "last_close", "month_date", "z")
        assert same(keyed.where(F.col("ticker") == ticker), single)


def test_results_ignore_input_order_and_partitioning(spark, sf001):
    quotes = read_source(spark, sf001, "quotes_daily")
    shuffled = quotes.repartition(13, "fetched_at").orderBy(F.rand(3))
    assert same(normalize.latest_quotes(quotes), normalize.latest_quotes(shuffled))
    cells = read_source(spark, sf001, "sheet_cells")
    assert same(normalize.price_sheet_table(cells), normalize.price_sheet_table(cells.repartition(7).orderBy(F.rand(5))))


def test_spine_join_keeps_row_count(spark, sf001):
    tables = jobs.clean_tables(spark, sf001)
    assert tables["all_spreads"].count() == tables["commodity_prices"].count()


def test_market_table_matches_master_table_for_the_single_market_case(spark, sf001):
    by_market = jobs.all_spreads_by_market(spark, sf001).where(F.col("market") == "palm_oil_idr")
    master = jobs.transform_all_spreads(spark, sf001)
    left = by_market.select(
        "month_date",
        F.col("oil_price").alias("cpo_price"),
        "brent_crude_usd",
        F.col("local_per_usd").alias("usd_idr"),
        F.col("fx_indexed").alias("idr_indexed"),
        "pogo_spread",
        "pogo_zone",
        F.col("price_zscore").alias("cpo_zscore"),
        "industrial_consumption_1000mt",
        "exports_1000mt",
        "biodiesel_share_pct",
        "fao_veg_oil_index",
    )
    right = master.select(*left.columns)
    rows_l = sorted(tuple(r) for r in left.collect())
    rows_r = sorted(tuple(r) for r in right.collect())
    assert len(rows_l) == len(rows_r)
    for a, b in zip(rows_l, rows_r):
        for x, y in zip(a, b):
            assert (x is None and y is None) or x == y or abs(x - y) < 1e-9 * max(1.0, abs(y))


def test_vintage_of_last_workbook_equals_current_table(spark, sf001):
    vintage = jobs.spreads_by_vintage(spark, sf001)
    last_file = vintage.agg(F.max("file")).first()[0]
    current = clean.all_spreads(*[jobs.clean_tables(spark, sf001)[k] for k in ("commodity_prices", "currency_rates", "indonesia_supply", "price_index")])
    current = current.select("month_date", "cpo_price", "cpo_zscore", "price_cycle_position")
    assert same(vintage.where(F.col("file") == last_file).drop("file"), current)


def test_milestones_and_recovery(spark, sf001):
    supply = jobs.transform_indonesia_supply(spark, sf001)
    got = {r["milestone"]: r for r in jobs.supply_at_milestones(spark, sf001).collect()}
    months = {r["month_date"] for r in supply.collect()}
    for label, date in (("B20", dt.date(2016, 1, 1)), ("B40", dt.date(2024, 10, 1))):
        assert (label in got) == (date in months)
    recovered = jobs.recover_annual_supply(spark, sf001)
    assert recovered.count() == recovered.select("production_1000mt").distinct().count()


def test_market_resolution_fills_missing_countries(spark, sf001):
    table = markets.market_table(spark, jobs.supply_balance_wide(spark, sf001)).collect()
    assert all(r["supply_country"] for r in table)


def _signal_counts_by_hand(pdf, trailing):
    """Label counts per market and column, written out with pandas."""
    out = {}
    for market, g in pdf.groupby("market"):
        cut = (pd.Timestamp(g["month_date"].max()) - pd.DateOffset(months=trailing)).date()
        recent = g["month_date"] > cut
        for col in markets.SIGNAL_COLUMNS:
            labels = g[col].fillna("<none>")
            for label in labels.unique():
                hit = labels == label
                out[(market, col, None if label == "<none>" else label)] = (
                    int(hit.sum()),
                    100.0 * hit.sum() / len(g),
                    int((hit & recent).sum()),
                    100.0 * (hit & recent).sum() / recent.sum(),
                )
    return out


def test_market_signal_summary_matches_counts_by_hand(spark, data_root):
    for base in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        by_market = jobs.all_spreads_by_market(spark, base)
        pdf = by_market.select("market", "month_date", *markets.SIGNAL_COLUMNS).toPandas()
        got = markets.market_signal_summary(by_market, trailing_months=36).collect()
        want = _signal_counts_by_hand(pdf, 36)
        assert len(got) == len(want)
        for r in got:
            months, share, recent, recent_share = want[(r["market"], r["column_name"], r["label"])]
            assert (r["months"], r["trailing_months"]) == (months, recent)
            assert abs(r["share_pct"] - share) < 1e-9 and abs(r["trailing_share_pct"] - recent_share) < 1e-9
