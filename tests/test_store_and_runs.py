"""Stored tables: upsert rules, atomic replacement, idempotent runs and exports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from palmwise import jobs
from palmwise.plans import runs
from palmwise.sources.store import RejectedBatch, TableStore


def rows(df, order):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_upsert_rules(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "k int, s string, v double")
    assert store.upsert("t", first, ["k"]).rows == 2
    # New key inserted; NULL overwrites a value; an omitted column keeps its value.
    second = spark.createDataFrame([(2, None), (3, 5.0)], "k int, v double")
    assert store.upsert("t", second, ["k"]).rows == 2
    assert rows(store.read("t"), "k") == [(1, "a", 1.0), (2, "b", None), (3, None, 5.0)]
    before = rows(store.read("t"), "k")
    with pytest.raises(RejectedBatch):
        store.upsert("t", spark.createDataFrame([(4, 1.0), (4, 2.0)], "k int, v double"), ["k"])
    with pytest.raises(RejectedBatch):
        store.upsert("t", spark.createDataFrame([(None, 1.0)], "k int, v double"), ["k"])
    assert rows(store.read("t"), "k") == before
    # A key-only batch changes nothing; reapplying a batch is idempotent.
    assert store.upsert("t", spark.createDataFrame([(9,)], "k int"), ["k"]).rows == 0
    store.upsert("t", second, ["k"])
    assert rows(store.read("t"), "k") == before


def test_views_follow_table_changes(spark, scratch):
    store = TableStore(spark, scratch)
    store.upsert("t", spark.createDataFrame([(1, 1.0)], "k int, v double"), ["k"])
    spark.sql(f"CREATE OR REPLACE TEMP VIEW follow_t AS SELECT k, v * 2 AS w FROM {store.table_name('t')}")
    store.upsert("t", spark.createDataFrame([(1, 5.0)], "k int, v double"), ["k"])
    assert spark.table("follow_t").first()["w"] == 10.0


def test_failed_write_keeps_old_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1,)], "k int"))
    bad = spark.createDataFrame([(0,)], "k int").select((F.lit(1) / F.col("k")).cast("int").alias("k"))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert rows(store.read("t"), "k") == [(1,)]


def test_load_and_transform_runs_are_idempotent(spark, sf001, scratch):
    store = TableStore(spark, scratch)
    first = rows(jobs.load_raw_tables(spark, sf001, store), "table_name")
    expected = {
        "raw_prices": jobs.ingest_price_sheets(spark, sf001).count(),
        "raw_daily": jobs.ingest_daily_quotes(spark, sf001).count(),
        "raw_supply": jobs.ingest_supply_balance(spark, sf001).count(),
        "raw_price_index": jobs.ingest_price_index(spark, sf001).count(),
    }
    assert dict(first) == expected
    snapshot = {t: rows(store.read(t), store.read(t).columns[0]) for t in expected}
    assert rows(jobs.load_raw_tables(spark, sf001, store), "table_name") == first
    assert {t: rows(store.read(t), store.read(t).columns[0]) for t in expected} == snapshot
    report = {r["table_name"]: r["rows"] for r in jobs.run_transforms(spark, sf001, store).collect()}
    assert report["all_spreads"] == jobs.transform_all_spreads(spark, sf001).count()
    stored = store.read("all_spreads")
    fresh = jobs.transform_all_spreads(spark, sf001)
    assert stored.select(*fresh.columns).exceptAll(fresh).count() == 0
    marts = {r["model"]: (r["kind"], r["rows"]) for r in jobs.build_marts(spark, sf001, store).collect()}
    assert marts["stg_commodity_prices"] == ("view", fresh.count())
    assert marts["mart_competitiveness"] == ("table", fresh.count())


def test_failing_source_does_not_stop_the_rest(spark, sf001, scratch):
    store = TableStore(spark, scratch)
    batches = jobs.raw_batches(spark, sf001)

    def broken():
        raise ValueError("made up for the test: the source is unreachable")

    batches["raw_supply"] = broken
    report = dict(rows(runs.load_raw_tables(store, batches), "table_name"))
    assert report["raw_supply"] == 0 and report["raw_prices"] > 0 and store.read("raw_supply") is None


def test_csv_snapshots_round_trip(spark, sf001, scratch):
    report = {r["snapshot"]: r for r in jobs.export_csv_snapshots(spark, sf001, scratch).collect()}
    prices = jobs.ingest_price_sheets(spark, sf001)
    back = spark.read.schema("month_date date, cpo_price double, soyoil_price double, sunflower_price double, rapeseed_price double").option(
        "header", True
    ).csv(f"{scratch}/prices")
    assert report["prices"]["rows"] == prices.count()
    assert back.exceptAll(prices).count() == 0 and prices.exceptAll(back).count() == 0
    assert report["fx_monthly"]["header"] == "month_date,usd_inr,usd_cny,usd_idr,usd_myr,soybean_futures_usd,brent_crude_usd"
    line = spark.read.text(f"{scratch}/index").where(~F.col("value").startswith("month_date")).first()["value"]
    assert dt.date.fromisoformat(line.split(",")[0])


def test_incremental_refresh_rewrites_only_changed_rows(spark, sf001, scratch):
    store = TableStore(spark, scratch)
    fresh = jobs.transform_all_spreads(spark, sf001)
    older = fresh.withColumn("cpo_price", F.when(F.col("month_date") == F.lit(dt.date(2016, 1, 1)), F.lit(1.0)).otherwise(F.col("cpo_price")))
    store.replace("all_spreads", older.where(F.col("month_date") != F.lit(dt.date(2017, 1, 1))))
    table, changed = runs.refresh_changed(store, "all_spreads", fresh, ["month_date"])
    assert changed == 2
    assert table.select(*fresh.columns).exceptAll(fresh).count() == 0 and fresh.exceptAll(table.select(*fresh.columns)).count() == 0
    _, again = runs.refresh_changed(store, "all_spreads", fresh, ["month_date"])
    assert again == 0


def test_published_tables_are_tested_and_errors_stop_the_run(spark, sf001, scratch):
    from palmwise.operators.quality import run_checks

    store = TableStore(spark, scratch)
    jobs.monthly_full_run(spark, sf001, store)
    jobs.build_marts(spark, sf001, store)
    checks = jobs.quality_checks()
    report = run_checks({c.table: store.read(c.table) for c in checks}, checks)
    assert report.count() == 39
    errors = report.where(F.col("status") == "error").count()
    if errors:
        with pytest.raises(runs.QualityFailed):
            runs.test_published_tables(store, checks)
    else:
        assert runs.test_published_tables(store, checks).count() == 39
    # The stored-table report equals the one computed from the sources.
    from_sources = jobs.quality_report(spark, sf001)
    assert report.exceptAll(from_sources).count() == 0


def test_error_tests_fail_the_run(spark):
    report = spark.createDataFrame(
        [("t", "unique", "month_date", "error", 2, "error"), ("t", "accepted_values", "x", "warn", 1, "warn")],
        "table_name string, test string, column_name string, severity string, failures bigint, status string",
    )
    with pytest.raises(runs.QualityFailed):
        runs.enforce_quality(report)
    assert runs.enforce_quality(report.where("severity = 'warn'")).count() == 1


def test_trade_stream_counts_outcomes(spark, sf001):
    from palmwise.sources.scans import read_source
    from palmwise.streaming import upserts as streaming

    store = TableStore(spark, jobs.new_run_dir(spark, "trade_outcomes"))
    source = streaming.file_stream(spark, sf001, jobs.SOURCES_FOR_STREAMS["trade_responses"], file_glob="trade_responses.parquet")
    streaming.trade_flow_stream(store, source, f"{store.root}/_ckpt")
    got = {r["outcome"]: r["responses"] for r in streaming.trade_outcome_counts(store).collect()}
    raw = read_source(spark, sf001, "trade_responses").groupBy("status").count().collect()
    expected = {}
    for r in raw:
        key = "ok" if r["status"] == 200 else "rate_limited" if r["status"] == 429 else "failed"
        expected[key] = expected.get(key, 0) + r["count"]
    assert got == expected


def test_trade_and_quote_tables_are_written_idempotently(spark, sf001, scratch):
    store = TableStore(spark, scratch)
    jobs.load_trade_flows(spark, sf001, store)
    counts = {r["outcome"]: r["responses"] for r in store.read("trade_response_outcomes").collect()}
    assert sum(counts.values()) == jobs._src(spark, sf001, "trade_responses").count()
    flows = store.read("trade_flows")
    assert flows.exceptAll(jobs.ingest_trade_flows(spark, sf001)).count() == 0
    first = jobs.load_quote_table(spark, sf001, store)
    expected = jobs.replay_quote_fetches(spark, sf001)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    again = jobs.load_quote_table(spark, sf001, store)
    assert again.count() == expected.count()
