"""Streams land in several files, stop and restart, and end equal to the batch jobs."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from palmwise import jobs
from palmwise.schemas import SOURCES
from palmwise.sources.scans import read_source
from palmwise.sources.store import TableStore
from palmwise.streaming import upserts as streaming


def same(a, b):
    cols = b.columns
    return a.select(*cols).exceptAll(b).count() == 0 and b.exceptAll(a.select(*cols)).count() == 0


def land_in_parts(df, folder, parts, order_col):
    """Write a table as ``parts`` files, each a slice of the rows in ``order_col`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/batch{p:03d}")
    return [f"{folder}/batch{p:03d}" for p in range(1, parts + 1)]


def move_in(spark, landed, inbox, upto):
    """Make the first ``upto`` landed folders visible in the stream's inbox (hard links)."""
    os.makedirs(inbox, exist_ok=True)
    for src in landed[:upto]:
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"{os.path.basename(src)}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(src, name), target)


@pytest.mark.parametrize("order_col", ["fetched_at", "quote_date"])
def test_quote_stream_restarts_and_matches_batch(spark, sf001, scratch, order_col):
    quotes = read_source(spark, sf001, "quotes_daily")
    # Late and revised fetches arrive out of quote-date order when ordered by fetch time, and vice versa.
    landed = land_in_parts(quotes, f"{scratch}/landed", 4, F.col(order_col).desc())
    inbox, ckpt = f"{scratch}/inbox", f"{scratch}/ckpt"
    store = TableStore(spark, f"{scratch}/store")
    move_in(spark, landed, inbox, 2)
    streaming.monthly_quote_means_stream(store, streaming.file_stream(spark, inbox, SOURCES["quotes_daily"], max_files_per_trigger=1), ckpt)
    # Restart from the checkpoint with the rest of the files.
    move_in(spark, landed, inbox, 4)
    streaming.monthly_quote_means_stream(store, streaming.file_stream(spark, inbox, SOURCES["quotes_daily"], max_files_per_trigger=1), ckpt)
    assert same(store.read("quotes"), jobs.replay_quote_fetches(spark, sf001))
    assert same(streaming.dense_monthly_means(store.read("quote_month_means")), jobs.monthly_quote_means(spark, sf001))


def test_supply_trade_and_sheet_streams_match_batch(spark, sf001, scratch):
    psd = read_source(spark, sf001, "psd_rows")
    landed = land_in_parts(psd, f"{scratch}/psd", 3, F.col("row_no").desc())
    store = TableStore(spark, f"{scratch}/store")
    move_in(spark, landed, f"{scratch}/psd_in", 3)
    streaming.supply_release_stream(store, streaming.file_stream(spark, f"{scratch}/psd_in", SOURCES["psd_rows"], max_files_per_trigger=1), f"{scratch}/c1")
    expected = streaming.latest_cells(streaming.psd_cells(psd))
    assert same(store.read("supply_cells"), expected)

    flows = jobs.stream_trade_flows(spark, sf001)
    assert same(flows, jobs.ingest_trade_flows(spark, sf001))
    assert same(jobs.stream_price_sheet_editions(spark, sf001), jobs.ingest_price_sheets(spark, sf001))


STREAMS = {
    "quotes_daily": (streaming.quote_upserts, lambda store: store.read("quotes"), jobs.replay_quote_fetches),
    "psd_rows": (
        streaming.supply_release_stream,
        lambda store: store.read("supply_cells"),
        lambda spark, folder: streaming.latest_cells(streaming.psd_cells(read_source(spark, folder, "psd_rows"))),
    ),
    "trade_responses": (streaming.trade_flow_stream, lambda store: streaming.flows_from_best(store.read("trade_best")), jobs.ingest_trade_flows),
    "sheet_cells": (streaming.price_sheet_stream, lambda store: store.read("raw_prices"), jobs.ingest_price_sheets),
}


@pytest.mark.parametrize("table", STREAMS)
@pytest.mark.parametrize("step", ["append", "replace"])
def test_a_stop_during_a_write_loses_nothing(spark, sf001, scratch, monkeypatch, table, step):
    stream, stored, expected = STREAMS[table]
    df = read_source(spark, sf001, table)
    landed = land_in_parts(df, f"{scratch}/landed", 3, F.xxhash64(*df.columns))
    store, inbox = TableStore(spark, f"{scratch}/store"), f"{scratch}/inbox"

    def run():
        stream(store, streaming.file_stream(spark, inbox, SOURCES[table], max_files_per_trigger=1), f"{scratch}/ckpt")

    move_in(spark, landed, inbox, 1)
    run()
    move_in(spark, landed, inbox, 3)
    whole = getattr(TableStore, step)

    def stopped(self, name, rows, *args):
        whole(self, name, rows, *args)
        raise RuntimeError("stopped after the write, before the stream has noted it")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, step, stopped)
        with pytest.raises(Exception, match="stopped after the write"):
            run()
    run()
    assert same(stored(store), expected(spark, sf001))


def workbook(edition, price, months=("2024M01", "2024M02"), oils=("Palm oil", "Soybean oil", "Sunflower oil", "Rapeseed oil")):
    """Cells of a small price sheet, made up for the test."""
    rows = [(4, ["", *oils]), (5, ["", *["($/mt)"] * 4])] + [(6 + i, [m, *[str(price)] * 4]) for i, m in enumerate(months)]
    return [(f"sheet_{edition}.xlsx", "Monthly Prices", r, c, v) for r, values in rows for c, v in enumerate(values) if v]


def test_workbooks_count_once_they_are_complete(spark, scratch):
    store, inbox = TableStore(spark, f"{scratch}/store"), f"{scratch}/inbox"

    def arrive(cells):
        spark.createDataFrame(cells, SOURCES["sheet_cells"]).coalesce(1).write.mode("append").parquet(inbox)
        streaming.price_sheet_stream(store, streaming.file_stream(spark, inbox, SOURCES["sheet_cells"]), f"{scratch}/ckpt")
        prices = {str(r["month_date"])[:7]: r["cpo_price"] for r in store.read("raw_prices").collect()}
        return prices, [r["file"] for r in store.read("quarantine_price_sheets").collect()]

    rejected = ["sheet_2024_01.xlsx"]
    assert arrive(workbook("2024_01", 1, oils=("Palm oil", "Soybean oil", "Sunflower oil, EU", "Rapeseed oil"))) == ({}, rejected)
    old = workbook("2024_03", 5)
    assert arrive(old[8:]) == ({}, rejected)  # its header is still to come
    assert arrive(old[:8]) == ({"2024-01": 5.0, "2024-02": 5.0}, rejected)
    new = workbook("2024_04", 7, months=("2024M01", "2024M02", "2024M03"))
    assert arrive(new[:-5]) == ({"2024-01": 5.0, "2024-02": 5.0}, rejected)  # whole rows, but the last month is missing
    assert arrive(new[-5:-2]) == ({"2024-01": 5.0, "2024-02": 5.0}, rejected)
    assert arrive(new[-2:]) == ({"2024-01": 7.0, "2024-02": 7.0, "2024-03": 7.0}, rejected)


DAY = datetime(2024, 5, 31)
# Small tables, made up for the test.
ROWS = {
    "quotes_daily": [(DAY.date(), ticker, 1.0, 1.0, 1.0, close, 5, DAY + timedelta(days=late)) for ticker in "AB" for late, close in ((1, 2.0), (40, 3.0))],
    "sheet_cells": workbook("2024_03", 5),
    "psd_rows": [(n, 1, "Oil, Palm", "ID", "Indonesia", 2020, 2020, 1, attribute, "Exports", 8, "(1000 MT)", n * 1.5) for n, attribute in enumerate((88, 88, 57))],
    "trade_responses": [
        (n, 458, 699, "151110", 2020, 2020, DAY, 200, '{"data": [{"period": "2020", "reporterCode": 458, "partnerCode": 699, "cmdCode": "151110", "qty": %d, "fobvalue": 7}]}' % qty)
        for n, qty in enumerate((6e8, 5e8))
    ],
}
TABLE_STREAMS = {
    "stream_monthly_quote_means": ("quotes_daily", jobs.monthly_quote_means),
    "stream_price_sheet_editions": ("sheet_cells", jobs.ingest_price_sheets),
    "stream_quote_upserts": ("quotes_daily", jobs.replay_quote_fetches),
    "stream_supply_releases": ("psd_rows", STREAMS["psd_rows"][2]),
    "stream_trade_flows": ("trade_responses", jobs.ingest_trade_flows),
}


@pytest.mark.parametrize("name", TABLE_STREAMS)
@pytest.mark.parametrize("as_folder", [True, False])
def test_streams_read_tables_stored_as_folder_or_file(spark, scratch, name, as_folder):
    table, expected = TABLE_STREAMS[name]
    rows = spark.createDataFrame(ROWS[table], SOURCES[table])
    if as_folder:
        rows.repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    else:
        rows.toPandas().to_parquet(f"{scratch}/{table}.parquet", coerce_timestamps="us")
    found = getattr(jobs, name)(spark, scratch)
    assert found.count() > 0 and same(found, expected(spark, scratch))
