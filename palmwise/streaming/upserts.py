"""Structured Streaming jobs that keep keyed tables up to date as data lands.

Each stream reads landed Parquet files with a declared schema. Every micro-batch
is reduced to one row per key and appended to the rows that have arrived before;
the keyed table is the same reduction over all of them, published as a whole new
version. The reductions are those of the batch jobs and depend neither on order
nor on repeats, so:

* rows may arrive in any order and grouping; no row is ever dropped for
  lateness (there is no watermark: a revision of any age updates its key);
* a stop at any point loses nothing: no stored file is rewritten, and a
  micro-batch replayed from the checkpoint only appends its rows once more.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from palmwise.functions.scalar import SHEET_PERIOD, month_start, nan_to_null, parse_period
from palmwise.operators.relational import select_rename
from palmwise.operators.timeseries import fill_months
from palmwise.params import DEFAULT, Params
from palmwise.sources import normalize
from palmwise.sources.store import TableStore

#: Year and month of the edition in a workbook's name, such as 2024_05.
EDITION = r"(\d{4})[_-]?(\d{2})"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of rows from Parquet files landing in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_stream(
    source: DataFrame,
    add_batch: Callable[[DataFrame], None],
    publish: Callable[[], None],
    checkpoint: str,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``add_batch`` and then calls ``publish``.

    With ``available_now`` it drains what has landed, publishes once and stops;
    otherwise it publishes after every batch.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        add_batch(batch)
        if not available_now:
            publish()

    writer = source.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        publish()
    return query


def publish_reduced(store: TableStore, table: str, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Replace a table by the reduction of all rows that have arrived for it."""
    rows = store.arrived(table)
    if rows is not None:
        store.replace(table, reduce(rows))


# ---------------------------------------------------------------- quotes


def quote_upserts(store: TableStore, source: DataFrame, checkpoint: str, table: str = "quotes", available_now: bool = True) -> StreamingQuery:
    """Keep the keyed daily quote table: the latest fetch per (quote_date, ticker)."""

    def add(batch: DataFrame) -> None:
        store.append(table, normalize.latest_quotes(batch))

    def publish() -> None:
        publish_reduced(store, table, normalize.latest_quotes)

    return run_stream(source, add, publish, checkpoint, f"quote_upserts_{store.database}", available_now)


def monthly_quote_means_stream(
    store: TableStore,
    source: DataFrame,
    checkpoint: str,
    quotes: str = "quotes",
    months: str = "quote_month_means",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the quote table and, from it, monthly mean closes per ticker; a late or revised fetch updates its month."""

    def add(batch: DataFrame) -> None:
        store.append(quotes, normalize.latest_quotes(batch))

    def publish() -> None:
        publish_reduced(store, quotes, normalize.latest_quotes)
        if store.exists(quotes):
            by_month = store.read(quotes).groupBy("ticker", month_start("quote_date").alias("month_date"))
            store.replace(months, by_month.agg(F.avg("close").alias("mean_close"), F.count("close").alias("days")))

    return run_stream(source, add, publish, checkpoint, f"quote_means_{store.database}", available_now)


def dense_monthly_means(sparse: DataFrame) -> DataFrame:
    """Months with quotes -> every month from each ticker's first to its last month."""
    out = fill_months(sparse, "month_date", ["ticker"]).fillna(0, subset=["days"])
    return out.select("ticker", "month_date", "mean_close", F.col("days").cast("bigint").alias("days"))


# ---------------------------------------------------------------- supply cells

CELL_KEY = ["commodity_code", "country_code", "market_year", "attribute_id"]


def latest_cells(lines: DataFrame) -> DataFrame:
    """Per supply cell, the non-NULL value of the line with the largest row_no."""
    return (
        lines.where(F.col("value").isNotNull())
        .groupBy(*CELL_KEY)
        .agg(F.max(F.struct("row_no", "value")).alias("w"))
        .select(*CELL_KEY, F.col("w.value").alias("value"), F.col("w.row_no").alias("row_no"))
    )


def psd_cells(psd: DataFrame) -> DataFrame:
    names = {"Commodity_Code": "commodity_code", "Country_Code": "country_code", "Market_Year": "market_year", "Attribute_ID": "attribute_id", "Value": "value", "row_no": "row_no"}
    return select_rename(psd.withColumn("Value", nan_to_null("Value")), names)


def supply_release_stream(store: TableStore, source: DataFrame, checkpoint: str, table: str = "supply_cells", available_now: bool = True) -> StreamingQuery:
    """Keep the latest file value of every supply cell; an older line arriving later never wins."""

    def add(batch: DataFrame) -> None:
        store.append(table, latest_cells(psd_cells(batch)))

    def publish() -> None:
        publish_reduced(store, table, latest_cells)

    return run_stream(source, add, publish, checkpoint, f"supply_cells_{store.database}", available_now)


# ---------------------------------------------------------------- trade flows

FLOW_KEY = ["reporter_code", "partner_code", "year"]


def best_records(records: DataFrame) -> DataFrame:
    """Per flow key, the record with the largest quantity (NULL last, ties to larger value)."""
    return (
        records.groupBy(*FLOW_KEY)
        .agg(F.max(F.struct("qty", "fobvalue")).alias("b"))
        .select(*FLOW_KEY, F.col("b.qty").alias("qty"), F.col("b.fobvalue").alias("fobvalue"))
    )


def flows_from_best(best: DataFrame, params: Params = DEFAULT) -> DataFrame:
    tonnes = F.col("qty") / F.lit(1000.0)
    return best.select(
        *FLOW_KEY,
        tonnes.alias("export_qty_tonnes"),
        F.col("fobvalue").alias("export_value_usd"),
        F.coalesce(tonnes >= F.lit(params.min_reliable_tonnes), F.lit(False)).alias("is_reliable"),
    )


def trade_flow_stream(
    store: TableStore,
    source: DataFrame,
    checkpoint: str,
    params: Params = DEFAULT,
    table: str = "trade_best",
    statuses: str = "trade_response_status",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep yearly flows per reporter and partner, and each response's status for counting."""

    def add(batch: DataFrame) -> None:
        recs = normalize.trade_records(batch.where(F.col("status") == 200))
        recs = recs.where(F.col("cmd_code") == F.lit(params.trade_cmd_code)).select(
            "reporter_code", "partner_code", F.col("period").try_cast("int").alias("year"), "qty", "fobvalue"
        )
        store.append(table, best_records(recs))
        store.append(statuses, batch.select("response_id", "status"))

    def publish() -> None:
        publish_reduced(store, table, best_records)
        publish_reduced(store, statuses, lambda rows: rows.groupBy("response_id").agg(F.max("status").alias("status")))

    return run_stream(source, add, publish, checkpoint, f"trade_flows_{store.database}", available_now)


def trade_outcome_counts(store: TableStore, statuses: str = "trade_response_status") -> DataFrame:
    """Responses seen by the trade stream per outcome: ok, rate_limited or failed."""
    return normalize.trade_response_status(store.read(statuses))


# ---------------------------------------------------------------- price sheets


def complete_workbooks(cells: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Workbooks (file) whose price sheet has arrived whole.

    That is when every row from the first month to the last has a cell in each column,
    the header names all columns but the first, and the months reach the one before the
    edition that the file name carries (names without one are not held to it).
    """
    period = parse_period(F.max(F.when(F.col("col_no") == 0, F.col("value"))), SHEET_PERIOD)
    rows = (
        cells.where(F.col("sheet") == F.lit(params.price_sheet))
        .groupBy("file", "row_no")
        .agg(F.count_distinct("col_no").alias("filled"), F.max("col_no").alias("last_col"), period.alias("month"))
    )
    is_data = (F.col("row_no") > F.lit(params.units_row)) & (F.col("month").isNotNull() | (F.col("last_col") > 0))
    sheets = rows.groupBy("file").agg(
        F.max("last_col").alias("width"),
        F.max(F.when(F.col("row_no") == F.lit(params.header_row), F.col("filled"))).alias("headers"),
        F.max(F.when(is_data, F.col("row_no"))).alias("last_row"),
        F.sum(F.when(is_data, F.col("filled"))).alias("filled"),
        F.max("month").alias("last_month"),
    )
    edition = F.try_to_timestamp(F.concat(F.regexp_extract("file", EDITION, 1), F.regexp_extract("file", EDITION, 2)), F.lit("yyyyMM"))
    return sheets.where(
        (F.col("headers") >= F.col("width"))
        & (F.col("filled") == (F.col("last_row") - F.lit(params.units_row)) * (F.col("width") + 1))
        & F.coalesce(F.col("last_month") >= F.add_months(edition, -1), edition.isNull())
    ).select("file")


def price_sheet_stream(
    store: TableStore,
    source: DataFrame,
    checkpoint: str,
    params: Params = DEFAULT,
    cells: str = "sheet_cells",
    prices: str = "raw_prices",
    quarantine: str = "quarantine_price_sheets",
    all_arrived: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply workbooks to the monthly price table as their cells land.

    A workbook counts once it is complete (see ``complete_workbooks``); until then it neither
    changes a price nor is rejected. ``all_arrived`` says that whatever has landed is whole,
    so that workbooks with empty cells count too. The newest edition wins per month, in
    whatever order workbooks arrive; rejected ones are listed in the quarantine table.
    """

    def add(batch: DataFrame) -> None:
        store.append(cells, batch)

    def publish() -> None:
        landed = store.arrived(cells)
        if landed is None:
            return
        if not all_arrived:
            landed = landed.join(complete_workbooks(landed, params), "file", "left_semi")
        store.replace(quarantine, normalize.price_sheet_rejections(landed, params))
        store.replace(prices, normalize.price_sheet_table(landed, params))

    return run_stream(source, add, publish, checkpoint, f"price_sheets_{store.database}", available_now)
