"""Access to the corpus tables and joins with small lookup tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palmwise.session import materialize, new_run_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def lookup_join(rows: DataFrame, table: DataFrame, condition, max_rows: int = 20_000) -> DataFrame:
    """Inner join of many rows with a small table on ``condition``.

    The table is computed once and counted. Up to ``max_rows`` it is broadcast,
    so the many rows stay where they are; a larger one is joined by a shuffle.
    """
    table = materialize(table)
    if table.count() <= max_rows:
        table = F.broadcast(table)
    return rows.join(table, condition)


def store(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table in the shared folder and read again; smaller on disk than a checkpoint."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what Python builds from one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
