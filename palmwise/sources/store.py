"""Stored tables: keyed upserts and whole replacements on Parquet.

Each table lives in ``<root>/<name>/v<NNNNNN>/``. A write always goes to a new
version folder; only after it is complete and valid does a ``_COMMITTED``
marker make it current, so a failed or rejected write leaves the previous
version in place. The current version is also registered as a catalog table
(``<database>.<name>``) whose location moves on every commit, so SQL views
defined over it follow later changes. Views are kept in the store too: a later
session gets all tables and views back with ``attach``. One writer per table is assumed.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from typing import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"
REJECT_TAG = "[rejected batch] "
VIEWS = "published_views"


class RejectedBatch(ValueError):
    """A batch violates the table key (NULL or repeated keys); nothing was changed."""


@dataclass
class WriteResult:
    table: str
    rows: int
    version: str
    total: int | None = None


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"store_{hashlib.sha256(self.root.encode()).hexdigest()[:10]}"
        self._counts: dict[str, tuple[str, int]] = {}
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        catalog_dir = f"{self.root}/_catalog"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{catalog_dir}'")

    # ------------------------------------------------------------ versions

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        table_dir = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(table_dir):
            return []
        found = []
        for status in self._fs.listStatus(table_dir):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("v") and leaf[1:].isdigit():
                committed = self._fs.exists(self._Path(f"{self.root}/{name}/{leaf}/{COMMIT_MARKER}"))
                found.append((int(leaf[1:]), committed))
        return sorted(found)

    def _version_path(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/v{number:06d}"

    def current_path(self, name: str) -> str | None:
        committed = [n for n, ok in self._versions(name) if ok]
        return self._version_path(name, committed[-1]) if committed else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _register(self, name: str, path: str) -> None:
        qualified = self.table_name(name)
        if self.spark.catalog.tableExists(qualified):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")

    def read(self, name: str) -> DataFrame | None:
        """The current version of a table, or None if it was never written."""
        path = self.current_path(name)
        if path is None:
            return None
        if not self.spark.catalog.tableExists(self.table_name(name)):
            self._register(name, path)
        return self.spark.read.parquet(path)

    def tables(self) -> list[str]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(root) if s.isDirectory()]
        return sorted(n for n in names if not n.startswith("_") and self.exists(n))

    # ------------------------------------------------------------ views

    def publish_views(self, definitions: Mapping[str, str]) -> None:
        """Create views from SQL text in which ``{database}`` stands for the store's database.

        The text is stored as well, so the views outlive the session whatever catalog it uses.
        """
        rows = self.spark.createDataFrame(sorted(definitions.items()), "view_name string, definition string")
        known = self.read(VIEWS)
        if known is None or rows.subtract(known).take(1):
            self.upsert(VIEWS, rows, ["view_name"])
        for name, definition in definitions.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(name)} AS {definition.format(database=self.database)}")

    def attach(self) -> list[str]:
        """Make all tables and views of the store known to this session; returns their names in SQL."""
        names = self.tables()
        for name in names:
            self._register(name, self.current_path(name))
        views = dict(self.read(VIEWS).collect()) if VIEWS in names else {}
        for name, definition in views.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(name)} AS {definition.format(database=self.database)}")
        return [self.table_name(n) for n in (*names, *views)]

    # ------------------------------------------------------------ writes

    def _write_version(
        self,
        name: str,
        df: DataFrame,
        validate: Callable[[str], None] | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        versions = self._versions(name)
        number = (versions[-1][0] + 1) if versions else 1
        path = self._version_path(name, number)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(path)
            if validate is not None:
                validate(path)
        except Exception:
            # Only the version folder this call created is removed.
            if self._fs.exists(self._Path(path)):
                self._fs.delete(self._Path(path), True)
            raise
        self._fs.create(self._Path(f"{path}/{COMMIT_MARKER}")).close()
        self._register(name, path)
        return path

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> WriteResult:
        """Replace a table whole, atomically: readers see the old or the new version."""
        obs = Observation(f"replace_{uuid.uuid4().hex[:8]}")
        path = self._write_version(name, df.observe(obs, F.count(F.lit(1)).alias("rows")), partition_by=partition_by)
        rows = int(obs.get["rows"])
        self._counts[name] = (path, rows)
        return WriteResult(name, rows, path, rows)

    def upsert(self, name: str, batch: DataFrame, key: Sequence[str]) -> WriteResult:
        """Insert new keys and overwrite the batch's columns on existing keys, NULLs included.

        Nothing is deleted; columns absent from the batch keep their stored
        values; a key-only batch changes nothing. A batch with a NULL or
        repeated key is rejected whole and the table is left unchanged. The
        first upsert creates the table. Returns inserts plus updates.
        """
        key = list(key)
        values = [c for c in batch.columns if c not in key]
        current = self.read(name)
        if not values:
            return WriteResult(name, 0, self.current_path(name) or "")
        flagged = batch.withColumn("_in_batch", F.lit(True))
        if current is None:
            merged = flagged
            columns = batch.columns
        else:
            unknown = [c for c in batch.columns if c not in current.columns]
            if unknown:
                raise RejectedBatch(f"{name}: unknown columns {unknown}")
            columns = current.columns
            t, b = current.alias("t"), flagged.alias("b")
            joined = t.join(b, key, "full_outer")
            picked = []
            for c in columns:
                if c in key:
                    picked.append(F.col(c))
                elif c in batch.columns:
                    picked.append(F.when(F.col("b._in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
                else:
                    picked.append(F.col(f"t.{c}").alias(c))
            merged = joined.select(*picked, F.coalesce(F.col("b._in_batch"), F.lit(False)).alias("_in_batch"))
        null_key = F.lit(False)
        for k in key:
            null_key = null_key | F.col(k).isNull()
        # Key checks run inside the write job: the window shares the join's
        # partitioning on the key, and a bad key fails the job before commit.
        repeats = F.count(F.lit(1)).over(Window.partitionBy(*key))
        bad = F.when(null_key, F.lit("NULL key")).when(repeats > 1, F.lit("repeated key"))
        checked = merged.withColumn("_bad", bad)
        guard = F.when(
            F.col("_bad").isNotNull(),
            F.raise_error(F.concat(F.lit(f"{REJECT_TAG}{name}: batch has a "), F.col("_bad"))),
        )
        first = key[0]
        checked = checked.withColumn(first, F.coalesce(guard.cast(checked.schema[first].dataType), F.col(first)))
        obs = Observation(f"upsert_{uuid.uuid4().hex[:8]}")
        observed = checked.observe(
            obs,
            F.count_if(F.col("_in_batch")).alias("written"),
            F.count(F.lit(1)).alias("total"),
        )
        try:
            path = self._write_version(name, observed.select(*columns))
        except Exception as exc:
            if REJECT_TAG in str(exc):
                raise RejectedBatch(f"{name}: batch violates key {key}") from None
            raise
        total = int(obs.get["total"])
        self._counts[name] = (path, total)
        return WriteResult(name, int(obs.get["written"]), path, total)

    # ------------------------------------------------------------ arriving rows

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to those that have arrived for a table; nothing stored is touched."""
        rows.write.mode("append").parquet(f"{self.root}/{name}/arrived")

    def arrived(self, name: str) -> DataFrame | None:
        """All rows that ``append`` has added, or None. A repeated append leaves its rows twice."""
        folder = self._Path(f"{self.root}/{name}/arrived")
        if not self._fs.exists(folder) or not any(f.getPath().getName().endswith(".parquet") for f in self._fs.listStatus(folder)):
            return None
        return self.spark.read.parquet(str(folder))

    def rows(self, name: str) -> int:
        """Row count of the current version (known from its write when this store wrote it)."""
        path = self.current_path(name)
        if path is None:
            return 0
        known = self._counts.get(name)
        if known and known[0] == path:
            return known[1]
        n = self.spark.read.parquet(path).count()
        self._counts[name] = (path, n)
        return n


def load_tables(store: TableStore, batches: Iterable[tuple[str, Callable[[], DataFrame], Sequence[str]]]) -> list[tuple[str, int, str]]:
    """Upsert several tables; a failing or empty source counts 0 and does not stop the rest.

    Each batch is ``(table, make_batch, key)``; ``make_batch`` builds the
    DataFrame lazily so a source that fails while planning is isolated too.
    Returns ``(table, rows, error)`` per table, error empty on success.
    """
    from concurrent.futures import ThreadPoolExecutor

    def load(item):
        name, make, key = item
        try:
            return (name, store.upsert(name, make(), key).rows, "")
        except Exception as exc:
            return (name, 0, f"{type(exc).__name__}: {exc}")

    # Tables are independent: their jobs run concurrently on the cluster.
    items = list(batches)
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(load, items))
