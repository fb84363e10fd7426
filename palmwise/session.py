"""Spark session construction and the shared storage root.

Stored tables, checkpoints and exports live under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "palmwise", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    merged = dict(DEFAULT_CONF)
    merged["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    merged.update(conf)
    for key, value in merged.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """Folder holding stored tables and stream checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a new private folder, which then becomes its checkpoint dir.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="palmwise-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the storage root for one run's stored tables."""
    return f"{storage_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint.

    Used where one reduced table feeds several branches of a plan: the
    branches then read the checkpoint instead of recomputing (or re-shuffling)
    the reduction. The checkpoint lives under ``spark.checkpoint.dir``, so it
    survives the loss of executors.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_all(frames: dict, workers: int = 8) -> dict:
    """``materialize`` several independent DataFrames as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    if len(frames) <= 1:
        return {k: materialize(v) for k, v in frames.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(frames))) as pool:
        futures = {k: pool.submit(materialize, v) for k, v in frames.items()}
        return {k: f.result() for k, f in futures.items()}
