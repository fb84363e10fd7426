"""Batch runs over stored tables: load raw tables, rebuild clean tables,
publish staging views and marts, export snapshots and refresh incrementally.

Every step writes through the table store, so each table change is atomic
and every run is idempotent: a run stopped at any point and started again
ends with the same stored tables.
"""

from __future__ import annotations

import logging
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palmwise.operators.quality import Check, check_null_counts, check_spot_values, run_checks
from palmwise.operators.relational import sort_series
from palmwise.params import DEFAULT, Params
from palmwise.plans import clean, marts
from palmwise.schemas import RAW_KEYS, RAW_TABLES
from palmwise.sources.store import TableStore, load_tables

log = logging.getLogger("palmwise")

CLEAN_ORDER = ["commodity_prices", "currency_rates", "indonesia_supply", "price_index", "all_spreads"]


class RunFailed(RuntimeError):
    """A run finished but left a clean table empty."""


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- raw layer


def load_raw_tables(
    store: TableStore,
    batches: dict[str, Callable[[], DataFrame]],
    quarantine: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Upsert each source batch into its raw table; report rows written per table.

    ``batches`` maps raw_prices, raw_daily, raw_supply and raw_price_index to
    functions building the batch. A failing source is reported with 0 rows
    and never stops the rest. Rejected price workbooks go to a quarantine
    table keyed by file.
    """
    spark = store.spark
    report = load_tables(store, [(name, make, RAW_KEYS[name]) for name, make in batches.items()])
    for name, rows, error in report:
        if error:
            log.warning("source %s failed: %s", name, error)
    if quarantine is not None:
        try:
            store.upsert("quarantine_price_sheets", quarantine(), ["file"])
        except Exception as exc:
            log.warning("quarantine failed: %s", exc)
    return _report(spark, [(n, int(r)) for n, r, _ in report], "table_name string, rows bigint")


def _raw_or_empty(store: TableStore, name: str) -> DataFrame:
    df = store.read(name)
    return df if df is not None else store.spark.createDataFrame([], RAW_TABLES[name])


# ---------------------------------------------------------------- clean layer


def validate_spreads(spreads: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Warn-only checks of the master table: spot values and expected NULL counts."""
    spot = check_spot_values(spreads, "month_date", params.spot_check_date, params.spot_checks, params.spot_check_tolerance)
    nulls = check_null_counts(spreads, params.expected_nulls)
    return spot.unionByName(nulls)


def run_transforms(store: TableStore, params: Params = DEFAULT, fail_on_empty: bool = True) -> DataFrame:
    """Rebuild the five clean tables from the stored raw tables, in order, upserting each.

    Later transforms read the clean tables just written. Reports rows and
    status per table; if any transform produced no rows the run fails after
    the remaining transforms still ran.
    """
    spark = store.spark
    raw = {name: _raw_or_empty(store, name) for name in RAW_TABLES}
    steps: list[tuple[str, Callable[[], DataFrame]]] = [
        ("commodity_prices", lambda: clean.commodity_prices(raw["raw_prices"], raw["raw_daily"])),
        ("currency_rates", lambda: clean.currency_rates(raw["raw_daily"], params)),
        ("indonesia_supply", lambda: clean.indonesia_supply(raw["raw_supply"], raw["raw_prices"], params)),
        ("price_index", lambda: clean.price_index_monthly(raw["raw_price_index"])),
        (
            "all_spreads",
            lambda: clean.all_spreads(
                store.read("commodity_prices"),
                store.read("currency_rates"),
                store.read("indonesia_supply"),
                store.read("price_index"),
                params,
            ),
        ),
    ]
    def run(step: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int, str]:
        name, make = step
        df = make()
        if name == "all_spreads":
            for check in validate_spreads(df, params).where(F.col("status") != "pass").collect():
                log.warning("validation %s %s: expected %s, actual %s (%s)", *check)
        if name == "indonesia_supply":
            nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in clean.SUPPLY_COLUMNS]).first()
            log.info("supply NULL counts: %s", nulls.asDict())
        result = store.upsert(name, df, ["month_date"])
        return (name, int(result.rows), "ok" if result.rows else "empty")

    # The first four read only raw tables and run concurrently; the master
    # table then reads the clean tables just written.
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(run, steps[:4]))
    rows.append(run(steps[4]))
    report = _report(spark, rows, "table_name string, rows bigint, status string")
    empty = [r[0] for r in rows if r[2] == "empty"]
    if empty and fail_on_empty:
        raise RunFailed(f"transforms produced no rows: {empty}")
    return report


def monthly_full_run(
    store: TableStore,
    batches: dict[str, Callable[[], DataFrame]],
    quarantine: Callable[[], DataFrame] | None = None,
    params: Params = DEFAULT,
) -> DataFrame:
    """Load raw tables, then rebuild clean tables; report each stored table's row count.

    Restartable: every step is an idempotent upsert with atomic commits.
    """
    load_raw_tables(store, batches, quarantine)
    failure = None
    try:
        run_transforms(store, params)
    except RunFailed as exc:
        failure = exc
    rows = [("raw", n, store.rows(n)) for n in RAW_TABLES] + [("clean", n, store.rows(n)) for n in CLEAN_ORDER]
    if failure is not None:
        raise failure
    return _report(store.spark, rows, "layer string, table_name string, rows bigint")


# ---------------------------------------------------------------- tests of the published tables


class QualityFailed(RuntimeError):
    """An error-severity data test failed."""


def enforce_quality(report: DataFrame) -> DataFrame:
    """Fail when an error-severity test failed; warnings are logged and pass."""
    bad = report.where(F.col("status") != "pass").collect()
    for r in bad:
        log.warning("data test %s.%s(%s): %s failures (%s)", r["table_name"], r["test"], r["column_name"], r["failures"], r["status"])
    errors = [r for r in bad if r["status"] == "error"]
    if errors:
        raise QualityFailed(f"{len(errors)} error tests failed: " + ", ".join(f"{r['table_name']}.{r['test']}({r['column_name']})" for r in errors))
    return report


def test_published_tables(store: TableStore, checks) -> DataFrame:
    """Run the declared data tests over the stored clean tables and marts; errors fail the run."""
    names = sorted({c.table for c in checks})
    tables = {n: store.read(n) for n in names}
    missing = [n for n, df in tables.items() if df is None]
    if missing:
        raise QualityFailed(f"tables missing: {missing}")
    return enforce_quality(run_checks(tables, checks))


# ---------------------------------------------------------------- publish


def publish_staging(store: TableStore) -> dict[str, str]:
    """Publish the staging views over the stored clean tables, so they follow later changes; view names by model."""
    store.publish_views({view: marts.staging_sql(f"{{database}}.{source}", columns) for view, (source, columns) in marts.STAGING.items()})
    return {view: store.table_name(view) for view in marts.STAGING}


def build_marts(store: TableStore, params: Params = DEFAULT) -> DataFrame:
    """Publish three staging views, then replace the four mart tables whole and atomically."""
    spark = store.spark
    for name in ["commodity_prices", "currency_rates", "indonesia_supply", "all_spreads"]:
        if store.read(name) is None:
            raise RunFailed(f"clean table {name} is missing")
    views = publish_staging(store)
    stg_p, stg_f, stg_s = (spark.table(views[v]) for v in ("stg_commodity_prices", "stg_currency_rates", "stg_indonesia_supply"))
    spreads = spark.table(store.table_name("all_spreads"))
    rows = [(model, "view", spark.table(view).count()) for model, view in views.items()]
    built = {
        "mart_policy_tracker": marts.mart_policy_tracker(stg_s, stg_p, params),
        "mart_demand_signal": marts.mart_demand_signal(stg_p, spreads, stg_f, params),
        "mart_substitution_spreads": marts.mart_substitution_spreads(stg_p, spreads),
        "mart_competitiveness": marts.mart_competitiveness(spreads, stg_s, stg_f, params),
    }
    for name, df in built.items():
        rows.append((name, "table", store.replace(name, df).rows))
    return _report(spark, rows, "model string, kind string, rows bigint")


def publish_marts(store: TableStore, checks: Sequence[Check], params: Params = DEFAULT) -> DataFrame:
    """Build the marts, run all data tests on the stored tables and report per table and for the run.

    A failed error test gives its table the status ``fail`` and the run ``failed``; a failed warning
    only ``warn``. Nothing is raised, so that every test is reported; the single results are stored as
    ``data_tests``, on which ``enforce_quality`` ends the job.
    """
    build_marts(store, params)
    tables = sorted({c.table for c in checks})
    store.replace("data_tests", run_checks({name: store.read(name) for name in tables}, checks))
    failed = {s: F.count_if(F.col("status") == s) for s in ("error", "warn")}
    tested = store.read("data_tests").groupBy("table_name").agg(
        F.count("*").alias("tests"), failed["error"].alias("errors"), failed["warn"].alias("warnings")
    )
    status = F.when(F.col("errors") > 0, "fail").when(F.col("warnings") > 0, "warn").otherwise("pass")
    run_status = F.when(F.max("errors").over(Window.partitionBy()) > 0, "failed").otherwise("ok")
    sizes = _report(store.spark, [(name, store.rows(name)) for name in tables], "table_name string, rows bigint")
    joined = sizes.join(tested, "table_name")
    return joined.select("table_name", "rows", "tests", "errors", "warnings", status.alias("status"), run_status.alias("run_status"))


def export_csv(df: DataFrame, path: str, columns: list[str]) -> tuple[int, str]:
    """Write chosen columns as header CSV (dates as yyyy-MM-dd), ordered by the first; return data lines and header."""
    from pyspark.sql import Observation

    obs = Observation(f"csv_{abs(hash(path)) % 10**8}")
    out = sort_series(df.select(*columns), columns[:1]).observe(obs, F.count(F.lit(1)).alias("rows"))
    out.write.mode("errorifexists").option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    return int(obs.get["rows"]), ",".join(columns)


def export_csv_snapshots(spark: SparkSession, out_dir: str, snapshots: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Write each snapshot as a header CSV folder under ``out_dir``; report rows and header."""
    rows = []
    for name, (df, columns) in snapshots.items():
        n, header = export_csv(df, f"{out_dir}/{name}", columns)
        rows.append((name, n, header))
    return _report(spark, rows, "snapshot string, rows bigint, header string")


# ---------------------------------------------------------------- incremental refresh


def refresh_changed(store: TableStore, name: str, fresh: DataFrame, key: list[str]) -> tuple[DataFrame, int]:
    """Make a stored table equal ``fresh``, writing only rows whose values changed.

    Rows are compared NULL-safely on every column; keys gone from ``fresh``
    are removed. When nothing changed no version is written. The old table
    stays current if the refresh fails. Returns the table and the number of
    changed keys.
    """
    old = store.read(name)
    if old is None:
        store.replace(name, fresh)
        return store.read(name), -1
    changes = fresh.subtract(old.select(*fresh.columns))
    gone = old.select(*key).join(fresh.select(*key), key, "left_anti")
    n_changed = changes.count() + gone.count()
    if n_changed == 0:
        return old, 0
    kept = old.join(changes.select(*key), key, "left_anti").join(gone, key, "left_anti")
    store.replace(name, kept.unionByName(changes.select(*old.columns)))
    return store.read(name), n_changed
