"""Data-quality checks returning their failures as DataFrames.

Tests are declared as data: ``(table, test, column, accepted values)``. One
aggregate per table evaluates all its NULL and accepted-value tests; a
uniqueness test is one grouped count. Results of every table are unioned
into one report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palmwise.functions.scalar import round_half_even


@dataclass(frozen=True)
class Check:
    table: str
    test: str  # unique, not_null or accepted_values
    column: str
    values: tuple[str, ...] = ()

    @property
    def severity(self) -> str:
        return "warn" if self.test == "accepted_values" else "error"


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: table_name, test, column_name, severity, failures, status.

    failures counts repeated non-NULL values (unique), NULL rows (not_null) or
    distinct non-NULL values outside the list (accepted_values); status is
    'pass' at zero failures, else the severity.
    """
    parts: list[DataFrame] = []
    for table, df in tables.items():
        mine = [c for c in checks if c.table == table]
        if not mine:
            continue
        rows = []
        for c in [c for c in mine if c.test == "unique"]:
            dup = df.where(F.col(c.column).isNotNull()).groupBy(c.column).agg(F.count(F.lit(1)).alias("_k"))
            parts.append(
                dup.agg(F.count_if(F.col("_k") > 1).alias("failures")).select(
                    F.lit(table).alias("table_name"),
                    F.lit(c.test).alias("test"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.severity).alias("severity"),
                    F.col("failures").cast("bigint").alias("failures"),
                )
            )
        aggs = []
        for i, c in enumerate(mine):
            if c.test == "not_null":
                aggs.append(F.count_if(F.col(c.column).isNull()).alias(f"_f{i}"))
            elif c.test == "accepted_values":
                bad = F.when(F.col(c.column).isNotNull() & ~F.col(c.column).isin(list(c.values)), F.col(c.column))
                aggs.append(F.count_distinct(bad).alias(f"_f{i}"))
            elif c.test != "unique":
                raise ValueError(f"unknown test {c.test!r}")
            if c.test != "unique":
                rows.append(
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(c.test).alias("test"),
                        F.lit(c.column).alias("column_name"),
                        F.lit(c.severity).alias("severity"),
                        F.col(f"_f{i}").cast("bigint").alias("failures"),
                    )
                )
        if aggs:
            parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return report.withColumn("status", status)


@dataclass(frozen=True)
class Identity:
    """Two sums of columns that must be equal."""

    name: str
    expected: tuple[str, ...]
    actual: tuple[str, ...]


def check_identities(df: DataFrame, keys: Sequence[str], identities: Sequence[Identity], scale: int = 2) -> DataFrame:
    """One row per row of ``df`` and identity: check_name, expected, actual and their rounded difference.

    An identity is left out where one of its figures is missing. The rows are read once for all identities.
    """

    def total(columns: Sequence[str]) -> Column:
        return reduce(lambda a, b: a + b, [F.col(c) for c in columns])

    rows = [F.struct(F.lit(i.name).alias("check_name"), total(i.expected).alias("expected"), total(i.actual).alias("actual")) for i in identities]
    checked = df.select(*keys, F.inline(F.array(*rows))).dropna(subset=["expected", "actual"])
    return checked.withColumn("difference", round_half_even(F.col("actual") - F.col("expected"), scale))


def check_spot_values(
    df: DataFrame,
    time: str,
    date: dt.date,
    expected: Sequence[tuple[str, float]],
    tolerance: float,
) -> DataFrame:
    """Compare cells of one month with expected values.

    status is 'missing' when the month or value is absent, 'fail' when
    |actual - expected| > tolerance, else 'pass'.
    """
    at = F.col(time) == F.lit(date)
    one = df.agg(*[F.max(F.when(at, F.col(c).cast("double"))).alias(c) for c, _ in expected])
    rows = []
    for c, e in expected:
        actual = F.col(c)
        status = (
            F.when(actual.isNull(), F.lit("missing"))
            .when(F.abs(actual - F.lit(e)) > F.lit(tolerance), F.lit("fail"))
            .otherwise(F.lit("pass"))
        )
        rows.append(
            F.struct(
                F.lit("spot").alias("check_type"),
                F.lit(c).alias("column_name"),
                F.lit(float(e)).alias("expected"),
                actual.alias("actual"),
                status.alias("status"),
            )
        )
    return one.select(F.inline(F.array(*rows)))


def check_null_counts(df: DataFrame, expected: Sequence[tuple[str, int]]) -> DataFrame:
    """NULL count per column against its expected count; 'pass' when equal."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c, _ in expected])
    rows = []
    for c, e in expected:
        actual = F.col(c).cast("double")
        rows.append(
            F.struct(
                F.lit("null_count").alias("check_type"),
                F.lit(c).alias("column_name"),
                F.lit(float(e)).alias("expected"),
                actual.alias("actual"),
                F.when(actual == F.lit(float(e)), F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
            )
        )
    return one.select(F.inline(F.array(*rows)))
