"""Relational operators: projections, filters, joins, pivots, deduplication, unions.

Reductions that pick one row per key use aggregate functions over structs
(``max``/``max_by``/``min_by``) rather than ranking windows, so Spark combines
them map-side and a key holding a large share of the rows never has to be
sorted inside a single task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_rename(df: DataFrame, mapping: Mapping[str, str], required: Iterable[str] | None = None) -> DataFrame:
    """Select and rename columns; raise naming the missing required source columns."""
    required = list(mapping) if required is None else list(required)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items() if src in df.columns])


def filter_period(df: DataFrame, time: str, start=None, end=None) -> DataFrame:
    """Rows on or after ``start`` and, if given, on or before ``end``."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(time) <= F.lit(end))
    return df.where(cond)


def filter_codes(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Equality (scalar) and IN-list (list, tuple or set) filters combined with AND."""
    cond = F.lit(True)
    for name, value in conditions.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            cond = cond & F.col(name).isin(list(value))
        else:
            cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def drop_missing(df: DataFrame, subset: Sequence[str], how: str = "any") -> DataFrame:
    """Drop rows where any (or all) of ``subset`` are NULL."""
    return df.dropna(how=how, subset=list(subset))


def search_codes(df: DataFrame, code: str, text: str, pattern: str, out_code: str | None = None, out_text: str | None = None) -> DataFrame:
    """Distinct (code, text) pairs whose text matches ``pattern`` case-insensitively.

    NULL text never matches; text is returned exactly as stored.
    """
    matched = df.where(F.col(text).rlike(f"(?iu){pattern}"))
    return matched.select(F.col(code).alias(out_code or code), F.col(text).alias(out_text or text)).distinct()


def flag_reliable(df: DataFrame, col: str, minimum: float, flag: str = "is_reliable", mask: bool = False) -> DataFrame:
    """Flag volumes of at least ``minimum`` (NULL is false); optionally blank the rest."""
    out = df.withColumn(flag, F.coalesce(F.col(col) >= F.lit(minimum), F.lit(False)))
    if mask:
        out = out.withColumn(col, F.when(F.col(flag), F.col(col)))
    return out


def spine_join(spine: DataFrame, *others: DataFrame, on: Sequence[str] = ("month_date",)) -> DataFrame:
    """Left equi-join of any number of tables onto a spine; every spine row survives."""
    return reduce(lambda acc, o: acc.join(o, list(on), "left"), others, spine)


def common_months_join(left: DataFrame, right: DataFrame, on: Sequence[str] = ("month_date",)) -> DataFrame:
    """Inner equi-join: rows whose key is present on both sides."""
    return left.join(right, list(on), "inner")


def values_at_milestones(
    df: DataFrame,
    milestones: Sequence[tuple[str, dt.date]],
    time: str = "month_date",
    label: str = "milestone",
) -> DataFrame:
    """Rows at milestone dates present in the data, tagged with the milestone label.

    The milestone list is a literal of a few rows, so it is broadcast.
    """
    spark = df.sparkSession
    marks = spark.createDataFrame(
        [(name, date) for name, date in milestones],
        T.StructType([T.StructField(label, T.StringType()), T.StructField(time, T.DateType())]),
    )
    return F.broadcast(marks).join(df, time, "inner")


def pivot_last(
    df: DataFrame,
    index: Sequence[str],
    name: str,
    value: str,
    order: str,
    names: Mapping[object, str],
) -> DataFrame:
    """Long -> wide: per index and name, the value of the row with the greatest ``order``.

    NULL values are dropped first, so the last non-missing value wins; an index
    whose values are all missing gives no row. ``names`` maps each pivoted
    name to its output column; a name without rows gives a NULL column.
    """
    kept = df.where(F.col(value).isNotNull() & F.col(name).isin(list(names)))
    aggs = [
        F.max_by(F.col(value), F.when(F.col(name) == F.lit(key), F.col(order))).alias(out)
        for key, out in names.items()
    ]
    return kept.groupBy(*index).agg(*aggs)


def keep_max_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the whole row with the greatest ``order`` tuple per key (NULL ranks lowest).

    Rows are never summed. Done as a struct ``max`` so the reduction is
    combined map-side; remaining ties are broken by the other columns.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def keep_first_per_value(df: DataFrame, subset: Sequence[str], time: str) -> DataFrame:
    """Per distinct value of ``subset`` (NULL is a value), the whole row with the earliest ``time``."""
    subset = list(subset)
    rest = [c for c in df.columns if c not in subset]
    row = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(time)).alias("_first")
    return df.groupBy(*subset).agg(row).select(*subset, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def sort_series(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Order by the given columns, missing values last (for output only)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in by])


def union_labelled(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union-all of tables, each tagged with its label."""
    tagged = [df.withColumn(label_col, F.lit(label)) for label, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)
