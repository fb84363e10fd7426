"""Profiling operators: summaries, quantiles, correlation, coverage and catalogs.

All summaries are aggregates that Spark combines map-side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    names: Sequence[str] | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Exact quantiles per series, interpolating linearly between neighbours.

    Quantile p is taken at position (n - 1) x p of the ascending non-NULL
    values. Returns one row per series with ``n`` and one column per
    probability (named by ``names``, default ``q0``, ``q1``, ...). ``extra``
    aggregates over the series' non-NULL values (column ``_v``) are returned too.

    One aggregate, combined map-side. It holds a count for each distinct value of a
    series, which suits series of one value a day or month; for series without such
    a bound use ``select_quantiles``.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    found = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile("_v", list(probs)).alias("_q"), *extra)
    return found.select("*", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]).drop("_q")


def select_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    keys: Sequence[str],
    names: Sequence[str],
    accuracy: int = 100_000,
) -> DataFrame:
    """The quantiles of ``exact_quantiles`` for series of any length, by selection.

    A sketch of bounded size gives each quantile a narrow range of values that must hold it. The values
    below the range are counted over the cluster; only those inside, about a 5,000th of a series, are
    sorted, equal ones as one row. Returns the keys, ``n`` and one column per probability.
    """
    margin = 10 / accuracy
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    around = [min(max(p + side * margin, 0.0), 1.0) for p in probs for side in (-1, 1)]
    same_series = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    sketch = values.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(
        F.count("*").alias("n"), F.percentile_approx("_v", around, accuracy).alias("_range")
    )
    ranged = values.join(sketch, same_series)

    # Per quantile: the position it needs, the values below its range and the neighbours of the range.
    ranges = [F.struct(F.lit(i).alias("i"), F.col("_range")[2 * i].alias("low"), F.col("_range")[2 * i + 1].alias("high")) for i in range(len(probs))]
    tagged = ranged.select(*keys, "n", "_v", F.explode(F.array(*ranges)).alias("q"))
    low, high = F.col("_v") < F.col("q.low"), F.col("_v") > F.col("q.high")
    place = F.when(low, -1).when(high, 1).otherwise(0)
    inside = F.when(place == 0, F.col("_v"))
    counted = tagged.groupBy(*keys, "n", F.col("q.i").alias("i"), place.alias("place"), inside.alias("_inside")).agg(
        F.count("*").alias("times"), F.max("_v").alias("largest"), F.min("_v").alias("smallest")
    )
    in_order = Window.partitionBy(*keys, "i").orderBy("place", "_inside")
    placed = counted.withColumn("last", F.sum("times").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - 1)

    position = (F.col("n") - 1) * F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1)
    start = F.col("last") - F.col("times") + 1

    def at(rank: Column) -> Column:
        """The value at a rank: of the values outside the range only the nearest one is known."""
        here = F.when(F.col("place") == 0, rank.between(start, F.col("last"))).when(F.col("place") < 0, rank == F.col("last")).otherwise(rank == start)
        return F.max(F.when(here, F.when(F.col("place") < 0, F.col("largest")).otherwise(F.col("smallest"))))

    floor, ceiling = at(F.floor(position)), at(F.ceil(position))
    found = placed.groupBy(*keys, "n", "i").agg(floor.alias("a"), ceiling.alias("b"), F.max(position - F.floor(position)).alias("share"))
    exact = F.when(F.col("a").isNull() | F.col("b").isNull(), F.raise_error(F.lit("a quantile lies outside its range: raise accuracy")).cast("double"))
    exact = exact.otherwise(F.col("a") + (F.col("b") - F.col("a")) * F.col("share"))
    return found.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("i") == i, exact)).alias(name) for i, name in enumerate(names)])


def describe_series(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per series.

    NULL values are ignored; the deviation is NULL below two values.
    """
    keys = list(keys)
    stats = [
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    ]
    out = exact_quantiles(df, value, [0.25, 0.5, 0.75], keys, names=["q25", "median", "q75"], extra=stats)
    return out.select(*keys, "n", "mean", "std", "min", "q25", "median", "q75", "max")


def describe_columns(df: DataFrame, columns: Sequence[str], name: str = "column_name") -> DataFrame:
    """``describe_series`` over several columns of one table, one row per column."""
    spark = df.sparkSession
    long = df.unpivot([], [F.col(c).cast("double").alias(c) for c in columns], name, "_value")
    described = describe_series(long, "_value", [name])
    listed = spark.createDataFrame([(c,) for c in columns], f"{name} string")
    out = F.broadcast(listed).join(described, name, "left")
    return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))


def approx_quantiles(df: DataFrame, value: str, keys: Sequence[str], probs: Sequence[float], names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with rank error at most n / accuracy, plus exact count, min and max."""
    keys = list(keys)
    v = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(value).alias("min"),
        q.alias("_q"),
        F.max(value).alias("max"),
    )
    return agg.select(*keys, "n", "min", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "max")


def correlate(df: DataFrame, target: str, columns: Sequence[str], name: str = "price_column") -> DataFrame:
    """Pearson correlation of ``target`` with each column over complete pairs.

    NULL when fewer than two pairs or when either side has zero variance.
    Computed in one aggregate; the result does not depend on row order.
    """
    aggs: list[Column] = []
    for c in columns:
        pair = F.col(target).isNotNull() & F.col(c).isNotNull()
        x = F.when(pair, F.col(target))
        y = F.when(pair, F.col(c))
        aggs += [
            F.count_if(pair).alias(f"{c}__n"),
            F.covar_samp(x, y).alias(f"{c}__cov"),
            F.stddev_samp(x).alias(f"{c}__sx"),
            F.stddev_samp(y).alias(f"{c}__sy"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias(name),
            F.col(f"{c}__n").cast("bigint").alias("pairs"),
            F.when(
                (F.col(f"{c}__n") >= 2) & (F.col(f"{c}__sx") != 0) & (F.col(f"{c}__sy") != 0),
                F.try_divide(F.col(f"{c}__cov"), F.col(f"{c}__sx") * F.col(f"{c}__sy")),
            ).alias("correlation"),
        )
        for c in columns
    ]
    return one.select(F.inline(F.array(*rows)))


def label_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and share of each non-NULL label per column; shares of a column sum to 100."""
    long = df.unpivot([], [F.col(c).cast("string").alias(c) for c in columns], "column_name", "label").where(F.col("label").isNotNull())
    counts = long.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("months"))
    total = F.sum("months").over(Window.partitionBy("column_name"))
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("months") / total)


def coverage_profile(df: DataFrame, table_name: str, period: Column, columns: Sequence[str]) -> DataFrame:
    """Rows, NULLs, value range and first/last period per measure column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows"), F.min(period).alias("_first"), F.max(period).alias("_last")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.min(F.col(c).cast("double")).alias(f"{c}__min"),
            F.max(F.col(c).cast("double")).alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("_rows").cast("bigint").alias("rows"),
            F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col("_first").alias("first_period"),
            F.col("_last").alias("last_period"),
        )
        for c in columns
    ]
    return one.select(F.inline(F.array(*rows)))


def distinct_catalog(df: DataFrame, columns: Sequence[str], count: str = "rows") -> DataFrame:
    """Distinct combinations of ``columns`` (NULL is a value) with their line counts."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count))
