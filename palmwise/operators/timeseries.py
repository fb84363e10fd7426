"""Mixed-frequency time-series operators.

Every operator takes optional series ``keys``: many series (tickers, markets,
countries) run at once, each in its own window partition. Windows only ever
run on tables already reduced to one row per series and month, so a window
partition holds twelve rows per year of one series.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palmwise.functions.scalar import marketing_year_start, month_start, round_half_even


def _series_window(keys: Sequence[str], time: str):
    return Window.partitionBy(*keys).orderBy(time) if keys else Window.orderBy(time)


def fill_months(df: DataFrame, time: str = "month_date", keys: Sequence[str] = ()) -> DataFrame:
    """Add the months that a series lacks between its first and last, NULL in all other columns.

    Takes one row per series and month. Each row also yields the months up to the
    next row, so the input is read once and needs no join with a calendar.
    """
    keys = list(keys)
    following = F.add_months(F.lead(time).over(_series_window(keys, time)), -1)
    spans = df.where(F.col(time).isNotNull()).withColumn("_until", F.coalesce(following, F.col(time)))
    months = spans.withColumn("_month", F.explode(F.sequence(F.col(time), F.col("_until"), F.expr("INTERVAL 1 MONTH"))))
    own = F.col("_month") == F.col(time)
    rest = [c for c in df.columns if c not in (*keys, time)]
    return months.select(*keys, F.col("_month").alias(time), *[F.when(own, F.col(c)).alias(c) for c in rest])


def resample_monthly(
    df: DataFrame,
    time: str,
    methods: Mapping[str, tuple[str, str]],
    keys: Sequence[str] = (),
    out_time: str = "month_date",
    dense: bool = True,
) -> DataFrame:
    """Daily -> monthly in one pass, with a method per output column.

    ``methods`` maps an output column to ``(method, input column)``, where the
    method is ``mean`` (mean of non-NULL values), ``count`` (number of
    non-NULL values), ``last`` (value on the latest date whose value is not
    NULL; a trailing NULL never wins) or ``last_date`` (that date). With
    ``dense`` every month from a series' first to its last month gets a row,
    NULL where it had no data.
    """
    keys = list(keys)
    aggs: list[Column] = []
    for out, (method, src) in methods.items():
        v = F.col(src)
        if method == "mean":
            aggs.append(F.avg(v).alias(out))
        elif method == "count":
            aggs.append(F.count(v).alias(out))
        elif method == "last":
            aggs.append(F.max_by(v, F.when(v.isNotNull(), F.col(time))).alias(out))
        elif method == "last_date":
            aggs.append(F.max(F.when(v.isNotNull(), F.col(time))).alias(out))
        else:
            raise ValueError(f"unknown resampling method {method!r}")
    monthly = df.groupBy(*keys, month_start(time).alias(out_time)).agg(*aggs)
    if not dense:
        return monthly
    filled = fill_months(monthly, out_time, keys)
    counts = [out for out, (method, _) in methods.items() if method == "count"]
    return filled.fillna(0, subset=counts) if counts else filled


def resample_mean(df: DataFrame, time: str, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Daily -> monthly mean of non-missing values on a dense calendar."""
    return resample_monthly(df, time, {c: ("mean", c) for c in columns}, keys)


def resample_last(df: DataFrame, time: str, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Daily -> monthly last non-missing value per column on a dense calendar."""
    return resample_monthly(df, time, {c: ("last", c) for c in columns}, keys)


def forward_fill(df: DataFrame, columns: Sequence[str], time: str, keys: Sequence[str] = ()) -> DataFrame:
    """Carry each column's last non-missing value forward, without limit, per series."""
    w = _series_window(keys, time).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in columns})


def rolling_zscore(
    df: DataFrame,
    col: str,
    time: str,
    out: str,
    window: int = 36,
    keys: Sequence[str] = (),
    scale: int = 4,
) -> DataFrame:
    """Trailing z-score over the current row and the ``window - 1`` rows before it.

    The window counts rows of the series, not calendar months. It needs
    ``window`` rows, all non-NULL; a zero deviation gives NULL. The deviation
    is the sample one and the result is rounded half to even.
    """
    w = _series_window(keys, time).rowsBetween(-(window - 1), 0)
    v = F.col(col)
    n_rows = F.count(F.lit(1)).over(w)
    n_vals = F.count(v).over(w)
    mean = F.avg(v).over(w)
    std = F.stddev_samp(v).over(w)
    z = F.when((n_rows == window) & (n_vals == window) & (std != 0), (v - mean) / std)
    return df.withColumn(out, round_half_even(z, scale))


def rebase_index(
    df: DataFrame,
    columns: Mapping[str, str],
    base_date: dt.date,
    time: str = "month_date",
    keys: Sequence[str] = (),
    scale: int = 4,
) -> DataFrame:
    """Value / value at the base month x 100 per series, rounded half to even.

    ``columns`` maps an input column to its index column. A series without a
    base month, or with a NULL or zero base, gets NULL indices and keeps its rows.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    out = {}
    for src, dst in columns.items():
        base = F.max(F.when(F.col(time) == F.lit(base_date), F.col(src))).over(w)
        out[dst] = round_half_even(F.try_divide(F.col(src), base) * F.lit(100.0), scale)
    return df.withColumns(out)


def annual_to_monthly(
    annual: DataFrame,
    spine: DataFrame,
    year: str,
    columns: Sequence[str],
    time: str = "month_date",
    start_month: int = 10,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Place annual rows on a monthly spine at their first month and fill forward.

    A year counts only when its first month is on the spine; columns fill
    independently, so a NULL takes the previous year's value, and the last
    year never expires. Months before the first anchor stay NULL.
    """
    keys = list(keys)
    anchored = annual.select(*keys, marketing_year_start(year, start_month).alias(time), year, *columns)
    placed = spine.select(*keys, time).join(anchored, [*keys, time], "left")
    return forward_fill(placed, [year, *columns], time, keys)


def upsample_monthly(
    annual: DataFrame,
    year: str,
    time: str = "month_date",
    start_month: int = 10,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Annual -> monthly without a spine: each year's row repeats from its first month
    up to, not including, the next year's first month; the last year gets one month."""
    keys = list(keys)
    anchor = marketing_year_start(year, start_month)
    w = _series_window(keys, year)
    with_next = annual.withColumn("_anchor", anchor).withColumn("_next", F.lead("_anchor").over(w))
    last_month = F.coalesce(F.add_months(F.col("_next"), -1), F.col("_anchor"))
    months = F.explode(F.sequence(F.col("_anchor"), last_month, F.expr("INTERVAL 1 MONTH")))
    rest = [c for c in annual.columns if c not in keys]
    return with_next.select(*keys, months.alias(time), *rest)


def missing_months(df: DataFrame, time: str = "month_date", keys: Sequence[str] = ()) -> DataFrame:
    """Calendar months between each series' first and last month without any row."""
    keys = list(keys)
    present = df.select(*keys, month_start(time).alias(time)).distinct().withColumn("_present", F.lit(True))
    return fill_months(present, time, keys).where(F.col("_present").isNull()).drop("_present")


def latest_periods(df: DataFrame, time: str, n: int, keys: Sequence[str] = (), rank: str = "recency") -> DataFrame:
    """The ``n`` latest rows of each series, numbered 1 for the latest."""
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col(time).desc())
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def number_runs(
    df: DataFrame,
    time: str,
    breaks: Callable[[Callable[[str], Column]], Column],
    keys: Sequence[str] = (),
    out: str = "run",
) -> DataFrame:
    """Number the unbroken sequences of rows of each series.

    A new one starts where ``breaks`` holds; it is given a function that yields a
    column's value in the row before (NULL in the first row), and NULL breaks nothing.
    """
    w = _series_window(keys, time)
    marked = df.withColumn("_starts", breaks(lambda c: F.lag(c).over(w)))
    return marked.withColumn(out, F.count_if("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_starts")
