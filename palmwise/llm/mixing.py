"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target share of all characters over its present
share. Each document is repeated a Poisson-distributed number of times with that
mean, drawn by inverting the distribution at uniforms hashed from the seed and the
document, so every worker draws the same counts at any partitioning. The copies are
then dealt over the cluster in a hashed order.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palmwise.llm.tables import lookup_join

MAX_MEAN = 16.0  # a larger mean is drawn as a sum of equal parts, each up to this
TERMS = 96  # the chance of more copies from one part is below 2**-100


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _poisson_steps(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... copies."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, add, lambda s: s["steps"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temper: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """Mean repetitions for each source of ``docs``.

    ``weights`` gives each source's share of the mixed corpus (any scale; sources
    that it leaves out get none). Without it, a source's weight is its size to the
    power ``temper``: 1 keeps the present mix, 0 makes all sources equal. ``epochs``
    is the size of the mixed corpus over that of the input. A null source is a source
    of its own; an empty text counts as one character.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.greatest(F.char_length(F.coalesce("text", F.lit(""))), F.lit(1)).cast("double")).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(temper))
    else:
        table = F.create_map(*[F.lit(x) for x in chain.from_iterable(weights.items())])
        weight = F.coalesce(F.try_element_at(table, F.coalesce("source", F.lit(""))), F.lit(0.0)).cast("double")
    shares = sizes.withColumn("weight", weight)
    total = shares.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_size") * F.lit(float(epochs)) / F.col("size")
    return shares.join(F.broadcast(total)).select("source", F.when(F.col("all_weight") > 0, rate).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temper: float = 0.5, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated by its source's rate, in a global hashed order.

    Adds ``copy`` (from 1) and ``rate``; columns of those names in the input are
    replaced. Rows that are equal in doc_id get equal counts. No documents give no rows.
    """
    docs = docs.drop("copy", "rate")
    parts = F.greatest(F.ceil(F.col("rate") / MAX_MEAN), F.lit(1)).cast("int")
    rates = source_rates(docs, weights, temper, epochs).withColumn("parts", parts).withColumn("steps", _poisson_steps(F.col("rate") / F.col("parts")))
    # The documents travel as one column, so that theirs can't clash with those of the draw.
    rows = docs.select(F.struct("*").alias("doc"))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")),
        F.lit(0),
        lambda n, part: n + F.size(F.filter("steps", lambda s: s <= _uniform(F.lit(seed), F.col("doc.doc_id"), part))),
    )
    joined = lookup_join(rows, rates, F.col("doc.source").eqNullSafe(F.col("source"))).withColumn("copies", drawn)
    copies = joined.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    order = F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy")
    return copies.withColumn("place", order).repartition("place").sortWithinPartitions("place").select("doc.*", "copy", "rate")
