"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised by a codebook of its own; a pair of centroids is a cell.
A query visits cells in the order of their summed distances, by a heap, until they hold
enough vectors, and ranks all vectors of the visited cells by their exact distance. How many
are enough for the wanted recall is measured by searching for a few queries exhaustively.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palmwise.session import materialize

BLOCK_ROWS = 1000
#: A cell of more blocks than this is searched by several tasks.
SHARD_BLOCKS = 20
#: Hits that a task holds before it passes them on.
HELD_HITS = 1_000_000


def is_searchable(vector: Column) -> Column:
    """Whether a vector is not null, all its components are finite numbers, and one isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def fit_codebook(x: np.ndarray, size: int, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """Centroids by k-means; no more than there are different rows."""
    x = np.unique(x, axis=0)
    rng = np.random.default_rng(seed)
    centroids = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(x, centroids).argmin(1)
        for k in range(len(centroids)):
            if len(own := x[nearest == k]):
                centroids[k] = own.mean(0)
    return centroids


def visit_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> list[int]:
    """Cells in the order of ``first[i] + second[j]`` until they hold ``wanted`` vectors."""
    one, two = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, seen, cells, held = [(first[one[0]] + second[two[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heappop(heap)
        cell = int(one[i]) * len(second) + int(two[j])
        if counts[cell]:
            cells.append(cell)
            held += int(counts[cell])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(one) and b < len(two) and (a, b) not in seen:
                seen.add((a, b))
                heappush(heap, (first[one[a]] + second[two[b]], a, b))
    return cells


def nearest_rows(ids: np.ndarray, x: np.ndarray, query: int, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the ``k`` rows nearest to ``q``, ``query`` itself left out, ties by id."""
    other = np.flatnonzero(ids != query)
    distance = np.sqrt(((x[other] - q) ** 2).sum(1))
    best = np.lexsort((ids[other], distance))[:k]
    return other[best], distance[best]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_hits(hits: list[tuple], k: int) -> tuple[np.ndarray, ...]:
    """Of (query ids, vector ids, distances), the ``k`` nearest of each query, sorted by query."""
    queries, ids, near = (np.concatenate(x) for x in zip(*hits))
    order = np.lexsort((ids, near, queries))
    queries = queries[order]
    rank = np.arange(len(order)) - np.searchsorted(queries, queries)
    best = order[rank < k]
    return queries[rank < k], ids[best], near[best]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.95, codebook_size: int = 16, sample_rows: int = 20_000, sample_queries: int = 100, seed: int = 3) -> DataFrame:
    """The ``k`` nearest other vectors of each query row of ``vectors`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id. The codebooks, of ``codebook_size`` centroids each, are
    fitted on about ``sample_rows`` rows and every row is indexed; more centroids suit many clustered vectors. A query ranks as many rows as it takes to find the share
    ``recall`` of the true neighbours of about ``sample_queries`` queries. Vectors that aren't searchable, or differ in length from most, and rows without vec_id take no part.
    Of repeated vec_ids a query leaves out all that equal its own.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & is_searchable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sizes = valid.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    dims, n = sizes["size"], sizes["count"]
    valid = valid.where(F.size("embedding") == dims)
    half = (dims + 1) // 2
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "embedding"), 11) * F.lit(2.0**-53)
    rows = valid.where(drawn <= sample_rows / n).orderBy("vec_id").select("embedding").collect() or valid.limit(1).select("embedding").collect()
    sample = np.array([r[0] for r in rows])
    books = [fit_codebook(x, codebook_size, seed=seed) for x in (sample[:, :half], sample[:, half:]) if x.shape[1]]
    books += [np.zeros((1, 0))] * (2 - len(books))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                one, two = (squared_distances(part, book).argmin(1) for part, book in zip((x[:, :half], x[:, half:]), books))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(one * len(books[1]) + two, pa.int64())], [*batch.schema.names, "cell"])

    indexed = materialize(valid.mapInArrow(assign, "vec_id long, embedding array<double>, is_query boolean, cell long"))
    held = indexed.groupBy("cell").count()
    counts = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for cell, count in held.collect():
        counts[cell] = count

    def split_distances(x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(*(squared_distances(part, book) for part, book in zip((x[:, :half], x[:, half:]), books)))

    def exhaustive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, x, cells = np.array(batch.column(0)), _matrix(batch.column(1)), np.array(batch.column(3))
                hits = [(i, float(d), int(cells[row])) for i, (query, q) in enumerate(tried) for row, d in zip(*nearest_rows(ids, x, query, q, k))]
                yield pa.RecordBatch.from_pylist([dict(zip(("query", "score", "cell"), h)) for h in hits], schema=pa.schema([("query", pa.int64()), ("score", pa.float64()), ("cell", pa.int64())]))

    queries = indexed.where("is_query")
    n_queries = queries.count()
    chosen = queries.where(F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), "vec_id"), 11) * F.lit(2.0**-53) <= sample_queries / max(1, n_queries))
    tried = [(r["vec_id"], np.array(r["embedding"])) for r in chosen.select("vec_id", "embedding").collect()]
    hits = indexed.mapInArrow(exhaustive, "query long, score double, cell long").groupBy("query")
    needed = []
    for query, true in hits.agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "cell"))), 1, k)).collect() if tried else ():
        order = visit_cells(*next(split_distances(tried[query][1][None])), counts, n)
        before = dict(zip(order, np.cumsum(counts[order]) - counts[order]))
        needed += [before[cell] + 1 for _, cell in true]
    wanted = max(k + 1, int(np.quantile(needed, recall, method="higher"))) if needed else n

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                cells = [visit_cells(one, two, counts, wanted) for one, two in split_distances(x)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], ["vec_id", "embedding", "cells"])

    def blocks(rows: DataFrame, parts: Column, name: str) -> DataFrame:
        """Rows of a cell, dealt by a hash into ``parts`` groups of about BLOCK_ROWS."""
        dealt = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts))
        return dealt.groupBy("cell", "part").agg(F.collect_list(F.struct("vec_id", "embedding")).alias(name))

    cell_parts = F.ceil(F.col("count") / BLOCK_ROWS)
    shards = held.select("cell", F.explode(F.sequence(F.lit(0), F.floor((cell_parts - 1) / SHARD_BLOCKS))).alias("shard"))
    stored = blocks(indexed.join(held, "cell"), cell_parts, "stored").withColumn("shard", F.floor(F.col("part") / SHARD_BLOCKS)).drop("part")
    visits = queries.select("vec_id", "embedding").mapInArrow(visit, "vec_id long, embedding array<double>, cells array<long>")
    visits = visits.select("vec_id", "embedding", F.explode("cells").alias("cell"))
    asked = blocks(visits, F.lit(max(1, -(-n_queries // BLOCK_ROWS))), "asked").drop("part").join(shards, "cell")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def output(hits: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in hits], ["query_id", "vec_id", "score"])

        hits, held = [], 0
        for batch in batches:
            for asked, stored in zip(batch.column(0), batch.column(1)):
                (query_ids, queries), (ids, x) = ((np.array(c.values.field(0)), _matrix(c.values.field(1))) for c in (asked, stored))
                for query, q in zip(query_ids, queries):
                    rows, near = nearest_rows(ids, x, query, q, k)
                    hits.append((np.full(len(rows), query), ids[rows], near))
                    held += len(rows)
                if held > HELD_HITS:
                    hits = [best_hits(hits, k)]
                    held = len(hits[0][0])
                    if held > HELD_HITS // 2:
                        yield output(hits[0])
                        hits, held = [], 0
        if hits:
            yield output(best_hits(hits, k))

    near = asked.join(stored, ["cell", "shard"]).select("asked", "stored").mapInArrow(rank, "query_id long, vec_id long, score double")
    best = near.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "hit")).select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")
