"""Similarity join of documents on their word shingles, in the metric space of Jaccard distance.

Documents that share a triple of minimum hashes meet at a common pivot; connected pivots form a
region. In text nearly all pairs are at distance 1, where pivots separate nothing, so these
regions come first. With 32 triples a link at the limit of 0.8 fails to meet with a chance below
one in a billion. Within a region, pivots create Voronoi cells. By the triangle inequality only
documents up to twice the allowed distance beyond their nearest pivot can have a partner in
another cell; they are copied there. Cells are joined in turn, and every link is decided exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palmwise.llm.components import connected_components
from palmwise.llm.tables import slices, store
from palmwise.session import materialize

TRIPLES = 32
FACTORS = np.random.default_rng(11).integers(1, 2**63, 3 * TRIPLES, np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Of the 96 lowest bits of two documents' minimum hashes, at most so many differ if they are near.
MAX_DIFFERENT_BITS = 36


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, one without words none.

    Words are parted by ASCII white space and compared without regard to the case of A to Z.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + hashes[i : i + len(mixed)]
    return np.unique((mixed ^ (mixed >> np.uint64(32))) * MIX)


def minimum_hashes(values: np.ndarray) -> np.ndarray:
    lowest = np.full(len(FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(values), 2048):
        part = values[at : at + 2048, None] * FACTORS
        np.minimum(lowest, part.min(0), out=lowest)
    return lowest


def sketch_documents(docs: DataFrame, size: int = 5) -> DataFrame:
    """Per document: number of shingles, a hash of the whole set, its triples and the lowest bits of its minimum hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, ids, keys, bits = [], [], [], []
            for text in batch.column(1):
                values = shingles(text.as_py(), size)
                lowest = minimum_hashes(values)
                one, two, three = lowest.reshape(3, TRIPLES)
                triples = ((one * MIX ^ two) * MIX ^ three) * MIX + np.arange(TRIPLES, dtype=np.uint64)
                counts.append(len(values))
                ids.append(xxhash.xxh3_64_intdigest(values.tobytes()) - 2**63)
                keys.append(triples.view(np.int64))
                bits.append(np.packbits(np.append(lowest >> np.uint64(17) & np.uint64(1), np.zeros(32, np.uint64)).astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "triples", "bits"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_id long, triples array<long>, bits array<long>")


def candidate_regions(sets: DataFrame) -> DataFrame:
    """(set_id, region) of sets that may have a partner; partners are in one region.

    All sets with one triple are compared with their pivot. Two sets near it are joined by it;
    a set far from it is compared with every other set of that triple.
    """
    rows = sets.select("set_id", F.explode("triples").alias("triple"))
    pivots = rows.groupBy("triple").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last"), F.count("*").alias("members")).where("pivot < last")
    met = rows.join(pivots, "triple").where("set_id != pivot")
    edges = met.select("set_id", "pivot").distinct()
    bits = sets.select("set_id", "bits")
    for side in ("set_id", "pivot"):
        edges = edges.join(bits.select(F.col("set_id").alias(side), F.col("bits").alias(f"{side}_bits")), side)
    different = sum(F.bit_count(F.col("set_id_bits")[i].bitwiseXOR(F.col("pivot_bits")[i])) for i in (0, 1))
    edges = materialize(edges.select("set_id", "pivot", (different <= MAX_DIFFERENT_BITS).alias("near")))
    # A triple of two sets holds no pair but the one just compared.
    far = materialize(met.where("members > 2").join(edges.where("not near"), ["set_id", "pivot"]).select("triple", "set_id", "members"))
    others = rows.join(far.select("triple", "members").distinct(), "triple")
    links = edges.where("near").select(F.col("set_id").alias("a"), F.col("pivot").alias("b")).union(links_past_pivots(far, others, bits))
    found = connected_components(links)
    return found.select(F.col("node").alias("set_id"), F.col("root").alias("region")).union(found.select("root", "root").distinct())


def links_past_pivots(far: DataFrame, others: DataFrame, bits: DataFrame, block: int = 4096) -> DataFrame:
    """Links (a, b) that connect each set of ``far`` with all of ``others`` that share its triple and may be near.

    Both have triple, set_id and members, the number of sets with that triple. Those of a
    frequent triple are compared block by block, so a task holds two blocks at a time.
    """
    blocks = F.ceil(F.col("members") / block)
    own, every = F.pmod(F.xxhash64("set_id"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    one = far.select("triple", "set_id", F.lit(True).alias("far"), own.alias("i"), every.alias("j"))
    other = others.select("triple", "set_id", F.lit(False).alias("far"), every.alias("i"), own.alias("j"))
    cells = one.union(other).groupBy("triple", "i", "j", "set_id").agg(F.max("far").alias("far")).join(bits, "set_id")
    cells = cells.select(F.xxhash64("triple", "i", "j").alias("cell"), "set_id", "far", F.col("bits")[0].alias("low"), F.col("bits")[1].alias("high"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, cell in groupby(rows, key=lambda r: r[0]):
            _, ids, is_far, low, high = (np.array(c) for c in zip(*cell))
            root = np.arange(len(ids))
            for x in np.flatnonzero(is_far):
                near = np.bitwise_count((low ^ low[x]).view(np.uint64)) + np.bitwise_count((high ^ high[x]).view(np.uint64)) <= MAX_DIFFERENT_BITS
                linked = np.unique(root[near])
                if len(linked) > 1:
                    root[np.isin(root, linked)] = linked[0]
            moved = root != np.arange(len(ids))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell", "set_id").mapInArrow(link, "a long, b long")


class Region:
    """Sets of one region, joined by pivots; ``root`` tells which are linked, directly or through others."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.radius = percent, 1 - percent / 100 + 1e-9
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, word = np.unique(np.concatenate(sets), return_inverse=True)
        self.words = np.split(word, np.cumsum(self.sizes)[:-1])
        self.owners = owner[np.argsort(word, kind="stable")]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(word))])
        self.root = np.arange(len(sets))

    def compare(self, one: int, others: np.ndarray) -> np.ndarray:
        """Distances from ``one``; sets that are near enough are linked with it."""
        words = self.words[one]
        lengths = self.starts[words + 1] - self.starts[words]
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        common = np.bincount(self.owners[np.repeat(self.starts[words], lengths) + steps], minlength=len(self.sizes))[others]
        union = self.sizes[one] + self.sizes[others] - common
        linked = np.unique(self.root[others[100 * common >= self.percent * union]])
        if len(linked) > 1 or len(linked) and linked[0] != self.root[one]:
            linked = np.append(linked, self.root[one])
            self.root[np.isin(self.root, linked)] = linked.min()
        return 1 - common / union

    def join(self, members: np.ndarray | None = None, pivots: int = 4) -> None:
        """Link all near pairs of ``members``."""
        members = np.arange(len(self.sizes)) if members is None else members
        chosen = members[:: -(-len(members) // pivots)]
        distances = np.array([self.compare(p, members) for p in chosen])
        nearest = distances.min(0)
        cells = [members[d <= nearest + 2 * self.radius] for d in distances]
        if len(members) > 32 and sum(map(len, cells)) < 2 * len(members) and max(map(len, cells)) < 0.8 * len(members):
            for cell in cells:
                self.join(cell)
            return
        # The cells overlap too much to part them. What hangs together with one pivot needs no more links inside.
        pivot = max(chosen, key=lambda p: (self.root[members] == self.root[p]).sum())
        for one in members:
            if self.root[one] != self.root[pivot]:
                self.compare(one, members)


def join_regions(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the sets of each region; ``members`` has region, set_id and shingles (binary)."""

    def link(rows: list[tuple]) -> list[tuple[int, int]]:
        ids = [r[1] for r in rows]
        region = Region([np.frombuffer(r[2], np.uint64) for r in rows], percent)
        region.join()
        return [(ids[i], ids[r]) for i, r in enumerate(region.root) if i != r]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, own in groupby(rows, key=lambda r: r[0]):
            links = link(list(own))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return members.repartition("region").sortWithinPartitions("region", "set_id").mapInArrow(join, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = 80, size: int = 5, region_rows: int = 20_000) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Two documents are linked if the shingles they share are at least ``percent`` of those that
    either has; component_id is the smallest doc_id reachable by links. Texts without words are
    linked with nothing. Equal sets count as one. Of a region with more than ``region_rows``
    different sets, parts of that size are joined pair by pair.
    """
    sketches = store(sketch_documents(docs, size), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.first("triples").alias("triples"), F.first("bits").alias("bits"), F.min("doc_id").alias("doc_id"))
    regions = materialize(candidate_regions(sets))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [shingles(t.as_py(), size).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_64_intdigest(v) - 2**63 for v in values], pa.int64()), pa.array(values, pa.binary())], ["set_id", "shingles"])

    wanted = sketches.join(regions, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").select("text").mapInArrow(read, "set_id long, shingles binary")
    parts = F.ceil(F.col("count") / region_rows)
    sized = regions.join(regions.groupBy("region").count(), "region").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("region", F.least("part", other), F.greatest("part", other)))
    members = texts.join(sized.select("set_id", F.explode(pairs).alias("region")), "set_id").dropDuplicates(["region", "set_id"])
    roots = connected_components(join_regions(members.select("region", "set_id", "shingles"), percent))

    labelled = sketches.select("doc_id", "n_shingles", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    first = labelled.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(first, "root", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
