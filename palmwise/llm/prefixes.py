"""Tree of shared conversation openings.

A node stands for one sequence of first turns; the conversations that begin with it are its
members. The tree shows what a cache of prompts would save and which openings a corpus repeats.

Every prefix gets a digest. Distinct digests are counted once over the cluster. Blocks of whole
conversations then each build a node table: a minimal perfect hash gives every digest of the
block a slot, counts are scattered into flat arrays, and the arrays are added up from child to
parent slots, deepest first. Each node's own counts enter one block only, that of its smallest
member, so the sums of all blocks add up to the whole tree however often an opening occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palmwise.llm.tables import slices, store

ROOT = bytes(16)
STEP = "conv_id long, depth long, node_a long, node_b long, parent_a long, parent_b long, n_bytes long, is_last boolean"
NODE = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]
COUNTS = ["n_children", "n_leaves", "saved_bytes"]


def prefix_steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix, the empty one included: its digest, its parent's and its last text's bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", role.alias("role"), text.alias("text"))
    marks = conversations.select("conv_id", F.lit(False), F.lit(None).cast(rows.schema["turn"].dataType), F.lit(""), F.lit(""))
    order = ["conv_id", "is_turn", "turn", "role", "text"]
    sorted_rows = rows.union(marks).where("conv_id is not null").repartition("conv_id").sortWithinPartitions(*order)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, depth, node, parent, size = None, 0, ROOT, ROOT, 0
        for batch in slices(batches, 5000):
            steps = []
            for c, is_turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if c != conv:
                    if conv is not None:
                        steps.append((conv, depth, node, parent, size, True))
                    conv, depth, node, parent, size = c, 0, ROOT, ROOT, 0
                if is_turn:
                    steps.append((conv, depth, node, parent, size, False))
                    content = b"%s%d:%s%s" % (node, len(role), role, text)
                    depth, parent, node, size = depth + 1, node, hashlib.blake2b(content, digest_size=16).digest(), len(text)
            yield step_batch(steps)
        if conv is not None:
            yield step_batch([(conv, depth, node, parent, size, True)])

    binary = sorted_rows.select("conv_id", "is_turn", F.col("role").cast("binary"), F.col("text").cast("binary"))
    return binary.mapInArrow(chain, STEP)


def step_batch(steps: list[tuple]) -> pa.RecordBatch:
    conv, depth, node, parent, size, is_last = zip(*steps) if steps else ((),) * 6
    halves = [np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)[:, i] for digests in (node, parent) for i in (0, 1)]
    numbers = [pa.array(x, pa.int64()) for x in (conv, depth, *halves, size)]
    return pa.RecordBatch.from_arrays([*numbers, pa.array(is_last, pa.bool_())], [f.split()[0] for f in STEP.split(", ")])


class NodeTable:
    """Minimal perfect hash of distinct digests, given as two columns of 64 bits.

    Digests alone at their position on a level get a slot there; the others go on to the next level.
    The digest kept at every slot tells whether a looked-up digest is really in the table.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.digests = np.zeros_like(digests)
        left, first = digests, 0
        while len(left):
            at = self.positions(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            slots = np.where(alone, first + np.cumsum(alone) - 1, -1)
            placed = alone[at]
            self.digests[slots[at[placed]]] = left[placed]
            self.levels.append(slots)
            first += int(alone.sum())
            left = left[~placed]

    @staticmethod
    def positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] + np.uint64(level) * digests[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that is not in the table."""
        found = np.full(len(digests), -1)
        for level, slots in enumerate(self.levels):
            open_rows = np.flatnonzero(found < 0)
            found[open_rows] = slots[self.positions(digests[open_rows], level, len(slots))]
        wrong = (self.digests[found] != digests).any(axis=1) if len(self.digests) else np.ones(len(digests), bool)
        return np.where(wrong, -1, found)


def whole_conversations(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Rows sorted by conv_id in blocks of about ``rows`` that never part a conversation."""
    held, wanted = None, rows
    for batch in batches:
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        if held.num_rows >= wanted:
            conv = held.column("conv_id").to_numpy()
            cut = int(np.searchsorted(conv, conv[-1]))
            if cut:
                yield held.slice(0, cut)
                held = held.slice(cut)
            wanted = max(rows, 2 * held.num_rows)
    if held is not None and held.num_rows:
        yield held


def subtree_sums(block: pa.Table) -> pa.RecordBatch:
    """What the conversations of a block add to the counts of their prefixes."""
    column = {name: block.column(name).to_numpy() for name in block.column_names}
    digests = np.stack([column[c] for c in NODE], axis=1).view(np.uint64)
    table = NodeTable(pd.DataFrame(digests).drop_duplicates().to_numpy())
    slot, n = table.slots(digests), len(table.digests)
    parent, depth = np.zeros(n, np.int64), np.zeros(n, np.int64)
    parent[slot] = table.slots(np.stack([column[c] for c in PARENT], axis=1).view(np.uint64))
    depth[slot] = column["depth"]
    own, leaves, saved, children = (np.zeros(n, np.int64) for _ in range(4))
    for total, name in ((own, "is_node"), (leaves, "n_leaves"), (saved, "saved_bytes")):
        np.add.at(total, slot, column[name])
    order = np.argsort(-depth, kind="stable")
    for same_depth in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[:-1]:
        up = parent[same_depth]
        for total, part in ((children, own), (leaves, leaves), (saved, saved)):
            np.add.at(total, up, part[same_depth])
    some = (children > 0) | (leaves > 0) | (saved > 0)
    node = table.digests.view(np.int64)[some]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (node[:, 0], node[:, 1], children[some], leaves[some], saved[some])], [*NODE, *COUNTS])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = 500_000) -> tuple[DataFrame, DataFrame]:
    """The tree of all sequences of first turns in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, then role and text, nulls first; a null role or text counts as
    empty, repeated rows are turns of their own, and rows without conv_id belong to no
    conversation. ``conversations`` (conv_id) may name further ones without any turn. No
    conversations give no nodes.

    Returns the nodes and the ends. Nodes: node_a and node_b (its digest), conv_id (smallest
    member), depth (0 for the root), parent_conv_id (null for the root), n_convs (members),
    n_ends (members without further turns), n_children, n_leaves (childless nodes in its subtree,
    itself included) and saved_bytes (UTF-8 bytes that need not be processed again if every node
    of its subtree is processed once). Ends: the node at which each conv_id ends.

    A task holds ``block_rows`` prefixes, or those of one conversation if that is longer.
    """
    steps = store(prefix_steps(turns, turns.select("conv_id").limit(0) if conversations is None else conversations), "prefix-steps")
    same = [F.min(c).alias(c) for c in ("conv_id", "depth", *PARENT, "n_bytes")]
    nodes = store(steps.groupBy(*NODE).agg(*same, F.count("*").alias("n_convs"), F.count_if("is_last").alias("n_ends")), "prefix-nodes")

    leaf, saved = (F.col("n_ends") == F.col("n_convs")).cast("long"), (F.col("n_convs") - 1) * F.col("n_bytes")
    counted = nodes.select("conv_id", "depth", *NODE, *PARENT, F.lit(1).alias("is_node"), leaf.alias("n_leaves"), saved.alias("saved_bytes"))
    paths = steps.select("conv_id", "depth", *NODE, *PARENT, F.lit(0), F.lit(0), F.lit(0))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(subtree_sums, whole_conversations(batches, block_rows))

    blocks = counted.union(paths).repartition("conv_id").sortWithinPartitions("conv_id")
    sums = blocks.mapInArrow(add_up, ", ".join(f"{c} long" for c in (*NODE, *COUNTS))).groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in COUNTS])

    # Most nodes of depth 1 share one parent, the root, whose smallest member is that of the whole table.
    first = nodes.where("depth = 0").select(F.col("conv_id").alias("first_conv"))
    above = nodes.where("depth > 0").select(*[F.col(c).alias(p) for c, p in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    deep = nodes.where("depth > 1").join(above, PARENT)
    top = nodes.where("depth <= 1").join(F.broadcast(first)).withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.col("first_conv")))
    placed = deep.unionByName(top.drop("first_conv")).join(sums, NODE)
    ends = steps.where("is_last").select(*NODE, "conv_id")
    return placed.select(*NODE, "conv_id", "depth", "parent_conv_id", "n_convs", "n_ends", *COUNTS), ends


def id_list_digests(ends: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids, ascending and joined by commas.

    A node's ids stream through one hash, so their number takes no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) == node:
                    ids.update(b",%d" % conv)
                else:
                    if node:
                        done.append((*node, ids.hexdigest()))
                    node, ids = (a, b), hashlib.sha256(b"%d" % conv)
            yield id_batch(done)
        if node:
            yield id_batch([(*node, ids.hexdigest())])

    def id_batch(done: list[tuple]) -> pa.RecordBatch:
        a, b, text = zip(*done) if done else ((),) * 3
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())], [*NODE, "ends_sha256"])

    ordered = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(digest, "node_a long, node_b long, ends_sha256 string")
