"""Removal of long byte strings that a corpus holds more than once, by suffix arrays.

Texts are cut where the smallest hash of the 64-byte strings ahead, its anchor, changes. Equal
strings of the sought length have the same anchor, so only segments with a common anchor need
comparing, and equal segments count as one. What is left to compare is sorted in suffix arrays by
two-stage sorting: suffixes smaller than their successors are sorted directly, the others are
induced from them by scanning the buckets of first bytes. Common prefixes of neighbours in the
array then tell which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palmwise.llm.tables import slices, store

GRAM = 64
MIX = np.uint64(0x9E3779B97F4A7C15)
MAX_STARTS = 2048  # longer segments, as in texts of one repeated word, are cut
SORTED_BYTES = 1 << 18
CROWD_BYTES = 1 << 22  # sorting takes some 45 times the memory


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each position, by doubling."""
    h, width = (data.astype(np.uint64) + np.uint64(1)) * MIX, 1
    while width < GRAM:
        h = h[:-width] * MIX + (h[width:] ^ (h[width:] >> np.uint64(31)))
        width *= 2
    return (h ^ (h >> np.uint64(32))) * MIX


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def cut_segments(data: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(start, starts, anchor, places, digest) of segments: the strings of ``length`` bytes from ``starts`` positions on share an anchor.

    ``places`` counts where the anchor lies in the segment; with more than one, its strings can repeat in it.
    """
    if len(data) < length:
        return
    grams, width = gram_hashes(np.frombuffer(data, np.uint8)), length - GRAM + 1
    anchors = sliding_minimum(grams, width)
    cuts = np.flatnonzero(np.diff(anchors)) + 1
    cuts = [0, *cuts.tolist(), len(anchors)]
    for begin, end in zip(cuts, cuts[1:]):
        for start in range(begin, end, MAX_STARTS):
            stop = min(end, start + MAX_STARTS)
            places = np.count_nonzero(grams[start : stop + width - 1] == anchors[start])
            yield start, stop - start, int(anchors[start]) - 2**63, places, xxhash.xxh3_64_intdigest(data[start : stop + length - 1]) - 2**63


def sort_suffixes(data: bytes, positions: np.ndarray, depth: int) -> np.ndarray:
    """``positions`` in the order of the ``depth`` bytes from each: by the first eight, then equal ones by the rest."""
    padded = np.frombuffer(data + bytes(8), np.uint8)
    key = np.zeros(len(positions), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[positions + k]
    order = np.argsort(key, kind="stable")
    positions, key = positions[order], key[order]
    cuts = np.flatnonzero(np.diff(key)) + 1
    first, last = np.append(0, cuts), np.append(cuts, len(key))
    for a, b in zip(*(x[last - first > 1].tolist() for x in (first, last))):
        # The end of the data sorts before a zero byte, which the padding hides.
        positions[a:b] = sorted(positions[a:b].tolist(), key=lambda i: data[i : i + depth])
    return positions


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Positions of ``data`` in the order of their suffixes, by the first ``depth`` bytes at least."""
    text = np.frombuffer(data, np.uint8)
    n = len(text)
    # A suffix is smaller than its successor if the next different byte is larger.
    change = np.flatnonzero(np.diff(text))
    following = np.searchsorted(change, np.arange(n))
    rises = np.append(text[1:] > text[:-1], False)
    smaller = np.append(rises[change], False)[following]
    by_first = sort_suffixes(data, np.flatnonzero(smaller), depth)
    bounds = np.searchsorted(text[by_first], np.arange(257))

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]  # of suffixes larger than their successors
    buckets[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        at = 0
        while at < len(buckets[byte]):  # suffixes that begin with a run of the byte are added meanwhile
            part = buckets[byte][at]
            before = part[part > 0] - 1
            before = before[~smaller[before] & (text[before] == byte)]
            if len(before):
                buckets[byte].append(before)
            at += 1
        scanned = np.concatenate([*buckets[byte], by_first[bounds[byte] : bounds[byte + 1]]])
        order.append(scanned)
        before = scanned[scanned > 0] - 1
        before = before[~smaller[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        if len(before):
            for part in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
                buckets[text[part[0]]].append(part)
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, one: np.ndarray, two: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes, up to ``limit``; all have so many bytes."""
    found = np.zeros(len(one), np.int64)
    alive = np.arange(len(one))
    for k in range(limit):
        alive = alive[text[one[alive] + k] == text[two[alive] + k]]
        if not len(alive):
            break
        found[alive] = k + 1
    return found


def repeated_starts(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment the positions whose ``length`` bytes also start elsewhere in ``segments``."""
    data = b"".join(segments)
    ends = np.cumsum([len(s) for s in segments])
    starts = np.concatenate([[0], ends[:-1]])
    is_start = np.ones(len(data), bool)
    for end in ends:
        is_start[end - length + 1 : end] = False
    order = suffix_array(data, length)
    order = order[is_start[order]]
    same = common_prefixes(np.frombuffer(data, np.uint8), order[:-1], order[1:], length) >= length
    repeated = np.zeros(len(data), bool)
    repeated[order[:-1][same]] = repeated[order[1:][same]] = True
    return [np.flatnonzero(repeated[a:b]) for a, b in zip(starts, ends)]


def runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions and lengths of runs of neighbouring positions."""
    breaks = np.flatnonzero(np.diff(positions) != 1) + 1
    first = np.concatenate([[0], breaks]).astype(int) if len(positions) else np.zeros(0, int)
    return positions[first], np.diff(np.append(first, len(positions)))


def _document_key() -> Column:
    """Equal rows have equal repeats, so they may share a key; rows that only share doc_id don't."""
    return F.xxhash64("doc_id", "text")


def repeated_spans(keyed: DataFrame, length: int, crowd: int) -> DataFrame:
    """(doc_key, first, n): runs of ``n`` positions whose ``length`` bytes also start elsewhere in the texts.

    ``keyed`` has doc_key and text. All its columns go into the join that fetches texts, so a later
    join of the same rows on doc_key can read the same shuffle.
    """
    text_at = keyed.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(key, *s) for key, text in zip(batch.column(0).to_pylist(), batch.column(1)) for s in cut_segments((text.as_py() or "").encode(), length)]
            columns = zip(*found) if found else [()] * 6
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_key", "start", "starts", "anchor", "places", "digest"])

    segments = store(keyed.select("doc_key", "text").mapInArrow(cut, "doc_key long, start int, starts int, anchor long, places int, digest long"), "segments")
    shared = segments.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1").select("anchor")
    segments = store(segments.join(shared, "anchor"), "shared-segments")
    classes = segments.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.first("places").alias("places"), F.min(F.struct("doc_key", "start", "starts")).alias("at"))
    mixed = classes.groupBy("anchor").agg(F.sum("places").alias("places"), F.sum(F.col("at.starts") + F.lit(length - 1)).alias("size")).where("places > 1")

    def segments_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
        for text, parts in zip(batch.column(text_at), batch.column(batch.num_columns - 1).to_pylist()):
            data = text.as_py().encode()
            for p in parts:
                yield p["anchor"], p["digest"], data[p["start"] : p["start"] + p["starts"] + length - 1]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = list(zip(*segments_of(batch))) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.binary()])], ["anchor", "digest", "bytes"])

    def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 50):
            rows = [(xxhash.xxh3_64_intdigest(x[i : i + length]) - 2**63, anchor, digest, i) for anchor, digest, x in segments_of(batch) for i in range(len(x) - length + 1)]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int64(), pa.int32()])], ["string", "anchor", "digest", "first"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(rows: list[tuple]) -> pa.RecordBatch:
            found = []
            for (anchor, digest, _), positions in zip(rows, repeated_starts([r[2] for r in rows], length) if rows else ()):
                found += [(anchor, digest, int(first), int(n)) for first, n in zip(*runs(positions))]
            columns = zip(*found) if found else [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int32(), pa.int32()])], ["anchor", "digest", "first", "n"])

        rows, size = [], 0
        each = (row for batch in slices(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, own in groupby(each, key=lambda r: r[0]):
            own = list(own)
            rows += own
            size += sum(len(r[2]) for r in own)
            if size > SORTED_BYTES:
                yield solve(rows)
                rows, size = [], 0
        yield solve(rows)

    parts = classes.drop("places").join(mixed, "anchor").select("at.*", "anchor", "digest", "size")

    def texts_with(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("doc_key").agg(F.collect_list(F.struct("start", "starts", "anchor", "digest")).alias("parts"))
        return keyed.join(wanted, "doc_key").select(*(keyed[c] for c in keyed.columns), "parts")

    whole = texts_with(parts.where(F.col("size") <= crowd)).mapInArrow(fetch, "anchor long, digest long, bytes binary")
    partly = whole.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "anchor long, digest long, first int, n int")
    # A string can be as common as documents are many, so Spark counts and joins the hashes; no task holds all rows of one.
    strings = texts_with(parts.where(F.col("size") > crowd)).mapInArrow(hash_strings, "string long, anchor long, digest long, first int")
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    partly = partly.union(strings.join(repeated, "string").select("anchor", "digest", "first", F.lit(1).alias("n")))
    wholly = classes.where("copies > 1").select("anchor", "digest", F.lit(0).alias("first"), F.col("at.starts").alias("n"))
    return segments.join(wholly.union(partly), ["anchor", "digest"]).select("doc_key", (F.col("start") + F.col("first")).alias("first"), "n")


def cut_repeats(data: bytes, spans: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """``data`` without the strings that begin in ``spans`` (first, n), and how many runs were removed."""
    kept, at, removed_to, n_runs = [], 0, -1, 0
    for first, n in sorted(spans):
        if first > removed_to:
            n_runs += 1
        if first > at:
            kept.append(data[at:first])
        at = removed_to = max(at, first + n + length - 1)
    return b"".join([*kept, data[at:]]), n_runs


def remove_repeats(docs: DataFrame, length: int = 400, as_text: bool = False, crowd: int = CROWD_BYTES) -> DataFrame:
    """``docs`` with the bytes covered by a string of ``length`` bytes that also starts anywhere else in the texts removed.

    Adds kept (binary: the remaining UTF-8 bytes), n_bytes, n_removed and n_spans (maximal removed
    runs); columns of those names in the input are replaced. Matches lie within one document, may
    overlap, and are judged on the input, so all copies go. A null text is empty. With ``as_text``
    kept is a string, without the characters that were cut apart. An anchor whose different segments
    hold more than ``crowd`` bytes is too much for one suffix array; its strings are compared by their hashes.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    keyed = docs.withColumn("doc_key", _document_key())
    spans = repeated_spans(keyed, length, crowd).groupBy("doc_key").agg(F.collect_set(F.struct("first", "n")).alias("_spans"))
    rows = keyed.join(spans, "doc_key", "left").drop("doc_key")
    schema = docs.select("*", F.lit(b"").alias("kept"), *(F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans"))).schema
    schema["kept"].dataType = T.StringType() if as_text else T.BinaryType()
    text_at = docs.columns.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text, spans in zip(batch.column(text_at), batch.column(batch.num_columns - 1).to_pylist()):
                data = (text.as_py() or "").encode()
                kept, n_runs = cut_repeats(data, [(s["first"], s["n"]) for s in spans or ()], length)
                found.append((kept.decode("utf-8", "ignore") if as_text else kept, len(data), len(data) - len(kept), n_runs))
            columns = zip(*found) if found else [()] * 4
            added = [pa.array(c, t) for c, t in zip(columns, [pa.string() if as_text else pa.binary(), pa.int64(), pa.int64(), pa.int64()])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], [*batch.schema.names[:-1], "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.mapInArrow(remove, schema)
