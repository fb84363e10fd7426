"""Ranked search of documents by the terms of queries.

Documents are read once; kept are the counts of those terms that some query asks for. Each worker
then lays out blocks of documents as posting lists with a sparse table for range maxima. The best
documents of a query are found by splitting intervals of the block, best bound first: the sum of
each term's largest share in an interval bounds the score of every document in it. An interval is
split at the document with the largest single share. Intervals that can't reach the query's best
documents so far are never opened, and short ones are scored whole.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palmwise.llm.tables import slices, store

#: Letters and digits of ASCII and all bytes of other characters make terms; A-Z count as a-z.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
NO_ID = -(2**63)
HIT = "item_id long, doc_id long, score long"


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term: doc_id, n_terms (all, with repeats), and which terms of ``vocabulary`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms(text.as_py())
                if words:
                    known, times = np.unique(np.array([x for x in map(number, words) if x is not None], np.int32), return_counts=True)
                    rows.append((doc, len(words), known.tobytes(), times.astype(np.int32).tobytes()))
            doc, n, known, times = zip(*rows) if rows else ((),) * 4
            columns = [pa.array(doc, pa.int64()), pa.array(n, pa.int64()), pa.array(known, pa.binary()), pa.array(times, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "times"])

    texts = docs.where("text is not null").select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.col("text").cast("binary"))
    return texts.mapInArrow(count, "doc_id long, n_terms long, terms binary, times binary")


def document_frequencies(counts: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            for known in batch.column(0):
                found[np.frombuffer(known.as_buffer(), np.int32)] += 1
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(found[term])], ["term", "docs"])

    frequency = np.zeros(size, np.int64)
    for term, docs in counts.select("terms").mapInArrow(add, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        frequency[term] = docs
    return frequency


class Postings:
    """A block of documents as one posting list per term, one after the other.

    ``best`` row j holds for every posting where the largest share lies among it and the next 2**j - 1.
    """

    def __init__(self, doc_ids: np.ndarray, doc: np.ndarray, term: np.ndarray, share: np.ndarray, size: int):
        self.doc_ids, self.n_docs = doc_ids, len(doc_ids)
        order = np.argsort(term, kind="stable")
        self.doc, self.share = doc[order], share[order]
        self.at = term[order].astype(np.int64) * self.n_docs + self.doc
        self.ends = np.searchsorted(term[order], np.arange(size + 1))
        best = [np.arange(len(order), dtype=np.int32)]
        longest = int(np.diff(self.ends).max(initial=0))
        while 2 << (len(best) - 1) <= longest:
            half = best[-1]
            other = np.append(half[1 << (len(best) - 1) :], half[len(half) - (1 << (len(best) - 1)) :])
            best.append(np.where(self.share[half] >= self.share[other], half, other))
        self.best = np.stack(best)

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the largest share lies in each of the posting ranges, none of them empty."""
        level = np.frexp(high - low)[1] - 1
        one, other = self.best[level, low], self.best[level, high - (1 << level)]
        return np.where(self.share[one] >= self.share[other], one, other)

    def search(self, query: np.ndarray, times: np.ndarray, found: list[tuple], k: int, whole: int) -> None:
        """Put this block's documents into ``found``, a heap of the ``k`` best (score, -doc_id)."""

        def offer(docs: np.ndarray, scores: np.ndarray) -> None:
            if len(found) == k:
                docs, scores = docs[scores >= found[0][0]], scores[scores >= found[0][0]]
            for hit in zip(scores.tolist(), (-1 - self.doc_ids[docs]).tolist()):
                if len(found) < k:
                    heapq.heappush(found, hit)
                elif hit > found[0]:
                    heapq.heapreplace(found, hit)

        def interval(first: int, last: int, low: np.ndarray, high: np.ndarray, query: np.ndarray, times: np.ndarray) -> None:
            some = high > low
            if some.any():
                low, high, query, times = low[some], high[some], query[some], times[some]
                top = self.largest(low, high)
                shares = times * self.share[top]
                heapq.heappush(waiting, (-int(shares.sum()), first, last, int(self.doc[top[shares.argmax()]]), low, high, query, times))

        waiting: list[tuple] = []
        interval(0, self.n_docs, self.ends[query], self.ends[query + 1], query, times)
        while waiting and (len(found) < k or -waiting[0][0] >= found[0][0]):
            _, first, last, split, low, high, query, times = heapq.heappop(waiting)
            if last - first <= whole:
                sizes = high - low
                rows = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(last - first, np.int64)
                np.add.at(scores, self.doc[rows] - first, self.share[rows] * np.repeat(times, sizes))
                docs = np.flatnonzero(scores)
                offer(docs + first, scores[docs])
                continue
            middle = np.searchsorted(self.at, query * self.n_docs + split)
            here = (middle < high) & (self.doc[np.minimum(middle, len(self.doc) - 1)] == split)
            offer(np.array([split]), np.array([(times * self.share[np.minimum(middle, len(self.doc) - 1)])[here].sum()]))
            interval(first, split, low, middle, query, times)
            interval(split + 1, last, middle + here, high, query, times)


def search_block(docs: DataFrame, queries: dict, k: int, block_postings: int, whole: int) -> DataFrame:
    """The best documents for a bounded number of queries (item_id to counts of terms), a few for each task."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    counts = store(term_counts(docs, vocabulary), "term-counts")
    n_docs, all_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequency = document_frequencies(counts, len(vocabulary))
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency + 1))).astype(np.int64)
    asked = [(item, np.array([vocabulary[t] for t in q], np.int64), np.array(list(q.values()), np.int64)) for item, q in queries.items()]
    shared = docs.sparkSession.sparkContext.broadcast((asked, weight))

    def postings(rows: list[pa.RecordBatch]) -> Postings:
        table = pa.Table.from_batches(rows).combine_chunks()
        known = [np.frombuffer(x.as_buffer(), np.int32) for x in table.column("terms")]
        term = np.concatenate(known)
        times = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table.column("times")]).astype(np.int64)
        doc = np.repeat(np.arange(len(known)), [len(x) for x in known])
        length = 100 - 25 + (25 * table.column("n_terms").to_numpy() * n_docs) // all_terms
        share = shared.value[1][term] * ((1_000_000_000 * times) // (1000 * times + 12 * length[doc]))
        return Postings(table.column("doc_id").to_numpy(), doc, term, share, len(shared.value[1]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple]] = [[] for _ in asked]
        for block in blocks_of(batches, block_postings):
            lists = postings(block)
            for (_, query, times), best in zip(shared.value[0], found):
                lists.search(query, times, best, k, whole)
        hits = [(item, -1 - other, score) for (item, *_), best in zip(shared.value[0], found) for score, other in best if score > 0]
        columns = zip(*hits) if hits else ((),) * 3
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["item_id", "doc_id", "score"])

    return counts.mapInArrow(search, HIT)


def blocks_of(batches: Iterator[pa.RecordBatch], postings: int) -> Iterator[list[pa.RecordBatch]]:
    """Rows of ``term_counts`` in blocks of about as many postings as given."""
    held, size = [], 0
    for batch in slices(batches, 200):
        held.append(batch)
        size += batch.column("terms").nbytes // 4
        if size >= postings:
            yield held
            held, size = [], 0
    if held:
        yield held


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20, block_queries: int = 2000, block_postings: int = 500_000, whole: int = 512) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) with the highest scores for each of ``queries`` (item_id, text).

    A term's weight falls with the number of documents that hold it, its share in a score grows with its
    occurrences in the document and falls with the document's length. Returns item_id, rank (from 1), doc_id
    and score, equal scores by ascending doc_id. Scores are integers and always above 0; a query may have
    fewer than ``k`` results, or none. Null texts hold no terms. Repeated queries count once, and different
    texts under one item_id are one query. Rows of ``docs`` are documents of their own, also if a doc_id
    repeats; one without doc_id comes before others of the same score.

    ``block_queries`` queries are answered at a time, each time reading all documents. A task holds about
    ``block_postings`` pairs of term and document.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    n_blocks = -(-asked.select("item_id").distinct().count() // block_queries)
    hits = spark.createDataFrame([], HIT)
    for i in range(n_blocks):
        counted: dict = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == i).collect():
            counted.setdefault(item, Counter()).update(terms(text.encode()))
        if any(counted.values()):
            hits = hits.union(search_block(docs, counted, k, block_postings, whole))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
