"""Text quality by attention over passages.

Only whole documents have labels, though often a few passages make a text bad. Every passage is
encoded, a gated attention network learns from the labels how much each passage counts, and the
weighted mean of the passages decides. Networks and encoder are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 512  # bytes
BUCKETS = 512
FEATURES = BUCKETS + 2
BYTE_KEYS = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
BYTE_KEYS[:33] = 0


def passage_features(data: bytes) -> np.ndarray:
    """Per passage, hashed counts of neighbouring bytes as a vector of length 1, and the shares of its
    words that are distinct and that equal the word before."""
    size = max(len(data), 1)
    b = np.frombuffer(data + b"  ", np.uint8).astype(np.uint32)
    passage = np.arange(size) // PASSAGE
    n = int(passage[-1]) + 1
    pairs = b[:size] << np.uint32(8) | b[1 : size + 1]
    counts = np.bincount(passage * BUCKETS + ((pairs * np.uint32(2654435761)) >> np.uint32(23)), minlength=n * BUCKETS)
    counts = np.sqrt(counts.reshape(n, BUCKETS))
    counts /= np.linalg.norm(counts, axis=1, keepdims=True)

    edges = np.flatnonzero(np.diff(np.append(False, b > 32)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum(BYTE_KEYS[b]))
    by_place = np.append(np.uint64(0), np.cumsum(BYTE_KEYS[b] * np.arange(1, len(b) + 1, dtype=np.uint64)))
    word = by_place[ends] - by_place[starts] - starts.astype(np.uint64) * (sums[ends] - sums[starts])
    at = starts // PASSAGE
    words = np.maximum(np.bincount(at, minlength=n), 1)
    again = np.append(False, (word[1:] == word[:-1]) & (at[1:] == at[:-1])) if len(at) else np.zeros(0, bool)
    found = np.sort(at.astype(np.uint64) << np.uint64(40) | word >> np.uint64(24))
    distinct = found[np.append(True, found[1:] != found[:-1])] if len(at) else found
    shares = [np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=n) / words, np.bincount(at[again], minlength=n) / words]
    return np.column_stack([counts, *shares]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageModel:
    """Encoder, gated attention and classifier; documents are given as rows of passages and the first row of each."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, hidden), "content": (hidden, gate), "gate": (hidden, gate), "attend": (gate,), "decide": (hidden + 1,)}
        self.weights = {name: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32) for name, shape in shapes.items()}

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Passages, the two factors of their attention, and its logarithm up to a constant."""
        w = self.weights
        h = np.tanh(x @ w["encode"][:-1] + w["encode"][-1])
        content, gate = np.tanh(h @ w["content"]), sigmoid(h @ w["gate"])
        return h, content, gate, (content * gate) @ w["attend"]

    def gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, doc = self.weights, np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        h, content, gate, attention = self.encode(x)
        share = np.exp(attention - np.maximum.reduceat(attention, first)[doc])
        share /= np.add.reduceat(share, first)[doc]
        mean = np.add.reduceat(share[:, None] * h, first)
        error = (sigmoid(mean @ w["decide"][:-1] + w["decide"][-1]) - y) / len(y)
        to_mean = (error[:, None] * w["decide"][:-1])[doc]
        by_share = (to_mean * h).sum(axis=1)
        to_attention = share * (by_share - np.add.reduceat(share * by_share, first)[doc])
        to_content = to_attention[:, None] * w["attend"] * gate * (1 - content**2)
        to_gate = to_attention[:, None] * w["attend"] * content * gate * (1 - gate)
        to_h = (share[:, None] * to_mean + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - h**2)
        return {
            "encode": np.vstack([x.T @ to_h, to_h.sum(axis=0)]),
            "content": h.T @ to_content,
            "gate": h.T @ to_gate,
            "attend": (content * gate).T @ to_attention,
            "decide": np.append(mean.T @ error, error.sum()),
        }

    def fit(self, docs: list[np.ndarray], y: np.ndarray, epochs: int = 20, batch: int = 32, rate: float = 0.005, seed: int = 3) -> PassageModel:
        """Stochastic descent with moment estimates (Adam)."""
        rng, t = np.random.default_rng(seed), 0
        moments = {name: np.zeros((2, *x.shape), np.float32) for name, x in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(docs))
            for rows in np.split(order, range(batch, len(order), batch)):
                t += 1
                first = np.cumsum([0, *(len(docs[i]) for i in rows[:-1])])
                for name, g in self.gradients(np.vstack([docs[i] for i in rows]), first, y[rows]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g**2 - square)
                    self.weights[name] -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
        return self

    def score(self, text: bytes, part: int = 1 << 20) -> float:
        """Quality of a whole text, which is encoded in parts so that a long one takes little memory."""
        top, total, mean = -np.inf, 0.0, 0.0
        for start in range(0, max(len(text), 1), part):
            h, _, _, attention = self.encode(passage_features(text[start : start + part]))
            new_top = max(top, float(attention.max()))
            share, fade = np.exp(attention - new_top), np.exp(top - new_top)
            total, mean, top = total * fade + float(share.sum()), mean * fade + share @ h, new_top
        return float(sigmoid(mean / total @ self.weights["decide"][:-1] + self.weights["decide"][-1]))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_passages: int = 32, seed: int = 3) -> PassageModel | None:
    """Train on the texts of ``docs`` (doc_id, text) that belong to a sample of ``labels`` (doc_id, quality 0 or 1).

    The sample is drawn by a hash of doc_id from all labels and has about ``max_rows`` rows, half of them of
    each quality if there are enough, so it is small enough to send to the documents. Of a longer text
    ``max_passages`` passages, evenly spread, are learned from. Rows without doc_id, text or quality teach
    nothing; None if nothing is left.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = dict(labels.groupBy("quality").count().collect())
    share = F.when(F.col("quality") == 0, max_rows / 2 / counts.get(0, 1)).otherwise(max_rows / 2 / counts.get(1, 1))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) * F.lit(2.0**-53)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                x = passage_features(text.as_py())
                rows.append(x[np.unique(np.linspace(0, len(x) - 1, max_passages).astype(int))].astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["x", "quality"])

    sample = docs.where("text is not null").join(F.broadcast(labels.where(drawn < share)), "doc_id").select(F.col("text").cast("binary"), "quality")
    rows = sample.mapInArrow(features, "x binary, quality int").orderBy("quality", "x").collect()
    docs = [np.frombuffer(r["x"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in rows]
    return PassageModel().fit(docs, np.array([r["quality"] for r in rows], np.float32)) if docs else None


def score_quality(docs: DataFrame, model: PassageModel | None) -> DataFrame:
    """``docs`` with score, the likelihood (0 to 1) that a text is of quality 1.

    A column of that name in the input is replaced. Whole texts are read; a null text scores as an
    empty one. Without a model every score is 0.5.
    """
    docs = docs.drop("score")
    text_at = docs.columns.index("text")
    schema = docs.select("*", F.lit(0.0).alias("score")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score((text.as_py() or "").encode()) if shared.value else 0.5 for text in batch.column(text_at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(predict, schema)
