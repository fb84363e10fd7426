"""Language identification in two steps: the family first, then the language in it.

Linear support vector machines on hashed letter n-grams tell families apart, one machine
for each pair; further ones, again one for each pair, tell the languages of a family apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 2048
UNKNOWN = "und"

#: Members of language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "de en nl af sv da no nb nn is",
    "romance": "fr es pt it ro ca gl",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
    "baltic": "lt lv",
    "celtic": "ga cy br",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indo-aryan": "hi bn mr ne ur pa gu",
    "dravidian": "ta te kn ml",
    "semitic": "ar he mt am",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: ASCII characters other than letters become spaces.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def letter_ngrams(text: str) -> np.ndarray:
    """Hashed counts of 1 to 3 neighbouring bytes of the lower-case letters, as a vector of length 1."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split()) + b" "
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    counts = np.bincount(b, minlength=BUCKETS).astype(np.float64)
    pairs = b[:-1] << np.uint32(8) | b[1:]
    for grams in (pairs + np.uint32(1 << 24), pairs[:-1] << np.uint32(8) | b[2:]):
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS)
    counts[32] = 0  # single spaces
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 3000, seed: int = 5) -> np.ndarray:
    """Weights and bias of a linear support vector machine for labels -1 and 1, by averaged stochastic subgradients."""
    rng = np.random.default_rng(seed)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sides = [np.flatnonzero(y < 0), np.flatnonzero(y > 0)]
    w, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        rows = np.concatenate([rng.choice(side, 16) for side in sides])
        wrong = rows[y[rows] * (x[rows] @ w) < 1]
        rate = 1 / (penalty * (t + 1000))
        w = (1 - rate * penalty) * w + rate * (y[wrong] @ x[wrong]) / len(rows)
        if t > steps // 2:
            mean += w
    return (mean / (steps - steps // 2)).astype(np.float32)


class Pairwise:
    """One-versus-one machines for a few classes."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        machines = []
        for i, j in self.pairs:
            one, other = labels == self.classes[i], labels == self.classes[j]
            machines.append(fit_machine(x[one | other], np.where(one, 1.0, -1.0)[one | other]))
        self.weights = np.array(machines, np.float32).reshape(len(machines), x.shape[1] + 1)

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class that wins the most certainty over its rivals, and the mean of it (0.5 to 1 if it beats all)."""
        if not self.pairs:
            return self.classes[0], 1.0
        certain = 1 / (1 + np.exp(-3 * (self.weights[:, :-1] @ x + self.weights[:, -1])))
        won = np.zeros(len(self.classes))
        for (i, j), p in zip(self.pairs, certain):
            won[i] += p
            won[j] += 1 - p
        best = int(won.argmax())
        return self.classes[best], float(won[best] / (len(self.classes) - 1))


class LanguageModel:
    def __init__(self, x: np.ndarray, langs: list[str]):
        langs = np.array(langs, object)
        families = np.array([FAMILY_OF.get(x, x) for x in langs], object)
        self.family = Pairwise(x, families) if len(x) else None
        self.members = {f: Pairwise(x[families == f], langs[families == f]) for f in sorted(set(families))}

    def predict(self, text: str | None) -> tuple[str, float]:
        if self.family is None or not text or not has_letter(text):
            return UNKNOWN, 0.0
        x = letter_ngrams(text)
        family, sure = self.family.predict(x)
        lang, certain = self.members[family].predict(x)
        return lang, sure * certain


def fit_languages(labelled: DataFrame, max_rows: int = 2000, seed: int = 5) -> LanguageModel:
    """Train on a sample of about ``max_rows`` rows (text, lang), the same number for each language.

    The sample is drawn by a hash of the text from the whole table. Rows without lang or
    letters teach nothing; without any rows every text is ``und``.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(np.zeros((0, BUCKETS), np.float32), [])
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, max_rows / len(counts) / n).otherwise(share)
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) * F.lit(2.0**-53)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, letter_ngrams(t).tobytes()) for t, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if has_letter(t)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["lang", "x"])

    rows = labelled.where(drawn < share).mapInArrow(features, "lang string, x binary").orderBy("lang", "x").collect()
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows], np.float32).reshape(-1, BUCKETS)
    return LanguageModel(x, [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred (``und`` for a text that is null or has no letter) and score (0 to 1).

    Columns of those names in the input are replaced. Whole texts are read.
    """
    docs = docs.drop("lang_pred", "score")
    text_at = docs.columns.index("text")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(text_at)]
            columns = [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)
