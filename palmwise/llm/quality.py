"""Quality rules: repetition counts and distance from natural language.

A document is kept if it is long enough, doesn't repeat itself, and if the shares of
its character classes and of common words are near those of some language of the
corpus. Nearness is the Jensen-Shannon distance (0 to 1) to that language's reference,
which is counted over all documents labelled with it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b".,;:!?'\"()-"
CLASSES = 7


def _char_classes() -> bytes:
    """Class of each UTF-8 byte: lower case, upper case, digit, white space, punctuation, other ASCII, beyond ASCII."""
    table = bytearray([5] * 128 + [6] * 128)
    for members, k in ((range(97, 123), 0), (range(65, 91), 1), (range(48, 58), 2), (SPACE, 3), (PUNCTUATION, 4)):
        for b in members:
            table[b] = k
    return bytes(table)


CHAR_CLASS = _char_classes()


def char_counts(data: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(data.translate(CHAR_CLASS), np.uint8), minlength=CLASSES)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more, first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, with logarithms to base 2."""
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2

    def relative(a: np.ndarray) -> float:
        return float((a[a > 0] * np.log2(a[a > 0] / middle[a > 0])).sum())

    return float(np.sqrt(max(0.0, (relative(p) + relative(q)) / 2)))


class Reference:
    """Character-class counts and common words of one language."""

    def __init__(self, chars: dict[int, int], words: list[tuple[str, int]], all_words: int):
        self.chars = np.array([chars.get(k, 0) for k in range(CLASSES)], float)
        self.position = {w.encode(): i for i, (w, _) in enumerate(words)}
        common = [n for _, n in words]
        self.words = np.array([*common, max(0, all_words - sum(common))], float)

    def distances(self, chars: np.ndarray, words: Counter, n_words: int) -> tuple[float, float]:
        seen = np.zeros(len(self.words))
        for word, i in self.position.items():
            seen[i] = words.get(word, 0)
        seen[-1] = n_words - seen.sum()
        return divergence(chars, self.chars), divergence(seen, self.words)


def language_references(docs: DataFrame, common_words: int = 100, held_words: int = 200_000) -> dict[str, Reference]:
    """References counted over every document of ``docs`` that has a language.

    The ``common_words`` most frequent words of a language are its common words, of equally
    frequent ones the first in order. Every word counts; a task passes its counts on whenever
    it holds ``held_words`` different words. Rows without lang or text don't count.
    """

    def word_rows(words: dict[str, Counter]) -> pa.RecordBatch:
        rows = [(lang, "word", w.decode(errors="replace"), n) for lang, counts in words.items() for w, n in counts.items()]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "kind", "item", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chars: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CLASSES, np.int64))
        words: dict[str, Counter] = defaultdict(Counter)
        totals: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py().encode()
                chars[lang] += char_counts(data)
                found = data.lower().split()
                words[lang].update(found)
                totals[lang] += len(found)
                if sum(map(len, words.values())) >= held_words:
                    yield word_rows(words)
                    words.clear()
        rows = [(lang, "char", str(k), int(n)) for lang, c in chars.items() for k, n in enumerate(c)]
        rows += [(lang, "all", "", n) for lang, n in totals.items()]
        if any(words.values()):
            yield word_rows(words)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "kind", "item", "n"])

    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    totals = labelled.mapInArrow(count, "lang string, kind string, item string, n long").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item"))
    found: dict[str, dict[str, list]] = defaultdict(lambda: defaultdict(list))
    for lang, kind, item, n in totals.withColumn("rank", rank).where(F.col("rank") <= common_words).drop("rank").collect():
        found[lang][kind].append((item, n))
    return {
        lang: Reference({int(k): n for k, n in kinds["char"]}, sorted(kinds["word"], key=lambda x: (-x[1], x[0])), kinds["all"][0][1])
        for lang, kinds in found.items()
        if sum(n for _, n in kinds["all"])
    }


RULE_COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, char_distance double, word_distance double, nearest_lang string"
)


def quality_rules(
    docs: DataFrame,
    references: dict[str, Reference],
    min_words: int = 50,
    max_repeat: float = 0.5,
    max_char_distance: float = 0.25,
    max_word_distance: float = 0.52,
) -> DataFrame:
    """One row per document with its counts and whether it is kept.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat`` of them in
    repeated windows; such texts aren't compared with languages. The nearest language is
    that whose distances are least, each over its limit; both must be within their limits.
    A null text has no words. Without references only the base rules hold.
    """
    names = [part.split()[0] for part in RULE_COLUMNS.split(", ")]

    def judge(doc: int | None, text: str | None) -> tuple:
        text = text or ""
        data = text.encode()
        words = data.split()
        lines = [x for x in data.split(b"\n") if x.strip()]
        repeated = repeated_words(words)
        counts = (len(words), len(text) - len(data) + len(data.translate(None, SPACE)), len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated)
        failed = len(words) < min_words or repeated > max_repeat * len(words)
        if failed or not references:
            return doc, *counts, failed, not failed, None, None, None
        chars, seen = char_counts(data), Counter(data.lower().split())
        by_language = [(*ref.distances(chars, seen, len(words)), lang) for lang, ref in references.items()]
        c, w, lang = min(by_language, key=lambda x: (max(x[0] / max_char_distance, x[1] / max_word_distance), x[2]))
        return doc, *counts, failed, c <= max_char_distance and w <= max_word_distance, c, w, lang

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.float64()] * 2 + [pa.string()]
        for batch in batches:
            rows = [judge(doc, text.as_py()) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(apply, RULE_COLUMNS)
