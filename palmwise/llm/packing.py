"""Packing tokenized documents into sequences by harmonic classes.

What a document has beyond whole sequences, which for most is all of it, belongs to class k if k of its
size fit one sequence but k + 1 don't. A sequence of class k takes k documents, which leaves a gap of less
than one more. Gaps are filled with documents that fit them and, where none does, by cutting one, first those
that are cut anyway because they are longer than a sequence. Every worker fills its own sequences; what
is left at its end shares sequences whose lengths are powers of two, so there is no padding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SPACES = re.compile("[ \t\r\n]+")
#: Full sequences that wait for a document to fit their gap; with more, documents are cut to fill them.
WAITING = 32
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordTokens(dict):
    """Token ids of white-space-delimited strings, encoded once per process.

    Valid for tokenizers that drop white space, never join text across it, and part letters from punctuation.
    """

    open_files: dict[str, WordTokens] = {}

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> tuple[int, ...]:
        stem = word.rstrip(".,")
        if stem != word and stem.isalpha() and self.ends_in_letter(stem):
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = tuple(self.tokenizer.encode(word, add_special_tokens=False).ids) if word else ()
        self[word] = ids
        return ids

    def ends_in_letter(self, stem: str) -> bool:
        """Whether the normalized ``stem`` does; some letters become one with a combining mark, which joins the punctuation."""
        normalizer = self.tokenizer.normalizer
        return stem.isascii() or normalizer is None or normalizer.normalize_str(stem)[-1:].isalpha()

    @classmethod
    def of(cls, path: str) -> WordTokens:
        if path not in cls.open_files:
            cls.open_files[path] = cls(path)
        return cls.open_files[path]

    def encode(self, text: str, cached: int) -> list[int]:
        """Ids of ``text``; of words seen before, about ``cached`` are remembered (some 300 bytes each)."""
        if len(self) > cached:
            self.clear()
        return list(chain.from_iterable(map(self.__getitem__, SPACES.split(text))))


Piece = tuple[int, int, int, int, bytes]  # doc_id, start, length, doc_tokens, ids


def cut(piece: Piece, length: int) -> tuple[Piece, Piece]:
    """The first ``length`` tokens of a piece and the rest."""
    doc, start, size, tokens, ids = piece
    return (doc, start, length, tokens, ids[: 4 * length]), (doc, start + length, size - length, tokens, ids[4 * length :])


class Bins:
    """One worker's open sequences: those of each class, and full ones with the room they have left."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[Piece]] = {}
        self.gaps: list[tuple[int, list[Piece]]] = []
        self.closed: list[tuple] = []

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc, start, length, tokens, ids in pieces:
            self.closed.append((doc, start, length, tokens, self.next_id, offset, ids))
            offset += length
        self.next_id += 1

    def fill_gap(self, piece: Piece) -> Piece:
        """Put a piece where it leaves the least room, or else its beginning into the largest gap; returns the rest."""
        sizes = [room for room, _ in self.gaps]
        fitting = [room for room in sizes if room >= piece[2]]
        room, pieces = self.gaps.pop(sizes.index(min(fitting) if fitting else max(sizes)))
        first, rest = cut(piece, min(room, piece[2]))
        pieces.append(first)
        if room > first[2]:
            self.gaps.append((room - first[2], pieces))
        else:
            self.close(pieces)
        return rest

    def add(self, piece: Piece) -> None:
        is_cut = piece[2] > self.capacity
        while piece[2] >= self.capacity:
            full, piece = cut(piece, self.capacity)
            self.close([full])
        while piece[2] and self.gaps and (is_cut or len(self.gaps) > WAITING):
            piece = self.fill_gap(piece)
        if piece[2]:
            k = self.capacity // piece[2]
            pieces = self.open.setdefault(k, [])
            pieces.append(piece)
            if len(pieces) == k:
                del self.open[k]
                room = self.capacity - sum(p[2] for p in pieces)
                if room:
                    self.gaps.append((room, pieces))
                else:
                    self.close(pieces)

    def finish(self) -> None:
        """Close what is left: longest first, each sequence as long as the largest power of two that the rest fills."""
        rest = [p for pieces in self.open.values() for p in pieces]
        while rest and self.gaps:
            if (piece := self.fill_gap(rest.pop()))[2]:
                rest.append(piece)
        rest = sorted((p for p in chain(rest, *(pieces for _, pieces in self.gaps))), key=lambda p: p[2])
        left = sum(p[2] for p in rest)
        while left:
            size = room = min(self.capacity, 1 << (left.bit_length() - 1))
            pieces = []
            while room:
                piece = rest.pop()
                first, piece = cut(piece, min(room, piece[2]))
                pieces.append(first)
                room -= first[2]
                if piece[2]:
                    rest.append(piece)
            self.close(pieces)
            left -= size
        self.open, self.gaps = {}, []

    def take(self) -> pa.RecordBatch:
        doc, start, length, tokens, sequence, offset, ids = zip(*self.closed) if self.closed else ((),) * 7
        self.closed = []
        return pa.RecordBatch.from_arrays(
            [*(pa.array(x, pa.int64()) for x in (doc, start, length, tokens, sequence, offset)), pa.array(ids, pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, cached_words: int = 1_500_000) -> DataFrame:
    """Pieces of all ``docs`` with their place in sequences of at most ``capacity`` tokens.

    ``capacity`` is a power of two. Each document (null text: empty) is tokenized whole
    and closed by ``end_id``. Returns per piece: doc_id, start (tokens of the document
    before it), length, doc_tokens, sequence_id, offset (in its sequence) and ids
    (unsigned 32-bit, little-endian). Repeated rows are packed as documents of their own. No
    documents give no pieces. ``cached_words`` bounds what a worker remembers, which changes only its speed.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens.of(tokenizer_path)
        bins = Bins(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*words.encode(text.as_py() or "", cached_words), end_id], "<u4")
                bins.add((doc, 0, len(ids), len(ids), ids.tobytes()))
                if len(bins.closed) > 20_000:
                    yield bins.take()
            yield bins.take()
        bins.finish()
        yield bins.take()

    return docs.select("doc_id", "text").mapInArrow(fill, SCHEMA)
