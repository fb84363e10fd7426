"""Operators on documents against brute-force versions on small rows."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from palmwise.llm import jaccard, language, mixing, packing, quality, substrings

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with copies, near copies, shared passages and odd rows."""
    rng = random.Random(4)
    base = _words(rng, 300)
    texts = [" ".join(base), " ".join(base), None, "", " \n", "One two", "one TWO", "a b c d e f"]
    for i in range(40):
        copy = list(base)
        for _ in range(i % 12):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    passage = " ".join(_words(rng, 90))
    texts += [" ".join([*_words(rng, 60), passage, *_words(rng, 60)]) for _ in range(12)]
    texts += ["Ä " * 700, "é" * 450, " ".join(_words(rng, 20_000))]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[8], (9, "another text of a repeated doc_id here", None, None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_similar_documents_link_exactly_the_near_ones(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    first = defaultdict(lambda: 10**9)
    for (doc, _), x in zip(rows, label):
        first[x] = min(first[x], doc)
    expected = sorted((doc, len(s), first[x]) for (doc, _), s, x in zip(rows, sets, label))
    assert sorted(map(tuple, jaccard.similar_documents(docs).collect())) == expected
    assert sorted(map(tuple, jaccard.similar_documents(docs, region_rows=5).collect())) == expected
    assert jaccard.similar_documents(empty).collect() == []


@pytest.mark.parametrize("block", [2, 4096])
def test_near_sets_meet_even_if_their_pivot_is_far_from_both(spark, block):
    far, near = [0, 0], [-1, 2**40 - 1]
    rows = [(1, [7], far), (2, [7], near), (3, [7], near), (4, [8], far), (5, [8], near)]
    sets = spark.createDataFrame(rows, "set_id long, triples array<long>, bits array<long>")
    assert {r["set_id"]: r["region"] for r in jaccard.candidate_regions(sets).collect()} == {2: 2, 3: 2}
    triples = sets.select("set_id", F.col("triples")[0].alias("triple"), F.lit(3).alias("members"))
    links = jaccard.links_past_pivots(triples.where("set_id in (2, 3)"), triples, sets.select("set_id", "bits"), block)
    assert {tuple(sorted(r)) for r in links.collect()} == {(2, 3)}


@pytest.mark.parametrize("crowd", [substrings.CROWD_BYTES, 20_000, 0])
def test_repeats_are_removed_byte_for_byte(docs, crowd):
    length, rows = 400, docs.select("doc_id", "text").collect()
    data = [(text or "").encode() for _, text in rows]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    expected = []
    for (doc, _), d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        expected.append((doc, bytes(np.frombuffer(d, np.uint8)[~gone]), len(d), int(gone.sum()), runs))
    got = substrings.remove_repeats(docs.withColumn("kept", F.lit(1)), length, crowd=crowd).select("doc_id", "kept", "n_bytes", "n_removed", "n_spans")
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in got.collect()) == sorted(expected)


def test_strings_of_crowded_anchors_are_counted_before_the_shuffle(docs, capsys):
    substrings.remove_repeats(docs, crowd=0).explain()
    assert "keys=[string#" in (plan := capsys.readouterr().out) and "partial_count(1)" in plan.split("keys=[string#")[-1]


def test_suffix_arrays_stay_small_however_many_texts_share_a_passage(spark, monkeypatch):
    """The texts are random letters made up for the test, around one common passage."""
    rng, crowd, found = random.Random(2), 5_000, substrings.repeated_starts
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage = letters(420)
    most = substrings.SORTED_BYTES + crowd

    def bounded(segments, length):
        assert sum(map(len, segments)) <= most
        return found(segments, length)

    monkeypatch.setattr(substrings, "repeated_starts", bounded)
    docs = spark.createDataFrame([(i, letters(400) + passage + letters(400)) for i in range(1000)], "doc_id long, text string")
    removed = [r["n_removed"] for r in substrings.remove_repeats(docs, crowd=crowd).select("n_removed").collect()]
    assert len(removed) == 1000 and all(420 <= n < 440 for n in removed)


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(1)
    for letters in (b"ab", b"a\x00\xff", bytes(range(40))):
        for _ in range(60):
            data = bytes(rng.choice(letters) for _ in range(rng.randint(1, 70)))
            assert substrings.suffix_array(data, 100).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_mixing_reaches_target_shares(spark, empty):
    rows = [(i, "word " * 20, "en", "big" if i % 10 else "small", 100) for i in range(6000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), {"big": 1, "small": 1})
    found = {r["source"]: (r["n"], r["docs"]) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()}
    assert abs(found["big"][0] - 3000) < 250 and abs(found["small"][0] - 3000) < 250
    assert abs(found["small"][1] - 600 * (1 - np.exp(-5))) < 15  # documents drawn at least once at a mean of five
    assert mixing.mix_sources(empty).collect() == []
    names = ["doc", "place", "copies", "steps", "parts", "_steps", "_source"]
    clashing = spark.createDataFrame(rows[:50], DOCS).select("*", *[F.lit(n).alias(n) for n in names])
    assert {tuple(r) for r in mixing.mix_sources(clashing).select(names).collect()} == {tuple(names)}


def test_large_means_are_drawn_in_parts(spark):
    rows = [(0, "x", "en", "tiny", 1), *((i, "x" * 500, "en", None, 500) for i in range(1, 41))]
    counts = mixing.mix_sources(spark.createDataFrame(rows, DOCS), {"tiny": 1, "": 1}).groupBy("source").count().collect()
    assert abs({r["source"]: r["count"] for r in counts}["tiny"] - 10_000) < 600


def test_packing_keeps_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((doc, zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes())) for doc, t in docs.select("doc_id", "text").collect())
    pieces = packing.pack(docs.where("doc_id not in (8, 9)"), path).collect()
    whole, sequences = defaultdict(bytes), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert len(whole[p["doc_id"]]) == 4 * p["start"]
        whole[p["doc_id"]] += bytes(p["ids"])
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert {k: v for k, v in expected.items() if k[0] not in (8, 9)} == Counter((doc, zlib.crc32(ids)) for doc, ids in whole.items())
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and int(ends[-1]).bit_count() == 1
    assert packing.pack(empty, path).collect() == []


def test_documents_that_fit_a_sequence_mostly_stay_whole():
    rng = random.Random(6)
    bins, sizes = packing.Bins(2048, 0), [int(rng.lognormvariate(6, 1)) + 1 for _ in range(3000)]
    for doc, n in enumerate(sizes):
        bins.add((doc, 0, n, n, bytes(4 * n)))
    bins.finish()
    pieces = Counter(row[0] for row in bins.closed)
    assert np.mean([pieces[doc] == 1 for doc, n in enumerate(sizes) if n <= 2048]) > 0.9
    filled = Counter()
    for row in bins.closed:
        filled[row[4]] += row[2]
    assert sum(filled.values()) == sum(sizes) and sum(n != 2048 for n in filled.values()) <= 11


def test_words_are_tokenized_with_marks_that_join_the_punctuation():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordTokens(path)
    for text in ("MECLİSİ.", "\u0915\u0958.", "plain.", "one, two."):
        assert words.encode(text, 1000) == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_quality_keeps_language_and_rejects_noise(spark, empty):
    rng = random.Random(2)
    common = ["the", "of", "and", "to", "in", "is"]
    prose = [" ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh", k=6)) for _ in range(200)) for _ in range(60)]
    odd = ["Same words here. " * 60, " ".join(f"{w.upper()}!!" for w in prose[0].split()), "short", None]
    rows = [(i, t, "en", None, None) for i, t in enumerate(prose + odd)]
    table = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r for r in quality.quality_rules(table, quality.language_references(table)).collect()}
    assert all(got[i]["kept"] for i in range(60)) and not any(got[i]["kept"] for i in range(60, 64))
    assert [got[i]["base_failed"] for i in range(60, 64)] == [True, False, True, True]
    assert quality.repeated_words(b"a b c d a b c x a b".split()) == 6
    assert quality.language_references(empty) == {} and quality.quality_rules(empty, {}).collect() == []


def test_reference_words_do_not_depend_on_the_partitions(spark):
    # Rare in every document, yet the most frequent word of the table.
    texts = [(" ".join(f"{half}{i}" for i in range(999)) + " rare", "en") for half in "ab"]
    docs = spark.createDataFrame(texts * 2, "text string, lang string")
    found = [quality.language_references(docs.repartition(n), common_words=3, held_words=held)["en"] for n, held in ((1, 10**6), (4, 10**6), (4, 50))]
    assert [list(r.position) for r in found] == [[b"rare", b"a0", b"a1"]] * 3
    assert [r.words.tolist() for r in found] == [[4, 2, 2, 3992]] * 3


def test_languages_are_told_apart_on_held_out_texts(spark, data_root, empty):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_languages(table.where("doc_id % 4 != 2"))
    found = language.identify_languages(table.where("doc_id % 4 = 2 and lang is not null"), model)
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "123 %", "en", None, None)], DOCS)
    assert [(r["lang_pred"], r["score"]) for r in language.identify_languages(odd, model).collect()] == [("und", 0.0)] * 2
    assert language.identify_languages(odd, language.fit_languages(empty)).where("lang_pred = 'und'").count() == 2
