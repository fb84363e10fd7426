"""Stages of the corpus pipeline on rows with missing or repeated keys and labels."""

import random

import corpus_pipeline
from palmwise.llm.tables import DOCUMENT_COLUMNS

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_different_texts_survive_under_one_doc_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (5, texts[3]), (None, texts[2]), (7, texts[2])]
    docs = spark.createDataFrame([(i, t, None, None, len(t)) for i, t in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(None, texts[0]), (None, texts[1]), (7, texts[2]), (5, texts[3])} and len(kept) == 4


def test_documents_without_any_label_are_kept(spark):
    docs = spark.createDataFrame([(1, "Some words", None, None, 10), (2, "é", None, None, 1), (3, "12 %", None, None, 4), (4, None, None, None, None)], DOCS)
    assert sorted((r["doc_id"], r["lang"]) for r in corpus_pipeline.keep_languages(spark, docs, "").collect()) == [(1, None), (2, None)]


def test_all_stages_run_on_odd_documents(spark, scratch):
    rng = random.Random(9)
    words = [" ".join(f"w{rng.randrange(5000)}" for _ in range(n)) for n in (300, 250, 200, 120, 90, 3000)]
    texts = [*words, words[0] + " end", words[1], None, "", "12 34", f"{words[4]} {words[3]}"]
    rows = [(i if i % 5 else None, t, ["en", "de", None][i % 3], f"s{i % 2}" if i else None, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == DOCUMENT_COLUMNS
    pieces = corpus_pipeline.run(spark, scratch)
    assert pieces.count() > 0 and pieces.where("length > 2048").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{scratch}/documents.parquet").limit(0), scratch).collect() == []


def test_passages_of_some_fifty_words_are_cut(spark):
    """The texts are made up: two share 55 words of five letters, one shares nothing."""
    rng = random.Random(4)
    passage, *own = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n)) for n in (55, 80, 90, 100)]
    docs = spark.createDataFrame([(1, f"{own[0]} {passage}", None, None, 0), (2, f"{passage} {own[1]}", None, None, 0), (3, own[2], None, None, 0)], DOCS)
    kept = {r["doc_id"]: r["text"].strip() for r in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect()}
    assert kept == {1: own[0], 2: own[1], 3: own[2]}
