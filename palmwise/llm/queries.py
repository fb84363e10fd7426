"""Corpus queries: one function per query, each taking ``(spark, base_dir)`` and running over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palmwise.llm import html_text, jaccard, language, lexical, mixing, packing, passages, prefixes, quality, substrings, vectors, warc
from palmwise.llm.tables import read_table
from palmwise.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents repeated so that each source's share follows the square root of its size."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of up to 2048 tokens."""
    pieces = packing.pack(read_table(spark, base_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    docs = read_table(spark, base_dir, "documents")
    return quality.quality_rules(docs, quality.language_references(docs))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return vectors.nearest_vectors(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page."""
    return html_text.extract_text(read_table(spark, base_dir, "pages"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, index the captures and read every record back through the index."""
    folder = new_run_dir(spark, "page-archive")
    captures = warc.write_archives(read_table(spark, base_dir, "pages"), f"{folder}/archives")
    return warc.read_captures(warc.write_index(captures, f"{folder}/index")).drop("url")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three of four documents; the rest are held out."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return jaccard.similar_documents(read_table(spark, base_dir, "documents"))


def repeated_strings_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that repeat anywhere."""
    kept = substrings.remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every sequence of first turns with its members, its place in the tree and what sharing it saves."""
    nodes, ends = prefixes.prefix_tree(turns, conversations)
    found = nodes.join(prefixes.id_list_digests(ends), prefixes.NODE, "left")
    none = F.sha2(F.lit("").cast("binary"), 256)
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical.best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four of five documents; the rest are held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0)
    model = passages.fit_quality(docs.where("not held_out"), read_table(spark, base_dir, "labels"))
    scored = passages.score_quality(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
