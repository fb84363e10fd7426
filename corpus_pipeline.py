"""From raw documents to packed training sequences.

Each stage reads what the one before it has kept. All but the last return the columns
of the documents table: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palmwise.llm import jaccard, language, mixing, packing, substrings
from palmwise.llm.queries import tokenizer_path
from palmwise.llm.tables import DOCUMENT_COLUMNS, read_table
from palmwise.session import new_run_dir

#: A passage of 50 words is seldom shorter.
PASSAGE_BYTES = 250


def keep_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any letter; a missing lang is filled in if the others tell how."""
    found = language.identify_languages(docs, language.fit_languages(docs)).where(F.col("text").rlike(r"\p{L}"))
    learned = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", learned)).select(DOCUMENT_COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest doc_id, a missing one last.

    Rows are told apart by doc_id and text, so different texts under one doc_id, or under none, all count.
    """
    keyed = docs.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    groups = jaccard.similar_documents(keyed.select(F.col("doc_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("doc_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")
    ids = keyed.select("doc_key", "doc_id").distinct()
    first = groups.distinct().join(ids, "doc_key").groupBy("component_id").agg(F.min(order).alias("first")).select("first.doc_key")
    return keyed.join(first, "doc_key", "left_semi").dropDuplicates(["doc_key"]).select(DOCUMENT_COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut out passages of PASSAGE_BYTES or more that repeat; documents of which nothing is left go."""
    kept = substrings.remove_repeats(docs, PASSAGE_BYTES, as_text=True).where("n_removed = 0 or trim(kept) != ''")
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept")).otherwise(F.col("text"))
    return kept.withColumn("n_chars", F.when(changed, F.char_length("kept").cast("long")).otherwise(F.col("n_chars"))).withColumn("text", text).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents so that each source's share follows the square root of its size."""
    return mixing.mix_sources(docs).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of up to 2048 tokens.

    Workers also hold what the other stages need, so they remember fewer words than when packing alone.
    """
    return packing.pack(docs, tokenizer_path(), cached_words=100_000)


STAGES = [
    ("language identification", keep_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet and read again."""
    docs, folder = read_table(spark, base_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
