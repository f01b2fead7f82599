"""Prepare the ``documents`` table for language-model training.

Four stages, each working on all that the one before kept: documents without a
recognisable language go, one document of each near-duplicate group stays,
personal data is blanked out, and the rest is packed into training sequences.
``run(spark, folder)`` returns the placed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import language_id, packing, private_data, simhash
from graphloom.runtime import Workspace

SHINGLE_WORDS = 4
MOST_DIFFERING_BITS = 4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, those that are null or hold no letter, and
    fill in the language of those that have no label.

    The model learns from the documents that carry a language label; without any
    label nothing can be told and every document with a letter stays."""
    model = language_id.train(docs.select("text", "lang"))
    return language_id.keep_identified(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.

    A document is a doc_id with its text: rows that repeat both are one, and of rows
    that repeat a doc_id alone only those go whose own text is a duplicate.  Those
    without a doc_id stay only if no other document of their group has one."""
    key = "__document"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(
        keyed.select(F.col(key).alias("doc_id"), "text"), SHINGLE_WORDS, MOST_DIFFERING_BITS
    ).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key))
    named = keyed.select("doc_id", key).distinct().join(groups.distinct(), key)
    kept = named.groupBy("component_id").agg(first.alias("first"))
    return (
        keyed.join(kept.select(F.col("first")[key].alias(key)), key, "left_semi")
        .dropDuplicates([key])
        .select(*docs.columns)
    )


def blank_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, IP addresses, payment cards and phone numbers by their kind."""
    clean = private_data.redact(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), F.col("n_chars")))
    return clean.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all documents into sequences of 2048 tokens; one row per placed piece,
    with its token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", blank_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each one's result written before the next reads it."""
    ws = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = ws.materialize(stage(spark, docs, sf_dir), name)
    ws.close(keep=(docs,))
    return docs
