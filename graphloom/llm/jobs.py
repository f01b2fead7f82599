"""Training-data jobs over the tables of a data folder.

Each job applies one operator of this package, with production settings, to a
whole table and returns one row per document, page or vector.  Large results
such as token ids are reported by their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import (
    byte_bpe,
    fingerprints,
    language_id,
    lm_scoring,
    packing,
    private_data,
    repeats,
    simhash,
    token_counts,
    url_rules,
    vector_dedup,
)
from graphloom.sources.tables import read_table

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _fold(doc_id: str = "doc_id") -> Column:
    """One of five parts of the documents, by a checksum of the id: for held-out measurement."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, IP addresses, payment cards and phone numbers in every document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = private_data.find_private_data(docs)

    def number(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("bigint").alias("n_" + kind)

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[number(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(written("pattern_spans"), 256).alias("base_sha256"),
        written("private_spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language by a model of the labelled documents outside
    one held-out fifth."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn("held_out", _fold() == 0)
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a bigram model of the documents outside one held-out fifth."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    scored = lm_scoring.score_documents(docs, docs.where(_fold() != 1))
    return scored.select(
        "doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowing fingerprints of every document and of an edited version of it, with the
    likeness of the two, to see how well fingerprints survive an edit."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    compared = fingerprints.compare_with_edits(docs).withColumns(
        {
            name: fingerprints.gram_hashes(F.col(name))
            for name in ("fingerprint", "edited_fingerprint", "next_fingerprint")
        }
    )

    def written(hashes: str) -> Column:
        return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")

    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written("fingerprint").alias("fingerprint"),
        written("edited_fingerprint").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by URL rules, following redirects and canonical links."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    return url_rules.judge_pages(pages, URL_RULES).drop("url")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine of 0.95 or more and keep one vector of each group."""
    return vector_dedup.link_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them, as counts and digests."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens and mark those too long for one training sequence."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents", "doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take passages of 13 words or more that an earlier document has out of every document,
    as counts and a digest of the words left."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
