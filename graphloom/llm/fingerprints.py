"""Document fingerprints by winnowing, in DataFrame functions only.

A text's words are hashed in overlapping runs of ``gram`` words.  Of every
``window`` neighbouring hashes the smallest is kept, the rightmost one on ties,
with its position.  Two texts that share a passage of ``gram + window - 1``
words are therefore certain to keep a common hash, wherever the passage stands.

Defined cases: a null text counts as empty; a text without words has an empty
fingerprint; a text with fewer words than a gram is one gram.  Equal texts have
equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A kept gram packs 31 bits of its hash above 31 bits of its distance from the
# last possible position, so the smallest number is the rightmost smallest hash.
POSITION_BITS = 31
LAST_POSITION = (1 << POSITION_BITS) - 1
WORD_BREAK = r"[\x20\x09-\x0D]+"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def winnow(text: Column, gram: int = 5, window: int = 8) -> Column:
    """The kept grams of a text as an array of packed numbers, in text order.

    ``gram_hash`` and ``gram_position`` read a packed number."""

    def hashed(words: Column) -> Column:
        def pack(i: Column) -> Column:
            run = [F.get(words, i + j) for j in range(gram)]
            short = F.shiftrightunsigned(F.xxhash64(*run), 64 - POSITION_BITS)
            return F.shiftleft(short, POSITION_BITS) + (F.lit(LAST_POSITION) - i)

        last = F.greatest(F.size(words) - gram, F.lit(0))
        return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), pack)).otherwise(
            F.array().cast("array<bigint>")
        )

    def smallest(packed: Column, reach: int) -> Column:
        """Minimum of each window of ``reach`` numbers: two overlapping halves."""
        if reach == 1:
            return packed
        half = (reach + 1) // 2
        return _with(
            smallest(packed, half),
            lambda a: F.zip_with(
                F.slice(a, 1, F.greatest(F.size(a) - (reach - half), F.lit(0))),
                F.slice(a, reach - half + 1, F.greatest(F.size(a) - (reach - half), F.lit(0))),
                lambda x, y: F.least(x, y),
            ),
        )

    def keep(packed: Column) -> Column:
        whole = F.array_distinct(smallest(packed, window))
        return F.when(F.size(packed) < window, F.slice(F.array_sort(packed), 1, 1)).otherwise(whole)

    words = F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")
    return _with(_with(words, hashed), keep)


def gram_hash(packed: Column) -> Column:
    return F.shiftright(packed, POSITION_BITS)


def gram_position(packed: Column) -> Column:
    """0-based number of the gram's first word."""
    return F.lit(LAST_POSITION) - packed.bitwiseAND(F.lit(LAST_POSITION))


def gram_hashes(packed: Column) -> Column:
    return F.transform(packed, gram_hash)


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two fingerprints' distinct hashes, 0 to 1; two empty ones are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def with_next_text(documents: DataFrame, buckets: int | None = None) -> DataFrame:
    """(doc_id, text, next_text): each document with the text of the next one by
    ascending doc_id, the last with that of the first.  A null text becomes empty.

    The ids are cut into ranges of about equal size, so the texts are shuffled
    once and no task sorts the whole table.  Each range also gets a copy of the
    first document of the range after it.  Rows that repeat a doc_id follow each
    other in the order of their texts."""
    spark = documents.sparkSession
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.col("doc_id").cast("double").alias("x")).approxQuantile(
        "x", [i / n for i in range(1, n)], 1 / (4 * n)
    )
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<double>")
    placed = docs.withColumn(
        "range", F.coalesce(F.size(F.filter(bounds, lambda c: c <= F.col("doc_id").cast("double"))), F.lit(0))
    )
    # One row per range, of which there are at most ``n``.
    firsts = [tuple(r) for r in placed.groupBy("range").agg(F.min("doc_id")).collect() if r[1] is not None]
    firsts.sort()
    after = [(r, firsts[(i + 1) % len(firsts)][1]) for i, (r, _) in enumerate(firsts)]
    borders = spark.createDataFrame(after, "range int, doc_id bigint")
    copies = docs.join(F.broadcast(borders), "doc_id").select("doc_id", "text", "range", F.lit(1).alias("copy"))
    in_order = Window.partitionBy("range").orderBy("copy", "doc_id", "text")
    return (
        placed.withColumn("copy", F.lit(0))
        .unionByName(copies)
        .withColumn("next_text", F.lead("text").over(in_order))
        .where("copy = 0")
        .select("doc_id", "text", F.coalesce("next_text", F.lit("")).alias("next_text"))
    )


def compare_with_edits(documents: DataFrame, gram: int = 5, window: int = 8) -> DataFrame:
    """How fingerprints hold under an edit: each text, and the text whose last quarter
    gave way to the beginning of the next document.

    Returns (doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    next_fingerprint), the fingerprints as arrays of packed grams."""
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    return (
        with_next_text(documents)
        .select("doc_id", "text", "next_text", size.cast("bigint").alias("n_chars"), edited.alias("edited"))
        .select(
            "doc_id",
            "n_chars",
            "edited",
            winnow(F.col("text"), gram, window).alias("fingerprint"),
            winnow(F.col("edited"), gram, window).alias("edited_fingerprint"),
            winnow(F.col("next_text"), gram, window).alias("next_fingerprint"),
        )
    )
