"""Follow events: the directed follow graph and its checks.

Rows are ``(follower_id, followee_id, followed_at, via)``; a null followee
marks a deleted account.  Only rows with both ids are usable edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.graph import one_row


def usable_follow_edges(follows: DataFrame) -> DataFrame:
    """``(src, dst)``: one edge per usable follow row, repeats kept."""
    return follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull()).select(
        F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")
    )


def null_id_rows(follows: DataFrame) -> DataFrame:
    """Follow rows set aside because an id is missing."""
    return follows.where(F.col("follower_id").isNull() | F.col("followee_id").isNull())


def validate_follow_edges(follows: DataFrame) -> DataFrame:
    """One row of counts: all rows, rows with a null id, usable rows,
    self-follows, exact repeats and repeated usable pairs."""
    usable = F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull()
    counts = follows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~usable).alias("n_null_id"),
        F.count_if(usable & (F.col("follower_id") == F.col("followee_id"))).alias("n_self"),
    )
    distinct_rows = follows.select("follower_id", "followee_id", "followed_at", "via").distinct().agg(
        F.count(F.lit(1)).alias("n_distinct_rows")
    )
    distinct_pairs = (
        follows.where(usable).select("follower_id", "followee_id").distinct().agg(
            F.count(F.lit(1)).alias("n_distinct_pairs")
        )
    )
    row = one_row(counts, distinct_rows, distinct_pairs)
    zero = F.lit(0).cast("bigint")
    n_rows = F.coalesce("n_rows", zero)
    n_null = F.coalesce("n_null_id", zero)
    return row.select(
        n_rows.alias("n_rows"),
        n_null.alias("n_null_id"),
        (n_rows - n_null).alias("n_usable"),
        F.coalesce("n_self", zero).alias("n_self"),
        (n_rows - F.coalesce("n_distinct_rows", zero)).alias("n_repeated"),
        (n_rows - n_null - F.coalesce("n_distinct_pairs", zero)).alias("n_repeated_pairs"),
    )


def follow_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_edges, in_edges, out_distinct, in_distinct)`` for every account
    of the usable edges ``(src, dst)``; a self-follow counts on both sides.

    Per-pair counts are taken first, so the distinct-partner counts need no
    second pass over the raw events."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("n").alias("out_edges"), F.count(F.lit(1)).alias("out_distinct")
    )
    inn = pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("n").alias("in_edges"), F.count(F.lit(1)).alias("in_distinct")
    )
    zero = F.lit(0).cast("bigint")
    return out.join(inn, "id", "full").select(
        "id",
        F.coalesce("out_edges", zero).cast("bigint").alias("out_edges"),
        F.coalesce("in_edges", zero).cast("bigint").alias("in_edges"),
        F.coalesce("out_distinct", zero).cast("bigint").alias("out_distinct"),
        F.coalesce("in_distinct", zero).cast("bigint").alias("in_distinct"),
    )
