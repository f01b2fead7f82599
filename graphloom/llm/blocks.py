"""Bounded groups for comparing all rows that share a key.

A key may hold any number of rows, up to a large part of the table.  Its rows
are dealt into blocks by a hash, and each pair of blocks becomes one group, so
that every two rows of the key meet in some group and no group is larger than
two blocks, whatever the key's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("bucket", "block_a", "block_b")


def comparison_groups(rows: DataFrame, id_column: str, block_rows: int) -> DataFrame:
    """Add ``block``, ``block_a`` and ``block_b`` to rows that have a ``bucket``.

    Two rows of one bucket share at least one (bucket, block_a, block_b).  Rows
    of blocks i and j with i < j meet in the group (i, j), rows of one block in
    (i, i).  Buckets of one row are left out, as they have nothing to compare.
    """
    sizes = (
        rows.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("bucket_rows"))
        .where("bucket_rows > 1")
        .select("bucket", F.ceil(F.col("bucket_rows") / block_rows).cast("int").alias("blocks"))
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        rows.join(sizes, "bucket")
        .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), id_column), F.col("blocks")).cast("int"))
        .withColumn("block_b", other)
        .withColumn("block_a", F.least("block", "block_b"))
        .withColumn("block_b", F.greatest("block", "block_b"))
        .drop("blocks")
    )
