"""Consecutive 1-based ranks over a total order, computed without a global window.

A window ``ORDER BY`` with no partition would pull every row into one task.
Instead the rows are range-partitioned on the order and sorted within each
partition, where Spark's increasing ids number them; the row counts of the
partitions before (one small number per partition) are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.runtime import Workspace

_NUMBER = "__rank_number"
_PART = "__rank_partition"
_BEFORE = "__rank_before"
# An increasing id holds the partition above this many bits and the row's place below them.
_PLACE_BITS = 33


def consecutive_rank(
    df: DataFrame, order: list[Column], name: str, workspace: Workspace | None = None
) -> DataFrame:
    """Add column ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (ties broken by a unique key) for the
    ranks to be deterministic."""
    spark = df.sparkSession
    ws = workspace or Workspace(spark, "rank")
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = ws.materialize(
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_NUMBER, F.monotonically_increasing_id()),
        "ranked",
    ).withColumn(_PART, F.shiftright(_NUMBER, _PLACE_BITS))
    # One row per partition: small enough for a window in one task and a broadcast.
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        numbered.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(_PART, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(_BEFORE))
    )
    place = F.col(_NUMBER).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (
        numbered.join(F.broadcast(before), _PART)
        .withColumn(name, (F.col(_BEFORE) + place + 1).cast("bigint"))
        .drop(_PART, _NUMBER, _BEFORE)
    )


def average_rank(
    df: DataFrame, value: Column, key: str, name: str, workspace: Workspace | None = None
) -> DataFrame:
    """Add column ``name``: the 1-based rank of each row by ``value`` descending,
    rows with equal values sharing the mean of their positions (the ranks a
    Spearman correlation uses).  ``value`` must not be null; ``key`` is a unique
    column that only fixes the order of the positions inside a tie.

    The positions come from ``consecutive_rank``; each tie's first and last
    position is a partial aggregate per value, joined back on the value, so
    a value shared by a third of all rows is neither sorted nor gathered in
    one task."""
    tie = "__rank_value"
    pos = "__rank_position"
    keyed = df.withColumn(tie, value)
    ranked = consecutive_rank(keyed, [F.col(tie).desc(), F.col(key).asc()], pos, workspace)
    ties = ranked.groupBy(tie).agg(((F.min(pos) + F.max(pos)) / 2).alias(name))
    return ranked.join(ties, tie).drop(tie, pos)
