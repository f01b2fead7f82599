"""Label memberships and balanced multi-label propagation.

A membership table holds one row per ``(id, label)`` with the vertex's
belonging ``weight``; a vertex's weights sum to one.  Keeping labels as rows
(not per-vertex maps) turns merging into ``groupBy().sum()`` and lets Spark
spread a vertex with very many labels over partial aggregates instead of one
in-memory map.

Weights are summed per vertex and label over all tasks first.  Only these sums
are brought together by vertex, once, for the steps that compare a vertex's labels;
the windows over them spill, so a vertex may hold any number of labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.edge_table import EdgeTable
from graphloom.runtime import maybe_broadcast

DEFAULT_THRESHOLD = 0.75
DEFAULT_EPSILON = 1e-9


def seed_labels(verts: DataFrame, cores: DataFrame) -> DataFrame:
    """Starting memberships: a vertex in n cores holds each core id at 1/n;
    a vertex in no core holds its own id at weight 1.  Only vertices of
    ``verts`` get rows; members outside it are ignored."""
    ids = verts.select("id")
    cm = (
        cores.select(F.explode("members").alias("id"), F.col("core_id").alias("label"))
        .where(F.col("id").isNotNull())
        .distinct()
        .join(ids, "id", "left_semi")
    )
    n = cm.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    in_cores = cm.join(n, "id").select("id", "label", (F.lit(1.0) / F.col("n")).alias("weight"))
    alone = ids.join(cm.select("id"), "id", "left_anti").select(
        "id", F.col("id").alias("label"), F.lit(1.0).alias("weight")
    )
    return in_cores.unionByName(alone)


def merge_labels(*memberships: DataFrame) -> DataFrame:
    """Union label sets, adding the weights of equal ``(id, label)`` pairs."""
    parts = [m.select("id", "label", "weight") for m in memberships]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return unioned.groupBy("id", "label").agg(F.sum("weight").alias("weight"))


def balance_labels(
    memberships: DataFrame, threshold: float = DEFAULT_THRESHOLD, epsilon: float = DEFAULT_EPSILON
) -> DataFrame:
    """Keep each vertex's labels with ``weight / max >= threshold - epsilon`` and
    rescale them to sum to one.  The strongest label always survives and the
    number kept is not capped.  ``epsilon`` absorbs rounding of sums taken in
    shuffle order (in doubles ``0.3 / 0.4 < 0.75``)."""
    of_vertex = Window.partitionBy("id")
    kept = (
        memberships.where(F.col("id").isNotNull())
        .select("id", "label", "weight", F.max("weight").over(of_vertex).alias("w_max"))
        .where(F.try_divide(F.col("weight"), F.col("w_max")) >= F.lit(threshold - epsilon))
    )
    return kept.select("id", "label", (F.col("weight") / F.sum("weight").over(of_vertex)).alias("weight"))


def propagate_labels(
    arcs: DataFrame | EdgeTable,
    memberships: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    epsilon: float = DEFAULT_EPSILON,
    state_rows: int | None = None,
) -> DataFrame:
    """One synchronous round: every vertex sums, per label, the weights its
    neighbours held, then balances the sums.  A vertex's own labels count only
    through a self-loop; vertices receiving nothing get no row.

    Jobs of many rounds pass their arcs as an ``EdgeTable``, which is never
    shuffled again, and ``state_rows``, the number of memberships, so that few of
    them are broadcast."""
    state = memberships.select(F.col("id").alias("src"), "label", "weight")
    if isinstance(arcs, EdgeTable):
        sent = arcs.send(state, "src", state_rows, 32)
    else:
        sent = arcs.select("src", "dst").join(state, "src")
    return _receive(sent, threshold, epsilon)


def _receive(sent: DataFrame, threshold: float, epsilon: float) -> DataFrame:
    received = sent.groupBy(F.col("dst").alias("id"), "label").agg(F.sum("weight").alias("weight"))
    return balance_labels(received, threshold, epsilon)


def propagate_to(
    arcs: EdgeTable,
    memberships: DataFrame,
    receivers: DataFrame,
    n_receivers: int,
    threshold: float = DEFAULT_THRESHOLD,
    epsilon: float = DEFAULT_EPSILON,
    state_rows: int = 0,
) -> DataFrame:
    """What ``propagate_labels`` gives for the vertices of ``receivers`` (column ``id``) alone."""
    into = arcs.send(receivers.select(F.col("id").alias("dst")), "dst", n_receivers, 32).select("src", "dst")
    state = memberships.select(F.col("id").alias("src"), "label", "weight")
    return _receive(into.join(maybe_broadcast(state, state_rows, 32), "src"), threshold, epsilon)


def changed_vertices(old: DataFrame, new: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """``(id)``: vertices whose labels or weights differ between two membership tables by more
    than the rounding of sums taken in another order."""
    before = old.select("id", "label", F.col("weight").alias("before"))
    same = F.abs(F.col("before") - F.col("weight")) <= F.lit(tolerance)
    both = new.select("id", "label", "weight").join(before, ["id", "label"], "full")
    return both.where(~F.coalesce(same, F.lit(False))).select("id").distinct()


def label_sizes(memberships: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, label, size)``: distinct vertices holding each label.

    Input rows must be distinct per ``(*keys, id, label)``."""
    return memberships.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("size"))


def min_label_sizes(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, label, size)``: the smaller size of each label present in both."""
    o = old.select(*keys, "label", F.col("size").alias("old"))
    n = new.select(*keys, "label", F.col("size").alias("new"))
    return o.join(n, [*keys, "label"]).select(*keys, "label", F.least("old", "new").alias("size"))


def size_mismatches(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Labels whose sizes differ between two size tables, a missing label counting as 0."""
    a = left.select(*keys, "label", F.col("size").alias("left_size"))
    b = right.select(*keys, "label", F.col("size").alias("right_size"))
    return a.join(b, [*keys, "label"], "full").where(
        F.coalesce("left_size", F.lit(0)) != F.coalesce("right_size", F.lit(0))
    )


def compare_label_sizes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: ``n_mismatches`` and ``is_equal`` for two label-size tables."""
    return size_mismatches(old, new).agg(F.count(F.lit(1)).alias("n_mismatches")).select(
        "n_mismatches", (F.col("n_mismatches") == 0).alias("is_equal")
    )
