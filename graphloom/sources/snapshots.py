"""Saved label memberships of community runs.

``label_snapshots`` rows are ``(run_id, round, vertex_id, label, weight,
saved_at)``; a retry may write a row twice.  Readers here de-duplicate on the
row key and rename the vertex column to ``id`` so that the membership
operators apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.labels import DEFAULT_EPSILON, DEFAULT_THRESHOLD

ROW_KEY = ("run_id", "round", "vertex_id", "label")


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """``(run_id, round, id, label, weight)`` with repeated rows counted once.

    Nearly all rows are distinct, so looking for repeats before the shuffle would only fill
    memory with whole files.  The rows are dealt by vertex first, which also serves the
    per-vertex aggregates that follow."""
    return (
        snapshots.select(*ROW_KEY, "weight")
        .repartition("vertex_id")
        .dropDuplicates(list(ROW_KEY))
        .withColumnRenamed("vertex_id", "id")
    )


def saved_rounds(snapshots: DataFrame) -> DataFrame:
    """``(run_id, round, rank)``: the saved rounds of each run, rank 1 the latest."""
    rounds = snapshots.select("run_id", "round").distinct()
    later = rounds.select("run_id", F.col("round").alias("later"))
    return (
        rounds.join(later, "run_id")
        .groupBy("run_id", "round")
        .agg(F.count_if(F.col("later") >= F.col("round")).alias("rank"))
    )


def latest_memberships(snapshots: DataFrame) -> DataFrame:
    """``(run_id, id, label, weight)``: each run's highest saved round."""
    # One row per run.
    top = F.broadcast(snapshots.groupBy("run_id").agg(F.max("round").alias("round")))
    return snapshot_rows(snapshots.join(top, ["run_id", "round"], "left_semi")).drop("round")


def last_two_rounds(snapshots: DataFrame) -> DataFrame:
    """Distinct rows of each run's two highest saved rounds, with ``rank`` 1
    for the latest and 2 for the one before."""
    ranks = saved_rounds(snapshots).where(F.col("rank") <= 2)
    return snapshot_rows(snapshots.join(ranks.select("run_id", "round"), ["run_id", "round"], "left_semi")).join(
        ranks, ["run_id", "round"]
    )


def run_state(snapshots: DataFrame, run_id: int, round_no: int) -> DataFrame:
    """``(id, label, weight)``: distinct rows of one saved round of one run."""
    rows = snapshots.where((F.col("run_id") == F.lit(run_id)) & (F.col("round") == F.lit(round_no)))
    return snapshot_rows(rows).select("id", "label", "weight")


def validate_label_snapshots(
    snapshots: DataFrame,
    graph_vertices: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    epsilon: float = DEFAULT_EPSILON,
) -> DataFrame:
    """One row per saved ``(run_id, round)`` with its repeated rows, vertices,
    vertices whose weights do not sum to one, unbalanced vertices and
    vertices unknown to the graph."""
    keys = ["run_id", "round"]
    raw = snapshots.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    rows = snapshot_rows(snapshots)
    per_vertex = rows.groupBy(*keys, "id").agg(
        F.sum("weight").alias("total"), F.max("weight").alias("w_max"), F.min("weight").alias("w_min")
    )
    known = per_vertex.join(
        graph_vertices.select("id").withColumn("_known", F.lit(True)), "id", "left"
    )
    checks = known.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.count_if(F.abs(F.col("total") - F.lit(1.0)) > F.lit(epsilon)).alias("n_bad_sum"),
        F.count_if(F.col("w_min") < F.lit(threshold - epsilon) * F.col("w_max")).alias("n_unbalanced"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown"),
    )
    distinct_rows = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_distinct"))
    return (
        raw.join(distinct_rows, keys)
        .join(checks, keys)
        .select(
            *keys,
            "n_rows",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
            "n_vertices",
            "n_bad_sum",
            "n_unbalanced",
            "n_unknown",
        )
    )


def check_resumable(report: DataFrame, run_id: int) -> None:
    """Raise unless the run's latest saved round is a usable state: every
    vertex's weights sum to one and are balanced.  Repeated rows (retries)
    and vertices without friendship edges are tolerated; they are counted
    in the report but do not change a restart."""
    rows = report.where(F.col("run_id") == F.lit(run_id)).orderBy(F.col("round").desc()).limit(1).collect()
    if not rows:
        raise ValueError(f"run {run_id} has no saved rounds")
    r = rows[0]
    problems = {k: r[k] for k in ("n_bad_sum", "n_unbalanced") if r[k]}
    if problems:
        raise ValueError(f"run {run_id} round {r['round']} fails checks: {problems}")
