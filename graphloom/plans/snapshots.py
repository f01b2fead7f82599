"""Jobs over saved label memberships of community runs.

Most reports look at each run's highest saved round; the size checks compare
the last two rounds, as the propagation stop rule does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import communities as com
from graphloom.operators import labels as label_ops
from graphloom.plans.friendship import friend_graph
from graphloom.runtime import Workspace
from graphloom.sources.snapshots import last_two_rounds, latest_memberships, snapshot_rows
from graphloom.sources.tables import read_table


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_snapshots", "run_id", "round", "vertex_id", "label", "weight")


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_memberships(_snapshots(spark, data_dir))


def label_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = snapshot_rows(_snapshots(spark, data_dir))
    return label_ops.label_sizes(rows, "run_id", "round")


def _last_two_sizes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = last_two_rounds(_snapshots(spark, data_dir))
    sizes = label_ops.label_sizes(rows, "run_id", "rank")
    newer = sizes.where(F.col("rank") == 1).drop("rank")
    older = sizes.where(F.col("rank") == 2).drop("rank")
    return older, newer


def min_label_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    older, newer = _last_two_sizes(spark, data_dir)
    return label_ops.min_label_sizes(older, newer, "run_id")


def compare_label_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: labels whose sizes differ between the last two saved rounds."""
    older, newer = _last_two_sizes(spark, data_dir)
    runs = _snapshots(spark, data_dir).select("run_id").distinct()
    mismatches = label_ops.size_mismatches(older, newer, "run_id").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return runs.join(mismatches, "run_id", "left").select(
        "run_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_mismatches"),
        (F.coalesce("n", F.lit(0)) == 0).alias("is_equal"),
    )


def merge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final memberships of all saved runs merged into one label set per vertex."""
    return label_ops.merge_labels(_latest(spark, data_dir).select("id", "label", "weight"))


def balance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_ops.balance_labels(merge_labels(spark, data_dir))


def dominant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.dominant_labels(_latest(spark, data_dir), "run_id")


def community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.community_sizes(_latest(spark, data_dir), "run_id")


def large_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.large_communities(community_sizes(spark, data_dir))


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.community_summary(_latest(spark, data_dir), "run_id")


def community_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.community_members(_latest(spark, data_dir), "run_id")


def drop_nested_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.drop_nested_communities(_latest(spark, data_dir), "run_id")


def overlapping_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.overlapping_vertices(_latest(spark, data_dir), "run_id")


def community_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.community_overlaps(_latest(spark, data_dir), "run_id")


def vertex_label_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.vertex_label_maps(_latest(spark, data_dir), "run_id")


def label_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, how much the last two saved rounds disagree on each vertex's
    dominant label: ``(run_id, n_both, n_changed, n_only_older, n_only_newer,
    changed_fraction)``.  A run whose sizes already agree (the stop rule) can
    still move many vertices between labels; this shows how settled it is.
    Runs with a single saved round compare it with nothing (all rows new)."""
    rows = last_two_rounds(_snapshots(spark, data_dir))
    dominant = com.dominant_labels(rows.drop("round"), "run_id", "rank")
    newer = dominant.where(F.col("rank") == 1).select("run_id", "id", F.col("label").alias("new_label"))
    older = dominant.where(F.col("rank") == 2).select("run_id", "id", F.col("label").alias("old_label"))
    both = F.col("old_label").isNotNull() & F.col("new_label").isNotNull()
    counts = older.join(newer, ["run_id", "id"], "full").groupBy("run_id").agg(
        F.count_if(both).cast("bigint").alias("n_both"),
        F.count_if(both & (F.col("old_label") != F.col("new_label"))).cast("bigint").alias("n_changed"),
        F.count_if(F.col("new_label").isNull()).cast("bigint").alias("n_only_older"),
        F.count_if(F.col("old_label").isNull()).cast("bigint").alias("n_only_newer"),
    )
    return counts.select(
        "*", F.try_divide(F.col("n_changed").cast("double"), F.nullif("n_both", F.lit(0)).cast("double")).alias("changed_fraction")
    )


def community_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conductance and internal edge density of every community in each run's
    latest saved round, measured on the friendship graph: a way to judge
    detected communities when there is no ground truth to compare with."""
    # The memberships feed three sides of the measure; written once, the
    # snapshot table is read and de-duplicated once.
    latest = Workspace(spark, "community-quality").materialize(_latest(spark, data_dir), "memberships")
    return com.community_quality(latest, friend_graph(spark, data_dir), "run_id")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the snapshot jobs return; the tests compare the jobs with it.
SNAPSHOT_ROWS_CTE = """
WITH rows AS (
    SELECT DISTINCT ON (run_id, round, vertex_id, label) run_id, round, vertex_id AS id, label, weight
    FROM label_snapshots
), latest AS (
    SELECT r.run_id, r.id, r.label, r.weight FROM rows r
    JOIN (SELECT run_id, max(round) AS round FROM label_snapshots GROUP BY run_id) t USING (run_id, round)
), ranked_rounds AS (
    SELECT run_id, round, row_number() OVER (PARTITION BY run_id ORDER BY round DESC) AS rank
    FROM (SELECT DISTINCT run_id, round FROM label_snapshots)
), sizes AS (
    SELECT run_id, round, label, count(*) AS size FROM rows GROUP BY ALL
), newer AS (
    SELECT s.run_id, s.label, s.size FROM sizes s JOIN ranked_rounds r USING (run_id, round) WHERE r.rank = 1
), older AS (
    SELECT s.run_id, s.label, s.size FROM sizes s JOIN ranked_rounds r USING (run_id, round) WHERE r.rank = 2
), dominant AS (
    SELECT run_id, id, arg_min(label, (-round(weight, 9), label)) AS label,
           arg_min(weight, (-round(weight, 9), label)) AS weight
    FROM latest GROUP BY run_id, id
), community_sizes AS (
    SELECT run_id, label, count(*) AS size FROM dominant GROUP BY run_id, label
)
"""

LABEL_SIZES_SQL = SNAPSHOT_ROWS_CTE + "SELECT run_id, round, label, size FROM sizes"

MIN_LABEL_SIZES_SQL = SNAPSHOT_ROWS_CTE + """
SELECT o.run_id, o.label, least(o.size, n.size) AS size FROM older o JOIN newer n USING (run_id, label)
"""

COMPARE_LABEL_SIZES_SQL = SNAPSHOT_ROWS_CTE + """
, diffs AS (
    SELECT coalesce(o.run_id, n.run_id) AS run_id, coalesce(o.size, 0) <> coalesce(n.size, 0) AS differs
    FROM older o FULL JOIN newer n USING (run_id, label)
)
SELECT r.run_id, count(*) FILTER (WHERE d.differs)::BIGINT AS n_mismatches,
       count(*) FILTER (WHERE d.differs) = 0 AS is_equal
FROM (SELECT DISTINCT run_id FROM label_snapshots) r LEFT JOIN diffs d USING (run_id) GROUP BY r.run_id
"""

MERGE_LABELS_SQL = SNAPSHOT_ROWS_CTE + "SELECT id, label, sum(weight) AS weight FROM latest GROUP BY id, label"

BALANCE_LABELS_SQL = SNAPSHOT_ROWS_CTE + """
, merged AS (SELECT id, label, sum(weight) AS weight FROM latest GROUP BY id, label)
, kept AS (
    SELECT m.* FROM merged m JOIN (SELECT id, max(weight) AS w_max FROM merged GROUP BY id) t USING (id)
    WHERE m.weight / t.w_max >= 0.75 - 1e-9
)
SELECT k.id, k.label, k.weight / t.total AS weight
FROM kept k JOIN (SELECT id, sum(weight) AS total FROM kept GROUP BY id) t USING (id)
"""

DOMINANT_LABELS_SQL = SNAPSHOT_ROWS_CTE + "SELECT run_id, id, label, weight FROM dominant"

COMMUNITY_SIZES_SQL = SNAPSHOT_ROWS_CTE + "SELECT run_id, label, size FROM community_sizes"

LARGE_COMMUNITIES_SQL = SNAPSHOT_ROWS_CTE + "SELECT run_id, label, size FROM community_sizes WHERE size >= 3"

COMMUNITY_SUMMARY_SQL = SNAPSHOT_ROWS_CTE + """
SELECT c.run_id, c.n_dominant, c.n_large, l.n_labels FROM (
    SELECT run_id, count(*)::BIGINT AS n_dominant, count(*) FILTER (WHERE size >= 3)::BIGINT AS n_large
    FROM community_sizes GROUP BY run_id
) c JOIN (SELECT run_id, count(DISTINCT label)::BIGINT AS n_labels FROM latest GROUP BY run_id) l USING (run_id)
"""

COMMUNITY_MEMBERS_SQL = SNAPSHOT_ROWS_CTE + """
SELECT run_id, label, list_sort(list(id)) AS members, count(*)::BIGINT AS size FROM latest GROUP BY run_id, label
"""

OVERLAPPING_VERTICES_SQL = SNAPSHOT_ROWS_CTE + """
SELECT run_id, id, count(*)::BIGINT AS n_labels, list_sort(list(label)) AS labels
FROM latest GROUP BY run_id, id HAVING count(*) >= 2
"""

COMMUNITY_OVERLAPS_SQL = SNAPSHOT_ROWS_CTE + """
SELECT a.run_id, a.label AS label_a, b.label AS label_b, count(*)::BIGINT AS shared
FROM latest a JOIN latest b ON a.run_id = b.run_id AND a.id = b.id AND a.label < b.label
GROUP BY ALL
"""

LABEL_CHURN_SQL = SNAPSHOT_ROWS_CTE + """
, last_two AS (
    SELECT r.run_id, k.rank, r.id, r.label, r.weight FROM rows r
    JOIN ranked_rounds k USING (run_id, round) WHERE k.rank <= 2
), dominant_two AS (
    SELECT run_id, rank, id, arg_min(label, (-round(weight, 9), label)) AS label
    FROM last_two GROUP BY run_id, rank, id
), paired AS (
    SELECT coalesce(o.run_id, n.run_id) AS run_id, o.label AS old_label, n.label AS new_label
    FROM (SELECT * FROM dominant_two WHERE rank = 2) o
    FULL JOIN (SELECT * FROM dominant_two WHERE rank = 1) n USING (run_id, id)
)
SELECT run_id,
       count(*) FILTER (WHERE old_label IS NOT NULL AND new_label IS NOT NULL)::BIGINT AS n_both,
       count(*) FILTER (WHERE old_label IS NOT NULL AND new_label IS NOT NULL AND old_label <> new_label)::BIGINT AS n_changed,
       count(*) FILTER (WHERE new_label IS NULL)::BIGINT AS n_only_older,
       count(*) FILTER (WHERE old_label IS NULL)::BIGINT AS n_only_newer,
       (count(*) FILTER (WHERE old_label IS NOT NULL AND new_label IS NOT NULL AND old_label <> new_label))::DOUBLE
           / nullif(count(*) FILTER (WHERE old_label IS NOT NULL AND new_label IS NOT NULL), 0) AS changed_fraction
FROM paired GROUP BY run_id
"""
