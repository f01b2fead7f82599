"""Jobs over the directed follow graph: checks, degrees, HITS and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.operators import graph as graph_ops
from graphloom.operators import hits as hits_ops
from graphloom.operators import ranking
from graphloom.operators import sketches
from graphloom.operators.communities import community_leaders as community_leaders_of
from graphloom.operators.detection import detect_communities
from graphloom.plans.outputs import output_dir, write_run_info, write_table
from graphloom.runtime import Workspace, checkpoint_root
from graphloom.sinks import text
from graphloom.sources import follows as follow_src
from graphloom.sources import prior_scores as prior_src
from graphloom.sources.tables import read_table


def _follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follow_edges", "follower_id", "followee_id", "followed_at", "via")


def follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable follow edges ``(src, dst)``, one per row with both ids."""
    raw = read_table(spark, data_dir, "follow_edges", "follower_id", "followee_id")
    return follow_src.usable_follow_edges(raw)


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.symmetrize(follow_edges(spark, data_dir))


def validate_follow_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of the follow checks; rows with a null id go to ``null_id_rows``."""
    follows_df = _follows(spark, data_dir)
    folder = output_dir(spark, "follow-checks", out_dir)
    write_table(follow_src.null_id_rows(follows_df), folder, "null_id_rows")
    return write_table(follow_src.validate_follow_edges(follows_df), folder, "report")


def follow_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_src.follow_degrees(follow_edges(spark, data_dir))


def init_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits_ops.init_scores(follow_edges(spark, data_dir))


def _prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_scores", "account_id", "authority", "hub", "last_authority", "last_hub")


def validate_prior_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected accounts with their reason, written as the table ``rejected_scores``."""
    rejected = prior_src.rejected_prior_scores(_prior(spark, data_dir))
    return write_table(rejected, output_dir(spark, "prior-score-checks", out_dir), "rejected_scores")


def valid_prior_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_src.valid_prior_scores(_prior(spark, data_dir))


def authority_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One authority update from the valid prior hub scores, max norm."""
    return hits_ops.authority_step(follow_edges(spark, data_dir), valid_prior_scores(spark, data_dir))


def hub_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hub update from the valid prior authority scores, max norm."""
    return hits_ops.hub_step(follow_edges(spark, data_dir), valid_prior_scores(spark, data_dir))


def _normalized(spark: SparkSession, data_dir: str, norm: str) -> DataFrame:
    edges = follow_edges(spark, data_dir)
    scores = hits_ops.authority_step(edges, hits_ops.init_scores(edges), norm)
    return scores.select("id", "authority")


def normalize_sum_sqrt(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalized(spark, data_dir, "sum_sqrt")


def normalize_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalized(spark, data_dir, "max")


def normalize_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalized(spark, data_dir, "l2")


def score_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits_ops.score_deltas(valid_prior_scores(spark, data_dir))


def hits(spark: SparkSession, data_dir: str, rounds: int = 20, out_dir: str | None = None) -> DataFrame:
    """Hub and authority scores of every account after ``rounds`` rounds,
    written as the table ``scores``."""
    result = hits_ops.hits(follow_edges(spark, data_dir), max_iter=rounds)
    return write_table(result.scores, output_dir(spark, "hits", out_dir), "scores")


def hits_until_converged(
    spark: SparkSession, data_dir: str, tol: float = 1e-9, max_iter: int = 100, out_dir: str | None = None
) -> DataFrame:
    """Scores after the first round where both deltas are within ``tol``
    (or ``max_iter``); writes ``scores`` and ``run_info``."""
    result = hits_ops.hits(follow_edges(spark, data_dir), max_iter=max_iter, tol=tol)
    folder = output_dir(spark, "hits-converged", out_dir)
    write_run_info(spark, folder, result.iterations, result.converged)
    scores = write_table(result.scores, folder, "scores")
    return scores.select(
        *hits_ops.SCORE_COLUMNS,
        F.lit(result.iterations).cast("int").alias("iterations"),
        F.lit(result.converged).alias("converged"),
    )


def hits_from_prior_scores(spark: SparkSession, data_dir: str, rounds: int = 20, out_dir: str | None = None) -> DataFrame:
    """HITS restarted from the valid prior scores; only those accounts are
    scored.  Rejected accounts are written to ``rejected_scores`` first."""
    prior = _prior(spark, data_dir)
    folder = output_dir(spark, "hits-from-prior", out_dir)
    write_table(prior_src.rejected_prior_scores(prior), folder, "rejected_scores")
    edges = follow_edges(spark, data_dir)
    result = hits_ops.hits(edges, scores=prior_src.valid_prior_scores(prior), max_iter=rounds)
    return write_table(result.scores, folder, "scores")


def top_k(scores: DataFrame, column: str, k: int = 10) -> DataFrame:
    """``(rank, id, column)``: the ``k`` best accounts by the score rounded to 9
    decimals, ties to the smaller id.  The top-k is taken per partition and
    merged, so only ``k`` rows ever meet in one place before ranking."""
    order = [F.round(column, 9).desc(), F.col("id").asc()]
    best = scores.select("id", column).orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", column
    )


def top_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k(hits(spark, data_dir), "authority")


def top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k(hits(spark, data_dir), "hub")


def hub_authority_agreement(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """``(id, authority, followers, authority_rank, follower_rank, rank_gap)``
    for every account of the follow graph.

    Both ranks are average ranks, best first: authorities compared at 9
    decimals, followers as distinct follower accounts.  A large positive
    ``rank_gap`` (``follower_rank - authority_rank``) marks an account whose
    authority outranks its following, typically one followed by a few strong
    hubs; a large negative gap marks a widely followed account that the hubs
    ignore."""
    ws = Workspace(spark, "agreement")
    scores = hits_ops.hits(follow_edges(spark, data_dir), max_iter=rounds, workspace=ws).scores
    degrees = follow_src.follow_degrees(follow_edges(spark, data_dir)).select(
        "id", F.col("in_distinct").alias("followers")
    )
    joined = scores.select("id", "authority").join(degrees, "id", "left").select(
        "id", "authority", F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers")
    )
    by_authority = ranking.average_rank(joined, F.round("authority", 9), "id", "authority_rank", ws)
    both = ranking.average_rank(by_authority, F.col("followers"), "id", "follower_rank", ws)
    return both.select(
        "id", "authority", "followers", "authority_rank", "follower_rank",
        (F.col("follower_rank") - F.col("authority_rank")).alias("rank_gap"),
    )


def authority_degree_correlation(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """One row ``(n_accounts, spearman)``: the Spearman rank correlation between
    authority and follower count over all accounts (the Pearson correlation of
    their average ranks); null for fewer than two accounts or a constant rank."""
    ranks = hub_authority_agreement(spark, data_dir, rounds)
    return ranks.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_accounts"),
        F.corr("authority_rank", "follower_rank").alias("spearman"),
    )


def _export_dir(spark: SparkSession, name: str) -> str:
    import uuid

    return f"{checkpoint_root(spark)}/graphloom-export-{name}-{uuid.uuid4().hex}"


def write_edge_list(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the usable follow rows as edge-list text and return the written lines."""
    path = path or _export_dir(spark, "edge-list")
    text.write_edge_list(follow_edges(spark, data_dir), path)
    return spark.read.text(path)


def write_scores(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the HITS scores as text lines and return the written lines."""
    path = path or _export_dir(spark, "scores")
    text.write_scores(hits(spark, data_dir), path)
    return spark.read.text(path)


def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_vertex_count(follow_edges(spark, data_dir))


def approx_degree_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_degree_percentiles(follow_edges(spark, data_dir))


def follow_communities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The community job on the follow graph taken as undirected; writes
    ``memberships`` and ``run_info``."""
    ws = Workspace(spark, "follow-communities")
    arcs = ws.materialize(symmetrize_edges(spark, data_dir), "arcs")
    result = detect_communities(arcs, workspace=ws)
    folder = output_dir(spark, "follow-communities", out_dir)
    write_run_info(spark, folder, result.rounds, result.converged)
    return write_table(result.memberships, folder, "memberships")


def community_leaders(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """For every community detected on the follow graph (taken as undirected),
    its most authoritative member by HITS over the directed follow graph, and
    how many fellow members follow that leader: who a community gathers around."""
    memberships = follow_communities(spark, data_dir)
    edges = follow_edges(spark, data_dir)
    scores = hits_ops.hits(edges, max_iter=rounds).scores
    return community_leaders_of(memberships, scores, edges)


def monthly_authorities(spark: SparkSession, data_dir: str, rounds: int = 20, top: int = 10) -> DataFrame:
    """The accounts that each month's new follows make most authoritative, and the place each
    had in the month before.  Every calendar month (UTC) is a graph of its own."""
    raw = read_table(spark, data_dir, "follow_edges", "follower_id", "followee_id", "followed_at")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("followed_at") / 86400).cast("int"))
    edges = raw.select(F.trunc(day, "month").alias("month"), F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
    ws = Workspace(spark, "monthly-authorities")
    scores = hits_ops.hits_by_graph(edges, "month", rounds)
    # Ranks over all months at once, less what the months before hold: no month is sorted in one task.
    order = [F.col("month"), -F.round("authority", 9), F.col("id")]
    placed = ws.materialize(ranking.consecutive_rank(scores.drop("hub"), order, "place", ws), "ranks")
    firsts = placed.groupBy("month").agg((F.min("place") - 1).alias("before"))
    ranked = placed.join(firsts, "month").withColumn("rank", F.col("place") - F.col("before"))
    previous = ranked.select(F.add_months("month", 1).alias("month"), "id", F.col("rank").alias("previous_rank"))
    return (
        ranked.where(F.col("rank") <= top)
        .join(previous, ["month", "id"], "left")
        .select("month", F.col("rank").cast("int").alias("rank"), "id", "authority", "previous_rank")
    )


def group_authorities(spark: SparkSession, data_dir: str, rounds: int = 20, top: int = 10) -> DataFrame:
    """Whom each declared group should follow: the accounts outside it that link analysis of its
    members' follows finds most authoritative."""
    groups = read_table(spark, data_dir, "seed_groups", "group_id", "members")
    members = groups.select("group_id", F.explode("members").alias("src")).dropna().distinct()
    ws = Workspace(spark, "group-authorities")
    edges = ws.materialize(follow_edges(spark, data_dir).join(members, "src"), "edges")
    scores = hits_ops.hits_by_graph(edges, "group_id", rounds)
    followers = edges.distinct().groupBy("group_id", F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))
    outside = scores.join(followers, ["group_id", "id"]).join(
        members.withColumnRenamed("src", "id"), ["group_id", "id"], "left_anti"
    )
    # Spark keeps only each task's best rows of a group before it brings them together.
    best = Window.partitionBy("group_id").orderBy(F.round("authority", 9).desc(), "id")
    return (
        outside.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("group_id", "rank", "id", "authority", "followers")
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the follow-graph jobs return; the tests compare the jobs with it.
FOLLOW_EDGES_CTE = """
WITH edges AS (
    SELECT follower_id AS src, followee_id AS dst FROM follow_edges
    WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL
), accounts AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
), in_counts AS (
    SELECT a.id, count(e.dst)::DOUBLE AS x FROM accounts a LEFT JOIN edges e ON e.dst = a.id GROUP BY a.id
), screened AS (
    SELECT account_id, count(*) AS n_rows,
           any_value(authority) AS authority, any_value(hub) AS hub,
           any_value(last_authority) AS last_authority, any_value(last_hub) AS last_hub
    FROM (SELECT DISTINCT account_id, authority, hub, last_authority, last_hub FROM prior_scores)
    GROUP BY account_id
), reasons AS (
    SELECT *, CASE
        WHEN n_rows >= 2 THEN 'conflicting_rows'
        WHEN authority IS NULL OR hub IS NULL THEN 'null_score'
        WHEN isnan(authority) OR isnan(hub) OR isinf(authority) OR isinf(hub) THEN 'not_finite'
        WHEN authority < 0 OR hub < 0 THEN 'negative'
    END AS reason FROM screened
), valid AS (
    SELECT account_id AS id, authority, hub, last_authority, last_hub FROM reasons WHERE reason IS NULL
)
"""

SYMMETRIZE_EDGES_SQL = FOLLOW_EDGES_CTE + """
SELECT src, dst, 1 AS weight FROM edges UNION SELECT dst, src, 1 FROM edges
"""

VALIDATE_FOLLOW_EDGES_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE follower_id IS NULL OR followee_id IS NULL)::BIGINT AS n_null_id,
       count(*) FILTER (WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL)::BIGINT AS n_usable,
       count(*) FILTER (WHERE follower_id = followee_id)::BIGINT AS n_self,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM follow_edges)))::BIGINT AS n_repeated,
       (count(*) FILTER (WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT follower_id, followee_id FROM follow_edges
                                 WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL)))::BIGINT
           AS n_repeated_pairs
FROM follow_edges
"""

FOLLOW_DEGREES_SQL = FOLLOW_EDGES_CTE + """
SELECT a.id,
       (SELECT count(*) FROM edges e WHERE e.src = a.id)::BIGINT AS out_edges,
       (SELECT count(*) FROM edges e WHERE e.dst = a.id)::BIGINT AS in_edges,
       (SELECT count(DISTINCT e.dst) FROM edges e WHERE e.src = a.id)::BIGINT AS out_distinct,
       (SELECT count(DISTINCT e.src) FROM edges e WHERE e.dst = a.id)::BIGINT AS in_distinct
FROM accounts a
"""

INIT_SCORES_SQL = FOLLOW_EDGES_CTE + """
SELECT id, 1.0::DOUBLE AS authority, 1.0::DOUBLE AS hub, 1.0::DOUBLE AS last_authority, 1.0::DOUBLE AS last_hub
FROM accounts
"""

VALIDATE_PRIOR_SCORES_SQL = FOLLOW_EDGES_CTE + "SELECT account_id, reason FROM reasons WHERE reason IS NOT NULL"

SCORE_DELTAS_SQL = FOLLOW_EDGES_CTE + """
SELECT max(abs(authority - last_authority)) AS authority_delta, max(abs(hub - last_hub)) AS hub_delta FROM valid
"""

NORMALIZE_MAX_SQL = FOLLOW_EDGES_CTE + """
SELECT id, coalesce(x / nullif((SELECT max(x) FROM in_counts), 0), 0) AS authority FROM in_counts
"""

NORMALIZE_L2_SQL = FOLLOW_EDGES_CTE + """
SELECT id, coalesce(x / nullif((SELECT sqrt(sum(x * x)) FROM in_counts), 0), 0) AS authority FROM in_counts
"""

NORMALIZE_SUM_SQRT_SQL = FOLLOW_EDGES_CTE + """
SELECT id, coalesce(x / nullif((SELECT sum(sqrt(x)) FROM in_counts), 0), 0) AS authority FROM in_counts
"""

AUTHORITY_STEP_SQL = FOLLOW_EDGES_CTE + """
, raw AS (SELECT e.dst AS id, sum(v.hub) AS raw FROM edges e JOIN valid v ON v.id = e.src GROUP BY e.dst)
SELECT v.id, coalesce(r.raw / nullif((SELECT max(raw) FROM raw), 0), 0) AS authority,
       v.hub, v.last_authority, v.last_hub
FROM valid v LEFT JOIN raw r USING (id)
"""

HUB_STEP_SQL = FOLLOW_EDGES_CTE + """
, raw AS (SELECT e.src AS id, sum(v.authority) AS raw FROM edges e JOIN valid v ON v.id = e.dst GROUP BY e.src)
SELECT v.id, v.authority, coalesce(r.raw / nullif((SELECT max(raw) FROM raw), 0), 0) AS hub,
       v.last_authority, v.last_hub
FROM valid v LEFT JOIN raw r USING (id)
"""

WRITE_EDGE_LIST_SQL = FOLLOW_EDGES_CTE + "SELECT src::VARCHAR || chr(9) || dst::VARCHAR AS value FROM edges"
