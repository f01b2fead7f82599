"""Jobs over the friendship edge files.

Each function takes the session and the folder holding the input tables and
returns a DataFrame.  The friendship graph is always the arc table of the
loadable edge files: a file with any bad line is skipped whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import cores as core_ops
from graphloom.operators import graph as graph_ops
from graphloom.operators import labels as label_ops
from graphloom.operators.communities import community_quality, community_summary
from graphloom.operators.detection import (
    CommunityResult,
    detect_communities as run_detection,
    resume_communities as run_resume,
    start_rounds,
    with_run_info,
)
from graphloom.operators.edge_table import EdgeTable
from graphloom.operators.graph import one_row
from graphloom.plans.outputs import output_dir, write_run_info, write_table
from graphloom.runtime import Workspace
from graphloom.sources import edge_files
from graphloom.sources.snapshots import check_resumable, run_state, saved_rounds, validate_label_snapshots
from graphloom.sources.tables import read_table


def friend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friend_edge_lines", "file_name", "line_no", "line")


def friend_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct arcs ``(src, dst, weight)`` of all loadable friendship files."""
    return edge_files.load_clean_edge_files(friend_lines(spark, data_dir))


def validate_edge_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-file validation report, written as the table ``file_report``."""
    report = edge_files.validate_edge_files(friend_lines(spark, data_dir))
    return write_table(report, output_dir(spark, "edge-file-report", out_dir), "file_report")


def quarantine_edge_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every bad line with its reason, written as the table ``quarantined_lines``."""
    bad = edge_files.quarantine_edge_lines(friend_lines(spark, data_dir))
    return write_table(bad, output_dir(spark, "edge-quarantine", out_dir), "quarantined_lines")


def load_edge_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the friendship edge text files below ``folder`` as one graph.

    A file with a bad line is skipped whole and reported, without failing the job.  Writes the
    graph's distinct ``arcs`` and the returned ``file_report``: each file's lines, bad lines,
    whether it was loaded, and its own distinct arcs."""
    ws = Workspace(spark, "edge-folder")
    report, arcs = edge_files.file_arcs(ws.materialize(edge_files.read_edge_folder(spark, folder), "lines"))
    arcs = ws.materialize(arcs, "file-arcs")
    out = output_dir(spark, "edge-folder", out_dir)
    write_table(arcs.select("src", "dst", F.lit(1).alias("weight")).distinct(), out, "arcs")
    counts = arcs.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_arcs"))
    loaded = report.join(counts, "file_name", "left").select(
        "file_name", "n_lines", "n_bad", (F.col("n_bad") == 0).alias("loaded"), F.coalesce("n_arcs", F.lit(0)).alias("n_arcs")
    )
    written = write_table(loaded, out, "file_report")
    ws.close()
    return written


def load_clean_edge_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate all files, write the skipped ones and the arc table of the rest."""
    lines = friend_lines(spark, data_dir)
    folder = output_dir(spark, "friend-arcs", out_dir)
    report = write_table(edge_files.validate_edge_files(lines), folder, "file_report")
    write_table(edge_files.skipped_files(report), folder, "skipped_files")
    return write_table(edge_files.load_clean_edge_files(lines, report), folder, "arcs")


def load_edge_file(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Strictly load one friendship file; any bad line fails the job.

    Without ``file_name``, the first loadable file by name is loaded."""
    lines = friend_lines(spark, data_dir)
    if file_name is None:
        report = edge_files.validate_edge_files(lines)
        row = report.where("loadable").agg(F.min("file_name")).first()
        file_name = row[0] if row is not None else None
        if file_name is None:
            return lines.limit(0).select(
                F.lit(None).cast("bigint").alias("src"), F.lit(None).cast("bigint").alias("dst"),
                F.lit(1).alias("weight"),
            )
    return edge_files.load_edge_file(lines, file_name)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.vertices(friend_graph(spark, data_dir))


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_counts(friend_graph(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.adjacency(friend_graph(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.degrees(friend_graph(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.degree_distribution(friend_graph(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.triangle_counts(friend_graph(spark, data_dir))


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_profile(friend_graph(spark, data_dir))


def seed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return core_ops.seed_candidates(friend_graph(spark, data_dir))


def strongest_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    return core_ops.strongest_neighbor(friend_graph(spark, data_dir))


def _partner_pairs(arcs: DataFrame) -> DataFrame:
    return core_ops.strongest_neighbor(arcs).select(F.col("id").alias("a"), F.col("partner").alias("b"))


def common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    arcs = friend_graph(spark, data_dir)
    return core_ops.common_neighbors(arcs, _partner_pairs(arcs))


def grow_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "grow-cliques")
    arcs = ws.materialize(friend_graph(spark, data_dir), "arcs")
    return core_ops.grow_cliques(arcs, _partner_pairs(arcs), workspace=ws)


def _cores(spark: SparkSession, arcs: DataFrame, ws: Workspace) -> DataFrame:
    return ws.materialize(core_ops.rough_cores(arcs, workspace=ws), "cores")


def rough_cores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clique cores of the friendship graph, written as the table ``cores``."""
    ws = Workspace(spark, "rough-cores")
    arcs = ws.materialize(friend_graph(spark, data_dir), "arcs")
    cores = write_table(core_ops.rough_cores(arcs, workspace=ws), output_dir(spark, "cores", out_dir), "cores")
    ws.close()
    return cores


def core_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return core_ops.core_memberships(rough_cores(spark, data_dir))


def seed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "seed-labels")
    arcs = ws.materialize(friend_graph(spark, data_dir), "arcs")
    return label_ops.seed_labels(graph_ops.vertices(arcs), _cores(spark, arcs, ws))


def group_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-declared groups as cores ``(core_id, members)``: distinct non-null members."""
    groups = read_table(spark, data_dir, "seed_groups", "group_id", "members")
    return groups.select(
        F.col("group_id").alias("core_id"),
        F.array_distinct(F.filter(F.coalesce("members", F.array().cast("array<bigint>")), lambda x: x.isNotNull())).alias("members"),
    )


def seed_from_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    arcs = friend_graph(spark, data_dir)
    return label_ops.seed_labels(graph_ops.vertices(arcs), group_cores(spark, data_dir))


def _latest_run_round(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    snaps = read_table(spark, data_dir, "label_snapshots", "run_id", "round")
    row = snaps.groupBy("run_id").agg(F.max("round").alias("round")).orderBy(F.col("run_id").desc()).first()
    if row is None:
        raise ValueError("label_snapshots holds no saved rounds")
    return row["run_id"], row["round"]


def propagate_labels(
    spark: SparkSession, data_dir: str, run_id: int | None = None, round_no: int | None = None
) -> DataFrame:
    """One propagation round from a saved state (default: the latest round of
    the most recent run)."""
    if run_id is None or round_no is None:
        run_id, round_no = _latest_run_round(spark, data_dir)
    snaps = read_table(spark, data_dir, "label_snapshots")
    state = run_state(snaps, run_id, round_no)
    return label_ops.propagate_labels(friend_graph(spark, data_dir), state)


def propagate_rounds(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Seed from clique cores and run exactly ``rounds`` propagation rounds."""
    ws = Workspace(spark, "propagate-rounds")
    table = EdgeTable(friend_graph(spark, data_dir).select("src", "dst"), ws)
    cores = _cores(spark, table.edges, ws)
    state = ws.materialize(label_ops.seed_labels(graph_ops.vertices(table.edges), cores), "seeds")
    steps, n_rows = start_rounds(table, ws, state)
    for _ in range(rounds):
        n_rows = steps.advance(n_rows).count()
    state = steps.memberships()
    table.release()
    ws.close(keep=(state,))
    return state


def run_friend_communities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> CommunityResult:
    """The whole community job on the friendship graph.

    Skips edge files with a bad line, then writes the tables ``skipped_files``,
    ``cores``, ``memberships`` and ``run_info`` (rounds run, whether the stop
    rule fired) under ``out_dir``; the result reads the written tables."""
    lines = friend_lines(spark, data_dir)
    folder = output_dir(spark, "communities", out_dir)
    report = edge_files.validate_edge_files(lines)
    write_table(edge_files.skipped_files(report), folder, "skipped_files")
    result = run_detection(edge_files.load_clean_edge_files(lines, report))
    return write_result(spark, result, folder)


def write_result(spark: SparkSession, result: CommunityResult, folder: str) -> CommunityResult:
    """Write a community run's tables under ``folder`` and return them read back."""
    memberships = write_table(result.memberships, folder, "memberships")
    cores = None if result.cores is None else write_table(result.cores, folder, "cores")
    write_run_info(spark, folder, result.rounds, result.converged)
    return CommunityResult(memberships, cores, result.rounds, result.converged)


def detect_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_friend_communities(spark, data_dir).memberships


def community_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: graph size, core count, rounds, stop flag and community counts."""
    arcs = friend_graph(spark, data_dir)
    result = run_detection(arcs)
    size = graph_ops.graph_counts(arcs)
    n_cores = result.cores.agg(F.count(F.lit(1)).alias("n_cores"))
    summary = community_summary(result.memberships)
    row = one_row(size, n_cores, summary)
    return row.select(
        "n_arcs", "n_vertices", F.coalesce("n_cores", F.lit(0).cast("bigint")).alias("n_cores"),
        F.lit(result.rounds).cast("int").alias("rounds"),
        F.lit(result.converged).alias("converged"),
        "n_dominant", "n_large", "n_labels",
    )


def detected_community_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conductance and internal edge density of every community the full job
    detects on the friendship graph, measured on that same graph: the check
    that freshly detected communities are denser inside than across."""
    # The arcs are written once and read by both the detection and the
    # measure; the detection keeps its own workspace, which it clears.
    arcs = Workspace(spark, "detected-quality").materialize(
        edge_files.load_clean_edge_files(friend_lines(spark, data_dir)), "arcs"
    )
    result = run_detection(arcs)
    return community_quality(result.memberships, arcs)


def communities_from_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community detection seeded from user-declared groups."""
    arcs = friend_graph(spark, data_dir)
    seeds = label_ops.seed_labels(graph_ops.vertices(arcs), group_cores(spark, data_dir))
    return with_run_info(run_detection(arcs, seeds=seeds))


def resume_communities(spark: SparkSession, data_dir: str, run_id: int | None = None, check: bool = True) -> DataFrame:
    """Carry a saved run on from its last two rounds to the stop rule.

    Default: the most recent run.  With ``check`` (the default), the run's
    latest round must pass the snapshot checks first."""
    snaps = read_table(spark, data_dir, "label_snapshots")
    if run_id is None:
        run_id, _ = _latest_run_round(spark, data_dir)
    ranks = saved_rounds(snaps.where(F.col("run_id") == F.lit(run_id))).where(F.col("rank") <= 2).collect()
    by_rank = {r["rank"]: r["round"] for r in ranks}
    if 1 not in by_rank or 2 not in by_rank:
        raise ValueError(f"run {run_id} needs two saved rounds to resume")
    ws = Workspace(spark, "resume-graph")
    # The check and the rounds both read the graph, so its files are only parsed once.
    arcs = ws.materialize(friend_graph(spark, data_dir), "arcs")
    if check:
        latest = snaps.where((F.col("run_id") == F.lit(run_id)) & (F.col("round") == F.lit(by_rank[1])))
        check_resumable(validate_label_snapshots(latest, graph_ops.vertices(arcs)), run_id)
    result = run_resume(
        arcs, run_state(snaps, run_id, by_rank[2]), run_state(snaps, run_id, by_rank[1]), by_rank[1]
    )
    result = write_result(spark, result, output_dir(spark, "resumed-communities", None))
    ws.close()
    return with_run_info(result, "last_round")


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = read_table(spark, data_dir, "label_snapshots")
    return validate_label_snapshots(snaps, graph_ops.vertices(friend_graph(spark, data_dir)))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the friendship-graph jobs return; the tests compare the jobs with it.
FRIENDSHIP_ARCS_CTE = r"""
WITH split_lines AS (
    SELECT file_name, line_no, line, string_split(line, chr(9)) AS f FROM friend_edge_lines
), checked_lines AS (
    SELECT *, CASE
        WHEN line IS NULL OR regexp_full_match(line, '\s*') THEN 'blank'
        WHEN len(f) < 2 THEN 'too_few_fields'
        WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')) THEN 'not_integer'
        WHEN TRY_CAST(f[1] AS BIGINT) IS NULL OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'out_of_range'
    END AS reason
    FROM split_lines
), loadable_files AS (
    SELECT file_name FROM checked_lines GROUP BY file_name HAVING count(reason) = 0
), good_edges AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS a, TRY_CAST(f[2] AS BIGINT) AS b
    FROM checked_lines WHERE file_name IN (SELECT file_name FROM loadable_files)
), arcs AS (
    SELECT a AS src, b AS dst FROM good_edges UNION SELECT b AS src, a AS dst FROM good_edges
), degrees AS (
    SELECT src AS id, count(*) AS degree FROM arcs GROUP BY src
), oriented AS (
    SELECT x.src AS u, x.dst AS v FROM arcs x
    JOIN degrees ds ON ds.id = x.src JOIN degrees dd ON dd.id = x.dst
    WHERE x.src <> x.dst AND (ds.degree < dd.degree OR (ds.degree = dd.degree AND x.src < x.dst))
), triangles AS (
    SELECT e1.u, e1.v, e2.v AS w FROM oriented e1
    JOIN oriented e2 ON e2.u = e1.v
    JOIN oriented e3 ON e3.u = e1.u AND e3.v = e2.v
), candidates AS (
    SELECT id, degree FROM degrees WHERE degree >= 3
), partners AS (
    SELECT a.id AS id, arg_min(b.id, (-b.degree, b.id)) AS partner, arg_min(b.degree, (-b.degree, b.id)) AS partner_degree
    FROM arcs x JOIN candidates a ON a.id = x.src JOIN candidates b ON b.id = x.dst
    WHERE x.src <> x.dst GROUP BY a.id
)
"""

LOAD_CLEAN_EDGE_FILES_SQL = FRIENDSHIP_ARCS_CTE + "SELECT src, dst, 1 AS weight FROM arcs"

VALIDATE_EDGE_FILES_SQL = FRIENDSHIP_ARCS_CTE + """
SELECT file_name, count(*) AS n_lines, count(reason) AS n_bad,
       min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line_no,
       arg_min(line, line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line,
       count(reason) = 0 AS loadable
FROM checked_lines GROUP BY file_name
"""

QUARANTINE_EDGE_LINES_SQL = FRIENDSHIP_ARCS_CTE + """
SELECT file_name, line_no, line, reason FROM checked_lines WHERE reason IS NOT NULL
"""

GRAPH_VERTICES_SQL = FRIENDSHIP_ARCS_CTE + "SELECT DISTINCT src AS id, src AS label FROM arcs"

GRAPH_COUNTS_SQL = FRIENDSHIP_ARCS_CTE + """
SELECT count(*)::BIGINT AS n_arcs, count(DISTINCT src)::BIGINT AS n_vertices FROM arcs
"""

ADJACENCY_LISTS_SQL = FRIENDSHIP_ARCS_CTE + """
SELECT src AS id, list_sort(list(dst)) AS neighbors FROM arcs GROUP BY src
"""

VERTEX_DEGREES_SQL = FRIENDSHIP_ARCS_CTE + "SELECT id, degree FROM degrees"

DEGREE_DISTRIBUTION_SQL = FRIENDSHIP_ARCS_CTE + """
SELECT degree, count(*) AS n_vertices FROM degrees GROUP BY degree
"""

TRIANGLE_COUNTS_SQL = FRIENDSHIP_ARCS_CTE + """
, per_vertex AS (
    SELECT id, count(*) AS n FROM (SELECT u AS id FROM triangles UNION ALL SELECT v FROM triangles
                                   UNION ALL SELECT w FROM triangles) GROUP BY id
)
SELECT d.id, coalesce(p.n, 0)::BIGINT AS triangles FROM degrees d LEFT JOIN per_vertex p ON p.id = d.id
"""

GRAPH_PROFILE_SQL = FRIENDSHIP_ARCS_CTE + """
SELECT (SELECT count(*) FROM degrees)::BIGINT AS n_vertices,
       (SELECT count(*) FROM arcs)::BIGINT AS n_arcs,
       (SELECT count(*) FROM arcs WHERE src = dst)::BIGINT AS n_self_loops,
       coalesce((SELECT max(degree) FROM degrees), 0)::BIGINT AS max_degree,
       (SELECT count(*) FROM arcs)::DOUBLE / nullif((SELECT count(*) FROM degrees), 0) AS mean_degree,
       (SELECT count(*) FROM triangles)::BIGINT AS n_triangles
"""

SEED_CANDIDATES_SQL = FRIENDSHIP_ARCS_CTE + """
SELECT id, degree, row_number() OVER (ORDER BY degree DESC, id) AS search_rank FROM candidates
"""

STRONGEST_NEIGHBOR_SQL = FRIENDSHIP_ARCS_CTE + "SELECT id, partner, partner_degree FROM partners"

COMMON_NEIGHBORS_SQL = FRIENDSHIP_ARCS_CTE + """
SELECT p.id AS a, p.partner AS b, x.dst AS neighbor
FROM partners p JOIN arcs x ON x.src = p.id
JOIN arcs y ON y.src = p.partner AND y.dst = x.dst
WHERE x.dst <> p.id AND x.dst <> p.partner
"""

SEED_FROM_GROUPS_SQL = FRIENDSHIP_ARCS_CTE + """
, members AS (
    SELECT DISTINCT g.group_id, m.id
    FROM seed_groups g, unnest(g.members) AS m(id)
    WHERE m.id IS NOT NULL AND m.id IN (SELECT id FROM degrees)
), counts AS (SELECT id, count(*) AS n FROM members GROUP BY id)
SELECT m.id, m.group_id AS label, 1.0 / c.n AS weight FROM members m JOIN counts c USING (id)
UNION ALL
SELECT id, id AS label, 1.0 AS weight FROM degrees WHERE id NOT IN (SELECT id FROM counts)
"""

COMMUNITY_QUALITY_SQL = FRIENDSHIP_ARCS_CTE + """
, rows AS (
    SELECT DISTINCT run_id, round, vertex_id AS id, label FROM label_snapshots
), latest AS (
    SELECT r.run_id, r.id, r.label FROM rows r
    JOIN (SELECT run_id, max(round) AS round FROM label_snapshots GROUP BY run_id) t USING (run_id, round)
), links AS (
    SELECT src, dst FROM arcs WHERE src <> dst
), touched AS (
    SELECT m.run_id, m.label, (o.id IS NOT NULL) AS inside
    FROM links x JOIN latest m ON m.id = x.src
    LEFT JOIN latest o ON o.run_id = m.run_id AND o.label = m.label AND o.id = x.dst
), per_label AS (
    SELECT run_id, label, count(*) AS volume, count(*) FILTER (WHERE inside) AS inner_arcs
    FROM touched GROUP BY run_id, label
), sizes AS (
    SELECT run_id, label, count(*) AS size FROM latest GROUP BY run_id, label
)
SELECT s.run_id, s.label, s.size::BIGINT AS size,
       (coalesce(p.inner_arcs, 0) // 2)::BIGINT AS internal_edges,
       (coalesce(p.volume, 0) - coalesce(p.inner_arcs, 0))::BIGINT AS cut_arcs,
       coalesce(p.volume, 0)::BIGINT AS volume,
       (coalesce(p.inner_arcs, 0) // 2)::DOUBLE / nullif(s.size * (s.size - 1) / 2.0, 0) AS density,
       (coalesce(p.volume, 0) - coalesce(p.inner_arcs, 0))::DOUBLE
           / nullif(least(coalesce(p.volume, 0), (SELECT count(*) FROM links) - coalesce(p.volume, 0)), 0)
           AS conductance
FROM sizes s LEFT JOIN per_label p USING (run_id, label)
"""
