"""Greedy clique cores ("rough cores") that seed community detection.

The greedy definition is sequential: visit candidate seeds (degree >= K) by
priority; an unclaimed seed A takes its unclaimed candidate neighbour B of
highest priority, grows a clique from the edge (A, B), and claims its members.

Here the same result is reached by neighbourhood.  A seed only claims itself and
its neighbours, so it can go ahead as soon as no earlier open seed reaches it or
the partner it would take; distant parts of the graph do not wait for each other.
Each round lets all such seeds claim their cliques and removes what is claimed.
No clique is grown in vain, and late rounds only work on what is left.  Each round
is a handful of joins and aggregates; no task ever holds the graph.

Clique growth from an edge (a, b) starts from the common neighbours of a and
b and repeatedly takes the smallest remaining one, dropping candidates not
adjacent to it.  Equivalently, a candidate joins when it is adjacent to every
smaller candidate that joined before it.  Pairs with a bounded candidate list
grow in one array pass; pairs with more candidates than ``max_array`` grow by
iterated joins, so no candidate list is ever capped or gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.ordering import seed_priority
from graphloom.operators.graph import degrees, oriented_edges
from graphloom.operators.ranking import consecutive_rank
from graphloom.runtime import Workspace, fits_broadcast, maybe_broadcast

DEFAULT_MIN_DEGREE = 3
# Largest common-neighbour list a pair grows in a single array pass.
DEFAULT_MAX_ARRAY = 1000


def candidates(
    arcs: DataFrame, min_degree: int = DEFAULT_MIN_DEGREE, tie_break: str = "id", deg: DataFrame | None = None
) -> DataFrame:
    """``(id, degree, priority)`` of every vertex with degree >= ``min_degree``."""
    if deg is None:
        deg = degrees(arcs)
    return deg.where(F.col("degree") >= min_degree).withColumn(
        "priority", seed_priority(F.col("degree"), F.col("id"), tie_break)
    )


def seed_candidates(
    arcs: DataFrame, min_degree: int = DEFAULT_MIN_DEGREE, tie_break: str = "id",
    workspace: Workspace | None = None,
) -> DataFrame:
    """``(id, degree, search_rank)``: core candidates in the order cores are searched."""
    cand = candidates(arcs, min_degree, tie_break)
    order = [F.col("priority")]
    ranked = consecutive_rank(cand, order, "search_rank", workspace)
    return ranked.select("id", "degree", "search_rank")


def candidate_arcs(cand: DataFrame, arcs: DataFrame) -> DataFrame:
    """``(a, pa, b, pb, b_degree)`` for arcs joining two distinct candidates."""
    ca = cand.select(F.col("id").alias("a"), F.col("priority").alias("pa"))
    cb = cand.select(F.col("id").alias("b"), F.col("priority").alias("pb"), F.col("degree").alias("b_degree"))
    return (
        arcs.where(F.col("src") != F.col("dst"))
        .select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .join(ca, "a")
        .join(cb, "b")
        .select("a", "pa", "b", "pb", "b_degree")
    )


def strongest_neighbor(
    arcs: DataFrame,
    min_degree: int = DEFAULT_MIN_DEGREE,
    tie_break: str = "id",
    claimed: DataFrame | None = None,
) -> DataFrame:
    """``(id, partner, partner_degree)``: each unclaimed candidate's unclaimed
    candidate neighbour of highest priority (highest degree, then the
    tie-break).  ``claimed`` holds the ids already claimed (column ``id``);
    by default nothing is."""
    ca = candidate_arcs(candidates(arcs, min_degree, tie_break), arcs)
    if claimed is not None:
        taken = claimed.select("id").distinct()
        ca = ca.join(taken.withColumnRenamed("id", "a"), "a", "left_anti").join(
            taken.withColumnRenamed("id", "b"), "b", "left_anti"
        )
    best = ca.groupBy("a").agg(F.min(F.struct("pb", "b", "b_degree")).alias("best"))
    return best.select(
        F.col("a").alias("id"),
        F.col("best.b").alias("partner"),
        F.col("best.b_degree").alias("partner_degree"),
    )


def common_neighbors(
    arcs: DataFrame, pairs: DataFrame, deg: DataFrame | None = None, n_pairs: int | None = None
) -> DataFrame:
    """``(a, b, neighbor)``: vertices other than a and b adjacent to both.

    Each pair scans the neighbours of its lower-degree end only and checks
    the other end by a semi-join on the arc key, so a hub never has its whole
    neighbourhood copied for every pair it belongs to.

    Callers with few pairs give their number ``n_pairs``.  The pairs are then broadcast,
    and only arcs at their ends are shuffled."""

    def small(df: DataFrame) -> DataFrame:
        return df if n_pairs is None else maybe_broadcast(df, n_pairs, 48)

    if deg is None:
        deg = degrees(arcs)
    da = deg.select(F.col("id").alias("a"), F.col("degree").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("degree").alias("db"))
    a_low = F.struct("da", "a") <= F.struct("db", "b")
    ends = (
        small(small(pairs.select("a", "b")).join(da, "a"))
        .join(db, "b")
        .select(
            "a", "b",
            F.when(a_low, F.col("a")).otherwise(F.col("b")).alias("low"),
            F.when(a_low, F.col("b")).otherwise(F.col("a")).alias("high"),
        )
    )
    around_low = arcs.select(F.col("src").alias("low"), F.col("dst").alias("neighbor"))
    around_high = arcs.select(F.col("src").alias("high"), F.col("dst").alias("neighbor"))
    if n_pairs is not None and fits_broadcast(n_pairs, 48):
        touched = pairs.select(F.explode(F.array("a", "b")).alias("high"))
        around_high = around_high.join(F.broadcast(touched), "high", "left_semi")
    return (
        small(ends).join(around_low, "low")
        .where((F.col("neighbor") != F.col("a")) & (F.col("neighbor") != F.col("b")))
        .join(around_high, ["high", "neighbor"], "left_semi")
        .select("a", "b", "neighbor")
    )


def _empty_like(column: str):
    """An empty array whose element type is that of ``column``."""
    return F.filter(F.array(column), lambda x: F.lit(False))


def _grow_in_arrays(oriented: DataFrame, cn: DataFrame) -> DataFrame:
    """Cliques ``(a, b, chosen)`` for pairs whose candidates fit in one array."""
    # Edges among each pair's candidates, found from the lower-rank endpoint.
    inner = (
        cn.join(oriented.select(F.col("u").alias("neighbor"), F.col("v").alias("other")), "neighbor")
        .join(
            cn.select("a", "b", F.col("neighbor").alias("other")),
            ["a", "b", "other"],
            "left_semi",
        )
        .select(
            "a", "b",
            F.greatest("neighbor", "other").alias("c"),
            F.least("neighbor", "other").alias("lower"),
        )
    )
    lower_lists = inner.groupBy("a", "b", "c").agg(F.collect_list("lower").alias("lower"))
    per_candidate = (
        cn.select("a", "b", F.col("neighbor").alias("c"))
        .join(lower_lists, ["a", "b", "c"], "left")
        .select("a", "b", F.struct("c", F.coalesce("lower", _empty_like("c")).alias("lower")).alias("cand"))
    )
    lists = per_candidate.groupBy("a", "b").agg(F.array_sort(F.collect_list("cand")).alias("cands"))
    chosen = F.aggregate(
        "cands",
        _empty_like("a"),
        lambda acc, x: F.when(
            F.size(F.array_intersect(x["lower"], acc)) == F.size(acc), F.array_append(acc, x["c"])
        ).otherwise(acc),
    )
    return lists.select("a", "b", chosen.alias("chosen"))


def _grow_by_rounds(
    arcs: DataFrame, cn: DataFrame, n_pairs: int, ws: Workspace
) -> DataFrame:
    """Cliques ``(a, b, chosen)`` for pairs with long candidate lists, one member per round."""
    links = arcs.select(F.col("src").alias("neighbor"), F.col("dst").alias("pick"))
    cand = ws.materialize(cn, "grow-candidates")
    picked: list[DataFrame] = []
    while True:
        pick = cand.groupBy("a", "b").agg(F.min("neighbor").alias("pick"))
        pick = ws.materialize(pick, "grow-pick")
        if pick.isEmpty():
            break
        picked.append(pick)
        nxt = (
            cand.join(maybe_broadcast(pick, n_pairs, 48), ["a", "b"])
            .where(F.col("neighbor") > F.col("pick"))
            .join(links, ["neighbor", "pick"], "left_semi")
            .select("a", "b", "neighbor")
        )
        nxt = ws.materialize(nxt, "grow-candidates")
        ws.drop(cand)
        cand = nxt
    if not picked:
        return cn.limit(0).select("a", "b", _empty_like("a").alias("chosen"))
    members = picked[0]
    for p in picked[1:]:
        members = members.unionByName(p)
    return members.groupBy("a", "b").agg(F.sort_array(F.collect_list("pick")).alias("chosen"))


def grow_cliques(
    arcs: DataFrame,
    pairs: DataFrame,
    deg: DataFrame | None = None,
    max_array: int = DEFAULT_MAX_ARRAY,
    workspace: Workspace | None = None,
    oriented: DataFrame | None = None,
    n_pairs: int | None = None,
) -> DataFrame:
    """``(a, b, members, size)``: the greedy maximal clique grown from each pair.

    Members are ascending and distinct and always include a and b.  Callers that grow
    cliques repeatedly pass the graph's ``oriented_edges``, so that they are found once, and
    ``n_pairs``, the number of pairs, so that few of them are broadcast."""
    spark = arcs.sparkSession
    ws = workspace or Workspace(spark, "cliques")
    if deg is None:
        deg = degrees(arcs)
    if oriented is None:
        oriented = oriented_edges(arcs, deg)
    pairs = pairs.select("a", "b")
    cn = ws.materialize(common_neighbors(arcs, pairs, deg, n_pairs), "common-neighbors")
    sizes = cn.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    n_large = sizes.where(F.col("n") > max_array).count()
    if n_large:
        large = ws.materialize(sizes.where(F.col("n") > max_array).select("a", "b"), "large-pairs")
        cn_small = cn.join(maybe_broadcast(large, n_large, 32), ["a", "b"], "left_anti")
        cn_large = cn.join(maybe_broadcast(large, n_large, 32), ["a", "b"], "left_semi")
        grown = _grow_in_arrays(oriented, cn_small).unionByName(
            _grow_by_rounds(arcs, cn_large, n_large, ws)
        )
    else:
        grown = _grow_in_arrays(oriented, cn)
    members = F.array_sort(F.concat(F.array("a", "b"), F.coalesce("chosen", _empty_like("a"))))
    out = pairs.join(grown, ["a", "b"], "left").select("a", "b", members.alias("members"))
    return out.withColumn("size", F.size("members").cast("bigint"))


def ready_seeds(options: DataFrame) -> DataFrame:
    """``(a, pa, b)``: open seeds whose turn has come, each with its partner.

    ``options`` holds ``(a, pa, b, pb)``, each open seed with the later candidates it
    can still take.  A seed is ready when no open seed before it reaches it or its
    best option.  The earliest open seed always is, so the rounds end."""
    reached = options.groupBy("b").agg(F.min("pa").alias("first"))
    best = options.groupBy("a", "pa").agg(F.min(F.struct("pb", "b")).alias("best"))
    return (
        best.select("a", "pa", F.col("best.b").alias("b"))
        .join(reached.select(F.col("b").alias("a")), "a", "left_anti")
        .join(reached, "b")
        .where(F.col("first") == F.col("pa"))
        .select("a", "pa", "b")
    )


def rough_cores(
    arcs: DataFrame,
    min_degree: int = DEFAULT_MIN_DEGREE,
    tie_break: str = "id",
    max_array: int = DEFAULT_MAX_ARRAY,
    workspace: Workspace | None = None,
) -> DataFrame:
    """``(core_id, members, size)``: the greedy, possibly overlapping clique cores.

    ``core_id`` is the partner B of the seed A whose clique formed the core."""
    spark = arcs.sparkSession
    ws = workspace or Workspace(spark, "cores")
    deg = ws.materialize(degrees(arcs), "degrees")
    cand = ws.materialize(candidates(arcs, min_degree, tie_break, deg), "candidates")
    # A partner is always later than its seed: an earlier unclaimed neighbour
    # would already have claimed itself.
    options = ws.materialize(
        candidate_arcs(cand, arcs).where(F.col("pa") < F.col("pb")).drop("b_degree"), "options"
    )
    oriented = ws.materialize(oriented_edges(arcs, deg), "oriented")
    grown: list[DataFrame] = []
    while True:
        seeds = ws.materialize(ready_seeds(options), "seeds")
        n_seeds = seeds.count()
        if not n_seeds:
            break
        scratch = Workspace(spark, "cliques")
        cliques = grow_cliques(arcs, seeds, deg, max_array, scratch, oriented, n_seeds).join(seeds, ["a", "b"])
        cliques = ws.materialize(cliques.select("pa", F.col("b").alias("core_id"), "members", "size"), "cores")
        scratch.close()
        grown.append(cliques)
        claims = (
            cliques.select(F.explode("members").alias("id"), "pa").groupBy("id").agg(F.min("pa").alias("claimed_at"))
        )
        # A seed is done once it or an earlier one has claimed it, and so is an option.
        left = options
        for end in ("a", "b"):
            left = (
                left.join(claims.withColumnRenamed("id", end), end, "left")
                .where(F.col("claimed_at").isNull() | (F.col("claimed_at") > F.col("pa")))
                .drop("claimed_at")
            )
        left = ws.materialize(left, "options")
        ws.drop(options)
        ws.drop(seeds)
        options = left
    for table in (deg, cand, oriented, options, seeds):
        ws.drop(table)
    if not grown:
        id_type = arcs.schema["src"].dataType.simpleString()
        return spark.createDataFrame([], f"core_id {id_type}, members array<{id_type}>, size bigint")
    return ws.together(grown).select("core_id", "members", "size")


def core_memberships(cores: DataFrame) -> DataFrame:
    """``(id, core_id)``: one row per member of each core."""
    return cores.select(F.explode("members").alias("id"), "core_id")
