"""Merkle manifest of a dataset, and proofs that a row belongs to it.

Every row is a leaf digest.  The rows of one branch (a language, say) stand in a
fixed order, and every eight neighbours become one node, level by level, until one
digest is left; the branches' digests are joined to the dataset's root in the same
way.  Who knows only the root can then check any row with a few digests beside it.

The tree is kept by content: one record per node, from its digest to its children.
Proofs are found by going down from the root.  A leaf's place, written in base
eight, says which child to follow at each level; the other children are what the
proof needs.  All leaves below a node go down together, so a level has one row per
node and the root is read once, not once per leaf.

Defined cases: a null value has a leaf text of its own, different from an empty
string; rows that are equal in everything are separate leaves beside each other;
a null branch comes first; an empty table has no root (null) and no proofs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.ranking import consecutive_rank
from graphloom.runtime import Workspace, scalar

FANOUT = 8
# Columns that a manifest adds to its rows.
PLACES = ("branch_place", "place", "depth")
ROUTE = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: str | Column) -> Column:
    """Hex SHA-256 of a row's values, each written with its length in bytes so that no two
    rows give the same text; a null value is written as ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


@dataclass
class Manifest:
    """``rows`` are the leaves with their places, ``nodes`` maps a digest to its children,
    ``branches`` holds each branch's place, depth and digest."""

    rows: DataFrame
    nodes: DataFrame
    branches: DataFrame
    root: str | None
    depth: int
    workspace: Workspace


def _depth(count: str) -> Column:
    """Levels above ``count`` leaves until one node is left."""
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(20)), lambda i: F.pow(F.lit(FANOUT), i) < F.col(count)))


def _above(place: str) -> Column:
    return F.floor(F.col(place) / FANOUT).alias("place")


def _grow(level: DataFrame, ws: Workspace) -> tuple[DataFrame, list[DataFrame]]:
    """From (tree, place, depth, digest) leaves of many trees: the digest left in each tree,
    and the nodes of every level."""
    levels, done = [], []
    for _ in range(scalar(level.agg(F.max("depth"))) or 0):
        done.append(level.where("depth = 0"))
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
        level = ws.materialize(
            level.where("depth > 0")
            .groupBy("tree", (F.col("depth") - 1).alias("depth"), _above("place"))
            .agg(children.alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256)),
            "level",
        )
        levels.append(level.select("digest", "children"))
        level = level.drop("children")
    for other in done:
        level = level.unionByName(other)
    return level.select("tree", "digest"), levels


def build_manifest(
    rows: DataFrame, branch: str = "lang", order: str = "doc_id", leaf: str = "leaf", workspace: Workspace | None = None
) -> Manifest:
    """Manifest of ``rows``, whose ``leaf`` column holds their digests.

    Leaves stand by ``order`` within their ``branch``; equal ones by digest.  Other columns
    stay with their rows."""
    ws = workspace or Workspace(rows.sparkSession, "manifest")
    ranked = ws.materialize(
        consecutive_rank(rows.drop(*PLACES), [F.col(branch), F.col(order), F.col(leaf)], "place", ws), "ranked"
    )
    sizes = ranked.groupBy(F.col(branch).alias("__branch")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("size")
    )
    branches = ws.materialize(
        consecutive_rank(sizes, [F.col("__branch")], "branch_place", ws).select(
            "__branch", "first", (F.col("branch_place") - 1).alias("branch_place"), _depth("size").alias("depth")
        ),
        "branches",
    )
    placed = ws.materialize(
        ranked.join(branches, F.col(branch).eqNullSafe(F.col("__branch")))
        .withColumn("place", F.col("place") - F.col("first"))
        .drop("__branch", "first"),
        "leaves",
    )
    leaves = placed.select(F.col("branch_place").alias("tree"), "place", "depth", F.col(leaf).alias("digest"))
    subroots, levels = _grow(leaves, ws)
    subroots = ws.materialize(subroots, "subroots")
    top = subroots.agg(F.count(F.lit(1)).alias("size")).select(_depth("size").alias("depth"))
    ends, upper = _grow(
        subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "digest").join(F.broadcast(top)), ws
    )
    nodes = leaves.limit(0).select("digest", F.array("digest").alias("children"))
    for level in levels + upper:
        nodes = nodes.unionByName(level)
    found = subroots.select(F.col("tree").alias("branch_place"), F.col("digest").alias("subroot"))
    return Manifest(
        placed,
        ws.materialize(nodes.dropDuplicates(["digest"]), "nodes"),
        ws.materialize(branches.select("branch_place", "depth").join(found, "branch_place"), "branches"),
        scalar(ends.select("digest")),
        scalar(top) or 0,
        ws,
    )


def _beside(children: str, digit: Column) -> Column:
    """What stands left and right of the child that is followed."""
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), digit), "").alias("left"),
        F.array_join(F.slice(children, digit + 2, F.lit(FANOUT)), "").alias("right"),
    )


def _descend(frontier: DataFrame, nodes: DataFrame) -> DataFrame:
    """One level down: a row of (place, digest, route) per child, other columns unchanged."""
    kept = [c for c in frontier.columns if c not in ("place", "digest", "route")]
    return (
        frontier.join(nodes, "digest")
        .select(*kept, "place", "route", "children", F.posexplode("children").alias("digit", "digest"))
        .select(
            *kept,
            (F.col("place") * FANOUT + F.col("digit")).alias("place"),
            "digest",
            F.array_append("route", _beside("children", F.col("digit"))).alias("route"),
        )
    )


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """Rows of the manifest with ``subroot``, ``root`` and ``route``: what stands left and
    right of the row's node at every level, from the leaf up to the root.

    ``requests`` are the rows of ``manifest.rows`` to prove; all by default.  Only nodes above
    them are visited."""
    ws, nodes = manifest.workspace, manifest.nodes
    rows = manifest.rows if requests is None else requests
    spark = rows.sparkSession
    frontier = spark.range(0 if manifest.root is None else 1).select(
        F.lit(0).cast("bigint").alias("place"), F.lit(manifest.root).alias("digest"), F.array().cast(ROUTE).alias("route")
    )

    def asked(below: int) -> Column:
        return F.floor(F.col("branch_place") / FANOUT**below).alias("place")

    for level in range(manifest.depth):
        frontier = _descend(frontier, nodes)
        if requests is not None:
            frontier = frontier.join(rows.select(asked(manifest.depth - level - 1)).distinct(), "place", "left_semi")
        frontier = ws.materialize(frontier, "frontier")
    frontier = (
        frontier.withColumnRenamed("place", "branch_place")
        .join(manifest.branches, "branch_place")
        .withColumn("place", F.lit(0).cast("bigint"))
    )
    # Down to the nodes just above the leaves; a branch of one leaf is that leaf.
    ready = [frontier.where("depth <= 1")]
    for _ in range((scalar(manifest.branches.agg(F.max("depth"))) or 0) - 1):
        frontier = _descend(frontier.where("depth > 1").withColumn("depth", F.col("depth") - 1), nodes)
        if requests is not None:
            above = F.floor(F.col("place") / F.pow(F.lit(FANOUT), F.col("left"))).alias("place")
            left = rows.join(frontier.select("branch_place", F.col("depth").alias("left")).distinct(), "branch_place")
            frontier = frontier.join(left.select("branch_place", above).distinct(), ["branch_place", "place"], "left_semi")
        frontier = ws.materialize(frontier, "frontier")
        ready.append(frontier.where("depth <= 1"))
    found = ready[0]
    for other in ready[1:]:
        found = found.unionByName(other)
    # Up to eight leaves below one node share its route, which is long: they are joined to it
    # together, and their own last step is added after the join.
    packed = rows.select(F.col("branch_place"), F.col("place"), F.struct(*rows.columns).alias("row"))
    runs = packed.groupBy("branch_place", _above("place")).agg(F.collect_list("row").alias("rows"))
    joined = (
        found.select("branch_place", "place", "digest", "route", "subroot", "depth")
        .join(runs, ["branch_place", "place"])
        .join(nodes, "digest", "left")
        .select("subroot", "route", "children", "depth", F.explode("rows").alias("row"))
    )
    last = _beside("children", F.pmod(F.col("row.place"), F.lit(FANOUT)).cast("int"))
    whole = F.when(F.col("depth") > 0, F.array_append("route", last)).otherwise(F.col("route"))
    return joined.select("row.*", "subroot", F.lit(manifest.root).alias("root"), F.reverse(whole).alias("route"))


def fold(leaf: str | Column, route: str | Column) -> Column:
    """The root that a leaf digest leads to along a route; the dataset's own root if and only
    if the row is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(route, start, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def route_digest(route: str | Column) -> Column:
    """One digest of all that stands beside a row, level by level from the leaf."""
    return F.sha2(F.array_join(F.transform(route, lambda s: F.concat(s["left"], s["right"])), ""), 256)
