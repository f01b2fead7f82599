"""Connected components of an edge table by alternating star rounds.

Each round first links every vertex's larger neighbours to the smallest vertex
it knows (large star), then does the same with its smaller neighbours (small
star).  Paths shorten by a constant factor per round, so a chain of n vertices
needs about log(n) rounds, and the result is one row per vertex pointing at the
smallest id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.runtime import Workspace


def connected_components(edges: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """(id, component) for every vertex of ``edges``: ``component`` is the
    smallest id that any path reaches.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; direction,
    repeats and self-loops make no difference, and an edge with a null end is
    left out.  A vertex whose only edge is a self-loop is its own component.

    The minimum per vertex is a partial aggregate joined back on the vertex, so
    a vertex that holds a third of all edges is split by the adaptive skew join
    instead of being gathered in one task.
    """
    ws = workspace or Workspace(edges.sparkSession, "components")
    pairs = edges.select("src", "dst").where("src is not null and dst is not null")
    links = ws.materialize(
        pairs.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct(),
        "links",
    )
    alone = links.where("hi = lo").select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    current = ws.materialize(links.where("hi > lo"), "star")
    before = _signature(current)
    while True:
        large = ws.materialize(_large_star(current), "large")
        small = ws.materialize(_small_star(large), "star")
        ws.drop(current)
        ws.drop(large)
        current, after = small, _signature(small)
        if after == before:
            break
        before = after
    found = current.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    roots = current.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    stars = found.unionByName(roots)
    return stars.unionByName(alone.join(stars, "id", "left_anti"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour above a vertex to the smallest vertex next to it."""
    smallest = (
        links.select(F.col("lo").alias("v"), F.col("lo").alias("m"))
        .unionByName(links.select(F.col("hi").alias("v"), F.col("lo").alias("m")))
        .groupBy("v")
        .agg(F.min("m").alias("m"))
    )
    return links.join(smallest, links["lo"] == smallest["v"]).select("hi", F.col("m").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a vertex and its neighbours below it to the smallest of them."""
    smallest = links.groupBy(F.col("hi").alias("v")).agg(F.min("lo").alias("m"))
    below = (
        links.join(smallest, links["hi"] == smallest["v"])
        .where(F.col("lo") > F.col("m"))
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    )
    return below.unionByName(smallest.select(F.col("v").alias("hi"), F.col("m").alias("lo"))).distinct()


def _signature(links: DataFrame) -> tuple:
    """Row count and two order-free hashes of the links: equal when a round changed nothing.

    The links are distinct, so none cancel out; unlike a sum, the hashes never overflow."""
    return tuple(
        links.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.xxhash64("lo", "hi"))
        ).first()
    )
