"""Greedy coverage: choose the ends that together reach the most distinct sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.edge_table import EdgeTable
from graphloom.runtime import RoundChain, Workspace


def greedy_cover(edges: DataFrame, most: int, workspace: Workspace | None = None) -> list[tuple]:
    """Up to ``most`` tuples (rank, id, sources, new sources, reached so far) in order of choice.

    Each choice is the ``dst`` with the most distinct ``src`` that no earlier choice has,
    equal numbers going to the smallest id.  Edges with a null end and self-loops don't count.

    A source is newly reached once at most.  Each round therefore subtracts only the edges
    of the sources that the last choice added, instead of counting all the others again."""
    ws = workspace or Workspace(edges.sparkSession, "coverage")
    pairs = EdgeTable(edges.select("src", "dst").where("src != dst").distinct(), ws)
    counts = pairs.edges.groupBy("dst").agg(F.count(F.lit(1)).alias("sources"))
    gains = RoundChain(ws, "gains", ws.materialize(counts.withColumn("gain", F.col("sources")), "gains"))
    chosen: list[tuple] = []
    reached = 0
    while len(chosen) < most:
        best = gains.current.where("gain > 0").orderBy(F.desc("gain"), "dst").first()
        if best is None:
            break
        reached += best["gain"]
        earlier = [c[1] for c in chosen]
        chosen.append((len(chosen) + 1, best["dst"], best["sources"], best["gain"], reached))
        if len(chosen) == most:
            break
        added = pairs.edges.where(F.col("dst") == best["dst"]).select("src")
        if earlier:
            added = added.join(pairs.edges.where(F.col("dst").isin(earlier)).select("src"), "src", "left_anti")
        lost = pairs.send(added, "src", best["gain"]).groupBy("dst").agg(F.count(F.lit(1)).alias("lost"))
        left = F.col("gain") - F.coalesce("lost", F.lit(0))
        gains.advance(gains.current.join(lost, "dst", "left").select("dst", "sources", left.alias("gain")), count=False)
    pairs.release()
    ws.close()
    return chosen
