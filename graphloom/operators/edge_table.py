"""Edges that are joined with changing vertex values, round after round.

Propagation and link analysis send a value along every edge in each round.  As long
as the values are small they are broadcast.  Beyond that, the edges are stored once
by the end that sends, and from then on only the values are shuffled to them, never
the edges.

A vertex with more edges than an average partition holds would make one task of such
a layout far longer than the others.  Its edges are split over several partitions and
its value is sent to each.  There are fewer such vertices than partitions, whatever
the graph's size, so the list of them is always small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.runtime import Workspace, fits_broadcast, scalar

_PART = "__part"
_PARTS = "__parts"


class EdgeTable:
    """Edges (*graph, src, dst, ...) kept for repeated joins.

    ``graph`` names columns that tell several graphs in one table apart; values then have
    them too, and only meet edges of their own graph."""

    def __init__(self, edges: DataFrame, workspace: Workspace, graph: tuple[str, ...] = ()):
        self.workspace, self.graph = workspace, graph
        self.edges = workspace.materialize(edges, "edges").persist()
        self.stored: dict[str, tuple[DataFrame, DataFrame]] = {}

    def send(self, values: DataFrame, end: str, n_rows: int | None = None, row_bytes: int = 48) -> DataFrame:
        """Every edge with the values of its ``end`` (``"src"`` or ``"dst"``), which ``values``
        has as a column of that name.

        ``n_rows`` rows of about ``row_bytes`` each are broadcast if they fit."""
        keys = [*self.graph, end]
        if n_rows is not None and fits_broadcast(n_rows, row_bytes):
            return self.edges.join(F.broadcast(values), keys)
        if end not in self.stored:
            self.stored[end] = self._store(end)
        edges, hot = self.stored[end]
        copies = F.sequence(F.lit(0), F.coalesce(_PARTS, F.lit(1)) - 1)
        sent = values.join(F.broadcast(hot), keys, "left").withColumn(_PART, F.explode(copies)).drop(_PARTS)
        return edges.join(sent, [*keys, _PART]).drop(_PART)

    def _store(self, end: str) -> tuple[DataFrame, DataFrame]:
        """The edges stored by their ``end``, and the vertices whose edges are split."""
        keys, other = [*self.graph, end], "dst" if end == "src" else "src"
        counts = self.workspace.materialize(self.edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), "edge-counts")
        n_parts = int(self.workspace.spark.conf.get("spark.sql.shuffle.partitions"))
        fair = max(1, -(-(scalar(counts.agg(F.sum("n"))) or 0) // n_parts))
        hot = self.workspace.materialize(
            counts.where(F.col("n") > fair).select(*keys, F.ceil(F.col("n") / fair).cast("int").alias(_PARTS)), "hot"
        )
        part = F.pmod(F.xxhash64(other), F.coalesce(_PARTS, F.lit(1))).cast("int")
        split = self.edges.join(F.broadcast(hot), keys, "left").withColumn(_PART, part).drop(_PARTS)
        return self.workspace.materialize_by(split, f"edges-by-{end}", *keys, _PART), hot

    def release(self) -> None:
        """Free the cached copy; the workspace owns the files."""
        self.edges.unpersist()
