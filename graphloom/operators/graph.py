"""Graph construction and profiling over edge DataFrames.

An undirected graph is held as an *arc* table ``(src, dst, weight)`` with both
directions of every edge and one arc for a self-loop.  Every operator here is a
join or an aggregate, so skewed vertices (a hub adjacent to a few percent of
all edges) are handled by partial aggregation and adaptive skew-join splitting
rather than landing in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def symmetrize(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct arcs ``(src, dst, weight=1)`` in both directions of every edge.

    Rows with a null endpoint are left out; a self-loop yields one arc.  The
    explode and the de-duplication happen in one shuffle, with duplicates
    removed map-side first."""
    a, b = F.col(src), F.col(dst)
    both = F.array(
        F.struct(a.alias("src"), b.alias("dst")),
        F.struct(b.alias("src"), a.alias("dst")),
    )
    return (
        edges.where(a.isNotNull() & b.isNotNull())
        .select(F.inline(both))
        .distinct()
        .withColumn("weight", F.lit(1))
    )


def vertices(arcs: DataFrame) -> DataFrame:
    """Distinct vertices ``(id, label)``, each labelled with its own id.

    Arcs are symmetric, so every endpoint occurs as a source."""
    return arcs.select(F.col("src").alias("id")).distinct().select("id", F.col("id").alias("label"))


def graph_counts(arcs: DataFrame) -> DataFrame:
    """One row: ``n_arcs`` (an edge counts twice, a self-loop once) and ``n_vertices``."""
    return arcs.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_arcs"),
        F.count_distinct("src").cast("bigint").alias("n_vertices"),
    )


def degrees(arcs: DataFrame) -> DataFrame:
    """``(id, degree)``: distinct arcs leaving each vertex; a self-loop adds one."""
    return arcs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def adjacency(arcs: DataFrame) -> DataFrame:
    """``(id, neighbors)``: each vertex's distinct neighbours in ascending order."""
    return arcs.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors")
    )


def degree_distribution(arcs: DataFrame) -> DataFrame:
    """``(degree, n_vertices)``: how many vertices have each degree."""
    return degrees(arcs).groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def oriented_edges(arcs: DataFrame, deg: DataFrame | None = None) -> DataFrame:
    """Each non-loop edge once, ``(u, v)``, pointing from the endpoint of lower
    ``(degree, id)`` rank to the higher one.

    Every vertex then has at most about ``sqrt(2 * edges)`` out-edges, which is
    what keeps wedge enumeration bounded around a hub: the hub's edges point
    into it, so it starts almost no wedges."""
    if deg is None:
        deg = degrees(arcs)
    du = deg.select(F.col("id").alias("src"), F.col("degree").alias("du"))
    dv = deg.select(F.col("id").alias("dst"), F.col("degree").alias("dv"))
    return (
        arcs.where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .join(du, "src")
        .join(dv, "dst")
        .where(F.struct("du", "src") < F.struct("dv", "dst"))
        .select(F.col("src").alias("u"), F.col("dst").alias("v"))
    )


def triangles(arcs: DataFrame, deg: DataFrame | None = None) -> DataFrame:
    """Each triangle of three distinct vertices once, as ``(u, v, w)`` in rank order."""
    e = oriented_edges(arcs, deg)
    first = e.select("u", F.col("v").alias("mid"))
    second = e.select(F.col("u").alias("mid"), F.col("v").alias("w"))
    closing = e.select(F.col("u").alias("u"), F.col("v").alias("w"))
    wedges = first.join(second, "mid")
    return wedges.join(closing, ["u", "w"], "left_semi").select("u", F.col("mid").alias("v"), "w")


def triangle_counts(arcs: DataFrame) -> DataFrame:
    """``(id, triangles)`` for every vertex, zero for vertices in no triangle."""
    tri = triangles(arcs)
    per_vertex = (
        tri.select(F.explode(F.array("u", "v", "w")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return (
        vertices(arcs)
        .select("id")
        .join(per_vertex, "id", "left")
        .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
    )


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into a single row.

    Each part is padded with nulls for the other parts' columns, the parts are
    unioned, and ``max`` picks each column's one non-null value: no join of
    one-row tables is needed."""
    columns: list[tuple[str, str]] = []
    for p in parts:
        columns.extend((f.name, f.dataType.simpleString()) for f in p.schema.fields)
    padded = []
    for p in parts:
        own = set(p.columns)
        padded.append(
            p.select(*[F.col(n) if n in own else F.lit(None).cast(t).alias(n) for n, t in columns])
        )
    unioned = reduce(DataFrame.unionByName, padded)
    return unioned.agg(*[F.max(n).alias(n) for n, _ in columns])


def graph_profile(arcs: DataFrame) -> DataFrame:
    """One row: vertex, arc, self-loop and triangle counts, and degree extremes."""
    deg = degrees(arcs)
    size = deg.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_vertices"),
        F.sum("degree").cast("bigint").alias("n_arcs"),
        F.max("degree").cast("bigint").alias("max_degree"),
    )
    loops = arcs.agg(F.count_if(F.col("src") == F.col("dst")).cast("bigint").alias("n_self_loops"))
    tri = triangles(arcs, deg).agg(F.count(F.lit(1)).cast("bigint").alias("n_triangles"))
    row = one_row(size, loops, tri)
    zero = F.lit(0).cast("bigint")
    n_vertices: Column = F.coalesce("n_vertices", zero)
    n_arcs: Column = F.coalesce("n_arcs", zero)
    return row.select(
        n_vertices.alias("n_vertices"),
        n_arcs.alias("n_arcs"),
        F.coalesce("n_self_loops", zero).alias("n_self_loops"),
        F.coalesce("max_degree", zero).alias("max_degree"),
        F.try_divide(n_arcs.cast("double"), F.nullif(n_vertices, zero).cast("double")).alias("mean_degree"),
        F.coalesce("n_triangles", zero).alias("n_triangles"),
    )
