"""Approximate graph statistics for sizing jobs on very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_vertex_count(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: the HyperLogLog++ estimate of distinct endpoints of ``(src, dst)``.

    ``rsd`` is the relative standard deviation; 0.01 keeps the estimate within
    a few percent without a shuffle of the ids."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("n_vertices_estimate"))


def approx_degree_percentiles(
    edges: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """One row: approximate in-degree percentiles (rank error at most about
    ``n / accuracy``), the exact largest in-degree and the account count."""
    indeg = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("d"))
    pct = F.percentile_approx("d", list(quantiles), accuracy)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    row = indeg.agg(
        pct.alias("pct"), F.max("d").alias("max_in_degree"), F.count(F.lit(1)).alias("n_accounts")
    )
    return row.select(
        *[F.col("pct")[i].cast("bigint").alias(n) for i, n in enumerate(names)],
        F.col("max_in_degree").cast("bigint").alias("max_in_degree"),
        F.col("n_accounts").cast("bigint").alias("n_accounts"),
    )
