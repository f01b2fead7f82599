"""Text exports of edges and scores.

Edge lists are ``src<TAB>dst`` lines that the edge-file loader reads back.
Score lines follow the row format ``id<TAB>(authority,hub,last_authority,last_hub)``.
Both are written by executors in parallel, one text part per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def edge_list_lines(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``value`` lines ``src<TAB>dst`` as plain decimal integers."""
    return edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.concat_ws("\t", F.col(src).cast("string"), F.col(dst).cast("string")).alias("value")
    )


def write_edge_list(edges: DataFrame, path: str, src: str = "src", dst: str = "dst") -> None:
    """Write ``src<TAB>dst`` text lines under ``path`` (which must not exist)."""
    edge_list_lines(edges, src, dst).write.mode("errorifexists").text(path)


def _number(c: Column) -> Column:
    # Doubles cast to string print the shortest form that parses back to the
    # same value (1.0, 0.25, 1.0E-5).
    return F.coalesce(c.cast("string"), F.lit("null"))


def score_lines(scores: DataFrame) -> DataFrame:
    """``value`` lines ``id<TAB>(authority,hub,last_authority,last_hub)``."""
    body = F.concat(
        F.lit("("),
        F.concat_ws(",", *[_number(F.col(c)) for c in ("authority", "hub", "last_authority", "last_hub")]),
        F.lit(")"),
    )
    return scores.select(F.concat(F.col("id").cast("string"), F.lit("\t"), body).alias("value"))


def write_scores(scores: DataFrame, path: str) -> None:
    """Write score lines under ``path`` (which must not exist)."""
    score_lines(scores).write.mode("errorifexists").text(path)
