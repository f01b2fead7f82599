"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Unit vectors with a high cosine are close in Euclidean distance.  A random
projection, shifted and cut into steps of ``WIDTH``, puts close vectors into
the same step more often than distant ones.  A table's bucket takes several
such steps together, and several tables make it nearly certain that a close
pair shares a bucket in one of them; ``plan_tables`` derives both numbers from
the row count and the wanted recall.  Every pair that shares a bucket is checked
by its cosine in double precision, so no reported link is wrong.

Equal vectors are compared once for all of them.  A large bucket is compared in
blocks, and a pair counts only in the first table where it meets, so links are
counted per vector without listing the pairs.

Defined cases: vectors that are null, empty, zero, or hold null or non-finite
components link with nothing, and neither do vectors of different length;
repeated rows are vectors of their own and link with each other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.blocks import comparison_groups
from graphloom.operators.components import connected_components
from graphloom.runtime import Workspace

WIDTH = 2.0
BLOCK_ROWS = 2048
BUCKET_ROWS = 64


def meeting_chance(distance: float, width: float = WIDTH) -> float:
    """Chance that two points at a distance fall into one step of a random projection."""
    r = width / distance
    tail = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan_tables(n_rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """(projections per table, tables): buckets of about ``BUCKET_ROWS`` rows, and
    enough tables that a pair just at the threshold is met with chance ``recall``."""
    # A step of width 2 tells a little over one bit about a unit vector's projection.
    projections = max(4, math.ceil(math.log2(max(2, n_rows / BUCKET_ROWS)) / 1.1))
    chance = meeting_chance(math.sqrt(2 * (1 - threshold))) ** projections
    return projections, max(1, math.ceil(math.log(1 - recall) / math.log1p(-chance)))


def unit_rows(vectors: list, size: int) -> np.ndarray:
    """The vectors as rows of length one in double precision."""
    rows = np.array([np.asarray(v, dtype=np.float64) for v in vectors]).reshape(len(vectors), size)
    # Scaling first keeps the squares of very large or small components finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def bucket_numbers(rows: np.ndarray, projections: int, tables: int, seed: int) -> np.ndarray:
    """Bucket of each row in each table, as a 64-bit mix of its steps."""
    random = np.random.default_rng([seed, rows.shape[1]])
    directions = random.standard_normal((rows.shape[1], projections * tables))
    shifts = random.uniform(0, WIDTH, projections * tables)
    steps = np.floor((rows @ directions + shifts) / WIDTH).astype(np.int64).reshape(len(rows), tables, projections)
    odd = random.integers(1, 1 << 62, (tables, projections)) * 2 + 1
    return (steps * odd).sum(axis=2)


def group_links(
    vectors: np.ndarray,
    ids: np.ndarray,
    weights: np.ndarray,
    buckets: np.ndarray,
    table: int,
    blocks: np.ndarray,
    threshold: float,
) -> pd.DataFrame:
    """Links found in one group: for each row that has any, the summed ``weights`` of
    its partners and the smallest id that it reaches.

    A pair that shares a bucket in an earlier table was counted there.  Where a
    group joins two blocks, the pairs inside each of them belong to other groups.
    """
    n = len(ids)
    across = blocks.min() != blocks.max()
    near = np.zeros((n, n), dtype=bool)
    for i in range(0, n, 512):
        part = slice(i, i + 512)
        near[part] = vectors[part] @ vectors.T >= threshold
        for t in range(table):
            near[part] &= buckets[part, t, None] != buckets[None, :, t]
        if across:
            near[part] &= blocks[part, None] != blocks[None, :]
    np.fill_diagonal(near, False)
    near |= near.T
    linked = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(linked, linked)]
    lowest = ids[linked]
    while len(linked):
        reached = np.minimum(lowest, np.array([lowest[row].min() for row in near]))
        if (reached == lowest).all():
            break
        lowest = reached
    return pd.DataFrame({"rep": ids[linked], "links": near @ weights[linked], "reached": lowest})


def link_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    seed: int = 7,
    workspace: Workspace | None = None,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``;
    ``component_id`` is the smallest vec_id reachable over such links."""
    ws = workspace or Workspace(embeddings.sparkSession, "vectors")
    rows = embeddings.select("vec_id", "embedding")
    x = F.col("embedding")
    usable = F.coalesce(
        (F.size(x) > 0)
        & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists(x, lambda v: v != 0),
        F.lit(False),
    )
    classes = ws.materialize(
        rows.where(usable & F.col("vec_id").isNotNull())
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")),
        "classes",
    )
    projections, tables = plan_tables(classes.count(), threshold, recall)

    def hash_vectors(batches):
        for pdf in batches:
            sizes = pdf["embedding"].map(len)
            for size in sizes.unique():
                part = pdf[sizes == size]
                unit = unit_rows(part["embedding"].tolist(), size)
                yield pd.DataFrame(
                    {
                        "rep": part["rep"],
                        "copies": part["copies"],
                        "unit": list(unit),
                        "buckets": list(bucket_numbers(unit, projections, tables, seed)),
                    }
                )

    hashed = classes.mapInPandas(
        hash_vectors, "rep bigint, copies bigint, unit array<double>, buckets array<bigint>"
    )
    keyed = hashed.select("*", F.posexplode("buckets").alias("table", "number")).withColumn(
        "bucket", F.struct("table", "number", F.size("unit").alias("size"))
    )

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        return group_links(
            np.stack(pdf["unit"]),
            pdf["rep"].to_numpy(),
            pdf["copies"].to_numpy(),
            np.stack(pdf["buckets"]),
            int(pdf["table"].iloc[0]),
            pdf["block"].to_numpy(),
            threshold,
        )

    found = ws.materialize(
        comparison_groups(keyed.drop("number"), "rep", BLOCK_ROWS)
        .groupBy("bucket", "block_a", "block_b")
        .applyInPandas(compare, "rep bigint, links bigint, reached bigint"),
        "links",
    )
    roots = connected_components(found.select(F.col("rep").alias("src"), F.col("reached").alias("dst")), ws)
    per_class = (
        classes.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
        .join(roots.withColumnRenamed("id", "rep"), "rep", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "rep").alias("component"),
        )
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(per_class, "embedding", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
