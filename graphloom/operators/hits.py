"""Hub and authority scores (HITS) over directed edge tables.

Edges are ``(src, dst)`` rows, each row counting (a repeated edge adds its
sender's score again).  A score table holds ``(id, authority, hub,
last_authority, last_hub)``.

One authority step joins the edges with the senders' hub scores, sums per
receiver, divides by a norm of those sums and writes the result back onto the
score table; a hub step does the same on the reversed edges with the new
authorities.  The norm is taken over every receiver, including receivers that
have no row in the score table, and is computed before the write-back.

Scaling notes: the score side is broadcast when its size, known from the run, is
under the limit.  Beyond that the edges are stored once by sender and once by
receiver, and the rounds only shuffle numbers in a fixed order (see ``edge_sums``).
Sums are partial-aggregated map-side, so a followee holding a
tenth of all edges costs one partial row per map task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.edge_sums import EdgeSums, settled
from graphloom.operators.edge_table import EdgeTable
from graphloom.operators.graph import one_row
from graphloom.runtime import RoundChain, Workspace, fits_broadcast, scalar

NORMS = ("max", "sum_sqrt", "l2")
SCORE_COLUMNS = ("id", "authority", "hub", "last_authority", "last_hub")
# Bytes per broadcast row of (id, score) beside a string id, a generous estimate.
_SCORE_ROW_BYTES = 48


def norm_expr(column: str, norm: str) -> Column:
    """Aggregate giving the norm of a column of raw sums.

    ``"max"`` is the largest value, ``"l2"`` the Euclidean norm, and
    ``"sum_sqrt"`` the sum of square roots (not a Euclidean norm)."""
    c = F.col(column)
    if norm == "max":
        return F.max(c)
    if norm == "sum_sqrt":
        return F.sum(F.sqrt(c))
    if norm == "l2":
        return F.sqrt(F.sum(c * c))
    raise ValueError(f"norm must be one of {NORMS}, got {norm!r}")


def scaled(column: str, norm_value: float | None) -> Column:
    """``column / norm``; 0 when the norm is zero, missing or not finite."""
    if norm_value is None or norm_value == 0 or not math.isfinite(norm_value):
        return F.lit(0.0)
    return F.coalesce(F.col(column) / F.lit(float(norm_value)), F.lit(0.0))


def normalize_scores(df: DataFrame, column: str, norm: str = "max") -> DataFrame:
    """Divide ``column`` by its norm over all rows (0 where the norm is 0)."""
    value = scalar(df.agg(norm_expr(column, norm)))
    return df.withColumn(column, scaled(column, value))


def init_scores(edges: DataFrame) -> DataFrame:
    """Every endpoint of a usable edge with all four scores at 1.0."""
    ends = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        F.explode(F.array("src", "dst")).alias("id")
    )
    one = F.lit(1.0)
    return ends.distinct().select(
        "id", one.alias("authority"), one.alias("hub"), one.alias("last_authority"), one.alias("last_hub")
    )


def compact_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst, mult)``: repeated edges folded into a multiplicity."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))


def _size(scores: DataFrame, id_column: str = "id") -> tuple[int, int]:
    """Number of rows of a score table, and bytes per row when it is broadcast."""
    length = F.octet_length(F.col(id_column).cast("string"))
    text = scores.schema[id_column].dataType.typeName() == "string"
    row = scores.agg(F.count(F.lit(1)).alias("n"), (F.avg(length) if text else F.lit(0)).alias("length")).first()
    return row["n"], _SCORE_ROW_BYTES + math.ceil(row["length"] or 0)


def _raw_sums(
    edges: DataFrame | EdgeTable, scores: DataFrame, send: str, recv: str, value: str, size: tuple[int, int] | None = None
) -> DataFrame:
    """``(id, raw)``: per receiver, the sum of the senders' ``value`` over edges."""
    senders = scores.select(F.col("id").alias(send), F.col(value).alias("_v"))
    sent = edges.send(senders, send, *(size or ())) if isinstance(edges, EdgeTable) else edges.join(senders, send)
    mult = F.col("mult") if "mult" in sent.columns else F.lit(1)
    return sent.groupBy(F.col(recv).alias("id")).agg(F.sum(F.col("_v") * mult).alias("raw"))


def _step(edges: DataFrame, scores: DataFrame, target: str, norm: str) -> DataFrame:
    """Scores with ``target`` recomputed.

    The raw sums feed both the norm and the write-back, so they are written
    once instead of joining the edges twice."""
    if target == "authority":
        raw = _raw_sums(edges, scores, "src", "dst", "hub")
    else:
        raw = _raw_sums(edges, scores, "dst", "src", "authority")
    raw = Workspace(edges.sparkSession, "hits-step").materialize(raw, "sums")
    norm_value = scalar(raw.agg(norm_expr("raw", norm)))
    return scores.join(raw, "id", "left").select(
        *[
            F.when(F.col("raw").isNull(), F.lit(0.0)).otherwise(scaled("raw", norm_value)).alias(c)
            if c == target
            else F.col(c)
            for c in scores.columns
        ]
    )


def authority_step(edges: DataFrame, scores: DataFrame, norm: str = "max") -> DataFrame:
    """New authorities: for each account v of ``scores``, the sum of ``hub(u)``
    over edges u->v with u in ``scores``, divided by the norm over all
    receivers; 0 without such an edge.  Other columns pass through."""
    return _step(edges, scores, "authority", norm)


def hub_step(edges: DataFrame, scores: DataFrame, norm: str = "max") -> DataFrame:
    """New hubs: for each account u of ``scores``, the sum of ``authority(v)``
    over edges u->v with v in ``scores``, divided by the norm over all
    senders; 0 without such an edge.  Other columns pass through."""
    return _step(edges, scores, "hub", norm)


def score_deltas(scores: DataFrame) -> DataFrame:
    """One row: the largest absolute change of authority and of hub scores."""
    return scores.agg(
        F.max(F.abs(F.col("authority") - F.col("last_authority"))).alias("authority_delta"),
        F.max(F.abs(F.col("hub") - F.col("last_hub"))).alias("hub_delta"),
    )


def _round(
    edges: EdgeTable, scores: DataFrame, norm: str, size: tuple[int, int]
) -> tuple[DataFrame, list[DataFrame]]:
    """One HITS round with both norms found in a single pass.

    Authorities are ``raw_a / norm_a``; the hub sums of the *unscaled* raw
    authorities are ``norm_a`` times the true hub sums, so the hub norm and
    scale follow from scalars and one aggregate job yields both norms.
    Returns the new scores and the cached tables the caller releases."""
    raw_a = _raw_sums(edges, scores, "src", "dst", "hub", size).persist()
    # Only receivers with a score row pass their authority on.
    held = scores.select("id").join(raw_a, "id", "left").select(
        "id", F.coalesce("raw", F.lit(0.0)).alias("authority")
    )
    raw_h = _raw_sums(edges, held, "dst", "src", "authority", size).persist()
    norms = one_row(
        raw_a.agg(norm_expr("raw", norm).alias("norm_a")),
        raw_h.agg(norm_expr("raw", norm).alias("norm_h")),
    ).first()
    norm_a, norm_h = norms["norm_a"], norms["norm_h"]
    if norm_h is not None and norm_a and math.isfinite(norm_a):
        # The hub norm of raw_h / norm_a, from the norm of raw_h.
        norm_h = norm_h * math.sqrt(norm_a) if norm == "sum_sqrt" else norm_h
    hub_scale = None if not norm_a or norm_h is None else norm_h
    a = raw_a.select("id", scaled("raw", norm_a).alias("_a"))
    h = raw_h.select("id", scaled("raw", hub_scale).alias("_h"))
    out = (
        scores.join(a, "id", "left")
        .join(h, "id", "left")
        .select(
            "id",
            F.coalesce("_a", F.lit(0.0)).alias("authority"),
            F.coalesce("_h", F.lit(0.0)).alias("hub"),
            "last_authority",
            "last_hub",
        )
    )
    return out, [raw_a, raw_h]


@dataclass
class HitsResult:
    scores: DataFrame
    iterations: int
    converged: bool


def hits(
    edges: DataFrame,
    scores: DataFrame | None = None,
    max_iter: int = 20,
    norm: str = "max",
    tol: float | None = None,
    workspace: Workspace | None = None,
) -> HitsResult:
    """Run HITS rounds: copy scores to ``last_*``, update authorities, then hubs
    from the new authorities.  Stops after ``max_iter`` rounds, or earlier once
    both score deltas are at most ``tol`` (``tol=None`` runs every round).

    ``scores`` defaults to every endpoint at 1.0.  Each round's scores are
    written to the workspace, which keeps the plan flat and lets a lost
    executor recompute one round rather than all of them."""
    if max_iter <= 0:
        raise ValueError("max_iter must be positive")
    if norm not in NORMS:
        raise ValueError(f"norm must be one of {NORMS}, got {norm!r}")
    spark = edges.sparkSession
    ws = workspace or Workspace(spark, "hits")
    usable = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    if scores is None:
        scores = init_scores(usable)
    current = ws.materialize(scores.select(*SCORE_COLUMNS), "scores")
    size = _size(current)
    if not fits_broadcast(*size):
        result = _large_hits(usable, current, max_iter, norm, tol, ws)
        ws.close(keep=(result.scores,))
        return result
    graph = EdgeTable(compact_edges(usable), ws)
    chain = RoundChain(ws, "scores", current)
    rounds, converged = 0, False
    for _ in range(max_iter):
        rounds += 1
        start = current.select(
            "id", "authority", "hub",
            F.col("authority").alias("last_authority"), F.col("hub").alias("last_hub"),
        )
        new_scores, cached = _round(graph, start, norm, size)
        # The score table keeps its accounts, so its size is already known.
        current, _ = chain.advance(new_scores, count=False)
        for df in cached:
            df.unpersist()
        if tol is not None:
            d = score_deltas(current).first()
            if d is not None and _within(d["authority_delta"], tol) and _within(d["hub_delta"], tol):
                converged = True
                break
    graph.release()
    ws.close(keep=(current,))
    return HitsResult(current, rounds, converged)


def _norm_of(sums: DataFrame, norm: str) -> float:
    """The norm of all sums, from those of their parts; infinite where all scores become 0."""
    part = {"max": F.max("largest"), "sum_sqrt": F.sum("roots"), "l2": F.sqrt(F.sum("squares"))}[norm]
    value = scalar(sums.agg(part))
    return value if value and math.isfinite(value) else math.inf


def _large_hits(
    edges: DataFrame, scores: DataFrame, max_iter: int, norm: str, tol: float | None, ws: Workspace
) -> HitsResult:
    """The rounds of ``hits`` for more scores than can be broadcast.

    Rounds that would change nothing any more, up to the rounding of a double, are not run."""
    sums = EdgeSums(compact_edges(edges), scores, ws)
    hub = sums.start(scores, "hub"), 1.0
    authority = last = None
    for rounds in range(1, max_iter + 1):
        for old, _ in last or ():
            ws.drop(old)
        last = (authority, hub) if authority else None
        raw = sums.send(hub[0], "src", hub[1])
        authority = raw, _norm_of(raw, norm)
        raw = sums.send(authority[0], "dst", authority[1])
        before, hub = hub, (raw, _norm_of(raw, norm))
        done = False
        if tol is not None:
            delta = score_deltas(_score_table(sums, scores, authority, hub, last)).first()
            done = _within(delta["authority_delta"], tol) and _within(delta["hub_delta"], tol)
        # The norms settle before the scores do.
        elif last and math.isclose(before[1], hub[1], rel_tol=1e-12) and settled(before, hub):
            if settled(last[0], authority):
                rounds = max_iter
        if done or rounds == max_iter:
            break
    return HitsResult(ws.materialize(_score_table(sums, scores, authority, hub, last), "scores"), rounds, done)


def _score_table(sums: EdgeSums, scores: DataFrame, authority: tuple, hub: tuple, last: tuple | None) -> DataFrame:
    """The rows of ``scores`` with their new values and, as the last ones, those before them."""
    values = {"authority": authority, "hub": hub}
    if last:
        values |= {"last_authority": last[0], "last_hub": last[1]}
        kept = scores.select("id")
    else:
        kept = scores.select("id", F.col("authority").alias("last_authority"), F.col("hub").alias("last_hub"))
    found = kept.join(sums.by_account(**values), "id", "left")
    return found.select("id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in SCORE_COLUMNS[1:]])


def hits_by_graph(
    edges: DataFrame, graph: str, max_iter: int = 20, norm: str = "max", workspace: Workspace | None = None
) -> DataFrame:
    """``(graph, id, authority, hub)``: HITS on every graph of an edge table on its own.

    ``graph`` names the column of ``edges`` that tells the graphs apart.  All of them go
    through each round together, each with its own norm, so many small graphs cost as much
    as one large one.  Every endpoint starts at 1.0 and repeated edges count, as in ``hits``.

    ``norm`` is ``"max"`` or ``"l2"``.  Both only scale a graph's scores, so authorities need
    no norm before the last round; hubs are scaled every round to keep the numbers small."""
    if max_iter <= 0:
        raise ValueError("max_iter must be positive")
    if norm not in ("max", "l2"):
        raise ValueError(f"norm must be 'max' or 'l2', got {norm!r}")
    ws = workspace or Workspace(edges.sparkSession, "hits-by-graph")
    usable = edges.select(graph, "src", "dst").dropna()
    table = EdgeTable(usable.groupBy(graph, "src", "dst").agg(F.count(F.lit(1)).alias("mult")), ws, (graph,))

    def scaled_by_graph(sums: DataFrame, value: str) -> DataFrame:
        norms = sums.groupBy(graph).agg(norm_expr(value, norm).alias("norm"))
        return sums.join(norms, graph).withColumn(value, F.col(value) / F.col("norm")).drop("norm")

    def summed(values: DataFrame, send: str, recv: str, value: str, result: str, size: tuple[int, int]) -> DataFrame:
        sent = table.send(values, send, *size)
        return sent.groupBy(graph, recv).agg(F.sum(F.col(value) * F.col("mult")).alias(result))

    hubs = ws.materialize(table.edges.select(graph, "src", F.lit(1.0).alias("hub")).distinct(), "hubs")
    senders, receivers = _size(hubs, "src"), _size(table.edges.select(graph, "dst").distinct(), "dst")
    for round_no in range(1, max_iter + 1):
        authorities = summed(scaled_by_graph(hubs, "hub"), "src", "dst", "hub", "authority", senders)
        if round_no == max_iter:
            authorities = ws.materialize(authorities, "authorities")
        before, hubs = hubs, ws.materialize(
            summed(authorities, "dst", "src", "authority", "hub", receivers), "hubs"
        )
        ws.drop(before)
    table.release()
    authority = scaled_by_graph(authorities, "authority").withColumnRenamed("dst", "id")
    hub = scaled_by_graph(hubs, "hub").withColumnRenamed("src", "id")
    zero = F.lit(0.0)
    scores = authority.join(hub, [graph, "id"], "full").select(
        graph, "id", F.coalesce("authority", zero).alias("authority"), F.coalesce("hub", zero).alias("hub")
    )
    found = ws.materialize(scores, "scores")
    ws.close(keep=(found,))
    return found


def _within(delta: float | None, tol: float) -> bool:
    return delta is None or delta <= tol
