"""Edges stored once by the sending end, and rounds that never shuffle them again."""

import datetime as dt
from collections import defaultdict

import models
import pytest
from conftest import arcs_of
from pyspark.sql import functions as F

from graphloom import runtime
from graphloom.operators import hits, labels
from graphloom.operators.edge_table import EdgeTable
from graphloom.plans import follows
from graphloom.runtime import Workspace

# Account 0 holds about a third of all edges.
HUB = [(0, i) for i in range(1, 60)] + [(i, i + 1) for i in range(1, 120)]


@pytest.fixture
def shuffled(spark, monkeypatch):
    """No side is small enough to broadcast, except lists that are bounded by design."""
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(runtime.fits_broadcast, "__defaults__", (0,))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def edge_side(df):
    """The plan's lines from the scan of the stored edges up to the join."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    scan = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    join = max(i for i, line in enumerate(lines[:scan]) if "Join" in line and "Broadcast" not in line)
    return "\n".join(lines[join + 1 : scan + 1])


def test_only_values_are_shuffled(spark, shuffled):
    arcs = arcs_of(spark, HUB)
    table = EdgeTable(arcs.select("src", "dst"), Workspace(spark, "test"))
    state = arcs.select(F.col("src").alias("id"), F.col("src").alias("label"), F.lit(1.0).alias("weight")).distinct()
    for _ in range(2):
        step = labels.propagate_labels(table, state, state_rows=100)
        side = edge_side(step)
        assert "Exchange" not in side, side
    plain = labels.propagate_labels(arcs, state)
    assert sorted(map(tuple, step.collect())) == sorted(map(tuple, plain.collect()))


def test_edges_of_a_hot_vertex_are_split(spark, shuffled):
    ws = Workspace(spark, "test")
    table = EdgeTable(spark.createDataFrame(HUB, "src int, dst int"), ws)
    values = spark.createDataFrame([(i, float(i)) for i in range(200)], "src int, v double")
    sent = table.send(values, "src", 200)
    assert sorted(map(tuple, sent.select("src", "dst", "v").collect())) == sorted((a, b, float(a)) for a, b in HUB)
    edges, hot = table.stored["src"]
    assert [r["src"] for r in hot.collect()] == [0]
    sizes = [r["count"] for r in edges.where("src = 0").groupBy("__part").count().collect()]
    assert len(sizes) > 1 and max(sizes) < 59


@pytest.mark.parametrize("norm", ["max", "sum_sqrt", "l2"])
def test_rounds_of_large_graphs_shuffle_only_numbers(spark, shuffled, norm, monkeypatch):
    sent = []
    send = hits.EdgeSums.send
    monkeypatch.setattr(hits.EdgeSums, "send", lambda self, *args: sent.append(args[1]) or send(self, *args))
    # Account 500 is scored but has no edge, and 7 is an end of edges but not scored.
    start = [(v, 1.0, 0.5 + v % 3, 1.0, 1.0) for v in [*range(7), *range(8, 121), 500]]
    scores = spark.createDataFrame(start, "id bigint, authority double, hub double, last_authority double, last_hub double")
    edges = spark.createDataFrame(HUB + HUB[:5], "src bigint, dst bigint")
    large = {r.id: r[1:] for r in hits.hits(edges, scores, 3, norm).scores.collect()}
    assert sent == ["src", "dst"] * 3
    monkeypatch.setattr(hits, "fits_broadcast", lambda *_: True)
    small = {r.id: r[1:] for r in hits.hits(edges, scores, 3, norm).scores.collect()}
    assert len(sent) == 6 and large.keys() == small.keys()
    for v in small:
        assert large[v] == pytest.approx(small[v], abs=1e-12), v


def test_workspace_leaves_nothing_behind(spark):
    tables = len(spark.catalog.listTables())
    ws = Workspace(spark, "test")
    stored = ws.materialize_by(spark.range(20), "numbers", "id")
    kept = ws.materialize(spark.range(3), "kept")
    ws.close(keep=(kept,))
    assert len(spark.catalog.listTables()) == tables
    assert kept.count() == 3
    with pytest.raises(Exception):
        stored.count()


def by_graph(rows, rounds, norm="max"):
    graphs = defaultdict(list)
    for g, a, b in rows:
        if None not in (g, a, b):
            graphs[g].append((a, b))
    out = {}
    for g, edges in graphs.items():
        auth, hub = models.hits(edges, {v for e in edges for v in e}, rounds, norm)
        out |= {(g, v): (auth[v], hub[v]) for v in auth}
    return out


@pytest.mark.parametrize("norm", ["max", "l2"])
def test_many_graphs_equal_each_alone(spark, norm):
    rows = [("a", *e) for e in HUB] + [("b", 1, 2), ("b", 1, 2), ("b", 3, 2), ("b", 3, 3), ("c", 7, 7), (None, 1, 2), ("d", 1, None)]
    scores = hits.hits_by_graph(spark.createDataFrame(rows, "g string, src int, dst int"), "g", 6, norm)
    found = {(r.g, r.id): (r.authority, r.hub) for r in scores.collect()}
    want = by_graph(rows, 6, norm)
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert found[key] == pytest.approx(values, abs=1e-9), key


def ranked(scores):
    ranks = defaultdict(dict)
    for (g, v), (authority, _) in sorted(scores.items(), key=lambda x: (x[0][0], -round(x[1][0], 9), x[0][1])):
        ranks[g][v] = len(ranks[g]) + 1
    return ranks


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_authorities(spark, data_root, folder):
    rows = [
        (t.date().replace(day=1), a, b)
        for a, b, t in spark.read.parquet(f"{data_root}/{folder}/follow_edges.parquet")
        .select("follower_id", "followee_id", "followed_at")
        .toPandas()
        .astype(object)
        .where(lambda x: x.notna(), None)
        .itertuples(index=False)
    ]
    scores = by_graph(rows, 20)
    ranks = ranked(scores)
    want = {}
    for month, of in ranks.items():
        before = ranks.get((month - dt.timedelta(days=1)).replace(day=1), {})
        want |= {(month, rank): (v, before.get(v)) for v, rank in of.items() if rank <= 10}
    found = follows.monthly_authorities(spark, f"{data_root}/{folder}").collect()
    assert {(r.month, r["rank"]): (r.id, r.previous_rank) for r in found} == want
    assert all(r.authority == pytest.approx(scores[r.month, r.id][0], abs=1e-9) for r in found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_group_authorities(spark, data_root, folder):
    groups = spark.read.parquet(f"{data_root}/{folder}/seed_groups.parquet").select("group_id", "members").collect()
    followees = defaultdict(list)
    for r in follows.follow_edges(spark, f"{data_root}/{folder}").collect():
        followees[r.src].append(r.dst)
    want = {}
    for g, members in groups:
        members = {m for m in members or () if m is not None}
        edges = [(g, m, v) for m in members for v in followees[m]]
        outside = {k: s for k, s in by_graph(edges, 20).items() if k[1] not in members}
        for v, rank in ranked(outside)[g].items():
            if rank <= 10:
                want[g, rank] = v, pytest.approx(outside[g, v][0], abs=1e-9), len({m for _, m, x in edges if x == v})
    found = follows.group_authorities(spark, f"{data_root}/{folder}").collect()
    assert {(r.group_id, r["rank"]): (r.id, r.authority, r.followers) for r in found} == want
