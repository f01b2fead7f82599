import random

import models
import pytest
from conftest import arcs_of, clique
from pyspark.sql import functions as F

from graphloom.operators import cores
from graphloom.operators.graph import degrees, symmetrize


def core_dict(df):
    return {r.core_id: list(r.members) for r in df.collect()}


def arc_list(spark, edges):
    return [(r.src, r.dst) for r in arcs_of(spark, edges).collect()]


@pytest.mark.parametrize(
    "edges, expected",
    [
        ([(1, 2)], {}),
        (clique(1, 2, 3), {}),
        (clique(1, 2, 3, 4), {2: [1, 2, 3, 4]}),
        (clique(1, 2, 3, 4) + clique(4, 5, 6, 7), {1: [1, 2, 3, 4], 6: [4, 5, 6, 7]}),
        (clique(1, 2, 3, 4) + clique(5, 6, 7, 8) + [(4, 5)], {5: [4, 5], 2: [1, 2, 3, 4], 7: [5, 6, 7, 8]}),
        # True adjacency, not the seed's neighbour list, prunes the second core.
        (
            [(1, 3), (1, 4), (1, 5), (1, 6), (2, 3), (2, 5), (2, 6), (3, 4), (3, 5), (5, 6)],
            {3: [1, 3, 4], 2: [2, 3, 5]},
        ),
    ],
)
def test_rough_cores_fixtures(spark, edges, expected):
    assert core_dict(cores.rough_cores(arcs_of(spark, edges))) == expected


def test_rough_cores_match_sequential_model_on_random_graphs(spark):
    rng = random.Random(11)
    for trial in range(4):
        n = 40
        edges = [(a, b) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.15]
        # Odd rows: self-loops, a repeated edge in reverse, a negative id.
        edges += [(3, 3), (5, 4), (4, 5), (-1, 0), (-1, 1), (-1, 2)]
        a = arcs_of(spark, edges)
        expected = models.rough_cores(arc_list(spark, edges))
        assert core_dict(cores.rough_cores(a)) == expected, trial
        # Growing every clique by joins, as for pairs with very many candidates.
        assert core_dict(cores.rough_cores(a, max_array=0)) == expected, trial


def test_grow_cliques_row_path_equals_array_path(spark):
    rng = random.Random(3)
    edges = [(a, b) for a in range(30) for b in range(a + 1, 30) if rng.random() < 0.5]
    a = arcs_of(spark, edges)
    pairs = cores.strongest_neighbor(a).select(F.col("id").alias("a"), F.col("partner").alias("b"))
    arrays = {(r.a, r.b): list(r.members) for r in cores.grow_cliques(a, pairs).collect()}
    rows = {(r.a, r.b): list(r.members) for r in cores.grow_cliques(a, pairs, max_array=0).collect()}
    adj = models.adjacency(arc_list(spark, edges))
    assert arrays == rows
    for (x, y), members in arrays.items():
        assert members == models.grow_clique(adj, x, y)
        assert all(m2 in adj[m1] for m1 in members for m2 in members if m1 != m2)


def test_seed_candidates_and_strongest_neighbor(spark):
    edges = clique(1, 2, 3, 4) + [(4, 9), (9, 10), (9, 11)]
    a = arcs_of(spark, edges)
    got = [(r.id, r.degree, r.search_rank) for r in cores.seed_candidates(a).orderBy("search_rank").collect()]
    assert got == [(4, 4, 1), (1, 3, 2), (2, 3, 3), (3, 3, 4), (9, 3, 5)]
    partners = {r.id: (r.partner, r.partner_degree) for r in cores.strongest_neighbor(a).collect()}
    assert partners == {1: (4, 4), 2: (4, 4), 3: (4, 4), 4: (1, 3), 9: (4, 4)}
    claimed = spark.createDataFrame([(4,)], "id bigint")
    partners = {r.id: r.partner for r in cores.strongest_neighbor(a, claimed=claimed).collect()}
    assert partners == {1: 2, 2: 1, 3: 1}


def test_common_neighbors_ignore_self_loops(spark):
    edges = clique(1, 2, 3) + [(1, 1), (2, 2), (1, 4)]
    a = arcs_of(spark, edges)
    pairs = spark.createDataFrame([(1, 2)], "a bigint, b bigint")
    got = sorted(tuple(r) for r in cores.common_neighbors(a, pairs).collect())
    assert got == [(1, 2, 3)]


def ladder(start, n):
    """Equal degrees with ties by id: each seed has to wait for the one before it."""
    return [(start + i, start + j) for i in range(n) for j in (i + 1, i + 2) if j < n]


def test_ladder_settles_one_seed_at_a_time(spark):
    edges = ladder(0, 14)
    assert core_dict(cores.rough_cores(arcs_of(spark, edges))) == models.rough_cores(arc_list(spark, edges))


def test_separate_ladders_settle_side_by_side(spark, monkeypatch):
    batches = []

    def recorded(arcs, pairs, *args):
        batches.append([(r.a, r.b) for r in pairs.collect()])
        return grow(arcs, pairs, *args)

    grow = cores.grow_cliques
    monkeypatch.setattr(cores, "grow_cliques", recorded)
    alone = ladder(0, 11)
    core_dict(cores.rough_cores(arcs_of(spark, alone)))
    rounds = len(batches)
    batches.clear()
    both = alone + ladder(100, 11)
    found = core_dict(cores.rough_cores(arcs_of(spark, both)))
    assert found == models.rough_cores(arc_list(spark, both))
    assert len(batches) == rounds
    # Each clique is grown once, when it is certain to become a core.
    assert sum(len(pairs) for pairs in batches) == len(found)


def test_core_memberships_list_each_member_of_each_core(spark):
    found = spark.createDataFrame(
        [(2, [1, 2, 3]), (7, [3, 7]), (9, [])], "core_id bigint, members array<bigint>"
    )
    got = cores.core_memberships(found)
    assert got.columns == ["id", "core_id"]
    assert sorted(map(tuple, got.collect())) == [(1, 2), (2, 2), (3, 2), (3, 7), (7, 7)]


def test_few_pairs_leave_the_arcs_where_they_are(spark):
    arcs = arcs_of(spark, clique(1, 2, 3, 4, 5) + [(5, 6), (6, 7), (1, 7), (7, 5)])
    pairs = spark.createDataFrame([(1, 5), (6, 7)], "a bigint, b bigint")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        shuffles = []
        for n_pairs in (None, 2):
            found = cores.common_neighbors(arcs, pairs, degrees(arcs), n_pairs)
            assert sorted(map(tuple, found.collect())) == [(1, 5, 2), (1, 5, 3), (1, 5, 4), (1, 5, 7), (6, 7, 5)]
            shuffles.append(found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert shuffles[1] < shuffles[0]
