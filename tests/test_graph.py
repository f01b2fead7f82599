import itertools
import random

from conftest import arcs_of, clique

from graphloom.operators import graph


def brute_triangles(edges):
    adj = {}
    for a, b in edges:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    counts = {v: 0 for e in edges for v in e}
    total = 0
    for a, b, c in itertools.combinations(sorted(adj), 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            total += 1
            for v in (a, b, c):
                counts[v] += 1
    return counts, total


def test_counts_degrees_adjacency(spark):
    a = arcs_of(spark, [(1, 2), (2, 1), (2, 3), (7, 7), (-1, 2)])
    assert [tuple(r) for r in graph.graph_counts(a).collect()] == [(7, 5)]
    assert {r.id: r.degree for r in graph.degrees(a).collect()} == {1: 1, 2: 3, 3: 1, 7: 1, -1: 1}
    assert {r.id: list(r.neighbors) for r in graph.adjacency(a).collect()}[2] == [-1, 1, 3]
    assert {r.id: r.label for r in graph.vertices(a).collect()} == {1: 1, 2: 2, 3: 3, 7: 7, -1: -1}
    dist = {r.degree: r.n_vertices for r in graph.degree_distribution(a).collect()}
    assert dist == {1: 4, 3: 1}


def test_empty_graph_profile(spark):
    a = arcs_of(spark, [])
    row = graph.graph_profile(a).first()
    assert tuple(row) == (0, 0, 0, 0, None, 0)
    assert tuple(graph.graph_counts(a).first()) == (0, 0)


def test_triangles_match_brute_force(spark):
    rng = random.Random(7)
    for _ in range(3):
        n = 25
        edges = [(a, b) for a in range(n) for b in range(a, n) if rng.random() < 0.25]
        edges += clique(100, 101, 102, 103) + [(0, 100)]
        a = arcs_of(spark, edges)
        expected, total = brute_triangles(edges)
        got = {r.id: r.triangles for r in graph.triangle_counts(a).collect()}
        assert got == expected
        prof = graph.graph_profile(a).first()
        assert prof.n_triangles == total
        assert prof.n_self_loops == sum(1 for x, y in set(edges) if x == y)
