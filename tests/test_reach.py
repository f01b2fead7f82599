"""Greedy reach and distances against plain Python over the same edges."""

import os
from collections import defaultdict, deque

import pytest

from graphloom.operators.coverage import greedy_cover
from graphloom.plans.friendship import load_clean_edge_files


def plain_cover(edges, most):
    followers = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None and a != b:
            followers[b].add(a)
    rows, reached = [], set()
    while len(rows) < most:
        gain, best = max(((len(f - reached), -i) for i, f in followers.items()), default=(0, 0))
        if gain == 0:
            break
        reached |= followers[-best]
        rows.append((len(rows) + 1, -best, len(followers[-best]), gain, len(reached)))
    return rows


def within(arcs, max_hops):
    """Ordered pairs at each distance or less, by a search from every vertex."""
    near = defaultdict(set)
    for a, b in arcs:
        if a != b:
            near[a].add(b)
    at = defaultdict(int)
    for start in near:
        seen, queue = {start: 0}, deque([start])
        while queue:
            v = queue.popleft()
            for w in near[v] - seen.keys():
                seen[w] = seen[v] + 1
                queue.append(w)
        for d in seen.values():
            at[d] += 1
    joined = sum(n for d, n in at.items() if d)
    return [(h, sum(n for d, n in at.items() if 0 < d <= h), joined) for h in range(1, max_hops + 1)]


def test_cover_takes_ties_by_id_and_stops_when_nobody_is_left(spark):
    edges = [(1, 10), (2, 10), (2, 11), (3, 11), (4, 12), (4, 12), (12, 12), (None, 12), (5, None), (1, -3), (2, -3)]
    got = greedy_cover(spark.createDataFrame(edges, "src bigint, dst bigint"), 20)
    assert got == plain_cover(edges, 20)
    assert [r[1] for r in got] == [-3, 11, 12]
    assert greedy_cover(spark.createDataFrame([], "src bigint, dst bigint"), 20) == []
