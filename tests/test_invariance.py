"""HITS against NumPy power iteration, and results that must not depend on
row order or partition count."""

import random

import numpy as np
import pytest

from graphloom.operators import hits
from graphloom.operators.cores import rough_cores


def numpy_hits(edges, rounds, norm):
    ids = sorted({v for e in edges for v in e})
    pos = {v: i for i, v in enumerate(ids)}
    a_mat = np.zeros((len(ids), len(ids)))
    for s, d in edges:
        a_mat[pos[s], pos[d]] += 1.0
    hub = np.ones(len(ids))
    auth = np.ones(len(ids))

    def scale(x):
        n = {"max": x.max(), "l2": np.sqrt((x * x).sum()), "sum_sqrt": np.sqrt(x).sum()}[norm]
        return np.zeros_like(x) if n == 0 else x / n

    for _ in range(rounds):
        auth = scale(a_mat.T @ hub)
        hub = scale(a_mat @ auth)
    return {v: (auth[pos[v]], hub[pos[v]]) for v in ids}


@pytest.mark.parametrize("norm", ["max", "l2", "sum_sqrt"])
def test_hits_equals_numpy_power_iteration(spark, norm):
    rng = random.Random(11)
    # Repeated edges and self-loops included; every row counts.
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(200)] + [(3, 3), (4, 5), (4, 5)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.id: (r.authority, r.hub) for r in hits.hits(df, max_iter=6, norm=norm).scores.collect()}
    expected = numpy_hits(edges, 6, norm)
    assert got.keys() == expected.keys()
    for v, (a, h) in expected.items():
        assert got[v][0] == pytest.approx(a, abs=1e-12)
        assert got[v][1] == pytest.approx(h, abs=1e-12)


def random_graph(seed):
    rng = random.Random(seed)
    # Dense pockets so that cores and shared labels arise.
    pockets = [rng.sample(range(60), 6) for _ in range(8)]
    edges = {tuple(sorted((a, b))) for p in pockets for a in p for b in p if a < b and rng.random() < 0.8}
    edges |= {tuple(sorted((rng.randrange(60), rng.randrange(60)))) for _ in range(60)}
    return sorted(edges)


def with_partitions(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def membership_set(df):
    return sorted((r["id"], r["label"], round(r["weight"], 9)) for r in df.collect())
