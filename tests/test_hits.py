import pytest

from graphloom.operators import hits

EDGES = [(1, 2), (1, 3), (2, 3), (4, 3)]


def edges_df(spark, rows=EDGES):
    return spark.createDataFrame(rows, "src bigint, dst bigint")


def uniform(spark, ids):
    return spark.createDataFrame([(i, 1.0, 1.0, 1.0, 1.0) for i in ids], ", ".join(
        f"{c} {'bigint' if c == 'id' else 'double'}" for c in hits.SCORE_COLUMNS))


@pytest.mark.parametrize(
    "norm, rounds, a2, a3, h1, h2",
    [
        ("max", 1, 0.333333, 1.0, 1.0, 0.75),
        ("max", 2, 0.4, 1.0, 1.0, 0.714286),
        ("max", 100, 0.414214, 1.0, 1.0, 0.707107),
        ("sum_sqrt", 1, 0.366025, 1.098076, 0.442891, 0.332168),
        ("sum_sqrt", 2, 0.257832, 0.644580, 0.353102, 0.252216),
        ("l2", 1, 0.316228, 0.948683, 0.685994, 0.514496),
        ("l2", 100, 0.382683, 0.923880, 0.707107, 0.5),
    ],
)
def test_hits_fixture(spark, norm, rounds, a2, a3, h1, h2):
    result = hits.hits(edges_df(spark), uniform(spark, range(1, 6)), max_iter=rounds, norm=norm)
    s = {r.id: r for r in result.scores.collect()}
    assert result.iterations == rounds
    assert s[2].authority == pytest.approx(a2, abs=1e-6)
    assert s[3].authority == pytest.approx(a3, abs=1e-6)
    assert s[1].hub == pytest.approx(h1, abs=1e-6)
    assert s[2].hub == pytest.approx(h2, abs=1e-6)
    assert s[4].hub == pytest.approx(h2, abs=1e-6)
    assert (s[5].authority, s[5].hub) == (0.0, 0.0)


def test_until_converged_and_last_scores(spark):
    result = hits.hits(edges_df(spark), max_iter=100, tol=1e-9)
    assert result.converged and result.iterations < 100
    d = hits.score_deltas(result.scores).first()
    assert d.authority_delta <= 1e-9 and d.hub_delta <= 1e-9


def test_authority_step_edge_cases(spark):
    dup = hits.authority_step(edges_df(spark, [(1, 2), (1, 2), (1, 3)]), uniform(spark, [1, 2, 3]))
    assert {r.id: r.authority for r in dup.collect()} == {1: 0.0, 2: 1.0, 3: 0.5}
    unknown_receiver = hits.authority_step(edges_df(spark, [(1, 2), (1, 9), (2, 9)]), uniform(spark, [1, 2]))
    assert {r.id: r.authority for r in unknown_receiver.collect()} == {1: 0.0, 2: 0.5}
    unknown_sender = hits.authority_step(edges_df(spark, [(1, 2), (9, 3)]), uniform(spark, [1, 2, 3]))
    assert {r.id: r.authority for r in unknown_sender.collect()} == {1: 0.0, 2: 1.0, 3: 0.0}
    no_edges = hits.authority_step(edges_df(spark, []), uniform(spark, [1, 2]))
    assert {r.id: r.authority for r in no_edges.collect()} == {1: 0.0, 2: 0.0}


def test_matches_model_on_follow_sample(spark, small_dir):
    import models

    from graphloom.plans.follows import follow_edges

    edges = follow_edges(spark, small_dir)
    rows = [(r.src, r.dst) for r in edges.collect()]
    verts = {v for e in rows for v in e}
    auth, hub = models.hits(rows, verts, 5)
    got = {r.id: r for r in hits.hits(edges, max_iter=5).scores.collect()}
    assert got.keys() == verts
    for v in verts:
        assert got[v].authority == pytest.approx(auth[v], abs=1e-12)
        assert got[v].hub == pytest.approx(hub[v], abs=1e-12)


def test_string_ids(spark):
    e = spark.createDataFrame([("@a", "@B"), ("@b", "@B"), ("@a", "@a")], "src string, dst string")
    got = {r.id: r.authority for r in hits.hits(e, max_iter=3).scores.collect()}
    assert set(got) == {"@a", "@B", "@b"}
    assert got["@B"] == 1.0
