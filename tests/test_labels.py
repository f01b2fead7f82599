from fractions import Fraction

import pytest
from graphloom.operators import labels

M = "id bigint, label bigint, weight double"


def memb(spark, rows):
    return spark.createDataFrame(rows, M)


def as_dict(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.id, {})[r.label] = r.weight
    return out


def test_merge_labels(spark):
    a = memb(spark, [(1, 1, 1.0), (1, 2, 2.0)])
    b = memb(spark, [(1, 2, 0.5), (1, 3, 1.0)])
    assert as_dict(labels.merge_labels(a, b)) == {1: {1: 1.0, 2: 2.5, 3: 1.0}}


@pytest.mark.parametrize(
    "weights, epsilon, expected",
    [
        ({1: 1.0, 2: 2.0}, 1e-9, {2: 1.0}),
        ({1: 4.0, 2: 3.0, 3: 2.0}, 1e-9, {1: 4 / 7, 2: 3 / 7}),
        ({1: 0.4, 2: 0.3}, 1e-9, {1: 4 / 7, 2: 3 / 7}),
        ({1: 0.4, 2: 0.3}, 0.0, {1: 1.0}),
    ],
)
def test_balance_labels(spark, weights, epsilon, expected):
    df = memb(spark, [(1, k, v) for k, v in weights.items()])
    got = as_dict(labels.balance_labels(df, 0.75, epsilon))[1]
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == pytest.approx(expected[k])


def test_label_size_comparisons(spark):
    old = spark.createDataFrame([(1, 3), (2, 5)], "label bigint, size bigint")
    new = spark.createDataFrame([(2, 4), (3, 1)], "label bigint, size bigint")
    assert [tuple(r) for r in labels.min_label_sizes(old, new).collect()] == [(2, 4)]
    a = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "label bigint, size bigint")
    b = spark.createDataFrame([(2, 1), (3, 1), (4, 1)], "label bigint, size bigint")
    assert tuple(labels.compare_label_sizes(a, b).first()) == (2, False)
    assert tuple(labels.compare_label_sizes(a, a).first()) == (0, True)


def test_seed_labels_split_weight(spark):
    verts = spark.createDataFrame([(v, v) for v in range(1, 9)], "id bigint, label bigint")
    cores = spark.createDataFrame(
        [(5, [4, 5]), (2, [1, 2, 3, 4]), (7, [5, 6, 7, 8])], "core_id bigint, members array<bigint>"
    )
    got = as_dict(labels.seed_labels(verts, cores))
    assert got[4] == {2: 0.5, 5: 0.5}
    assert got[5] == {5: 0.5, 7: 0.5}
    assert got[1] == {2: 1.0}


def test_seed_labels_from_messy_groups(spark):
    verts = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "id bigint, label bigint")
    groups = spark.createDataFrame(
        [(10, [1, 1, None, 99]), (11, []), (12, None), (13, [1, 2])], "core_id bigint, members array<bigint>"
    )
    got = as_dict(labels.seed_labels(verts, groups))
    assert got == {1: {10: 0.5, 13: 0.5}, 2: {13: 1.0}, 3: {3: 1.0}}


def test_propagation_matches_exact_fractions(spark):
    import models
    from conftest import arcs_of, clique

    edges = clique(1, 2, 3, 4) + clique(4, 5, 6) + [(6, 7), (7, 8), (8, 8)]
    a = arcs_of(spark, edges)
    arc_list = [(r.src, r.dst) for r in a.collect()]
    state = {v: {v: Fraction(1)} for v in range(1, 9)}
    df = memb(spark, [(v, v, 1.0) for v in range(1, 9)])
    for _ in range(4):
        state = models.propagate(arc_list, state)
        df = labels.propagate_labels(a, df)
        got = as_dict(df)
        assert got.keys() == state.keys()
        for v in state:
            assert got[v].keys() == state[v].keys()
            for k, w in state[v].items():
                assert got[v][k] == pytest.approx(float(w))


def test_snapshot_checks_and_resume_refusal(spark):
    import pytest as _pytest

    from graphloom.sources.snapshots import check_resumable, validate_label_snapshots

    cols = "run_id bigint, round int, vertex_id bigint, label bigint, weight double"
    rows = [
        (1, 1, 10, 10, 1.0),
        (1, 1, 10, 10, 1.0),  # a retry wrote this row twice
        (1, 2, 10, 10, 0.5),
        (1, 2, 10, 11, 0.5),
        (1, 2, 99, 99, 1.0),  # vertex without edges
        (2, 5, 10, 10, 0.9),  # weights sum to 0.9 and are unbalanced
        (2, 5, 10, 11, 0.0),
    ]
    snaps = spark.createDataFrame(rows, cols)
    graph_vertices = spark.createDataFrame([(10, 10), (11, 11)], "id bigint, label bigint")
    report = {(r.run_id, r.round): r for r in validate_label_snapshots(snaps, graph_vertices).collect()}
    assert tuple(report[(1, 1)])[2:] == (2, 1, 1, 0, 0, 0)
    assert tuple(report[(1, 2)])[2:] == (3, 0, 2, 0, 0, 1)
    assert tuple(report[(2, 5)])[2:] == (2, 0, 1, 1, 1, 0)
    check_resumable(validate_label_snapshots(snaps, graph_vertices), 1)
    with _pytest.raises(ValueError):
        check_resumable(validate_label_snapshots(snaps, graph_vertices), 2)
