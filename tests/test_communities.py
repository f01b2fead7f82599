"""Community quality measures compared with a brute-force count in Python."""

import random

import pytest


def brute_quality(edges, memberships):
    """Expected rows, counted directly from the undirected edge list."""
    links = {(a, b) for a, b in edges if a != b} | {(b, a) for a, b in edges if a != b}
    total = len(links)
    members = {}
    for vid, label in memberships:
        members.setdefault(label, set()).add(vid)
    out = {}
    for label, group in members.items():
        volume = sum(1 for a, _ in links if a in group)
        inner = sum(1 for a, b in links if a in group and b in group)
        cut = volume - inner
        n = len(group)
        possible = n * (n - 1) / 2
        rest = min(volume, total - volume)
        out[label] = (
            n, inner // 2, cut, volume,
            None if possible == 0 else (inner // 2) / possible,
            None if rest == 0 else cut / rest,
        )
    return out


def as_dict(df):
    out = {}
    for r in df.collect():
        out[r["label"]] = (
            r["size"], r["internal_edges"], r["cut_arcs"], r["volume"],
            None if r["density"] is None else round(r["density"], 12),
            None if r["conductance"] is None else round(r["conductance"], 12),
        )
    return out


def rounded(expected):
    return {
        k: tuple(None if v is None else round(v, 12) if isinstance(v, float) else v for v in row)
        for k, row in expected.items()
    }


def test_detected_communities_measured_on_their_graph(spark, small_dir):
    from graphloom.plans import friendship

    df = friendship.detected_community_quality(spark, small_dir)
    result = friendship.detect_communities(spark, small_dir)
    memberships = [(r["id"], r["label"]) for r in result.collect()]
    edges = [(r["src"], r["dst"]) for r in friendship.friend_graph(spark, small_dir).collect()]
    assert as_dict(df) == rounded(brute_quality(edges, memberships))


def test_label_churn_golden(spark):
    import tempfile

    from graphloom.plans import snapshots

    # Made-up saved rounds: run 1 has rounds 3 and 4 (plus an older round 1
    # that is ignored) and a repeated row; run 2 has a single round.
    rows = [
        (1, 1, 10, 99, 1.0),
        (1, 3, 10, 5, 1.0), (1, 3, 11, 5, 0.5), (1, 3, 11, 6, 0.5), (1, 3, 12, 6, 1.0),
        (1, 4, 10, 5, 1.0), (1, 4, 10, 5, 1.0), (1, 4, 11, 6, 0.6), (1, 4, 11, 5, 0.4), (1, 4, 13, 6, 1.0),
        (2, 7, 20, 8, 1.0),
    ]
    folder = tempfile.mkdtemp(prefix="churn-")
    spark.createDataFrame(rows, "run_id bigint, round int, vertex_id bigint, label bigint, weight double").selectExpr(
        "*", "timestamp'2026-01-01 00:00:00' AS saved_at"
    ).write.parquet(f"{folder}/label_snapshots.parquet")
    got = {r["run_id"]: tuple(r)[1:] for r in snapshots.label_churn(spark, folder).collect()}
    # Vertex 11 tied at 0.5 took label 5 in round 3 and moves to 6; 12 left, 13 joined.
    assert got == {1: (2, 1, 1, 1, 0.5), 2: (0, 0, 0, 1, None)}


def test_resuming_checks_one_saved_round_on_a_graph_parsed_once(spark, small_dir, monkeypatch):
    from graphloom.plans import friendship

    class Checked(Exception):
        pass

    def check(report, run_id):
        raise Checked(report)

    monkeypatch.setattr(friendship, "check_resumable", check)
    with pytest.raises(Checked) as caught:
        friendship.resume_communities(spark, small_dir)
    report = caught.value.args[0]
    assert report.count() == 1
    assert "friend_edge_lines" not in " ".join(report.inputFiles())
