"""Reports on saved runs and the friendship graph against plain Python over the same tables."""

import os
from collections import Counter, defaultdict
from itertools import product
from statistics import mean

import pytest
from pyspark.sql import functions as F

from graphloom.operators.components import _signature, connected_components
from graphloom.plans import groups
from graphloom.plans.friendship import load_clean_edge_files


def roots(edges, vertices=()):
    up = {v: v for v in vertices}

    def find(v):
        up.setdefault(v, v)
        while up[v] != v:
            up[v] = up[up[v]]
            v = up[v]
        return v

    for a, b in edges:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return {v: find(v) for v in list(up)}


def test_signature_of_many_links_does_not_overflow(spark):
    links = spark.range(1 << 25).select(F.col("id").alias("hi"), (F.col("id") - 1).alias("lo"))
    assert _signature(links) == _signature(links.repartition(3))
    assert _signature(links) != _signature(links.where("hi != 7"))


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 - i) for i in range(1, 200)]
    edges += [(5000, 5000), (6000, 6000), (6000, 6001), (7001, 7000), (7000, 7001), (None, 3), (-5, 400)]
    got = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert {r["id"]: r["component"] for r in got} == roots([e for e in edges if None not in e])
    assert len(got) == len({r["id"] for r in got})
    assert connected_components(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    arcs = {(r["src"], r["dst"]) for r in load_clean_edge_files(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/run_memberships.parquet").collect()
    last = {}
    for r in rows:
        last[r["run_id"]] = max(last.get(r["run_id"], 0), r["round"])
    members = {(r["run_id"], r["vertex_id"], r["label"], r["weight"]) for r in rows if r["round"] == last[r["run_id"]]}
    return folder, arcs, members


def communities(members):
    found = defaultdict(set)
    for run, vertex, label, _ in members:
        found[run, label].add(vertex)
    return found


def test_connected_components(spark, tables):
    folder, arcs, _ = tables
    expected = roots(arcs)
    sizes = Counter(expected.values())
    got = {r["id"]: (r["component"], r["component_size"]) for r in groups.connected_components(spark, folder).collect()}
    assert got == {v: (c, sizes[c]) for v, c in expected.items()}


def test_split_disconnected_communities(spark, tables):
    folder, arcs, members = tables
    expected = set()
    for (run, label), vertices in communities(members).items():
        near = [(a, b) for a, b in arcs if a in vertices and b in vertices] if len(vertices) > 1 else []
        part = roots(near, vertices)
        sizes = Counter(part.values())
        expected |= {(run, v, label, part[v], sizes[part[v]]) for v in vertices}
    got = groups.split_disconnected_communities(spark, folder).select("run_id", "id", "label", "part", "part_size")
    assert {tuple(r) for r in got.collect()} == expected


def test_community_network(spark, tables):
    folder, arcs, members = tables
    held = defaultdict(list)
    for run, vertex, label, weight in members:
        held[run, vertex].append((label, weight))
    strength, pairs = defaultdict(float), defaultdict(set)
    for run in {m[0] for m in members}:
        for a, b in arcs:
            if a < b:
                for la, wa in held[run, a]:
                    for lb, wb in held[run, b]:
                        key = (run, min(la, lb), max(la, lb))
                        strength[key] += wa * wb
                        pairs[key].add((a, b))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in groups.community_network(spark, folder).collect()}
    assert set(got) == set(strength)
    for key, (s, n) in got.items():
        assert s == pytest.approx(strength[key]) and n == len(pairs[key])


def test_score_against_groups(spark, tables, tmp_path):
    folder, _, members = tables
    found = communities(members)
    declared = {
        r["group_id"]: {m for m in r["members"] or [] if m is not None}
        for r in spark.read.parquet(f"{folder}/seed_groups.parquet").collect()
    }
    scores = groups.score_against_groups(spark, folder, str(tmp_path / "out"))
    got = {(r["run_id"], r["group_id"]): r for r in scores.collect()}
    runs = {run for run, _ in found}
    assert set(got) == {(run, g) for run in runs for g, m in declared.items() if m}
    for (run, group), row in got.items():
        options = [
            (-2 * len(m & declared[group]) / (len(m) + len(declared[group])), label)
            for (r, label), m in found.items()
            if r == run and m & declared[group]
        ]
        best = min(options, default=(0, None))
        assert (row["label"], row["f1"]) == (best[1], pytest.approx(-best[0]))
    means = {r["run_id"]: r["mean_f1"] for r in spark.read.parquet(str(tmp_path / "out" / "mean_scores")).collect()}
    assert means == {run: pytest.approx(mean(r["f1"] for k, r in got.items() if k[0] == run)) for run in runs}


def test_track_communities(spark, tables):
    folder, _, members = tables
    found = communities(members)
    runs = sorted({run for run, _ in found})
    expected = set()
    for before, run in zip(runs, runs[1:]):
        old = {label: m for (r, label), m in found.items() if r == before}
        new = {label: m for (r, label), m in found.items() if r == run}

        def match(m, others):
            options = [(-len(m & o) / len(m | o), label) for label, o in others.items() if m & o]
            return min(options, default=(0, None))[1]

        of_new = {label: match(m, old) for label, m in new.items()}
        of_old = {label: match(m, new) for label, m in old.items()}
        for label, previous in of_new.items():
            kind = "new" if previous is None else "continued" if of_old[previous] == label else "split"
            expected.add((run, kind, previous, label))
        for previous, label in of_old.items():
            if label is None:
                expected.add((run, "vanished", previous, None))
            elif of_new[label] != previous:
                expected.add((run, "merged", previous, label))
    rows = groups.track_communities(spark, folder).collect()
    assert {tuple(r)[:4] for r in rows} == expected and len(rows) == len(expected)


def test_place_new_accounts(spark, tables):
    folder, arcs, members = tables
    newest = max(m[0] for m in members)
    placed = defaultdict(dict)
    for run, vertex, label, weight in members:
        if run == newest:
            placed[vertex][label] = weight
    near = defaultdict(set)
    for a, b in arcs:
        if a != b:
            near[a].add(b)
    waiting = {a for a, _ in arcs} - set(placed)
    expected, wave = {}, 0
    while turn := {v for v in waiting if near[v] & set(placed)}:
        wave += 1
        fresh = {}
        for v in turn:
            sums = Counter()
            for u in near[v] & set(placed):
                sums.update(placed[u])
            strong = {k: w for k, w in sums.items() if w >= (0.75 - 1e-9) * max(sums.values())}
            fresh[v] = {k: w / sum(strong.values()) for k, w in strong.items()}
            expected |= {(v, k): (w, wave) for k, w in fresh[v].items()}
        placed.update(fresh)
        waiting -= turn
    expected |= {(v, v): (1.0, 0) for v in waiting}
    got = {(r["id"], r["label"]): (r["weight"], r["wave"]) for r in groups.place_new_accounts(spark, folder).collect()}
    assert set(got) == set(expected)
    assert all(got[k] == (pytest.approx(w), n) for k, (w, n) in expected.items())


def test_suggest_friends(spark, tables):
    folder, arcs, members = tables
    newest = max(m[0] for m in members)
    labels, near = defaultdict(set), defaultdict(set)
    for run, vertex, label, _ in members:
        if run == newest:
            labels[vertex].add(label)
    for a, b in arcs:
        if a != b:
            near[a].add(b)
    got = defaultdict(list)
    for r in groups.suggest_friends(spark, folder).orderBy("id", F.col("rank")).collect():
        got[r["id"]].append((r["suggested_id"], r["common_friends"]))
    for a in near:
        common = Counter(b for via in near[a] for b in near[via] if b != a and b not in near[a] and labels[a] & labels[b])
        assert got.get(a, []) == sorted(common.items(), key=lambda x: (-x[1], x[0]))[:10]


def test_friends_are_only_compared_within_communities(spark, tables, monkeypatch):
    monkeypatch.setattr(groups, "FRIENDS_PER_PART", 2)
    test_suggest_friends(spark, tables)
    plan = groups.suggest_friends(spark, tables[0])._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.split("\n") if "Join Inner" in line and "via#" in line]
    assert joins and all("label#" in line for line in joins), plan


def test_lasting_groups(spark, tables):
    folder, _, members = tables
    held = defaultdict(lambda: defaultdict(set))
    for run, vertex, label, _ in members:
        held[vertex][run].add(label)
    runs = sorted({m[0] for m in members})
    found = defaultdict(set)
    for vertex, by_run in held.items():
        for pick in product(*[by_run[run] for run in runs]):
            found[",".join(map(str, pick))].add(vertex)
    expected = {(labels, v, len(group)) for labels, group in found.items() if len(group) >= 3 for v in group}
    got = [tuple(r) for r in groups.lasting_groups(spark, folder).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected
