"""The manifest against a plain Python tree, on small tables with odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from graphloom.llm.manifest import build_manifest, fold, leaf_digest, prove, route_digest

SCHEMA = "doc_id bigint, lang string, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [None if v is None else str(v) for v in row]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(level):
    """All levels of a tree, from its leaves to its single digest."""
    levels = [level]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest(*last[i : i + 8]) for i in range(0, len(last), 8)])
    return levels


def beside(levels, place):
    found = []
    for level in levels[:-1]:
        first = place // 8 * 8
        found += [d for i, d in enumerate(level[first : first + 8], first) if i != place]
        place //= 8
    return found


def expected(rows):
    branches = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        branches.setdefault(row[1], []).append(row)
    names = sorted(branches, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: tree([leaf_of(r) for r in branches[n]]) for n in names}
    top = tree([trees[n][-1][0] for n in names])
    out = []
    for at, n in enumerate(names):
        for place, row in enumerate(branches[n]):
            proof = digest(*beside(trees[n], place), *beside(top, at))
            out.append((row[0], leaf_of(row), trees[n][-1][0], top[-1][0], proof, top[-1][0]))
    return sorted(out, key=str)


def proven(manifest, requests=None):
    rows = prove(manifest, requests).select(
        "doc_id", "leaf", "subroot", "root", route_digest("route"), fold("leaf", "route")
    )
    return sorted(map(tuple, rows.collect()), key=str)


def leaves(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("leaf", leaf_digest("doc_id", "lang", "text"))


CASES = {
    "one row": [(5, "en", "only")],
    "many levels": [(i, "en", f"text {i}") for i in range(75)] + [(i, "de", "ü") for i in range(100, 109)],
    "many branches": [(i, f"l{i}", "x") for i in range(11)] + [(20, "l3", ""), (21, None, None)],
    "odd rows": [(1, None, None), (1, None, None), (2, "", ""), (None, "en", "a"), (3, "en", "a"), (3, "en", "b"), (-4, "en", "é𝔘")],
}


@pytest.mark.parametrize("case", CASES)
def test_proofs_equal_a_plain_tree(spark, case):
    assert proven(build_manifest(leaves(spark, CASES[case]))) == expected(CASES[case])


def test_some_rows_only(spark):
    rows = CASES["many levels"] + CASES["many branches"]
    manifest = build_manifest(leaves(spark, rows))
    asked = manifest.rows.where(F.col("doc_id").isin(70, 104, 21))
    assert proven(manifest, asked) == [r for r in expected(rows) if r[0] in (70, 104, 21)]


def test_a_changed_row_leads_elsewhere(spark):
    rows = leaves(spark, CASES["many levels"]).withColumn("seen", F.when(F.col("doc_id") == 7, F.sha2("text", 256)).otherwise(F.col("leaf")))
    wrong = prove(build_manifest(rows)).where(fold("seen", "route") != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [7]


def test_empty_table(spark):
    manifest = build_manifest(leaves(spark, []))
    assert manifest.root is None and prove(manifest).collect() == []
