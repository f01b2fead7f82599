"""SimHash and vector near-duplicates against brute-force comparison of all pairs."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from graphloom.llm import simhash, vector_dedup
from graphloom.llm.blocks import comparison_groups


def components(ids, near):
    """Smallest id reachable from each, by repeated relabelling."""
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(ids):
            for j in np.flatnonzero(near[i]):
                low = min(label[a], label[ids[j]])
                if label[a] != low or label[ids[j]] != low:
                    label[a] = label[ids[j]] = low
                    changed = True
    return label


def plain_simhash(text):
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize(
    "text", [None, "", " \t\n", "One", "a b c", "A b C d e f", "x " * 70_000, "É é é b\x0bc d e f g h", "a a a a a a a"]
)
def test_fingerprint_follows_its_definition(text):
    assert simhash.simhash(text) == plain_simhash(text)


def test_fingerprint_uses_the_hash_that_spark_has(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("a b c d")).alias("h")).first()
    assert simhash.simhash("A b c d") == row["h"] % (1 << 64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_planes_count_distances(radius):
    random = np.random.default_rng(radius)
    prints = random.integers(0, 1 << 63, 150, dtype=np.uint64)
    for i in range(1, 150, 2):
        for bit in random.integers(0, 64, random.integers(0, 11)):
            prints[i] = prints[i - 1] ^ np.uint64(1 << int(bit)) if bit % 2 else prints[i] ^ np.uint64(0)
    expected = np.bitwise_count(prints[:, None] ^ prints[None]) <= radius
    np.fill_diagonal(expected, False)
    assert (simhash.near_matrix(prints, np.arange(150), radius) == expected).all()


@pytest.mark.parametrize("n_rows", [10, 10**7, 10**11])
@pytest.mark.parametrize("radius", [0, 2, 4])
def test_near_prints_agree_under_some_mask(n_rows, radius):
    masks = simhash.bucket_masks(n_rows, radius)
    random = np.random.default_rng(1)
    for _ in range(200):
        bits = random.choice(64, radius, replace=False)
        changed = sum(1 << int(b) for b in bits)
        assert any(changed & m == 0 for m in masks)


def test_documents_join_over_near_prints(spark, monkeypatch):
    """Groups, chains and copies, with blocks so small that a bucket needs many."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        text = list(random.choice(words, 300))
        for _ in range(12):
            text[random.integers(0, 300)] = "changed"
            texts.append(" ".join(text))
    texts += [None, "", " ", "same text here again", "Same text here again"] + [texts[0]] * 3
    rows = [(i * 3 + 1, t, "source") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = np.array([plain_simhash(t) for _, t, _ in rows], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    expected = components([i for i, _, _ in rows], near)
    assert {i: r["component_id"] for i, r in got.items()} == expected
    assert 12 < len(set(expected.values())) < len(rows) / 2
    assert [got[i]["fingerprint"] % (1 << 64) for i, _, _ in rows] == prints.tolist()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_every_pair_of_a_bucket_meets_in_bounded_groups(spark):
    rows = spark.range(500).select(F.col("id").alias("rep"), F.least(F.col("id") % 40, F.lit(3)).alias("bucket"))
    groups = comparison_groups(rows, "rep", 50).toPandas()
    sizes = groups.groupby(["bucket", "block_a", "block_b"]).size()
    assert sizes.max() < 2 * 100
    met = set()
    for _, group in groups.groupby(["bucket", "block_a", "block_b"]):
        met |= {(a, b) for a in group["rep"] for b in group["rep"] if a < b}
    bucket = dict(rows.toPandas()[["rep", "bucket"]].to_numpy())
    assert met == {(a, b) for a in range(500) for b in range(a + 1, 500) if bucket[a] == bucket[b]}


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 20)
    random = np.random.default_rng(5)
    centres = random.standard_normal((30, 24))
    rows = []
    for i in range(400):
        noise = random.standard_normal(24) * random.choice([0.05, 0.15])
        rows.append((i, (centres[i % 30 if i < 300 else 0] + noise).astype(np.float32).tolist(), 0))
    rows += [(400 + i, rows[0][1], 1) for i in range(50)]
    rows.append((450, [2 * x for x in rows[0][1]], 1))
    got = vector_dedup.link_vectors(vectors(spark, rows), recall=0.99999).toPandas().sort_values("vec_id")
    v = np.array([r[1] for r in rows], dtype=np.float64)
    v /= np.linalg.norm(v, axis=1)[:, None]
    near = v @ v.T >= 0.95
    np.fill_diagonal(near, False)
    assert got["n_links"].tolist() == near.sum(axis=1).tolist()
    assert dict(zip(got["vec_id"], got["component_id"])) == components(list(range(451)), near)
    assert (got["kept"] == (got["vec_id"] == got["component_id"])).all()


def test_vectors_that_cannot_be_compared_stand_alone(spark):
    bad = [None, [], [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], [1.0], [1e-30, 0.0], [1e30, 0.0]]
    rows = [(i, v, None) for i, v in enumerate(bad)]
    got = {r["vec_id"]: r for r in vector_dedup.link_vectors(vectors(spark, rows)).collect()}
    assert [got[i]["n_links"] for i in range(9)] == [0, 0, 0, 0, 0, 0, 0, 1, 1]
    assert got[8]["component_id"] == 7 and not got[8]["kept"]
    assert vector_dedup.link_vectors(vectors(spark, [])).count() == 0


def test_recall_at_the_threshold():
    """Pairs just at the threshold share a bucket about as often as planned."""
    random = np.random.default_rng(9)
    a = vector_dedup.unit_rows(list(random.standard_normal((2000, 64))), 64)
    b = random.standard_normal((2000, 64))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * b
    projections, tables = vector_dedup.plan_tables(1_000_000, 0.95, 0.99)
    first, second = (vector_dedup.bucket_numbers(x, projections, tables, 7) for x in (a, b))
    assert (first == second).any(axis=1).mean() > 0.97
