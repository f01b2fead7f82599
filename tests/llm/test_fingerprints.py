"""Winnowing against a plain version, and the order of next documents."""

import hashlib
import random

from pyspark.sql import functions as F

from graphloom.llm import fingerprints as fp


def packed(spark, texts, gram=5, window=8):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    kept = fp.winnow(F.col("text"), gram, window)
    found = rows.select("i", F.transform(kept, lambda p: F.struct(fp.gram_position(p), fp.gram_hash(p))).alias("k"))
    return [[tuple(k) for k in r["k"]] for r in sorted(found.collect(), key=lambda r: r["i"])]


def plain_winnow(hashes, window):
    """Smallest hash of each window, the rightmost on ties."""
    kept = {}
    for i in range(max(1, len(hashes) - window + 1)):
        part = hashes[i : i + window]
        if part:
            at = max(j for j, h in enumerate(part) if h == min(part))
            kept[i + at] = part[at]
    return sorted(kept.items())


def test_kept_grams_equal_a_plain_version(spark):
    r = random.Random(2)
    texts = [" ".join(r.choice("abc") for _ in range(n)) for n in (1, 4, 5, 6, 11, 12, 13, 40, 200)]
    texts += [None, "", " \n", "same " * 50, "x" * 5000, "a\tb\r\nc  d e f"]
    all_grams = packed(spark, texts, window=1)
    for text, grams, kept in zip(texts, all_grams, packed(spark, texts)):
        n = len((text or "").split())
        assert len(grams) == (max(1, n - 4) if n else 0)
        assert kept == plain_winnow([h for _, h in grams], 8)


def test_shared_passages_are_certain_to_match(spark):
    """Twelve words in common are a whole window of five-word grams."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    shared = [word() for _ in range(12)]
    texts = [" ".join([word() for _ in range(r.randint(0, 30))] + shared + [word() for _ in range(20)]) for _ in range(30)]
    kept = [{h for _, h in k} for k in packed(spark, texts)]
    assert all(a & b for a in kept for b in kept)


def edited(text, after):
    n = len(text) // 4
    return text[: len(text) - n] + after[:n]


def test_edited_texts_take_from_the_next_document(spark):
    texts = {3: "abcdefgh", -5: "é😀é😀é😀é😀", 10: None, 11: "x", 2**40: "the last one wraps round", 7: "0123456789" * 5}
    rows = [(i, t, "clash") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, next_text string").repartition(4)
    got = {r["doc_id"]: r for r in fp.compare_with_edits(docs).collect()}
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        text = texts[i] or ""
        assert got[i]["n_chars"] == len(text)
        assert hashlib.sha256(got[i]["edited"].encode()).digest() == hashlib.sha256(
            edited(text, texts[after] or "").encode()
        ).digest()
        assert got[i]["next_fingerprint"] == got[after]["fingerprint"]


def test_one_document_repeated_rows_and_no_documents(spark):
    one = spark.createDataFrame([(1, "a b c d e f g h")], "doc_id bigint, text string")
    assert fp.compare_with_edits(one).first()["edited"] == "a b c d e f" + " " + "a b"
    assert fp.compare_with_edits(one.unionAll(one)).count() == 2
    assert fp.compare_with_edits(one.where("doc_id = 2")).count() == 0


def test_likeness(spark):
    a, b = F.array(F.lit(1), F.lit(2), F.lit(3)), F.array(F.lit(2), F.lit(3), F.lit(4))
    none = F.array().cast("array<int>")
    row = spark.range(1).select(fp.likeness(a, b), fp.likeness(a, a), fp.likeness(a, none), fp.likeness(none, none)).first()
    assert tuple(row) == (0.5, 1.0, 0.0, 1.0)
