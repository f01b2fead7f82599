"""Removal of repeated passages against a plain comparison of all windows."""

import random

import numpy as np
from pyspark.sql import functions as F

from graphloom.llm.repeats import remove_repeats, repeated_spans, word_hashes

SCHEMA = "doc_id bigint, text string, source string"


def expected(rows, n=13):
    words = [(d, (t or "").encode().split()) for d, t, _ in rows]
    first = {}
    for d, w in words:
        for i in range(len(w) - n + 1 if d is not None else 0):
            key = tuple(w[i : i + n])
            first[key] = min(d, first.get(key, d))
    out = []
    for (d, w), (_, text, source) in zip(words, rows):
        gone = set()
        for i in range(len(w) - n + 1 if d is not None else 0):
            if first[tuple(w[i : i + n])] < d:
                gone.update(range(i, i + n))
        left = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        out.append((d, source, None if text is None else left, len(w), len(gone)))
    return sorted(out, key=str)


def removed(spark, rows, n=13):
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), n)
    return sorted(map(tuple, found.select("doc_id", "source", "text", "n_words", "n_removed").collect()), key=str)


def passages(seed, n_docs=60, vocabulary=400):
    """Made-up documents of random words that borrow, edit and repeat passages of each other."""
    r = random.Random(seed)
    shared = [[f"w{r.randrange(vocabulary)}" for _ in range(r.randint(10, 60))] for _ in range(8)]
    rows = []
    for d in range(n_docs):
        words = []
        for _ in range(r.randint(0, 6)):
            if r.random() < 0.6:
                part = list(r.choice(shared))
                a = r.randrange(len(part) // 2)
                part = part[a : a + r.randint(5, 60)]
                if r.random() < 0.3:
                    part[r.randrange(len(part))] = "edited"
                words += part
            else:
                words += [f"w{r.randrange(vocabulary)}" for _ in range(r.randint(1, 30))]
        rows.append((d * 3 - 50, r.choice([" ", "\n", "\t "]).join(words), "s"))
    return rows


def test_equal_to_all_windows(spark):
    for seed in (1, 2):
        rows = passages(seed)
        want = expected(rows)
        assert sum(r[-1] for r in want) > 500
        assert removed(spark, rows) == want


def test_shorter_windows_and_few_words(spark):
    rows = passages(3, vocabulary=2)
    assert removed(spark, rows, 6) == expected(rows, 6)


def test_odd_rows(spark):
    line = " ".join(f"word{i}" for i in range(13))
    rows = [
        (1, "x " + line + " y", "a"),
        (2, line, "a"),
        (2, "other " + line, "b"),
        (2, line, "a"),
        (3, line.replace(" ", " "), None),
        (4, " \n\t", "a"),
        (5, None, "a"),
        (6, "", "a"),
        (None, line, "a"),
        (7, line.upper(), "a"),
        (8, "same " * 40, "a"),
        (9, "same " * 30, "a"),
        (10, line[:-1], "a"),
        (11, "é𝔘 " + line + "\x0b" + line + " " + line, "a"),
        (12, "long" * 2_000_000 + " " + line, "a"),
    ]
    assert removed(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert removed(spark, []) == []


def test_spans_name_their_source(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(4, "a b " + text, ""), (9, text + " c", ""), (7, "d " + text, "")]
    spans = repeated_spans(spark.createDataFrame(rows, SCHEMA))
    found = spans.select("id", "start", "words", "source_id", "source_start").orderBy("id").collect()
    assert list(map(tuple, found)) == [(7, 1, 30, 4, 2), (9, 0, 30, 4, 2)]


def test_words_are_hashed_alike_everywhere():
    hashes, sizes = word_hashes([b"one two", b"", b" two  one\n", b"on e"])
    assert sizes.tolist() == [2, 0, 2, 2]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] and len(np.unique(hashes)) == 4


def test_clashing_columns_stay(spark):
    rows = spark.createDataFrame([(1, "a b", 5)], "doc_id bigint, text string, place int").withColumn("id", F.lit("x"))
    assert tuple(remove_repeats(rows).first()) == (1, 5, "x", "a b", 2, 0)
