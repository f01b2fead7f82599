"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
from collections import Counter

from graphloom.llm.spelling import document_words, group_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(words, min_length=7, min_count=2, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while forms[root] is not None:
            root = forms[root]
        rows.append((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return sorted(rows)


def grouped(spark, words, **options):
    table = spark.createDataFrame([(w,) for w in words], "word string")
    return sorted(map(tuple, group_variants(table, **options).collect()))


def test_equal_to_all_pairs(spark):
    # Made-up words of few letters, so that many are neighbours, some in chains of forms.
    r = random.Random(3)
    words = []
    for _ in range(40):
        word = "".join(r.choice("abché") for _ in range(r.randint(6, 9)))
        for times in (400, 30, 3, 2):
            words += [word] * r.randint(1, times)
            at = r.randrange(len(word))
            word = word[:at] + r.choice(["", "a", "xé", "ÿ", word[at] * 2]) + word[at + 1 :]
    want = expected(words)
    assert any(form and root != form for _, form, root, *_ in want)
    assert grouped(spark, words) == want


def test_other_limits(spark):
    words = ["abcd"] * 6 + ["abd"] * 3 + ["abcde"] + ["xbd"] * 3 + ["bd"] * 3
    assert grouped(spark, words, min_length=3, min_count=1, ratio=2) == expected(words, 3, 1, 2)


def test_ties_go_to_the_first_word(spark):
    words = ["letterz"] * 20 + ["letterb"] * 20 + ["letter"] * 2
    assert ("letter", "letterb", "letterb", 2, 2, 20) in grouped(spark, words, min_length=6)


def test_words_of_documents(spark):
    rows = [(1, "The ÉCOLE, the\tl'école 12a_B"), (2, None), (3, ""), (4, " -- 7 "), (None, "Straßeİx"), (5, "a" * 100000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted(map(tuple, document_words(docs).collect()), key=str)
    want = [(1, w) for w in ("the", "École", "the", "l", "école", "a", "b")]
    assert found == sorted(want + [(None, "straße"), (None, "x"), (5, "a" * 100000)], key=str)


def test_empty_table(spark):
    assert grouped(spark, []) == []
