"""Spelling variants: rare words that are one edit away from a much more frequent one.

Comparing every word's full one-edit neighbourhood would take hundreds of strings a
word.  Here every letter is first hashed to one of a few symbols.  A reduced word has
few neighbours, and two words one edit apart have reduced forms that are equal or one
edit apart.  So the neighbourhoods of the reduced words are joined with the reduced
vocabulary, and the pairs found are checked on the words themselves.  Of each pair of
neighbours only one end generates the other: a longer reduced word its shorter
neighbours, and of two equally long ones the greater its smaller.

Words are compared once each, however often they occur; counting them is partly done
before the shuffle, so a word that makes up a third of a corpus is no burden.

Defined cases: null texts and texts without letters have no words; of equally frequent
neighbours the first in code-point order counts; an empty table gives no rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.runtime import Workspace

LETTERS = r"A-Za-zÀ-ÿ"
WORD_LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "01234567"


def document_words(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, word): every run of letters of every text, with A to Z in lower case."""
    run = F.col("word")
    plain = F.octet_length(run) == F.length(run)
    return (
        documents.select(id_column, F.explode(F.split(text_column, f"[^{LETTERS}]+")).alias("word"))
        .where(F.length("word") > 0)
        .withColumn(
            "word",
            F.when(plain, F.lower(run)).otherwise(F.translate(run, string.ascii_uppercase, string.ascii_lowercase)),
        )
    )


def reduced(word: str | Column) -> Column:
    """A word with each letter replaced by one of a few symbols: its code point modulo their number."""
    symbols = "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in WORD_LETTERS)
    return F.translate(word, WORD_LETTERS, symbols)


def neighbourhood(word: str) -> Column:
    """A reduced word itself, all words with one symbol less, and all with one smaller symbol."""
    places = F.sequence(F.lit(1), F.length(word))
    symbols = F.array(*[F.lit(s) for s in SYMBOLS])

    def around(i: Column, middle: Column | str) -> Column:
        return F.concat(F.substring(word, F.lit(1), i - 1), middle, F.substring(word, i + 1, F.length(word)))

    def replaced(i: Column) -> Column:
        smaller = F.slice(symbols, F.lit(1), F.substring(word, i, F.lit(1)).cast("int"))
        return F.transform(smaller, lambda s: around(i, s))

    near = F.concat(
        F.array(word), F.transform(places, lambda i: around(i, F.lit(""))), F.flatten(F.transform(places, replaced))
    )
    return F.array_distinct(near)


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): pairs of words that differ by one inserted, deleted or
    replaced letter, each pair once.  ``vocabulary`` has distinct words and their counts."""
    short = vocabulary.select("word", "n", reduced("word").alias("short"))
    asking = short.select("word", "n", "short", F.explode(neighbourhood("short")).alias("key"))
    known = short.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("short").alias("key"))
    # Words of one reduced form would otherwise find each other twice.
    once = (F.col("short") != F.col("key")) | (F.col("word") < F.col("near"))
    return (
        asking.join(known, "key")
        .where(once & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "n", "near", "near_n")
    )


def follow_forms(forms: DataFrame, workspace: Workspace) -> DataFrame:
    """(word, root) from (word, form): the end of each word's chain of forms.  The way left
    is halved in each round.  A column ``moved`` is left over."""
    roots = workspace.materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = workspace.materialize(
            roots.join(further, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
            ),
            "roots",
        )
        workspace.drop(roots)
        roots = moved
        if moved.where("moved").isEmpty():
            return roots


def group_variants(
    words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, workspace: Workspace | None = None
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct ``word`` of at least
    ``min_length`` letters that occurs ``min_count`` times or more.

    ``form`` is its most frequent neighbour, if that occurs at least ``ratio`` times as often;
    ``root`` is where following the forms ends, the word itself if it has none.  ``n_near``
    counts all its neighbours."""
    ws = workspace or Workspace(words.sparkSession, "spelling")
    vocabulary = ws.materialize(
        words.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count),
        "vocabulary",
    )
    pairs = ws.materialize(near_pairs(vocabulary), "pairs")
    both = pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )
    best = both.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    often = -F.col("best.less") >= ratio * F.col("n")
    judged = ws.materialize(
        vocabulary.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(often, F.col("best.near")).alias("form"),
            F.when(often, -F.col("best.less")).alias("form_n"),
        ),
        "judged",
    )
    roots = follow_forms(judged.where("form is not null"), ws)
    if workspace is None:
        ws.close(keep=(judged, roots))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
