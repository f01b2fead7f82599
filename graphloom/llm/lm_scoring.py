"""Language-model scores from a log-frequency Bloom filter.

The model is a bigram model with unigram back-off.  Its counts are not stored:
they are quantised to powers of two, and an n-gram seen about 2**q times enters a
Bloom filter q + 1 times, once per level.  A count is read back by asking for
level 0, 1, 2 and so on until one is missing, so the filter holds nothing but
bits and stays small enough to be sent to every worker.

The filter is cut into segments of a fixed size, and an n-gram's bits all lie in
the segment that its hash names.  Each segment is built by one task from its own
n-grams.  As many segments as ``FILTER_BYTES`` holds are broadcast at a time; a
corpus with more of them is read in several passes, each filling in the counts
that its segments hold.  Thus no broadcast exceeds the bound and no n-gram is
left out, whatever the size of the corpus.

Words are lower-cased in A-Z and split at white space, and each text ends with
an end token.  A word is known by 64 bits of its hash.

Defined cases: a null or empty text is its end token alone; with no training
texts all counts are zero; rows that repeat a doc_id are scored one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.runtime import Workspace

SEGMENT_BYTES = 1 << 18
FILTER_BYTES = 1 << 27
BITS_PER_ENTRY = 10
PROBES = 4
LEVELS = 40
END = b"\n"  # white space, so no word can be equal to it
PORTION = 1 << 21
# Most frequent words whose exact counts are sent to every worker.
FREQUENT_WORDS = 1 << 18
BIGRAM_WEIGHT = 0.6
ODD = np.uint64(0x9E3779B97F4A7C15)
MASK = (1 << 64) - 1


def word_hashes(text: str | None) -> np.ndarray:
    """Odd 64-bit numbers of a text's words and its end token."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    words.append(END)
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; distinct numbers stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """The words of several texts in one row, for work on all of them at once.

    ``starts`` holds where each text begins.  ``before`` is the place of the word
    before each word; before a text's first word comes its end token."""

    def __init__(self, texts: list[str | None]):
        hashed = [word_hashes(t) for t in texts]
        self.sizes = np.array([len(h) for h in hashed])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate(hashed)
        self.before = np.arange(-1, len(self.words) - 1)
        self.before[self.starts] = self.starts + self.sizes - 1
        # Even numbers, so that words and pairs can share a table.
        self.pairs = mix(self.words[self.before] * ODD + self.words) << np.uint64(1)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text; every text has at least its end token."""
        return np.add.reduceat(values, self.starts)


def in_portions(pdf: pd.DataFrame, size: int = PORTION) -> Iterator[pd.DataFrame]:
    """Runs of rows with about ``size`` characters of text; a longer text is a run of its own."""
    total = pdf["text"].str.len().fillna(0).cumsum()
    for _, part in pdf.groupby((total // size).to_numpy(), sort=True):
        yield part


def levels_of(counts: np.ndarray) -> np.ndarray:
    """Filter levels that hold a count: 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64) + (counts > 0)


def estimated_counts(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that a number of levels stands for."""
    # The power of a small integer type would be a half-precision number, infinite from 2**16 on.
    return np.where(levels > 0, 0.75 * np.exp2(levels.astype(np.float64)) - 0.5, 0.0)


def probe_bits(grams: np.ndarray, level: int, size: int) -> list[np.ndarray]:
    """The bits within its segment of ``size`` bytes, a power of two, that an n-gram sets at a level."""
    a = mix(grams ^ np.uint64((level + 1) * int(ODD) & MASK))
    step = (a >> np.uint64(32)) | np.uint64(1)
    return [((a + np.uint64(i) * step) & np.uint64(size * 8 - 1)).astype(np.int64) for i in range(PROBES)]


def build_segment(grams: np.ndarray, counts: np.ndarray, size: int = SEGMENT_BYTES) -> bytes:
    """Filter bits of one segment's n-grams."""
    bits = np.zeros(size * 8, dtype=bool)
    levels = levels_of(counts)
    for level in range(int(levels.max(initial=0))):
        for probe in probe_bits(grams[levels > level], level, size):
            bits[probe] = True
    return np.packbits(bits, bitorder="little").tobytes()


def read_levels(grams: np.ndarray, segments: np.ndarray, bits: np.ndarray, first: int) -> np.ndarray:
    """Levels found for each n-gram whose segment is among those given, from ``first`` on;
    0 for the others."""
    row = (grams % np.uint64(segments)).astype(np.int64) - first
    levels = np.zeros(len(grams), dtype=np.uint8)
    asked = np.flatnonzero((row >= 0) & (row < len(bits)))
    flat, size = bits.reshape(-1), bits.shape[1]
    for level in range(LEVELS):
        if not len(asked):
            break
        hit = np.ones(len(asked), dtype=bool)
        segment = row[asked] * size
        for probe in probe_bits(grams[asked], level, size):
            hit &= (flat.take(segment + (probe >> 3)) >> (probe & 7).astype(np.uint8)) & 1 == 1
        asked = asked[hit]
        levels[asked] += 1
    return levels


IS_WORD = "gram % 2 != 0"


def _count_grams(texts: DataFrame) -> DataFrame:
    """(gram, n) of all words and pairs, with the sums of a portion taken first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for part in in_portions(pdf, 8 * PORTION):
                texts = Texts(part["text"].tolist())
                for grams in (texts.words, texts.pairs):
                    gram, n = np.unique(grams.view(np.int64), return_counts=True)
                    yield pd.DataFrame({"gram": gram, "n": n})

    return (
        texts.select("text")
        .mapInPandas(count, "gram bigint, n bigint")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )


def _segment_number(segments: int) -> F.Column:
    """The unsigned remainder that ``read_levels`` takes of an n-gram's number."""
    high = F.shiftrightunsigned("gram", 1)
    return F.pmod(F.pmod(high, F.lit(segments)) * 2 + F.col("gram").bitwiseAND(F.lit(1)), F.lit(segments))


def score_documents(
    documents: DataFrame,
    training: DataFrame,
    filter_bytes: int = FILTER_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score every whole text of ``documents`` by a model of the texts of ``training``.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score).
    ``base_score`` sums the log10 of exact, add-half smoothed word frequencies;
    ``score`` is the bigram model's log10 probability of the text, and
    ``n_known`` counts the tokens that occur in ``training``."""
    spark = documents.sparkSession
    ws = workspace or Workspace(spark, "lm")
    grams = ws.materialize(_count_grams(training), "grams")
    sizes = grams.agg(
        F.coalesce(F.sum(F.when(F.expr(IS_WORD), F.col("n"))), F.lit(0)).alias("tokens"),
        F.count(F.when(F.expr(IS_WORD), 1)).alias("words"),
        F.coalesce(F.sum(F.floor(F.log2("n")) + 1), F.lit(0)).alias("entries"),
    ).first()
    tokens, distinct = int(sizes["tokens"]), int(sizes["words"])
    segments = max(1, math.ceil(int(sizes["entries"]) * BITS_PER_ENTRY / (8 * segment_bytes)))

    def build(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        bits = build_segment(pdf["gram"].to_numpy(np.int64).view(np.uint64), pdf["n"].to_numpy(), segment_bytes)
        return pd.DataFrame({"segment": [key[0]], "bits": [bits]})

    filters = ws.materialize(
        grams.select("gram", "n", _segment_number(segments).alias("segment"))
        .groupBy("segment")
        .applyInPandas(build, "segment bigint, bits binary"),
        "filters",
    )
    known = spark.sparkContext.broadcast(_frequent_words(grams.where(IS_WORD)))
    at_once = max(1, filter_bytes // segment_bytes)
    # One byte per n-gram found so far: the words' levels, then the bigrams'.
    state = documents.select("doc_id", "text", F.lit(None).cast("binary").alias("levels"))
    for first in range(0, segments, at_once):
        part = filters.where(F.col("segment").between(first, first + at_once - 1))
        bits = spark.sparkContext.broadcast(_filter_rows(part, min(at_once, segments - first), first, segment_bytes))
        if first + at_once < segments:
            state = ws.materialize(_look_up(state, bits, segments, first), "levels")
    scored = ws.materialize(
        _score(state, bits, segments, first, known, tokens, distinct), "scored"
    )
    return _add_rare_words(scored, grams, tokens, distinct)


def _filter_rows(part: DataFrame, rows: int, first: int, size: int) -> np.ndarray:
    """The filter segments of one pass as a matrix; its size is bounded by the caller."""
    bits = np.zeros((rows, size), dtype=np.uint8)
    for row in part.toLocalIterator():
        bits[row["segment"] - first] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def _frequent_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted numbers and exact counts of the most frequent words, ``FREQUENT_WORDS`` at
    most; the counts of all others are joined."""
    # At most a few hundred steps of counts, however large the corpus.
    step = F.floor(8 * F.log2("n"))
    sizes = sorted(words.groupBy(step.alias("step")).count().collect(), reverse=True)
    taken = np.cumsum([r["count"] for r in sizes]) <= FREQUENT_WORDS
    if not taken.any():
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    least = [r["step"] for r, kept in zip(sizes, taken) if kept][-1]
    top = words.where(step >= least).select("gram", "n").toArrow()
    gram = top["gram"].to_numpy().view(np.uint64)
    order = np.argsort(gram)
    return gram[order], top["n"].to_numpy()[order]


def _levels(texts: Texts, before: list, bits: np.ndarray, segments: int, first: int) -> np.ndarray:
    """Levels of all words (first row) and of the pairs they end (second row), as far as
    known after this pass."""
    # Words repeat, and common ones have many levels to ask for: ask once for each.
    distinct = np.unique(texts.words.view(np.int64))
    of_words = read_levels(distinct.view(np.uint64), segments, bits, first)
    levels = np.stack(
        [
            of_words[np.searchsorted(distinct, texts.words.view(np.int64))],
            read_levels(texts.pairs, segments, bits, first),
        ]
    )
    if before[0] is not None:
        levels += np.concatenate([np.frombuffer(b, dtype=np.uint8).reshape(2, -1) for b in before], axis=1)
    return levels


def _look_up(state: DataFrame, bits: Broadcast, segments: int, first: int) -> DataFrame:
    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for part in in_portions(pdf):
                texts = Texts(part["text"].tolist())
                levels = _levels(texts, part["levels"].tolist(), bits.value, segments, first)
                cut = np.split(levels, texts.starts[1:], axis=1)
                yield part.assign(levels=[c.tobytes() for c in cut])

    return state.mapInPandas(look_up, state.schema)


def text_scores(texts: Texts, levels: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
    """log10 probability of each text from the levels of its words and pairs."""
    word, pair = estimated_counts(levels[0]), estimated_counts(levels[1])
    before = np.maximum(word[texts.before], pair)
    alone = np.minimum((word + 0.5) / (tokens + 0.5 * (distinct + 1)), 1.0)
    follows = np.divide(pair, before, out=np.zeros(len(pair)), where=before > 0)
    # A word before it that was never seen leaves the whole weight to the word alone.
    weight = np.where(before > 0, BIGRAM_WEIGHT, 0.0)
    return texts.sums(np.log10(weight * follows + (1 - weight) * alone))


def _score(
    state: DataFrame, bits: Broadcast, segments: int, first: int, known: Broadcast, tokens: int, distinct: int
) -> DataFrame:
    """Scores, exact sums over the frequent words, and the words left to look up by a join."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, counts = known.value
        logs = np.append(np.log10((counts + 0.5) / (tokens + 0.5 * (distinct + 1))), 0.0)
        for pdf in batches:
            for part in in_portions(pdf):
                texts = Texts(part["text"].tolist())
                levels = _levels(texts, part["levels"].tolist(), bits.value, segments, first)
                at = np.searchsorted(frequent, texts.words)
                hit = np.append(frequent, np.uint64(0))[at] == texts.words
                hit &= at < len(frequent)
                rare = np.split(texts.words.view(np.int64), texts.starts[1:])
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"],
                        "n_tokens": texts.sizes,
                        "n_known": texts.sums(hit.astype(np.int64)),
                        "base_score": texts.sums(np.where(hit, logs[at], 0.0)),
                        "score": text_scores(texts, levels, tokens, distinct),
                        "rare": [w[~h] for w, h in zip(rare, np.split(hit, texts.starts[1:]))],
                    }
                )

    return state.mapInPandas(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"
    )


def _add_rare_words(scored: DataFrame, grams: DataFrame, tokens: int, distinct: int) -> DataFrame:
    """Complete the exact sums with the words outside the frequent ones."""
    rows = scored.withColumn("row", F.monotonically_increasing_id())
    rare = rows.select("row", F.explode("rare").alias("gram"))
    total = tokens + 0.5 * (distinct + 1)
    counted = rare.join(grams.where(IS_WORD).select("gram", "n"), "gram", "left")
    added = counted.groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / total)).alias("more_score"),
    )
    return rows.join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"),
        "score",
    )
