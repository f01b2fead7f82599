"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A
word can be cut into pieces in many ways; its probability in a language is the
sum over all of them, which a forward pass over the word finds.  A text's
score is the product over its words, and the language with the best score wins.

The piece probabilities are trained from labelled texts by expectation
maximisation: each word shares its count among its segmentations by their
probability, and the shares are the next round's piece counts.  The number of
training texts per language is bounded (``texts_per_language``), chosen by a
hash of the text, so the model's cost does not grow with the corpus; prediction
covers every whole text.

Defined cases: a text that is null or has no letter is ``und`` with score 0;
without any labelled text every text is ``und``; equal texts get equal answers;
on a tie the language that sorts first wins.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

WORD = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
UNDETERMINED = "und"
# Words up to this length are scored together; the product of so many small
# probabilities still is a normal number.  Longer ones are scored alone, step by step.
SHORT_WORD = 30
# Letters of a long word whose pieces are looked up at once.
SEGMENT = 1 << 16
# Words whose scores a worker keeps, and the letters in them.
KNOWN_WORDS = 1 << 20
KNOWN_LETTERS = 1 << 25
WORDS_AT_ONCE = 4096
SMOOTHING = 0.1


@lru_cache(2)
def load_pieces(path: str) -> dict[str, int]:
    """Number of each lower-cased piece of a sentencepiece vocabulary."""
    model = SentencePieceProcessor(model_file=path)
    names = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return {p: i for i, p in enumerate(dict.fromkeys(p for p in names if p.strip(WORD_START).isalpha()))}


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    words = WORD.findall((text or "").lower())
    if words and not "".join(words).isalpha():
        # Signs such as ½, ² and Ⅷ count as word characters but are no letters.
        words = [run for w in words for run in "".join(c if c.isalpha() else " " for c in w).split()]
    return words


class WordNumbers(dict):
    """Number of each word met so far; a new word gets the next one."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class PieceModel:
    """Log probabilities of pieces, one column per language.  The last row stands for a
    letter that is no piece of the vocabulary."""

    def __init__(self, pieces: dict[str, int], log_probs: np.ndarray, languages: list[str]):
        self.pieces, self.log_probs, self.languages = pieces, log_probs, languages
        self.probs = np.exp(log_probs.astype(np.float64))
        # Every beginning of a piece is a node; a step leads from a node and a letter to the next node.
        nodes = {"": 0} | {p[:n]: 0 for p in pieces for n in range(1, len(p) + 1)}
        nodes = {beginning: i for i, beginning in enumerate(nodes)}
        steps = sorted((nodes[b[:-1]] << 21 | ord(b[-1]), i, pieces.get(b, -1)) for b, i in nodes.items() if b)
        self.longest_piece = max(map(len, pieces), default=1)
        self.steps, self.next_node, self.piece_of_step = np.array([*steps, (1 << 62, 0, -1)], dtype=np.int64).T.copy()
        self.forget()

    def forget(self) -> None:
        """Drop the scores of the words met so far."""
        self.known, self.letters = WordNumbers(), 0
        self.scores = np.empty((0, len(self.languages)))

    def arcs(self, parts: list[str]) -> np.ndarray:
        """Rows part, start, end and piece number of every piece found in the parts, by start."""
        width = max(map(len, parts)) + 1
        letters = np.frombuffer("".join(p.ljust(width, "\0") for p in parts).encode("utf-32-le"), "<u4")
        letters = letters.astype(np.int64).reshape(-1, width)
        part, start = np.nonzero(letters)
        end, node, found = start, np.zeros_like(start), []
        while len(part):
            wanted = node << 21 | letters[part, end]
            step = np.searchsorted(self.steps, wanted)
            known = self.steps[step] == wanted
            piece = np.where(known, self.piece_of_step[step], -1)
            end = end + 1
            if not found:
                piece[piece < 0] = len(self.pieces)
            hit = piece >= 0
            found.append(np.stack([part[hit], start[hit], end[hit], piece[hit]]))
            part, start, end, node = part[known], start[known], end[known], self.next_node[step[known]]
        arcs = np.concatenate(found, axis=1)
        return arcs[:, np.argsort(arcs[1], kind="stable")]

    @staticmethod
    def forward(part: np.ndarray, start: np.ndarray, end: np.ndarray, probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability of each beginning of each part, summed over all its segmentations.
        The pieces come in the order of ``start``."""
        alpha = np.zeros((len(sizes), sizes.max() + 1, probs.shape[1]))
        alpha[:, 0] = 1.0
        edges = np.searchsorted(start, np.arange(sizes.max() + 1))
        # Pieces with one start have different ends in a part, so no cell is met twice.
        for at, (a, b) in enumerate(zip(edges, edges[1:])):
            alpha[part[a:b], end[a:b]] += alpha[part[a:b], at] * probs[a:b]
        return alpha

    @staticmethod
    def short_words(words: Iterable[str]) -> Iterator[tuple[np.ndarray, list[str], np.ndarray]]:
        """The short words, many at a time: (number of the word, word, length)."""
        every = ((i, WORD_START + word) for i, word in enumerate(words) if len(word) <= SHORT_WORD)
        while some := list(islice(every, WORDS_AT_ONCE)):
            owner, parts = zip(*some)
            yield np.array(owner), parts, np.array([len(p) for p in parts])

    def long_words(self, words: Iterable[str]) -> Iterator[tuple[int, int, Iterator[tuple]]]:
        """The other words: (number of the word, length, its pieces as start, end and number)."""
        for i, word in enumerate(words):
            if len(word) > SHORT_WORD:
                yield i, len(word) + 1, self.pieces_of(WORD_START + word)

    def pieces_of(self, word: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for first in range(0, len(word), SEGMENT):
            _, start, end, piece = self.arcs([word[first : first + SEGMENT + self.longest_piece]])
            own = start < min(SEGMENT, len(word) - first)
            yield start[own] + first, end[own] + first, piece[own]

    def steady_forward(self, pieces: Iterable[tuple], size: int, width: int) -> np.ndarray:
        """Like ``forward`` for one word of any length, as logarithms.  Every step divides by the
        probability reached, so that nothing becomes too small to be a number.  ``pieces`` are
        (start, end, probabilities), by start."""
        reached, logs = np.zeros((size + self.longest_piece + 1, width)), np.zeros((size + 1, width))
        reached[0] = 1.0
        total = np.zeros(width)
        for start, end, probs in pieces:
            first, last = int(start[0]), int(start[-1])
            edges = np.searchsorted(start, np.arange(first, last + 2))
            for at, a, b in zip(range(first, last + 1), edges, edges[1:]):
                total = total + np.log(reached[at])
                logs[at] = total
                reached[at + 1 : at + self.longest_piece + 1] /= reached[at]
                reached[end[a:b]] += probs[a:b]
        logs[size] = total + np.log(reached[size])
        return logs

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (row) in each language (column)."""
        total = np.zeros((len(words), len(self.languages)))
        for owner, parts, sizes in self.short_words(words):
            part, start, end, piece = self.arcs(parts)
            alpha = self.forward(part, start, end, self.probs[piece], sizes)
            total[owner] = np.log(alpha[np.arange(len(sizes)), sizes])
        for i, size, pieces in self.long_words(words):
            with_probs = ((start, end, self.probs[piece]) for start, end, piece in pieces)
            total[i] = self.steady_forward(with_probs, size, len(self.languages))[size]
        return total

    def expected(self, words: Iterable[str], languages: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Share each word's count among its pieces, by the probability of the
        segmentations in the word's language: totals shaped like ``log_probs``."""
        totals = np.zeros(self.log_probs.shape)
        for owner, parts, sizes in self.short_words(words):
            part, start, end, piece = self.arcs(parts)
            language, size = languages[owner][part], sizes[part]
            probs = self.probs[piece, language]
            ahead = self.forward(part, start, end, probs[:, None], sizes)[:, :, 0]
            # The same pass from the other end gives the probability of each ending.
            back = np.argsort(size - end, kind="stable")
            behind = self.forward(
                part[back], (size - end)[back], (size - start)[back], probs[back, None], sizes
            )[:, :, 0]
            share = counts[owner][part] * ahead[part, start] * probs * behind[part, size - end] / ahead[part, size]
            np.add.at(totals, (piece, language), share)
        for i, size, pieces in self.long_words(words):
            start, end, piece = map(np.concatenate, zip(*pieces))
            probs = self.probs[piece, languages[i]][:, None]
            back = np.argsort(size - end, kind="stable")
            ahead = self.steady_forward([(start, end, probs)], size, 1)[:, 0]
            behind = self.steady_forward([((size - end)[back], (size - start)[back], probs[back])], size, 1)[:, 0]
            share = np.exp(ahead[start] + np.log(probs[:, 0]) + behind[size - end] - ahead[size])
            np.add.at(totals, (piece, languages[i]), counts[i] * share)
        return totals

    def predict(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        """Best language of each text and its share of the total probability."""
        if len(self.known) > KNOWN_WORDS or self.letters > KNOWN_LETTERS:
            self.forget()
        numbered = [np.fromiter(map(self.known.__getitem__, words_of(text)), np.int32) for text in texts]
        new = list(islice(self.known, len(self.scores), None))
        self.letters += sum(map(len, new))
        self.scores = np.concatenate([self.scores, self.score_words(new)])
        return [self.best_language(numbers) for numbers in numbered]

    def best_language(self, numbers: np.ndarray) -> tuple[str, float]:
        if not len(numbers) or not self.languages:
            return UNDETERMINED, 0.0
        total = self.scores[numbers].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(
    labelled: DataFrame, vocabulary: str | None = None, texts_per_language: int = 1500, rounds: int = 2
) -> PieceModel:
    """Fit piece probabilities on (text, lang) rows.

    At most about ``texts_per_language`` texts of each language are used, taken
    by the hash of their text; copies of a text count once.  The words of those texts are counted by Spark and
    each round's piece counts are sums over them."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = load_pieces(path)
    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    distinct = usable.select("lang", F.xxhash64("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in distinct.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    log_probs = np.full((len(pieces) + 1, len(languages)), -math.log(len(pieces) + 1))
    if not languages:
        return PieceModel(pieces, log_probs, languages)
    number = {name: i for i, name in enumerate(languages)}

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lang, texts in pdf.groupby("lang")["text"]:
                counts = pd.Series([w for t in texts for w in words_of(t)], dtype=object).value_counts()
                yield pd.DataFrame({"lang": number[lang], "word": counts.index, "n": counts.to_numpy()})

    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    words = (
        usable.where(share < rates[F.col("lang")])
        .distinct()
        .mapInPandas(count_words, "lang int, word string, n bigint")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .persist()
    )
    for _ in range(rounds):
        model = PieceModel(pieces, log_probs, languages)
        share_out = _expected_counts(model)
        counts = np.full(log_probs.shape, SMOOTHING)
        rows = words.mapInPandas(share_out, "lang int, piece int, n double").groupBy("lang", "piece").sum("n")
        found = rows.toPandas()  # at most one row per language and piece of the vocabulary
        counts[found["piece"], found["lang"]] += found["sum(n)"]
        log_probs = np.log(counts / counts.sum(axis=0))
    words.unpersist()
    return PieceModel(pieces, log_probs, languages)


def _expected_counts(model: PieceModel):
    pieces, log_probs, languages = model.pieces, model.log_probs, model.languages

    def share_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local = PieceModel(pieces, log_probs, languages)
        totals = np.zeros(log_probs.shape)
        for pdf in batches:
            totals += local.expected(pdf["word"], pdf["lang"].to_numpy(), pdf["n"].to_numpy())
        piece, lang = np.nonzero(totals)
        yield pd.DataFrame({"lang": lang, "piece": piece, "n": totals[piece, lang]})

    return share_out


def language_of(documents: DataFrame, model: PieceModel) -> Column:
    """struct(lang_pred, lang_score) of the column ``text``."""
    # Pieces x languages: a size that the vocabulary bounds.
    shared = documents.sparkSession.sparkContext.broadcast((model.pieces, model.log_probs, model.languages))

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        local = PieceModel(*shared.value)
        for texts in batches:
            yield pd.DataFrame(local.predict(texts), columns=["lang_pred", "lang_score"])

    # Marked so that Spark predicts once for a column that is both filtered by and returned.
    return predict.asNondeterministic()(documents["text"])


def identify(documents: DataFrame, model: PieceModel) -> DataFrame:
    """All columns of ``documents`` with ``lang_pred`` and ``lang_score`` (0 to 1, the
    share of the best language in the total probability), which replace columns of
    these names."""
    found = "__language"
    kept = [c for c in documents.columns if c not in ("lang_pred", "lang_score")]
    return documents.withColumn(found, language_of(documents, model)).select(*kept, found + ".*")


def keep_identified(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``documents`` without those whose language can't be told.  A missing ``lang`` is filled
    with the language found; others stay as given.  A model without languages tells nothing
    apart, so then only texts without a letter go."""
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = "__language"
    named = documents.withColumn(found, language_of(documents, model)["lang_pred"]).where(F.col(found) != UNDETERMINED)
    if "lang" in documents.columns:
        named = named.withColumn("lang", F.coalesce("lang", found))
    return named.drop(found)
