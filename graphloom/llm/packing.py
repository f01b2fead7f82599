"""Packing tokenised documents into full sequences by large-item matching.

Documents longer than a sequence are cut; every piece then goes whole into one
sequence.  Pieces above a third of the capacity are matched in pairs, at most
two to a sequence: the longest takes the longest partner that still fits.  The
smaller pieces fill the gaps, longest first, each into the tightest gap that
holds it.

Pieces are dealt into shards of a bounded number by a hash of the document, and
each shard is packed on its own.  A shard leaves about one sequence partly
filled, so sharding costs next to nothing and no task sees all pieces.  Packing
reads lengths alone; the token ids are joined to the places afterwards.

Defined cases: a null text counts as empty and is packed as its closing token
alone; repeated doc_ids are packed as separate documents; an empty table gives
no rows.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphloom.llm.words import KnownWords
from graphloom.runtime import Workspace

SHARD_PIECES = 50_000
LETTERS = "abcdefghijklmnopqrstuvwxyz"
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Token ids that one frame from a Python worker holds, in bytes.
FRAME_BYTES = 16 * 1024 * 1024


class WordEncoder:
    """Token ids of a text as little-endian 32-bit integers, each distinct word encoded once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.parts = KnownWords(self.encode_part)
        steps = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(LETTERS))
        self.plain = [word for word, _ in steps] == [LETTERS]

    def encode_part(self, part: str) -> bytes:
        if self.plain and part.isascii() and part.isalpha() and part.islower():
            # One word that the tokenizer's first steps leave as it is.
            ids = [token.id for token in self.tokenizer.model.tokenize(part)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        return b"".join(self.parts.results(text))


@lru_cache(2)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(
    documents: DataFrame, capacity: int = 2048, vocabulary: str | None = None, end_token: int = 0
) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's token ids and its end token,
    cut into pieces of ``capacity``, of which the last may be shorter.  ``ids`` are
    little-endian 32-bit integers."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    closing = int(end_token).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(path)
        for pdf in batches:
            rows, held = [], 0
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                ids = encoder.encode(text) + closing
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                    held += len(part)
                    if held >= FRAME_BYTES:
                        yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, pieces being at most ``capacity`` long."""
    order = np.argsort(-lengths, kind="stable").tolist()
    size = lengths.tolist()
    sequence = np.zeros(len(size), dtype=np.int64)
    offset = np.zeros(len(size), dtype=np.int64)
    # gaps[g]: the sequences with g tokens free; bit g of ``free`` is set if there are any.
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    used = 0

    def put(i: int, into: int, gap: int) -> None:
        nonlocal free
        sequence[i], offset[i] = into, capacity - gap
        left = gap - size[i]
        gaps[left].append(into)
        free |= 1 << left

    large = [i for i in order if 3 * size[i] > capacity]
    # Waiting large pieces by length; the longest that fits is the highest set bit below the gap.
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    lengths_left = 0
    for i in reversed(large):
        waiting[size[i]].append(i)
        lengths_left |= 1 << size[i]

    def take(most: int) -> int | None:
        nonlocal lengths_left
        fitting = lengths_left & ((1 << (most + 1)) - 1)
        if not fitting:
            return None
        n = fitting.bit_length() - 1
        i = waiting[n].pop()
        if not waiting[n]:
            lengths_left ^= 1 << n
        return i

    while (first := take(capacity)) is not None:
        sequence[first], offset[first] = used, 0
        left = capacity - size[first]
        partner = take(left)
        if partner is not None:
            sequence[partner], offset[partner] = used, size[first]
            left -= size[partner]
        gaps[left].append(used)
        free |= 1 << left
        used += 1

    for i in order[len(large) :]:
        fitting = free >> size[i]
        if fitting:
            gap = size[i] + (fitting & -fitting).bit_length() - 1
            into = gaps[gap].pop()
            if not gaps[gap]:
                free ^= 1 << gap
        else:
            into, gap, used = used, capacity, used + 1
        put(i, into, gap)
    return sequence, offset


def pack_documents(
    documents: DataFrame,
    capacity: int = 2048,
    vocabulary: str | None = None,
    end_token: int = 0,
    workspace: Workspace | None = None,
) -> DataFrame:
    """The pieces of ``token_pieces`` with their ``sequence_id`` and ``offset``; the
    pieces of a sequence lie without gaps from offset 0 on."""
    ws = workspace or Workspace(documents.sparkSession, "packing")
    # The key tells pieces of repeated doc_ids apart; the digest orders them, whatever their keys.
    numbered = token_pieces(documents, capacity, vocabulary, end_token).withColumns(
        {"key": F.monotonically_increasing_id(), "digest": F.crc32("ids")}
    )
    pieces = ws.materialize(numbered, "pieces")
    shards = max(1, -(-pieces.count() // SHARD_PIECES))

    def pack(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "piece", "digest"], ignore_index=True)
        sequence, offset = pack_lengths(pdf["length"].to_numpy(), capacity)
        return pd.DataFrame({"key": pdf["key"], "sequence_id": (int(key[0]) << 32) + sequence, "offset": offset})

    places = (
        pieces.select("key", "doc_id", "piece", "length", "digest")
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "digest"), F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(pack, "key bigint, sequence_id bigint, offset bigint")
    )
    return pieces.join(places, "key").drop("key", "digest")
