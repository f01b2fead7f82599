"""Byte-level BPE encoding and decoding, long texts in overlapping chunks.

A text splits into pre-tokens before any merge, and where a split pattern looks
only ahead, the split from some position on depends on the text after it alone.
Two splits that started at different places are therefore equal from their
first common boundary on.  Long texts are cut into chunks that overlap; every
chunk is split on its own, in parallel, and the text is cut for good where the
split of one chunk and that of the next meet.  The resulting pieces are encoded
in parallel too and their ids joined in order.

Where two splits do not meet within the overlap (a run of letters longer than
it), the text is not cut there and the piece before grows instead, so the ids
never depend on the chunks.

Defined cases: a null text counts as empty and has no ids; special tokens are
ordinary text; rows that repeat a doc_id are encoded one by one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK = 32_768
OVERLAP = 512


@lru_cache(2)
def load_encoding(path: str, split: str = SPLIT) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(os.path.basename(path), pat_str=split, mergeable_ranks=ranks, special_tokens={})


@lru_cache(2)
def load_bytes(path: str) -> dict[int, bytes]:
    """The raw bytes of every token id."""
    encoding = load_encoding(path)
    return {i: encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)}


def boundaries(text: str, split: str = SPLIT, whole: bool = True) -> list[int]:
    """Where the pre-tokens of ``text`` begin, and its end.  If the text goes on after
    what is given (``whole`` is off), only boundaries that more text can't move."""
    starts = [m.start() for m in regex.compile(split).finditer(text)]
    return [*starts, len(text)] if whole else starts[:-1]


def chunk_edges(chunk: str, is_last: bool, size: int, overlap: int, split: str = SPLIT) -> tuple[list, list]:
    """Boundaries at the two ends of a chunk, from its start: those within the first
    ``overlap`` characters, and those after ``size``, where the next chunk begins."""
    found = boundaries(chunk, split, whole=is_last)
    return [b for b in found if b < overlap], [b - size for b in found if size <= b < size + overlap]


def stitch(heads: list[list[int]], tails: list[list[int]], size: int) -> list[int]:
    """Positions to cut a text at: the first boundary that each chunk shares with the
    split reaching it from before.  Once a chunk is missed, the split that holds
    true has left its chunk, so no later cut is made."""
    cuts = [0]
    for i in range(1, len(heads)):
        common = set(tails[i - 1]) & set(heads[i])
        if not common:
            break
        cuts.append(i * size + min(common))
    return cuts


def encode_texts(texts: pd.Series, encoding: tiktoken.Encoding) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit integers."""
    return [np.asarray(encoding.encode_to_numpy(t), dtype="<u4").tobytes() for t in texts]


def decode_ids(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The raw bytes of a text from its ids."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _text_pieces(long: DataFrame, size: int, overlap: int, split: str) -> DataFrame:
    """(key, piece, n_pieces, text) of long texts, cut where their chunks agree."""

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [
                chunk_edges(c, last, size, overlap, split) for c, last in zip(pdf["chunk"], pdf["is_last"])
            ]
            yield pd.DataFrame(
                {"key": pdf["key"], "i": pdf["i"], "head": [h for h, _ in found], "tail": [t for _, t in found]}
            )

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("i")
        cuts = stitch([list(h) for h in pdf["head"]], [list(t) for t in pdf["tail"]], size)
        return pd.DataFrame({"key": [pdf["key"].iloc[0]], "cuts": [cuts]})

    last = F.floor((F.length("text") - 1) / size).cast("int")
    chunks = (
        long.select("key", "text", F.explode(F.sequence(F.lit(0), last)).alias("i"), last.alias("last"))
        .select(
            "key",
            "i",
            F.substring("text", F.col("i") * size + 1, F.lit(size + overlap)).alias("chunk"),
            ((F.col("i") + 1) * size + overlap >= F.length("text")).alias("is_last"),
        )
        .repartition("key", "i")
    )
    cuts = (
        chunks.mapInPandas(edges, "key bigint, i int, head array<int>, tail array<int>")
        .groupBy("key")
        .applyInPandas(cut, "key bigint, cuts array<int>")
    )
    pieces = long.join(cuts, "key").select(
        "key", "text", F.size("cuts").alias("n_pieces"), "cuts", F.posexplode("cuts").alias("piece", "start")
    )
    end = F.coalesce(F.get("cuts", F.col("piece") + 1), F.length("text"))
    return pieces.select(
        "key", "piece", "n_pieces", F.substring("text", F.col("start") + 1, end - F.col("start")).alias("text")
    ).repartition("key", "piece")


def encode_documents(
    documents: DataFrame, vocabulary: str | None = None, split: str = SPLIT, size: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """(doc_id, ids binary): the token ids of every whole text, as little-endian
    unsigned 32-bit integers.

    ``vocabulary`` is the path of the rank file on the executors, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(path, split)
        for pdf in batches:
            pdf["ids"] = encode_texts(pdf.pop("text"), encoding)
            yield pdf

    def join_pieces(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = b"".join(pdf.sort_values("piece")["ids"])
        return pd.DataFrame({"key": [pdf["key"].iloc[0]], "ids": [ids]})

    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kept = docs.select("doc_id", F.lit(b"").alias("ids")).schema
    short = docs.where(F.length("text") <= size).mapInPandas(encode, kept)
    # Equal long texts have equal ids, so a text's hash can stand for the row.
    long = docs.where(F.length("text") > size).withColumn("key", F.xxhash64("text"))
    pieces = _text_pieces(long.select("key", "text").dropDuplicates(["key"]), size, overlap, split)
    joined = (
        pieces.select("key", "piece", "text")
        .mapInPandas(encode, "key bigint, piece int, ids binary")
        .groupBy("key")
        .applyInPandas(join_pieces, "key bigint, ids binary")
    )
    return short.unionByName(long.select("doc_id", "key").join(joined, "key").select("doc_id", "ids"))


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded binary): the raw bytes that the ids stand for.  They need
    not be valid UTF-8 where a text was cut inside a character."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = load_bytes(path)
        for pdf in batches:
            pdf["decoded"] = [decode_ids(ids, tokens) for ids in pdf["ids"]]
            yield pdf

    schema = encoded.select("doc_id", "ids", F.lit(b"").alias("decoded")).schema
    return encoded.select("doc_id", "ids").mapInPandas(decode, schema)
