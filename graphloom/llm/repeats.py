"""Passages that repeat across documents, and their removal from all but the first.

Every window of (by default) 13 words is an edge of a De Bruijn graph: it joins its
first twelve words to its last twelve.  Documents that share a passage share a path.
Each window has an anchor, the smallest hash among its runs of five words, and
neighbouring windows mostly share one; such windows are kept together as one path, so
that there are about five times fewer paths than windows.  Equal windows have equal
anchors, which settles most of the work by joins of paths:

* an anchor of one document alone has nothing to compare;
* where an anchor's path is the same in all documents, it doesn't branch, and all its
  windows come from the first document that has it;
* only where paths of one anchor differ, each distinct path is taken apart once, and
  its edges are matched one by one.

Everything found keeps its source coordinates: the smallest id that has it, and the
place there.  Finds are one long passage only where these go on side by side.

Edges are compared by 96 bits of hash and paths by their anchor and another 64.  Words
are separated by white space (``[\\x20\\x09-\\x0D]``) and compared unchanged.

Defined cases: a null text has no words and stays null; a text without repeated
passages keeps its words; documents with the same id don't repeat each other; a
document without an id neither repeats others nor is repeated; an empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.runtime import Workspace, maybe_broadcast

WINDOW = 13
ANCHOR = 5
# Bytes of text hashed at once; a longer text is hashed alone.
CHUNK = 1 << 22
BASE, OTHER_BASE, MIX = 0x5851F42D4C957F2D, 0x2545F4914F6CDD1D, 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(MIX)
    x ^= x >> np.uint64(29)
    return x


@lru_cache(2)
def _powers(n: int, base: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64th."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the number of words in each text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    size = -(-len(data) // CHUNK) * CHUNK
    space = SPACE[data]
    turns = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    # Sums of byte times power up to each place; a word's own sum is the difference, moved to power 0.
    sums = np.add.accumulate((data + np.uint64(1)) * _powers(size, BASE)[: len(data)])
    hashes = (sums[ends - 1] - sums[starts - 1]) * _powers(size, pow(BASE, -1, 1 << 64))[starts]
    after = np.cumsum([1 + len(t) for t in texts])
    return _mixed(hashes), np.diff(np.searchsorted(starts, after), prepend=0)


def _runs(words: np.ndarray, n: int, base: int = BASE) -> np.ndarray:
    """A hash of every ``n`` neighbouring words."""
    size = max(0, len(words) - n + 1)
    out = words[:size].copy()
    for i in range(1, n):
        out *= np.uint64(base)
        out += words[i : i + size]
    return _mixed(out)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of about ``CHUNK`` bytes together, with the place of the first."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if held and size + len(data) > CHUNK:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def _windows(words: np.ndarray, sizes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window inside one text: its place among all words, its text, its place there."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(text[: max(0, len(words) - n + 1)] == text[n - 1 :])
    owner = text[at]
    return at, owner, at - (np.cumsum(sizes) - sizes)[owner]


def _paths(documents: DataFrame, n: int, edges: bool = False) -> DataFrame:
    """(anchor, path, id, version, start, stop): neighbouring windows with a common anchor, by
    document; ``path`` is a hash of them all.  With ``edges``, a row per window instead, with its
    own hashes ``edge`` and ``check`` and its ``place``.

    ``parts``, where ``documents`` has them, are the places at which to begin: only paths that
    begin inside one are returned."""
    wanted = "parts" in documents.columns

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in _chunks(batch["text"].tolist()):
                words, sizes = word_hashes(texts)
                at, owner, place = _windows(words, sizes, n)
                if not len(at):
                    continue
                runs = _runs(words, ANCHOR)
                least = runs[: len(words) - n + 1].copy()
                for i in range(1, n - ANCHOR + 1):
                    np.minimum(least, runs[i : i + len(least)], out=least)
                least, windows = least[at], _runs(words, n)[at]
                new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])])
                size = np.diff(np.r_[new, len(at)])
                kept = np.arange(len(new))
                if wanted:
                    inside = _inside(owner, batch["parts"].iloc[first : first + len(texts)])
                    kept = np.flatnonzero(inside[new])
                path = np.add.reduceat(windows, new).view(np.int64)[kept]
                new, size = new[kept], size[kept]
                rows = {"anchor": least[new].view(np.int64), "path": path}
                if edges:
                    nth = np.repeat(np.arange(len(new)), size)
                    each = new[nth] + np.arange(len(nth)) - (np.cumsum(size) - size)[nth]
                    check = _runs(words, n, OTHER_BASE)[at[each]] >> np.uint64(32)
                    rows = {k: v[nth] for k, v in rows.items()}
                    rows |= {"edge": windows[each].view(np.int64), "check": check.astype(np.uint32).view(np.int32)}
                    rows |= {"nth": (each - new[nth]).astype(np.int32), "place": place[each].astype(np.int32)}
                    new = each
                else:
                    rows |= {"start": place[new].astype(np.int32), "stop": (place[new] + size).astype(np.int32)}
                documents_of = first + owner[new]
                yield pd.DataFrame(rows | {c: batch[c].take(documents_of).array for c in ("id", "version")})

    places = "edge bigint, check int, nth int, place int" if edges else "start int, stop int"
    id_type = documents.schema["id"].dataType.simpleString()
    return documents.mapInPandas(find, f"anchor bigint, path bigint, {places}, id {id_type}, version int")


def _inside(owner: np.ndarray, parts: pd.Series) -> np.ndarray:
    """Whether each window lies in one of its text's parts."""
    offsets = np.searchsorted(owner, np.arange(len(parts) + 1))
    turns = np.zeros(len(owner) + 1, dtype=np.int64)
    for i, given in enumerate(parts):
        ends = np.minimum(offsets[i] + np.array([(p["start"], p["stop"]) for p in given]), offsets[i + 1])
        np.add.at(turns, ends[:, 0], 1)
        np.add.at(turns, ends[:, 1], -1)
    return np.cumsum(turns)[:-1] > 0


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    """(*keys, start, stop): what ``rows`` cover, without overlaps.  The keys include a
    document, so a group is never larger than one."""
    order = Window.partitionBy(*keys).orderBy("start")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.select(*keys, "start", "stop", before.alias("before"))
        .withColumn("part", F.sum(F.when(F.col("start") <= F.col("before"), 0).otherwise(1)).over(order))
        .groupBy(*keys, "part")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("part")
    )


def _by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("parts"))


def _finds(documents: DataFrame, n: int, ws: Workspace) -> DataFrame:
    """(id, version, start, stop, source_id, source_start): windows, by path or parts of one,
    that a document with a smaller id has too."""
    everything = _paths(documents, n).drop("path")
    shared = ws.materialize(
        everything.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("anchor"),
        "shared-anchors",
    )
    found = everything.join(maybe_broadcast(shared, shared.count(), 32), "anchor")
    parts = ws.materialize(_by_document(_merged(found, "id", "version")), "parts")
    occurring = ws.materialize(_paths(documents.join(parts, ["id", "version"]), n), "paths")
    ws.drop(parts)

    source = F.min(F.struct("id", "version", "start", "stop")).alias("source")
    distinct = ws.materialize(occurring.groupBy("anchor", "path").agg(source), "distinct-paths")
    branching = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("paths")).where("paths > 1").select("anchor")
    whole = distinct.join(branching, "anchor", "left_anti").select(
        "anchor",
        "path",
        F.lit(0).alias("nth"),
        (F.col("source.stop") - F.col("source.start")).alias("windows"),
        F.col("source.id").alias("source_id"),
        F.col("source.start").alias("source_start"),
    )
    asked = ws.materialize(_by_document(distinct.join(branching, "anchor", "left_semi").select("source.*")), "branching")
    edges = ws.materialize(_paths(documents.join(asked, ["id", "version"]), n, edges=True), "edges")
    first = edges.groupBy("edge", "check").agg(F.min(F.struct("id", "place")).alias("source"))
    # Edges of a path with neighbouring sources stay together.
    single = edges.join(first, ["edge", "check"]).select(
        "anchor",
        "path",
        F.col("source.id").alias("source_id"),
        (F.col("source.place") - F.col("nth")).alias("shift"),
        F.col("nth").alias("start"),
        (F.col("nth") + 1).alias("stop"),
    )
    taken_apart = _merged(single, "anchor", "path", "source_id", "shift").select(
        "anchor",
        "path",
        F.col("start").alias("nth"),
        (F.col("stop") - F.col("start")).alias("windows"),
        "source_id",
        (F.col("shift") + F.col("start")).alias("source_start"),
    )
    return (
        occurring.drop("stop")
        .join(whole.unionByName(taken_apart), ["anchor", "path"])
        .where("id > source_id")
        .withColumn("start", F.col("start") + F.col("nth"))
        .select("id", "version", "start", (F.col("start") + F.col("windows")).alias("stop"), "source_id", "source_start")
    )


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, version, text); the version tells rows of one id but different texts apart."""
    text = F.col(text_column)
    rows = documents.select(F.col(id_column).alias("id"), F.hash(text).alias("version"), text.alias("text"))
    return rows.where("id is not null and text is not null")


def repeated_spans(
    documents: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    workspace: Workspace | None = None,
) -> DataFrame:
    """(id, start, words, source_id, source_start): every passage of at least ``window`` words
    that a document with a smaller id has too.  Places count words from 0; passages with
    different sources may overlap."""
    ws = workspace or Workspace(documents.sparkSession, "repeats")
    finds = _finds(_texts(documents, id_column, text_column), _checked(window), ws)
    shifted = finds.withColumn("shift", F.col("source_start") - F.col("start"))
    return _merged(shifted, "id", "version", "source_id", "shift").select(
        "id",
        "start",
        (F.col("stop") - F.col("start") + window - 1).alias("words"),
        "source_id",
        (F.col("start") + F.col("shift")).alias("source_start"),
    )


def _checked(window: int) -> int:
    if window < ANCHOR:
        raise ValueError(f"window must be at least {ANCHOR} words")
    return window


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    workspace: Workspace | None = None,
) -> DataFrame:
    """``documents`` without the words of repeated passages, except in the first document that
    has them.  The words left are joined by single spaces; ``n_words`` and ``n_removed`` count
    the words before and those removed.  Other columns are unchanged."""
    ws = workspace or Workspace(documents.sparkSession, "repeats")
    finds = _finds(_texts(documents, id_column, text_column), _checked(window), ws)
    covered = finds.select("id", "version", "start", (F.col("stop") + window - 1).alias("stop"))
    removed = ws.materialize(_by_document(_merged(covered, "id", "version")), "removed")
    if workspace is None:
        ws.close(keep=(removed,))
    parts = removed.toDF("__id", "__version", "__parts")

    @F.pandas_udf("text string, n_words bigint, n_removed bigint")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, parts in zip(texts, repeated):
            words = [] if text is None else text.encode("utf-8", "replace").split()
            kept, at = [], 0
            for start, stop in sorted((p["start"], p["stop"]) for p in (parts if parts is not None else ())):
                kept += words[at:start]
                at = stop
            kept += words[at:]
            rows.append((None if text is None else b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    kept = [c for c in documents.columns if c not in (text_column, "n_words", "n_removed")]
    same = (documents[id_column] == F.col("__id")) & (F.hash(documents[text_column]) == F.col("__version"))
    return (
        documents.join(parts, same, "left")
        .withColumn("__cut", cut(F.col(text_column), F.col("__parts")))
        .select(*kept, F.col("__cut.text").alias(text_column), "__cut.n_words", "__cut.n_removed")
    )
