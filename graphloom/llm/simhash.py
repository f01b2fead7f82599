"""Near-duplicate documents by SimHash fingerprints compared bit plane by bit plane.

A document's fingerprint takes one bit per position from the majority of its
shingle hashes.  Two documents are linked when their fingerprints differ in at
most ``radius`` bits, and linked documents form components.

The comparison loses no pair.  The 64 bits are cut into more parts than the
radius allows to differ, so near fingerprints agree on at least ``agree`` of
them; each choice of parts is one table of buckets.  Inside a bucket the
fingerprints are stored as bit planes (one row of machine words per bit), and
the distances of 64 fingerprints at a time are counted with carry-save adders.

Defined cases: a null text counts as empty; a text without words has the
fingerprint 0 and is linked like any other; a text with fewer words than a
shingle hashes its whole word sequence; equal texts have equal fingerprints and
so always share a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.blocks import KEYS, comparison_groups
from graphloom.operators.components import connected_components
from graphloom.runtime import Workspace

ALL_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
# Rows that share a bucket on average, and the largest block compared at once.
BUCKET_ROWS = 512
BLOCK_ROWS = 2048
PLANES_PER_CHECK = 8


def simhash(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """64-bit fingerprint of one text: bit b is set if it is set in more than half
    of the hashes of its ``shingle``-word sequences, repeats included."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(starts, stops)), dtype="<u8", count=len(stops)
    )
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i : i + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint bigint) of every document's whole text."""

    def hash_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            prints = np.array([simhash(t, shingle, seed) for t in pdf["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "fingerprint": prints.view(np.int64)})

    schema = documents.select("doc_id", F.lit(0).cast("bigint").alias("fingerprint")).schema
    return documents.select("doc_id", "text").mapInPandas(hash_texts, schema)


def bucket_masks(n_rows: int, radius: int, bits: int = 64) -> list[int]:
    """Masks such that two fingerprints within ``radius`` bits agree under one of them.

    With ``radius + agree`` parts, at least ``agree`` parts are untouched by the
    differing bits.  More agreeing parts give longer keys and more tables; the
    fewest are taken whose keys still spread ``n_rows`` thinly.
    """
    if radius >= bits:
        return [0]
    agree = 1
    while agree < 4 and radius + agree < bits and n_rows >> (bits * agree // (radius + agree)) > BUCKET_ROWS:
        agree += 1
    edges = np.linspace(0, bits, radius + agree + 1).round().astype(int).tolist()
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, agree)]
    assert len(masks) == comb(radius + agree, agree)
    return masks


def near_matrix(prints: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """Boolean matrix (queries x prints): True where two different rows differ in at
    most ``radius`` bits.  ``queries`` are row numbers of ``prints``.

    The planes hold one bit of 64 fingerprints per word.  Each plane, compared
    with the query's bit, is added to vertical counters; a query leaves the loop
    once all its counters exceed the radius.
    """
    n = len(prints)
    words = -(-n // 64)
    padded = np.zeros(words * 64, dtype="<u8")
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    # Rows that need no further look: padding and the query itself.
    out = np.zeros((len(queries), words * 64), dtype=bool)
    out[:, n:] = True
    out[np.arange(len(queries)), queries] = True
    over = np.packbits(out, axis=1, bitorder="little").view("<u8")
    width = max(1, int(radius).bit_length())
    counters = [np.zeros_like(over) for _ in range(width)]
    active = np.arange(len(queries))
    result = np.zeros((len(queries), n), dtype=bool)
    for first in range(0, 64, PLANES_PER_CHECK):
        for bit in range(first, first + PLANES_PER_CHECK):
            asked = (prints[queries[active]] >> np.uint64(bit)) & np.uint64(1)
            carry = planes[bit][None, :] ^ (np.uint64(0) - asked)[:, None]
            for level in range(width):
                counters[level], carry = counters[level] ^ carry, counters[level] & carry
            over |= carry
        beyond = over | _greater(counters, radius)
        left = (beyond != ALL_ONES).any(axis=1)
        if not left.all():
            active, over = active[left], over[left]
            counters = [c[left] for c in counters]
        if not len(active):
            return result
    beyond = over | _greater(counters, radius)
    result[active] = np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little")[:, :n].astype(bool)
    return result


def _greater(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bitwise: which vertical counters hold more than ``radius``."""
    greater = np.zeros_like(counters[0])
    equal = np.full_like(counters[0], ALL_ONES)
    for level in reversed(range(len(counters))):
        if radius >> level & 1:
            equal = equal & counters[level]
        else:
            greater = greater | (equal & counters[level])
            equal = equal & ~counters[level]
    return greater


def group_links(prints: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (src, dst) that join the near rows of one group into its components,
    at most one per row: each row points at the smallest id it reaches."""
    n = len(prints)
    near = np.concatenate([near_matrix(prints, np.arange(i, min(i + 1024, n)), radius) for i in range(0, n, 1024)])
    linked = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(linked, linked)]
    lowest = ids[linked]
    while len(linked):
        reached = np.minimum(lowest, np.array([lowest[row].min() for row in near]))
        if (reached == lowest).all():
            break
        lowest = reached
    moved = lowest != ids[linked]
    return ids[linked][moved], lowest[moved]


def fingerprint_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (src, dst) between ``rep`` ids whose fingerprints are within ``radius``.

    ``prints`` has one row per distinct fingerprint: (fingerprint, rep).  The
    links connect exactly what all near pairs would connect, without listing
    the pairs of a large group.
    """
    n_rows = prints.count()
    masks = bucket_masks(n_rows, radius)
    # Several keys share a bucket, so that a bucket is worth a comparison in bulk.
    buckets = max(1, n_rows // BUCKET_ROWS)
    keys = F.array(
        *[
            F.struct(
                F.lit(i).alias("part"),
                F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(_signed(m)))), F.lit(buckets)).alias("slot"),
            )
            for i, m in enumerate(masks)
        ]
    )
    keyed = prints.select("fingerprint", "rep", F.explode(keys).alias("bucket"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        src, dst = group_links(
            pdf["fingerprint"].to_numpy(np.int64).view(np.uint64), pdf["rep"].to_numpy(), radius
        )
        return pd.DataFrame({"src": src, "dst": dst})

    return (
        comparison_groups(keyed, "rep", BLOCK_ROWS)
        .select(*KEYS, "fingerprint", "rep")
        .groupBy(*KEYS)
        .applyInPandas(compare, "src bigint, dst bigint")
    )


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(
    documents: DataFrame, shingle: int = 4, radius: int = 4, seed: int = 42, workspace: Workspace | None = None
) -> DataFrame:
    """(doc_id, fingerprint bigint, component_id): the smallest doc_id reachable over
    fingerprints that differ in at most ``radius`` bits.  Rows that repeat a
    doc_id stay as they are."""
    ws = workspace or Workspace(documents.sparkSession, "simhash")
    hashed = ws.materialize(fingerprints(documents, shingle, seed), "fingerprints")
    classes = ws.materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")).where("rep is not null"), "classes"
    )
    roots = connected_components(fingerprint_links(classes, radius), ws)
    placed = classes.join(roots, classes["rep"] == roots["id"], "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id")
    )
    return hashed.join(placed, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
