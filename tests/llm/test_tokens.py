"""Token counts, byte-pair encoding and packing against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from graphloom.llm import byte_bpe, jobs, packing, token_counts

TEXTS = [
    None,
    "",
    "   \n\t ",
    "Don't stop: 12345 ½ é é ÄÖ ΣΑΣ İstanbul",
    "<|endoftext|> a<|startoftext|>b <|endoftext",
    "中文字 テスト 😀😀 ​﻿ a\x1cb\x85c",
    "a" * 3000,
    "spaces    inside  \n\n  and after   ",
    "word " * 4000,
    "x y　z 'S 'll",
]


def table(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_equal_the_library(spark, library):
    got = {r["doc_id"]: r for r in token_counts.count_tokens(table(spark, TEXTS), limit=3000).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["over_limit"]) == (n, n > 3000), text
        assert got[i]["n_bytes"] == len((text or "").encode())


def test_counts_of_random_texts_equal_the_library(library):
    counter = token_counts.load_counter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    r = random.Random(4)
    signs = [chr(i) for i in [*range(32, 0x250), *range(0x370, 0x500), *range(0x2000, 0x2070), *range(0x3040, 0x30FF)]]
    for _ in range(3000):
        text = "".join(r.choice(signs) if r.random() < 0.4 else r.choice("etaoin shr") for _ in range(r.randint(1, 25)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), ascii(text)


def test_empty_tables(spark):
    docs = table(spark, [])
    assert token_counts.count_tokens(docs).count() == 0
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).count() == 0
    assert packing.pack_documents(docs).count() == 0


@pytest.mark.parametrize("size, overlap", [(32_768, 512), (64, 16), (7, 5)])
def test_encoding_does_not_depend_on_chunks(spark, size, overlap):
    texts = TEXTS[:8] + [TEXTS[8][:2000], "a" * 300 + " b" * 300, "1234567 " * 60, "same twice " * 30, "same twice " * 30]
    encoded = byte_bpe.encode_documents(table(spark, texts), size=size, overlap=overlap)
    got = {r["doc_id"]: r for r in byte_bpe.decode_documents(encoded).collect()}
    encoding = byte_bpe.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = np.frombuffer(bytes(got[i]["ids"]), dtype="<u4").tolist()
        assert ids == encoding.encode_ordinary(text or ""), ascii(text)[:80]
        assert bytes(got[i]["decoded"]) == (text or "").encode()


def test_chunks_are_cut_where_their_splits_meet():
    text = "one two  three four, five six seven eight nine ten"
    size, overlap = 12, 8
    chunks = [text[i : i + size + overlap] for i in range(0, len(text), size)]
    edges = [byte_bpe.chunk_edges(c, (i + 1) * size + overlap >= len(text), size, overlap) for i, c in enumerate(chunks)]
    cuts = byte_bpe.stitch([h for h, _ in edges], [t for _, t in edges], size)
    assert len(cuts) > 2
    assert set(cuts) <= set(byte_bpe.boundaries(text))


def check_packing(rows, capacity):
    """Every sequence is filled from 0 on without gaps and within its capacity."""
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_packed_pieces_hold_every_token(spark, library):
    texts = TEXTS * 3
    rows = packing.pack_documents(table(spark, texts), capacity=512).collect()
    check_packing(rows, 512)
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
    assert len(by_doc) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [p["piece"] for p in pieces] == list(range(-(-len(ids) // 512)))
        for p in pieces:
            part = ids[p["start"] : p["start"] + p["length"]]
            assert p["start"] == 512 * p["piece"] and p["length"] == len(part)
            assert bytes(p["ids"]) == part.tobytes()


def test_repeated_ids_keep_their_own_tokens(spark, library, monkeypatch):
    monkeypatch.setattr(packing, "FRAME_BYTES", 40)
    texts = ["one two three", "four five six", "seven " * 30, "one two three"]
    docs = spark.createDataFrame([(7, t) for t in texts], "doc_id bigint, text string")
    rows = packing.pack_documents(docs, capacity=16).collect()
    check_packing(rows, 16)
    ids = [np.array([*library.encode(t, add_special_tokens=False).ids, 0], dtype="<u4") for t in texts]
    wanted = [(i, part[16 * i : 16 * i + 16].tobytes()) for part in ids for i in range(-(-len(part) // 16))]
    assert sorted((r["piece"], bytes(r["ids"])) for r in rows) == sorted(wanted)


def test_packing_job_reports_digests_of_the_ids(spark, library, tmp_path):
    table(spark, TEXTS[3:5]).write.parquet(str(tmp_path / "documents.parquet"))
    for r in jobs.packed_sequences(spark, str(tmp_path)).collect():
        ids = [*library.encode(TEXTS[3 + r["doc_id"]], add_special_tokens=False).ids, 0]
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("seed", range(6))
def test_packing_is_close_to_the_least_possible(seed):
    r = np.random.default_rng(seed)
    most = [100, 60, 30, 100, 34, 51][seed]
    lengths = r.integers(1, most + 1, 3000)
    sequence, offset = packing.pack_lengths(lengths, 100)
    rows = [{"sequence_id": s, "offset": o, "length": n} for s, o, n in zip(sequence, offset, lengths)]
    used = check_packing(rows, 100)
    least = max(int(np.ceil(lengths.sum() / 100)), int((lengths > 50).sum()))
    assert used <= 1.03 * least + 1


def test_at_most_two_large_pieces_share_a_sequence():
    lengths = np.array([34] * 9 + [33] * 5)
    sequence, _ = packing.pack_lengths(lengths, 101)
    assert np.bincount(sequence[:9]).max() <= 2
