"""Token counts by byte-pair merging with a heap and a linked list.

Counting needs no token ids: a word starts as one symbol per byte, every merge
of two neighbours takes one away, and what is left is the count.  The neighbour
pairs wait in a heap by merge rank; the symbols form a linked list, so a merge
touches only the two pairs beside it.

The vocabulary file is a tokenizer description whose model is a byte-level BPE
with word ends, behind NFC, lower-casing and a split that drops white space.
Words do not reach across white space, so each distinct word is counted once
per task and then looked up.

Defined cases: a null or empty text has no tokens; special tokens written out in
a text count as one token each, as the tokenizer library has it by default.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphloom.llm.words import KnownWords


class TokenCounter:
    """Counts a text's tokens from the merge list of one vocabulary file."""

    def __init__(self, description: str):
        config = json.loads(description)
        model = config["model"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.word_end = model["end_of_word_suffix"] or ""
        tokenizer = Tokenizer.from_str(description)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        letters = string.ascii_lowercase
        steps = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(letters))
        self.plain = [word for word, _ in steps] == [letters]
        special = [t["content"] for t in config["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.parts = KnownWords(self.count_part)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text."""
        return sum(self.parts.results(text))

    def count_part(self, part: str) -> int:
        """Tokens of a piece of text that no word crosses."""
        if not part:
            return 0
        if self.plain and part.isascii() and part.isalpha() and part.islower():
            # One word that normalising and splitting leave as it is.
            return self.count_word(part)
        found = self.special.findall(part) if "<" in part else []
        total = len(found)
        for piece in self.special.split(part) if found else [part]:
            words = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(piece))
            total += sum(self.count_word(word) for word, _ in words)
        return total

    def count_word(self, word: str) -> int:
        """Tokens of one word, given as one printable character per byte."""
        parts = list(word)
        parts[-1] += self.word_end
        return len(parts) - self.merges(parts)

    def merges(self, parts: list[str]) -> int:
        """How many merges the symbols go through; ``parts`` is used up."""
        ranks = self.ranks
        end = len(parts)
        following = list(range(1, end + 1))
        previous = list(range(-1, end - 1))
        heap = [
            (rank, i, parts[i], parts[i + 1])
            for i in range(end - 1)
            if (rank := ranks.get((parts[i], parts[i + 1]))) is not None
        ]
        heapq.heapify(heap)
        done = 0
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = following[i]
            # A pair is stale once either of its symbols has changed or gone.
            if j >= end or parts[i] != left or parts[j] != right:
                continue
            done += 1
            parts[i], parts[j] = left + right, ""
            following[i] = after = following[j]
            if after < end:
                previous[after] = i
                if (rank := ranks.get((parts[i], parts[after]))) is not None:
                    heapq.heappush(heap, (rank, i, parts[i], parts[after]))
            if (before := previous[i]) >= 0 and (rank := ranks.get((parts[before], parts[i]))) is not None:
                heapq.heappush(heap, (rank, before, parts[before], parts[i]))
        return done


@lru_cache(2)
def load_counter(path: str) -> TokenCounter:
    with open(path, encoding="utf-8") as file:
        return TokenCounter(file.read())


def count_tokens(documents: DataFrame, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document's whole text.

    ``vocabulary`` is the path of the tokenizer description on the executors,
    by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = load_counter(path)
        for pdf in batches:
            yield pd.DataFrame(
                {
                    "doc_id": pdf["doc_id"],
                    "n_bytes": pdf["n_bytes"],
                    "n_tokens": [counter.count(t) for t in pdf["text"]],
                }
            )

    read = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    schema = read.select("doc_id", "n_bytes", F.lit(0).cast("bigint").alias("n_tokens")).schema
    return read.mapInPandas(count_texts, schema).withColumn("over_limit", F.col("n_tokens") > limit)
