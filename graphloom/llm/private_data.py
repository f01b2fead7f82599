"""Personal data in texts: fixed patterns, and a tagger for what they miss.

The patterns find emails, IPv4 addresses, payment cards and phone numbers in
their usual spelling.  Other spellings (``ann (at) site.org``, ``10[.]0[.]0[.]7``, a
phone number without its plus sign) are found by a character tagger: a
bidirectional LSTM whose scores go through a chain of tag transitions (a CRF).
It is trained in numpy from labelled spans, see ``tagger`` and ``examples``.

Every span that the tagger can find holds a digit or an at-sign, so it reads the
text around each of those, in windows that overlap.  The tag scores of a
character are averaged over its windows, and one best path is found through the
whole stretch, so that no span is cut or found twice at a window's edge.  An address
that runs on past the text that was read is followed to its end.  A tagged
span counts if its numbers could be what it is taken for, such as a card number
with the right check digit.

Spans are (kind, start, end) in code points, end exclusive.  Pattern spans always
stay; a tagger span is added only where it overlaps none of them.

Defined cases: a null or empty text has no spans; equal texts have equal spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.tagger import KINDS, Tagger, default_tagger

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that begins inside a run of digits would fail where the run's own match fails.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Without one of these signs or words no span can stand there.
ANCHOR = re.compile(r"[0-9@]|[(\[]at[)\]]|\sat\s(?=[A-Za-z0-9-]+\sdot\s)")
# What belongs to an address after a place inside its domain: the rest of the word and
# further words, all after spaced dots or all after dots in another spelling.
REST_OF_DOMAIN = re.compile(
    r"[A-Za-z0-9-]+(?:\s(?:\.|dot)\s[a-z0-9-]+)+"
    r"|[A-Za-z0-9-]*(?:(?:\.|\s?[(\[](?:dot|\.)[)\]]\s?)[A-Za-z0-9-]+)*"
)
# How an address joins its name and its domain, and what a domain begins with.
AT = re.compile(r"\s?(?:@|[(\[]at[)\]])\s?|\sat\s")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.|\s\.\s|\sdot\s|\s?[(\[](?:dot|\.)[)\]]\s?)[A-Za-z0-9]")
# Tagger windows: their length, how far each starts after the one before, and the
# text on either side of an anchor that they cover.
WINDOW = 64
STEP = 32
MARGIN = 28
SPANS = "array<struct<kind:string,start:int,end:int>>"
Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches, found from their at-sign so that long runs of letters are read once."""
    after = 0
    at = text.find("@")
    while at >= 0:
        before = text[after:at]
        start = after + len(before.rstrip(LOCAL_PART))
        after = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            after = domain.end()
            yield "email", start, after
        at = text.find("@", after)


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _valid_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))


def _valid_card(found: str) -> bool:
    return len(found) <= 40 and 16 <= len(digits := _digits(found)) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Spans in the usual spelling, by kind and then start."""
    if ANCHOR.search(text) is None:
        return []
    found = list(_emails(text))
    for kind, pattern, valid in (
        ("ip", IP, _valid_ip),
        ("card", CARD, _valid_card),
        ("phone", PHONE, lambda s: 8 <= len(_digits(s)) <= 15),
    ):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(m.group())]
    return found


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text that the tagger reads: every anchor with its margins, merged."""
    found: list[tuple[int, int]] = []
    for m in ANCHOR.finditer(text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans in each text."""
    parts = [(i, start, end) for i, text in enumerate(texts) for start, end in stretches(text)]
    found: list[list[Span]] = [[] for _ in texts]
    windows, owner = [], []
    for p, (i, start, end) in enumerate(parts):
        for at in range(start, max(start + 1, end - WINDOW + STEP), STEP):
            windows.append(texts[i][at : min(end, at + WINDOW)])
            owner.append((p, at - start))
    scores = [np.zeros((end - start, tagger.n_tags)) for _, start, end in parts]
    seen = [np.zeros((end - start, 1)) for _, start, end in parts]
    for first in range(0, len(windows), 1024):
        batch = windows[first : first + 1024]
        for (p, at), window, score in zip(owner[first:], batch, tagger.emissions(batch)):
            scores[p][at : at + len(window)] += score[: len(window)]
            seen[p][at : at + len(window)] += 1
    for (i, start, end), tags in zip(parts, tagger.best_paths([s / n for s, n in zip(scores, seen)])):
        for kind, a, b in tagger.spans(tags):
            a, b = trimmed(texts[i], start + a, start + b)
            if plausible(kind, texts[i][a:b]):
                found[i].append((kind, a, b))
    return [whole_addresses(text, spans) for text, spans in zip(texts, found)]


def whole_addresses(text: str, spans: list[Span]) -> list[Span]:
    """``spans`` in text order.  Emails that begin or end inside a name or domain are widened to
    all of it, up to the spans beside them; words before the name are left out, as a name has
    no white space, and so is what has no domain."""
    whole: list[Span] = []
    for n, (kind, start, end) in enumerate(spans):
        if kind == "email":
            least = whole[-1][2] if whole else 0
            most = spans[n + 1][1] if n + 1 < len(spans) else len(text)
            while start > least and _in_name(text, start - 1):
                start -= 1
            start, end = trimmed(text, start, max(end, REST_OF_DOMAIN.match(text, end, max(end, most)).end()))
            joint = next((m.start() for m in AT.finditer(text, start, end) if HOST.match(text, m.end(), end)), start)
            if joint == start:
                continue
            start = joint - len(text[start:joint].split()[-1])
        whole.append((kind, start, end))
    return whole


def _in_name(text: str, i: int) -> bool:
    """Whether an address's name goes on at ``i``: a letter, a digit, or one sign between those."""
    around = text[i] if text[i].isalnum() else text[max(0, i - 1) : i] + text[i + 1]
    return text[i] in LOCAL_PART and around.isascii() and around.isalnum() and (text[i].isalnum() or len(around) == 2)


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without white space before and punctuation after it."""
    while start < end and text[start].isspace():
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    return start, end


def plausible(kind: str, found: str) -> bool:
    """Whether a tagged span has what its kind can't do without, however it is written."""
    if kind == "email":
        return re.search(r".@.|.[(\[]at[)\]].|.\sat\s.+\sdot\s.", found, re.DOTALL) is not None
    if kind == "ip":
        numbers = re.findall("[0-9]+", found)
        return len(numbers) == 4 and _valid_ip(".".join(numbers))
    if kind == "card":
        return _valid_card(re.sub("[^0-9]+", "-", found))
    return 10 <= len(_digits(found)) <= 15


def add_spans(base: list[Span], more: list[Span]) -> list[Span]:
    """``base`` and those of ``more`` that overlap none of it, by kind and then start."""
    taken = sorted((start, end) for _, start, end in base)
    starts = np.array([s for s, _ in taken])
    ends = np.maximum.accumulate([e for _, e in taken]) if taken else starts
    kept = [s for s in more if not (i := int(np.searchsorted(starts, s[2]))) or ends[i - 1] <= s[1]]
    return sorted(base + kept, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_private_data(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """All columns of ``documents`` with ``pattern_spans`` and ``private_spans``: the spans
    in the usual spelling, and those together with the tagger's."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger or default_tagger())

    @F.pandas_udf(f"base {SPANS}, spans {SPANS}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = [t or "" for t in texts]
            base = [pattern_spans(t) for t in texts]
            more = tagged_spans(texts, shared.value)
            both = [add_spans(b, m) for b, m in zip(base, more)]
            yield pd.DataFrame({"base": _structs(base), "spans": _structs(both)})

    new = "__private"
    kept = [c for c in documents.columns if c not in ("pattern_spans", "private_spans")]
    return documents.withColumn(new, find("text")).select(
        *kept, F.col(new + ".base").alias("pattern_spans"), F.col(new + ".spans").alias("private_spans")
    )


def _structs(rows: list[list[Span]]) -> list[list[dict]]:
    return [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in rows]


def redact(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind, as in ``[email]``.
    A text without any stays as it is, and so does a null text."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger or default_tagger())

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            given = [t or "" for t in texts]
            found = tagged_spans(given, shared.value)
            yield pd.Series(
                [
                    None if original is None else _replace(text, add_spans(pattern_spans(text), more))
                    for original, text, more in zip(texts, given, found)
                ],
                dtype=object,
            )

    return documents.withColumn("text", clean("text"))


def _replace(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
