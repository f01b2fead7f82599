"""Known words of a text, for tokenizers that lower-case and never cross white space.

Real texts repeat most of their words, so work done once per distinct word is
kept in a bounded store and looked up afterwards.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import TypeVar

T = TypeVar("T")
KEPT_WORDS = 1 << 20
LONGEST_KEPT = 60
# Signs that are tokens apart from a letter or digit before them.  An apostrophe may
# belong to a contraction, and "<" may begin a special token.
CLOSING = "".join(c for c in string.punctuation if c not in "'<")


def word_and_signs(part: str) -> tuple[str, str] | None:
    """A part in the form that most others share: its lower-cased word, and the signs
    that follow.  None if it has that form already or can't be split safely."""
    if not part.isascii() or "<" in part:
        return None
    low = part.lower()
    word = low.rstrip(CLOSING)
    if word and word != part and word[-1].isalnum():
        return word, low[len(word) :]
    return None


class KnownWords(dict):
    """Applies ``work`` to the parts of a text between spaces.  Results are added up, so
    ``work`` must give for a part what it gives for the part's pieces together."""

    def __init__(self, work: Callable[[str], T]):
        super().__init__()
        self.work = work

    def __missing__(self, part: str) -> T:
        split = word_and_signs(part)
        result = self.work(part) if split is None else self[split[0]] + self[split[1]]
        if len(part) <= LONGEST_KEPT:
            self[part] = result
        return result

    def results(self, text: str | None) -> Iterator[T]:
        if len(self) > KEPT_WORDS:
            self.clear()
        return map(self.__getitem__, (text or "").split(" "))
