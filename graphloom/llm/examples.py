"""Labelled lines to train the personal-data tagger on.

All addresses, numbers and words here are made up by a seeded generator.  Each
line is random words around at most two items: personal data in usual and
unusual spellings, labelled with its span, or look-alikes that are no personal
data, such as dates, prices, versions, hashes and long plain numbers.
"""

from __future__ import annotations

import random

Line = tuple[str, list[tuple[str, int, int]]]
VOWELS, CONSONANTS = "aeiouäéíöü", "bcdfghklmnprstvwz"
LONGEST = 64


def _word(r: random.Random) -> str:
    if r.random() < 0.4:  # as plain as a name in an address
        return _plain(r, 1)
    word = "".join(r.choice(CONSONANTS if (i + r.randrange(2)) % 2 else VOWELS) for i in range(r.randint(1, 9)))
    shape = r.random()
    return word.upper() if shape < 0.1 else word.capitalize() if shape < 0.25 else word


def _plain(r: random.Random, least: int = 2, most: int = 8) -> str:
    return "".join(r.choice(CONSONANTS + "aeiou") for _ in range(r.randint(least, most)))


def _digits(r: random.Random, n: int) -> str:
    return "".join(r.choice("0123456789") for _ in range(n))


def _email(r: random.Random) -> str:
    name = _plain(r, 1) + r.choice(["", "", ".", "_", "-"]) + r.choice([_plain(r), _digits(r, 2), "", ""])
    at = r.choice(["@", "@", "@", " @ ", "(at)", " (at) ", "[at]", " [at] ", " at "])
    dot = "." if at == "@" else " dot " if at == " at " else r.choice([".", ".", "(dot)", "[.]", " . ", " [dot] "])
    hosts = [_plain(r) + r.choice(["", "", _digits(r, 1), "-" + _plain(r)]), *[_plain(r) for _ in range(r.randrange(2))]]
    return name.rstrip(".-_") + at + dot.join([*hosts, r.choice(["com", "org", "net", "de", "fr"])])


def _ip(r: random.Random) -> str:
    dot = r.choice([".", ".", "[.]", "(.)", " . "])
    return dot.join(str(r.randint(0, 255)) for _ in range(4))


def _card(r: random.Random) -> str:
    digits = _digits(r, 15)
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits))
    digits += str(-total % 10)
    mark = r.choice(["", " ", "-", ".", "/", "  ", "_"])
    return mark.join(digits[i : i + 4] for i in range(0, 16, 4))


def _phone(r: random.Random) -> str:
    area, first, last = _digits(r, 3), _digits(r, 3), _digits(r, 4)
    country = r.choice(["+1 ", "+49 ", "+33 ", "001 ", "0049 ", "1-", "", "", ""])
    return country + r.choice(
        [f"({area}) {first}-{last}", f"({area}) {first} {last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}"]
    )


def _look_alike(r: random.Random) -> str:
    """Digits and signs that are no personal data."""
    return r.choice(
        [
            lambda: str(r.randint(0, 99999)),
            lambda: f"{r.randint(1900, 2100)}-{r.randint(1, 12):02}-{r.randint(1, 28):02}",
            lambda: f"{r.randint(1, 28)}.{r.randint(1, 12)}.{r.randint(1900, 2100)}",
            lambda: f"{r.randint(0, 23)}:{r.randint(0, 59):02}",
            lambda: f"{r.choice('$€£')}{r.randint(1, 999)},{_digits(r, 3)}.{_digits(r, 2)}",
            lambda: f"{r.randint(0, 20)}.{r.randint(0, 20)}.{r.randint(0, 99)}",
            lambda: f'{_plain(r)} = "{"".join(r.choice("0123456789abcdef") for _ in range(r.randint(16, 40)))}"',
            lambda: _digits(r, r.randint(5, 40)),
            lambda: f"{_digits(r, 2)}%",
            lambda: f"@{_plain(r)}",
            lambda: f"at {_plain(r)}",
            lambda: f"https://{_plain(r)}.com/{_digits(r, 4)}?page={_digits(r, 1)}",
            lambda: f"({r.randint(1, 99)})",
            lambda: f"{r.randint(1, 999)} - {r.randint(1, 999)}",
            lambda: " ".join(_digits(r, r.randint(1, 4)) for _ in range(r.randint(2, 6))),
            lambda: f"ISBN 978-{_digits(r, 1)}-{_digits(r, 4)}-{_digits(r, 4)}-{_digits(r, 1)}",
            lambda: _plain(r) + _digits(r, r.randint(1, 4)),
            lambda: f"{_plain(r).upper()}-{_plain(r).upper()} {_digits(r, 1)}.{_digits(r, 1)}",
        ]
    )()


def labelled_lines(n: int, seed: int = 1) -> list[Line]:
    """``n`` made-up lines of up to ``LONGEST`` characters with their labelled spans."""
    r = random.Random(seed)
    makers = {"email": _email, "ip": _ip, "card": _card, "phone": _phone}
    lines: list[Line] = []
    while len(lines) < n:
        text, spans = "", []
        for _ in range(r.choice([1, 1, 2])):
            for _ in range(r.randint(0, 4)):
                text += _word(r) + r.choice(["", "", "", ",", ".", "!!", "&&&", "###"]) + r.choice([" "] * 9 + ["\n"])
            if r.random() < 0.5:
                item = _look_alike(r)
            else:
                kind = r.choice(list(makers))
                item = makers[kind](r)
                spans.append((kind, len(text), len(text) + len(item)))
            text += item + r.choice(["", "", ",", ".", "%%%", "!!", "###"]) + " "
        text += " ".join(_word(r) for _ in range(r.randint(0, 5)))
        # A window may begin or end anywhere but inside an item.
        first = r.randint(0, min([len(text) // 3, *[s for _, s, _ in spans]]))
        last = min(len(text), first + LONGEST)
        if all(end <= last for _, _, end in spans):
            lines.append((text[first:last], [(k, a - first, b - first) for k, a, b in spans]))
    return lines
