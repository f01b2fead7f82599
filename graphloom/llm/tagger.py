"""A character tagger: bidirectional LSTM with CRF tag transitions, in numpy.

Training maximises the probability of the labelled tags of whole windows, by
gradients written out below and Adam steps.  It starts from a fixed seed, so the
same examples always give the same model.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from graphloom.llm.examples import labelled_lines

KINDS = ("email", "ip", "card", "phone")
# Tag 0 is outside; each kind has a tag for its first character and one for the rest.
N_TAGS = 1 + 2 * len(KINDS)
LETTERS = "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = "0@.+-()[]:/_%# ,\n"
N_CLASSES = 1 + len(LETTERS) + len(SYMBOLS) + 2


def _class_table() -> np.ndarray:
    """Input class of every character below U+0250: 0 is padding, all digits are one class."""
    table = np.full(0x250, N_CLASSES - 1)
    for i, c in enumerate(LETTERS):
        table[ord(c)] = table[ord(c.upper())] = 1 + i
    for i, c in enumerate(SYMBOLS):
        table[ord(c)] = 1 + len(LETTERS) + i
    for c in "0123456789":
        table[ord(c)] = 1 + len(LETTERS)
    for i in range(0xC0, 0x250):
        table[i] = N_CLASSES - 2
    return table


CLASS_OF = _class_table()


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes, padded with 0, and the lengths."""
    sizes = np.array([len(t) for t in texts])
    out = np.zeros((len(texts), max(1, sizes.max(initial=1))), dtype=np.int64)
    for i, text in enumerate(texts):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
        out[i, : len(text)] = np.where(codes < len(CLASS_OF), CLASS_OF[np.minimum(codes, len(CLASS_OF) - 1)], N_CLASSES - 2)
    return out, sizes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Weights: ``x`` per input class, ``h`` recurrent, both for the four gates of each
    direction; ``out`` and ``bias`` give tag scores; ``move`` scores tag transitions."""

    n_tags = N_TAGS

    def __init__(self, hidden: int = 16, seed: int = 1):
        random = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for side in ("forward", "backward"):
            gates = random.normal(0, 0.3, (N_CLASSES, 4 * hidden))
            gates[:, hidden : 2 * hidden] += 1.0  # begin by remembering
            self.weights["x_" + side] = gates
            self.weights["h_" + side] = random.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        self.weights["out"] = random.normal(0, 0.2, (2 * hidden, N_TAGS))
        self.weights["bias"] = np.zeros(N_TAGS)
        self.weights["move"] = np.zeros((N_TAGS, N_TAGS))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    # The backward direction reads the same columns from right to left; padding keeps its state at zero.
    def _run(self, classes: np.ndarray, side: str, keep: bool = False):
        n, size = classes.shape
        h = c = np.zeros((n, self.hidden), dtype=np.float32)
        given, back = self.weights["x_" + side], self.weights["h_" + side]
        states = np.zeros((size, n, self.hidden), dtype=np.float32)
        kept = []
        steps = range(size) if side == "forward" else range(size - 1, -1, -1)
        for t in steps:
            gates = given[classes[:, t]] + h @ back
            k = self.hidden
            io = _sigmoid(gates[:, : 3 * k])
            i, f, o, g = io[:, :k], io[:, k : 2 * k], io[:, 2 * k :], np.tanh(gates[:, 3 * k :])
            real = (classes[:, t] > 0).astype(np.float32)[:, None]
            before, c = c, (f * c + i * g) * real
            squashed = np.tanh(c)
            if keep:
                kept.append((t, h, before, i, f, o, g, squashed, real))
            h = o * squashed * real
            states[t] = h
        return states, kept

    def _scores(self, classes: np.ndarray, keep: bool = False):
        ahead, kept_ahead = self._run(classes, "forward", keep)
        behind, kept_behind = self._run(classes, "backward", keep)
        states = np.concatenate([ahead, behind], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, kept_ahead, kept_behind

    def emissions(self, texts: list[str]) -> list[np.ndarray]:
        """Tag scores of each character."""
        classes, _ = encode(texts)
        return list(self._scores(classes)[0].transpose(1, 0, 2))

    def best_paths(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """The best tags for each sequence of scores, by the Viterbi algorithm.  Sequences
        of similar length are decoded together."""
        order = sorted(range(len(scores)), key=lambda i: len(scores[i]))
        paths: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(scores)
        for first in range(0, len(order), 512):
            chosen = order[first : first + 512]
            sizes = np.array([len(scores[i]) for i in chosen])
            best = np.zeros((len(chosen), N_TAGS))
            came = np.zeros((int(sizes.max()), len(chosen), N_TAGS), dtype=np.int8)
            padded = np.zeros((len(chosen), int(sizes.max()), N_TAGS))
            for row, i in enumerate(chosen):
                padded[row, : len(scores[i])] = scores[i]
            best = padded[:, 0] + START
            for t in range(1, int(sizes.max())):
                options = best[:, :, None] + (self.weights["move"] + ALLOWED)[None]
                came[t] = options.argmax(axis=1)
                best = np.where((t < sizes)[:, None], options.max(axis=1) + padded[:, t], best)
            for row, i in enumerate(chosen):
                tags = np.zeros(sizes[row], dtype=np.int64)
                tags[-1] = best[row].argmax()
                for t in range(sizes[row] - 1, 0, -1):
                    tags[t - 1] = came[t, row, tags[t]]
                paths[i] = tags
        return paths

    @staticmethod
    def spans(tags: np.ndarray) -> list[tuple[str, int, int]]:
        """(kind, start, end) of the tagged spans."""
        found = []
        for start in np.flatnonzero(tags % 2 == 1).tolist():
            end = start + 1
            while end < len(tags) and tags[end] == tags[start] + 1:
                end += 1
            found.append((KINDS[(tags[start] - 1) // 2], start, end))
        return found

    def gradients(self, classes: np.ndarray, sizes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log probability of the tags, and its gradients."""
        scores, states, kept_ahead, kept_behind = self._scores(classes, keep=True)
        scores = scores.astype(np.float64)
        size, n, _ = scores.shape
        move = self.weights["move"].astype(np.float64)
        real = np.arange(size)[:, None] < sizes[None]
        alpha, beta = np.zeros_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, size):
            step = log_sum(alpha[t - 1][:, :, None] + move[None], 1) + scores[t]
            alpha[t] = np.where(real[t][:, None], step, alpha[t - 1])
        for t in range(size - 2, -1, -1):
            step = log_sum(move[None] + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
            beta[t] = np.where(real[t + 1][:, None], step, 0.0)
        total = log_sum(alpha[-1], 1)
        rows = np.arange(n)
        gold = (scores[np.arange(size)[:, None], rows, tags.T] * real).sum(axis=0)
        gold += (move[tags[:, :-1], tags[:, 1:]] * real[1:].T).sum(axis=1)

        slope = np.exp(alpha + beta - total[None, :, None]) * real[:, :, None]
        slope[np.arange(size)[:, None], rows, tags.T] -= real
        pairs = np.zeros_like(move)
        for t in range(1, size):
            both = alpha[t - 1][:, :, None] + move[None] + (scores[t] + beta[t])[:, None, :] - total[:, None, None]
            pairs += (np.exp(np.minimum(both, 0)) * real[t][:, None, None]).sum(axis=0)
        np.add.at(pairs, (tags[:, :-1][real[1:].T], tags[:, 1:][real[1:].T]), -1.0)

        slope = (slope / n).astype(np.float32)
        found = {
            "move": pairs / n,
            "bias": slope.sum(axis=(0, 1)),
            "out": np.tensordot(states, slope, axes=((0, 1), (0, 1))),
        }
        into = slope @ self.weights["out"].T
        for side, kept, part in (
            ("forward", kept_ahead, into[:, :, : self.hidden]),
            ("backward", kept_behind, into[:, :, self.hidden :]),
        ):
            found |= self._back(classes, side, kept, part)
        return float((total - gold).mean()), found

    def _back(self, classes: np.ndarray, side: str, kept: list, into: np.ndarray) -> dict:
        """Gradients of one direction, from the last step it made to the first."""
        given = np.zeros_like(self.weights["x_" + side])
        back = np.zeros_like(self.weights["h_" + side])
        dh = dc = np.zeros((classes.shape[0], self.hidden), dtype=np.float32)
        for t, h, before, i, f, o, g, squashed, real in reversed(kept):
            dh = (dh + into[t]) * real
            dc = (dc + dh * o * (1 - squashed**2)) * real
            gates = np.concatenate(
                [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)],
                axis=1,
            )
            np.add.at(given, classes[:, t], gates)
            back += h.T @ gates
            dh = gates @ self.weights["h_" + side].T
            dc = dc * f
        return {"x_" + side: given, "h_" + side: back}


def _tag_rules() -> tuple[np.ndarray, np.ndarray]:
    """Scores that forbid a span's inner tag without its kind before it."""
    start, allowed = np.zeros(N_TAGS), np.zeros((N_TAGS, N_TAGS))
    for inner in range(2, N_TAGS, 2):
        start[inner] = -1e9
        allowed[:, inner] = -1e9
        allowed[[inner - 1, inner], inner] = 0
    return start, allowed


START, ALLOWED = _tag_rules()


def tags_of(size: int, spans: list[tuple[str, int, int]]) -> np.ndarray:
    tags = np.zeros(size, dtype=np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def train(
    lines: list[tuple[str, list[tuple[str, int, int]]]], rounds: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 1
) -> Tagger:
    """Fit a tagger to (text, spans) lines; the lines should be about as long as the
    windows it will read."""
    tagger = Tagger(seed=seed)
    random = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    steps, planned = 0, rounds * -(-len(lines) // batch)
    for _ in range(rounds):
        order = random.permutation(len(lines))
        for first in range(0, len(lines), batch):
            chosen = [lines[i] for i in order[first : first + batch]]
            classes, sizes = encode([text for text, _ in chosen])
            tags = np.zeros_like(classes)
            for row, (text, spans) in enumerate(chosen):
                tags[row, : len(text)] = tags_of(len(text), spans)
            _, slopes = tagger.gradients(classes, sizes, tags)
            steps += 1
            pace = rate * (1 - 0.9 * steps / planned)
            length = np.sqrt(sum(float((g**2).sum()) for g in slopes.values()))
            for k, g in slopes.items():
                g = g * min(1.0, 5.0 / (length + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                fixed = mean[k] / (1 - 0.9**steps) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-8)
                tagger.weights[k] = (tagger.weights[k] - pace * fixed).astype(np.float32)
    return tagger


@lru_cache(1)
def default_tagger(n_lines: int = 4000, seed: int = 1) -> Tagger:
    """A tagger trained once per process on ``n_lines`` generated, labelled lines."""
    return train(labelled_lines(n_lines, seed), seed=seed)
