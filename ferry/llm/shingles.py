"""Sets of word sequences, by which texts are compared.

Words are runs of bytes other than the ASCII white space, with A-Z lower-cased. A
text's set holds the 64-bit hashes of its distinct sequences of five words. All
hashes of a text come from running sums over its bytes, without a loop over words.
"""

from __future__ import annotations

import numpy as np

#: Words in a sequence.
WORDS = 5

_random = np.random.default_rng(20)
_odd = lambda n: _random.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = _odd(256)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BLACK = np.ones(256, bool)
_BLACK[[9, 10, 11, 12, 13, 32]] = False
_BASE = int(_odd(1)[0])
_PLACE_VALUES = _odd(WORDS)


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base, modulo 2^64."""
    found = np.full(n, base % 2**64, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


class Powers:
    """Powers of a base and of its inverse, as many as the longest text so far needs."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, powers(base, 0), powers(base, 0)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(2 * n, 1 << 16)
            self.up, self.down = powers(self.base, size), powers(pow(self.base, -1, 2**64), size)
        return self.up[:n], self.down[:n]


_POWERS = Powers(_BASE)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def running_hash(values: np.ndarray, up: np.ndarray) -> np.ndarray:
    """Sums of values times powers up to each position; a stretch's hash is a difference times an inverse power."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return sums


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word, in order."""
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    edges = np.flatnonzero(np.diff(_BLACK[raw], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.first(len(raw) + 1)
    sums = running_hash(_BYTE_VALUES[raw], up[: len(raw)])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct word sequences; with fewer words, of all words as one; without words, none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    if len(words) < WORDS:
        return mixed(np.array([(words * _PLACE_VALUES[: len(words)]).sum() + np.uint64(len(words))], np.uint64))
    total = np.zeros(len(words) - WORDS + 1, np.uint64)
    for place, value in enumerate(_PLACE_VALUES):
        total += words[place : place + len(total)] * value
    return np.unique(mixed(total))


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many hashes two sorted sets have in common."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
