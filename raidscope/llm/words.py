"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes that are not separators. Hashing works on the joined bytes
of a group of texts, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)

# Space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a group of texts in order: their hashes, texts and byte positions."""

    hashes: np.ndarray
    text: np.ndarray  # index of the text that a word belongs to
    start: np.ndarray  # byte position in the joined bytes
    data: np.ndarray  # the joined bytes
    bounds: np.ndarray  # byte position at which each text begins, and the end

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``n`` words within one text, and their first words."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(count, np.uint64)
        for k in range(n):
            total = total * _BASE + self.hashes[k : k + count]
        first = np.flatnonzero(self.text[:count] == self.text[n - 1 :])
        return mix(total[first]), first


def hash_words(texts: Sequence[str], separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split ``texts`` into words and hash them. Word boundaries never cross texts."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    bounds = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=bounds[1:])
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    letters = np.flatnonzero(~separators[data])
    if not len(letters):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, data, bounds)
    first = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
    lengths = np.diff(first, append=len(letters))
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    values = (data[letters].astype(np.uint64) + np.uint64(1)) * powers[place]
    start = letters[first]
    text = np.searchsorted(bounds, start, side="right") - 1
    return Words(mix(np.add.reduceat(values, first)), text, start, data, bounds)


def groups(texts: Sequence[str], characters: int = 1 << 20) -> Iterator[slice]:
    """Slices of ``texts`` of about ``characters`` each (one text at least), to bound memory."""
    begin = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > characters:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(t)
    if begin < len(texts):
        yield slice(begin, len(texts))
