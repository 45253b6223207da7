"""Directly addressable codes: integers in chunk levels, any of which can be read alone.

An id is cut into chunks of 8 bits, lowest first. Level 0 holds the first chunk of every
id, and a bitmap marks the ids that go on in the next level. The rank directory counts the
marks before every 512th place, so the place of an id in the next level follows from one
directory entry and at most 64 bytes of the bitmap.

Layout, little-endian: ``DAC1``, the number of levels (uint32), the number of values in
each level (uint64), then for each level its chunks, bitmap and directory (uint64).
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"DAC1"
_SPAN = 512


def encode_ids(ids: np.ndarray) -> bytes:
    """Code for an array of non-negative integers."""
    rest = ids.astype(np.uint64)
    counts, parts = [], []
    while True:
        goes_on = rest > 255
        counts.append(len(rest))
        padded = np.zeros(-(-len(rest) // _SPAN) * _SPAN, bool)
        padded[: len(rest)] = goes_on
        marks = padded.reshape(-1, _SPAN).sum(axis=1)
        parts += [
            (rest & np.uint64(255)).astype(np.uint8).tobytes(),
            np.packbits(padded, bitorder="little").tobytes(),
            (marks.cumsum() - marks).astype("<u8").tobytes(),
        ]
        rest = rest[goes_on] >> np.uint64(8)
        if not len(rest):
            return MAGIC + struct.pack(f"<I{len(counts)}Q", len(counts), *counts) + b"".join(parts)


def _levels(code: bytes) -> list[tuple[int, int, int, int]]:
    """Number of values and positions of chunks, bitmap and directory of each level."""
    if code[:4] != MAGIC:
        raise ValueError("not a directly addressable code")
    (levels,) = struct.unpack_from("<I", code, 4)
    at = 8 + 8 * levels
    found = []
    for n in struct.unpack_from(f"<{levels}Q", code, 8):
        spans = -(-n // _SPAN)
        found.append((n, at, at + n, at + n + spans * _SPAN // 8))
        at += n + spans * (_SPAN // 8 + 8)
    return found


def decode_ids(code: bytes) -> np.ndarray:
    """All ids of a code, as uint32 or wider."""
    ids = np.empty(0, np.uint64)
    for n, chunks, bitmap, directory in reversed(_levels(code)):
        own = np.frombuffer(code, np.uint8, n, chunks).astype(np.uint64)
        bits = np.frombuffer(code, np.uint8, directory - bitmap, bitmap)
        own[np.unpackbits(bits, count=n, bitorder="little").astype(bool)] += ids << np.uint64(8)
        ids = own
    return ids


def id_at(code: bytes, index: int) -> int:
    """One id of a code, without decoding any other."""
    value = 0
    for level, (n, chunks, bitmap, directory) in enumerate(_levels(code)):
        if not 0 <= index < n:
            raise IndexError(index)
        value |= code[chunks + index] << (8 * level)
        if not code[bitmap + index // 8] >> (index % 8) & 1:
            return value
        span = index // _SPAN
        (before,) = struct.unpack_from("<Q", code, directory + 8 * span)
        begin = bitmap + span * _SPAN // 8
        bits = int.from_bytes(code[begin : bitmap + index // 8 + 1], "little")
        index = before + (bits & ((1 << (index % _SPAN)) - 1)).bit_count()
    return value
