"""Vectorised word hashing: all words of a text at once, without a Python object per word."""

from __future__ import annotations

import numpy as np

from reelhouse.session import ship_with_tasks

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)

#: Bytes that belong to a word: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _powers(step: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(n, step))))


_TABLES = [_powers(_STEP, 1 << 16), _powers(_BACK, 1 << 16)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the upper bits."""
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def word_hashes(text: str, word_bytes: np.ndarray = WORD_BYTES) -> np.ndarray:
    """A 64-bit hash of each word of the text in order; equal words have equal hashes anywhere."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = word_bytes[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts = edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    if len(raw) > len(_TABLES[0]):
        _TABLES[:] = _powers(_STEP, 2 * len(raw)), _powers(_BACK, 2 * len(raw))
    # Each byte weighs step^position; dividing by step^start leaves a hash of the word alone.
    weighted = (raw + np.uint64(1)) * _TABLES[0][: len(raw)] * inside
    return mix(np.add.reduceat(weighted, starts) * _TABLES[1][starts])


ship_with_tasks(__name__)
