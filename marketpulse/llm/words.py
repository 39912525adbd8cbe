"""Words, lines and their hashes for whole Arrow batches of text, computed with numpy.

Texts are handled as UTF-8 bytes. Both word rules only name ASCII separators, so a byte table tells words
from separators and every non-ASCII character belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C17
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection, so different values stay different)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]

#: Everything but a space and the control characters from tab to carriage return.
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(length, x, np.uint64) for x in (_MULTIPLIER, _INVERSE))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def slices(text: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `limit` bytes of text each, so that memory follows the limit or one long text."""
    if not len(text):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(text):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield low, high
        low = high


class Texts:
    """The bytes of some texts with the spans of their words; a null text is an empty one."""

    def __init__(self, text: pa.Array, lower: bool = False):
        text = pc.fill_null(text.cast(pa.large_string()), "")
        self.count = len(text)
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
        self.offsets = np.concatenate(([0], ends)).astype(np.int64)
        start = np.frombuffer(text.buffers()[1], np.int64)[text.offset] if self.count else 0
        size = int(self.offsets[-1])
        self.bytes = np.frombuffer(text.buffers()[2], np.uint8)[start : start + size] if size else np.zeros(0, np.uint8)
        inside = SPACED[self.bytes]
        before = np.concatenate(([False], inside))
        before[self.offsets] = False
        after = np.concatenate((inside, [False]))
        after[self.offsets] = False
        self.starts = np.flatnonzero(inside & ~before[:-1])
        self.ends = np.flatnonzero(inside & ~after[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.inside = inside
        self._lower = lower
        self._sums: np.ndarray | None = None

    def spans_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
        size = len(self.bytes)
        length = 1 << max(20, int(size - 1).bit_length())
        up, down = _powers(length)
        if self._sums is None:
            codes = (_LOWER_CODES if self._lower else _BYTE_CODES)[self.bytes]
            codes *= up[:size]
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes)))
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.spans_hash(self.starts, self.ends)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(sums[self.offsets])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` words; runs across two texts are for the caller to leave out."""
    count = max(0, len(words) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out = out * np.uint64(_MULTIPLIER) + words[k : k + count]
    return mix(out)


def window_starts(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of `width` words start within single texts, and the text of each."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[:-1][owner] + within, owner
