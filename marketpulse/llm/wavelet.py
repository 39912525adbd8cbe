"""A wavelet matrix over token ids: one bit-plane per id bit, each with a rank directory.

The planes take as many bits a token as the largest id needs and answer, without unpacking the sequence: the
token at a position, how often a token occurs before a position, and where its occurrences are. A rank directory holds
the ones before each block of 512 bits; it is stored with the planes.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
_MAGIC = b"WMX2"
_BLOCKS_AT_ONCE = 4_096


def _directory(plane: np.ndarray) -> np.ndarray:
    """Ones before each block of a plane, and at last in all of it."""
    counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK // 8), dtype=np.uint32) if len(plane) else plane
    return np.concatenate((np.zeros(1, np.uint32), np.cumsum(counts, dtype=np.uint32)))


class WaveletMatrix:
    def __init__(self, size: int, planes: list[np.ndarray], zeros: list[int], ranks: list[np.ndarray]):
        self.size, self.planes, self.zeros, self.ranks = size, planes, zeros, ranks

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        """From the highest bit down: keep the plane, then move ids with a zero before those with a one."""
        planes, zeros = [], []
        for bit in reversed(range(bits)):
            ones = (ids & ids.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            low = np.compress(~ones, ids)
            zeros.append(len(low))
            ids = np.concatenate((low, np.compress(ones, ids)))
        return cls(len(ids), planes, zeros, [_directory(p) for p in planes])

    def to_bytes(self) -> bytes:
        head = np.array([self.size, len(self.planes), *self.zeros], "<i8").tobytes()
        return b"".join((_MAGIC, head, *(x.tobytes() for pair in zip(self.ranks, self.planes) for x in pair)))

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != _MAGIC:
            raise ValueError("not a wavelet matrix")
        size, bits = (int(x) for x in np.frombuffer(data, "<i8", 2, 4))
        zeros = np.frombuffer(data, "<i8", bits, 20).tolist()
        width, blocks, at = (size + 7) // 8, (size + BLOCK - 1) // BLOCK + 1, 20 + 8 * bits
        starts = [at + k * (width + 4 * blocks) for k in range(bits)]
        ranks = [np.frombuffer(data, "<u4", blocks, x) for x in starts]
        return cls(size, [np.frombuffer(data, np.uint8, width, x + 4 * blocks) for x in starts], zeros, ranks)

    def decode(self) -> np.ndarray:
        """The whole sequence, by undoing the moves from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for level, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            split = self.zeros[-1 - level]
            before = np.empty_like(ids)
            before[np.flatnonzero(~ones)] = ids[:split]
            before[np.flatnonzero(ones)] = ids[split:] | kind(1 << level)
            ids = before
        return ids

    def _bits(self, level: int, block: np.ndarray) -> np.ndarray:
        """The bits of some blocks of a plane, a row each; zeros behind the end."""
        places = block[..., None] * (BLOCK // 8) + np.arange(BLOCK // 8)
        plane = self.planes[level]
        found = plane[np.minimum(places, len(plane) - 1)] if len(plane) else np.zeros(places.shape, np.uint8)
        return np.unpackbits(np.where(places < len(plane), found, 0).astype(np.uint8), axis=-1, bitorder="little")

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        at = np.asarray(at, np.int64)
        block = at // BLOCK
        near = self._bits(level, block) * (np.arange(BLOCK) < (at % BLOCK)[..., None])
        return self.ranks[level][block].astype(np.int64) + near.sum(-1, dtype=np.int64)

    def _places(self, level: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Where in a plane the bits of one kind with these numbers are, counted from 0."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK - before
        out = np.empty(len(numbers), np.int64)
        for low in range(0, len(numbers), _BLOCKS_AT_ONCE):
            some = numbers[low : low + _BLOCKS_AT_ONCE]
            block = np.searchsorted(before[:-1], some, "right") - 1
            seen = np.cumsum(self._bits(level, block) == bit, axis=1, dtype=np.int16)
            out[low : low + len(some)] = block * BLOCK + (seen > (some - before[block])[:, None]).argmax(1)
        return out

    def access(self, at: np.ndarray) -> np.ndarray:
        """The tokens at some positions."""
        at = np.array(at, np.int64)
        out = np.zeros(at.shape, np.int64)
        for level, plane in enumerate(self.planes):
            bit = (plane[at // 8] >> (at % 8).astype(np.uint8) & 1).astype(np.int64)
            ones = self._ones(level, at)
            at = np.where(bit, self.zeros[level] + ones, at - ones)
            out = out * 2 + bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low, high = 0, end
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, np.array([low, high])).tolist()
            if token >> (len(self.planes) - 1 - level) & 1:
                low, high = self.zeros[level] + a, self.zeros[level] + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, token: int, end: int) -> int:
        """How often a token occurs before a position."""
        low, high = self._range(token, end)
        return high - low

    def occurrences(self, token: int, first: int = 0, count: int | None = None) -> np.ndarray:
        """The positions of a token, from its occurrence number `first` on, in ascending order."""
        low, high = self._range(token, self.size)
        at = np.arange(low + first, high if count is None else min(high, low + first + count))
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._places(level, bit, at - self.zeros[level] if bit else at)
        return at

    def select(self, token: int, k: int) -> int:
        """The position of the k-th occurrence of a token, from 0; an IndexError beyond the last."""
        found = self.occurrences(token, k, 1) if k >= 0 else ()
        if not len(found):
            raise IndexError(k)
        return int(found[0])
