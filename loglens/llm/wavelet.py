"""A wavelet matrix: token ids as bit-planes that answer queries without decoding.

Plane by plane, from the highest bit down, ids are stored as one bit each and
then stably partitioned, zeros first.  With running counts of ones every 512
bits this gives the id at a position, the count of an id in a prefix and the
position of its k-th occurrence in a few steps per plane.
"""

from __future__ import annotations

import numpy as np

STRIDE = 512
HEADER = np.dtype([("length", "<u8"), ("planes", "<u8")])


def pack(ids: np.ndarray, planes: int) -> bytes:
    """``ids``, each below 2 ** ``planes``, as bytes: header, zeros per plane, then each plane's counts and bits."""
    ids = np.asarray(ids)
    if len(ids) and int(ids.max()) >> planes:
        raise ValueError(f"an id needs more than {planes} bits")
    x = ids.astype("u2" if planes <= 16 else "u4")
    zeros, body = [], []
    for bit in reversed(range(planes)):
        ones = (x & x.dtype.type(1 << bit)) != 0
        bits = np.packbits(ones, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (STRIDE // 8)))
        per_block = np.bitwise_count(bits.view("<u8")).reshape(-1, STRIDE // 64).sum(axis=1, dtype=np.uint32)
        body += [np.concatenate([[0], np.cumsum(per_block)]).astype("<u4").tobytes(), bits.tobytes()]
        # For scattered bits this takes half the time of indexing with the mask.
        low = x.compress(~ones)
        zeros.append(len(low))
        x = np.concatenate([low, x.compress(ones)])
    header = np.array([(len(ids), planes)], dtype=HEADER)
    return header.tobytes() + np.array(zeros, dtype="<u8").tobytes() + b"".join(body)


class WaveletMatrix:
    """Reads what ``pack`` wrote, straight from its bytes."""

    def __init__(self, data: bytes):
        self._length, self._planes = (int(v) for v in np.frombuffer(data, HEADER, 1)[0])
        at = HEADER.itemsize
        self._zeros = np.frombuffer(data, "<u8", self._planes, at).astype(int).tolist()
        at += 8 * self._planes
        blocks = -(-self._length // STRIDE)
        self._levels = []
        for _ in range(self._planes):
            counts = np.frombuffer(data, "<u4", blocks + 1, at)
            bits = np.frombuffer(data, np.uint8, blocks * STRIDE // 8, at + counts.nbytes)
            self._levels.append((counts, bits))
            at += counts.nbytes + bits.nbytes

    def __len__(self) -> int:
        return self._length

    def _ones_before(self, level: int, i: int) -> int:
        counts, bits = self._levels[level]
        block, rest = divmod(i, STRIDE)
        if not rest:
            return int(counts[block])
        part = bits[block * STRIDE // 8 : i // 8 + 1].copy()[: (i + 7) // 8 - block * STRIDE // 8]
        if i % 8:
            part[-1] &= (1 << i % 8) - 1
        return int(counts[block]) + int(np.bitwise_count(part).sum())

    def _steps(self):
        return zip(range(self._planes), reversed(range(self._planes)), strict=True)

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self._length:
            raise IndexError(i)
        token = 0
        for level, bit in self._steps():
            ones = self._ones_before(level, i)
            if self._levels[level][1][i // 8] >> i % 8 & 1:
                token |= 1 << bit
                i = self._zeros[level] + ones
            else:
                i -= ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last partition."""
        start = 0
        for level, bit in self._steps():
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            start, end = (self._zeros[level] + a, self._zeros[level] + b) if token >> bit & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end``."""
        if token >> self._planes:
            return 0
        start, stop = self._range(token, self._length if end is None else end)
        return stop - start

    def find(self, token: int, k: int = 0) -> int:
        """The position of occurrence ``k`` (from 0) of ``token``, or -1."""
        if k < 0 or k >= self.count(token):
            return -1
        i = self._range(token, 0)[0] + k
        for level, bit in reversed(list(self._steps())):
            one = token >> bit & 1
            i = self._select(level, one, i - self._zeros[level] if one else i)
        return i

    def _select(self, level: int, one: int, k: int) -> int:
        """The position of bit number ``k`` that equals ``one``."""
        counts, bits = self._levels[level]
        seen = counts if one else np.arange(len(counts)) * STRIDE - counts.astype(np.int64)
        block = int(np.searchsorted(seen, k, side="right")) - 1
        part = np.unpackbits(bits[block * STRIDE // 8 : (block + 1) * STRIDE // 8], bitorder="little")
        return block * STRIDE + int(np.flatnonzero(part == one)[k - int(seen[block])])

    def to_numpy(self) -> np.ndarray:
        """All ids, undoing the partitions from the last plane up."""
        x = np.zeros(self._length, dtype="u2" if self._planes <= 16 else "u4")
        for level, bit in reversed(list(self._steps())):
            ones = np.unpackbits(self._levels[level][1], count=self._length, bitorder="little").view(bool)
            up = np.empty_like(x)
            up[np.flatnonzero(~ones)] = x[: self._zeros[level]]
            up[np.flatnonzero(ones)] = x[self._zeros[level] :] | x.dtype.type(1 << bit)
            x = up
        return x
