"""Words of many texts at once, as 64-bit hashes, without a Python loop over words.

The UTF-8 bytes of a whole Arrow column are one NumPy array. A word is a longest run of
bytes other than the blank characters (space, tab, line breaks); the letters A-Z count as
a-z. Each word's hash is a polynomial over its bytes, read off running sums, so a chunk of
any number of words takes a fixed number of array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Parts words at everything but letters and digits; bytes of non-ASCII letters count as letters.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _BASE_INVERSE)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; kept for the next chunk."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Words:
    """The words of a run of texts: hash, byte range and text of each, in reading order.

    ``first[t]`` to ``first[t + 1]`` are the positions of text t's words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK):
        self.data, self.offsets = data, offsets
        n = len(data)
        solid = np.zeros(n + 2, bool)
        solid[1:-1] = ~blank[data]
        begins = np.zeros(n + 1, bool)
        begins[offsets] = True
        starts = solid[1:] & (~solid[:-1] | begins)
        self.starts = np.flatnonzero(starts[:n])
        self.ends = np.flatnonzero(solid[:-1] & (~solid[1:] | begins))
        self.first = np.searchsorted(self.starts, offsets)

    @property
    def hashes(self) -> np.ndarray:
        return self.spans(self.starts, self.ends)

    @property
    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.first))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value per word (a column each) over every text."""
        sums = np.zeros((len(values) + 1, *values.shape[1:]))
        np.cumsum(values, axis=0, out=sums[1:])
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def byte_totals(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of every text are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def _sums(self) -> np.ndarray:
        if not hasattr(self, "_running"):
            self._running = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _powers_of(_BASE, len(self.data)), out=self._running[1:])
        return self._running

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges (equal bytes, whatever their place, hash alike)."""
        sums = self._sums()
        return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(sums))[starts])


def text_chunks(column: pa.Array, blank: np.ndarray = BLANK, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) over an Arrow text column; null texts count as empty.

    ``blank`` says which bytes part words. Chunks hold about ``chunk_bytes``, and one whole text at least.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, end, Words(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], blank)
        row = end


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` neighbouring words; fewer words give one shingle, none gives none."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    out = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        out = mix(out) + hashes[k : len(hashes) - width + 1 + k]
    return mix(out)
