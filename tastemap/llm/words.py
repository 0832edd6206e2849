"""Words of whole texts as NumPy arrays: byte spans and 64-bit fingerprints.

Texts are taken as the UTF-8 buffer of an Arrow column, so a block of documents is cut into
words with a few vectorised passes. Equal words have equal fingerprints in every task and
every run; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time: bounds the temporary arrays, also inside one very long text.
HASH_BLOCK = 1 << 20

#: Which bytes belong to words: all but space and \t \n \v \f \r.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Which bytes belong to words: ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[0x41:0x5B] = _CODES[0x61:0x7B]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, HASH_BLOCK), _powers(_INVERSE, HASH_BLOCK)


class Words:
    """The words of a block of texts.

    ``start`` and ``end`` are byte positions in ``data``, ``code`` the fingerprints, and
    words ``first[i]`` to ``first[i + 1]`` are those of text ``i``.
    """

    def __init__(self, texts: pa.Array, members: np.ndarray, lower: bool):
        self.data, self.bounds = text_bytes(texts)
        inside = members[self.data]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        filled = self.bounds[:-1][self.bounds[1:] > self.bounds[:-1]]
        before[filled] = False
        self.start = np.flatnonzero(inside & ~before)
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        after[filled[1:] - 1] = False
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, self.bounds)
        self.lower = lower
        self.code = self.fingerprints(self.start, self.end)

    def fingerprints(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the bytes from ``start`` to ``end``, both in ascending order."""
        codes = _LOWER_CODES if self.lower else _CODES
        out, at = np.empty(len(start), np.uint64), 0
        while at < len(out):
            low = start[at]
            to = max(at + 1, int(np.searchsorted(end, low + HASH_BLOCK - 1, "right")))
            n = int(end[to - 1] - low)
            up, down = (_UP, _DOWN) if n < HASH_BLOCK else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
            total = np.zeros(n + 1, np.uint64)
            np.cumsum(codes[self.data[low:low + n]] * up[:n], out=total[1:])
            begin = start[at:to] - low
            out[at:to] = mix((total[end[at:to] - low] - total[begin]) * down[begin])
            at = to
        return out

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def bytes_of(self, start: np.ndarray, end: np.ndarray) -> bytes:
        """The given words joined by one space each."""
        data = self.data.tobytes() if len(start) > 1000 else self.data
        return b" ".join([bytes(data[a:b]) for a, b in zip(start.tolist(), end.tolist())])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each begins; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def windows(code: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of every run of ``n`` consecutive codes, by the run's first position."""
    size = max(0, len(code) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total *= _BASE
        total += code[k:k + size]
    return mix(total)


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``n`` from one of ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, np.minimum(starts + n, size), 1)
    return np.cumsum(edges[:-1]) > 0


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each slice hold at most ``most`` bytes, or one text."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch[column])[1])
        begin, total = 0, 0
        for k, size in enumerate(sizes.tolist()):
            if total and total + size > most:
                yield batch.slice(begin, k - begin)
                begin, total = k, 0
            total += size
        if begin < batch.num_rows:
            yield batch.slice(begin)
