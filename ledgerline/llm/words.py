"""Words of many texts at once, found and hashed with numpy on their UTF-8 bytes.

Both word definitions used here end words at ASCII bytes only, and no byte of a
multi-byte UTF-8 character is ASCII, so words can be found without decoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ``[^\x20\x09-\x0D]+``: everything between white space.
TOKENS = np.ones(256, bool)
TOKENS[[0x20, *range(0x09, 0x0E)]] = False
#: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``: digits, lower-case letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

#: Odd multipliers of the two polynomial hashes.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 20


@cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, modulo 2**64."""
    full = np.full(size, base, np.uint64)
    back = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    full[:1] = back[:1] = 1
    return np.cumprod(full), np.cumprod(back)


def _range_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, whatever the place it starts at."""
    size = 1 << int(len(values)).bit_length()
    powers, inverse = _powers(base, size) if size <= 4 * SLICE_BYTES else _powers.__wrapped__(base, size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return _mix((sums[end] - sums[start]) * inverse[start])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a few texts: ``start`` and ``end`` in ``data``; text ``i`` has words ``first[i]:first[i + 1]``.

    ``raw`` is ``data`` before lower-casing, and ``offsets`` says where each text begins and ends in it.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray, lower: bool = False):
        texts = pa.chunked_array([texts]).combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        raw = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        self.raw, self.offsets = raw, offsets
        self.data = LOWER[raw] if lower else raw
        inside = np.zeros(len(raw) + 1, bool)
        inside[:-1] = word_bytes[self.data]
        edge = inside.copy()
        edge[1:] &= ~inside[:-1]
        at = offsets[:-1][offsets[:-1] < len(raw)]
        edge[at] = inside[at]  # a text's first byte begins a word even if the text before ends in one
        self.start = np.flatnonzero(edge)
        stop = np.zeros(len(raw) + 1, bool)
        stop[1:] = inside[:-1] & ~inside[1:]
        stop[offsets] |= np.where(offsets > 0, inside[offsets - 1], False)
        self.end = np.flatnonzero(stop)
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, base: int = BASES[0], spelling: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, with each byte replaced by its entry in ``spelling`` if that is given."""
        data = self.data if spelling is None else spelling[self.data]
        return _range_hash(data.astype(np.uint64) + np.uint64(1), self.start, self.end, base)

    def windows(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words that lie in one text."""
        at = np.arange(max(0, len(self) - size + 1))
        return at[at + size <= self.first[1:][self.text[:len(at)]]]


def window_hashes(hashes: np.ndarray, start: np.ndarray, size: int, base: int = BASES[0]) -> np.ndarray:
    """A 64-bit hash of ``size`` word hashes from each ``start``."""
    return _range_hash(hashes, start, start + size, base)


def sliding_argmin(values: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` values the place of its smallest, the last one if several are equal."""
    best, span = np.arange(len(values)), 1
    while span < size:
        step = min(span, size - span)
        left, right = best[:len(best) - step], best[step:]
        best, span = np.where(values[right] <= values[left], right, left), span + step
    return best


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Whole rows again, in pieces of about ``size`` bytes of text, which bounds what numpy needs at once."""
    for batch in batches:
        lengths = np.array(pc.binary_length(batch.column(column)).fill_null(0), np.int64) + 64
        piece = np.cumsum(lengths) // size
        cuts = [0, *np.flatnonzero(np.diff(piece)) + 1, batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def lists(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Consecutive ``values`` as one list for each of ``counts``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
