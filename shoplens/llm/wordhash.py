"""Words and rolling word hashes of many texts at once, in numpy.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Those six are single bytes in UTF-8, so
texts are cut on their bytes without decoding them.  All hashes are 64-bit
polynomials (Rabin-Karp) taken from prefix sums, scrambled at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; temporary arrays take some fifty times as much.
SLICE_BYTES = 1 << 20

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[9, 10, 11, 12, 13, 32]] = True

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
SECOND_WORD_BASE = 0xD6E8FEB86659FD93


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values so that equal ones stay equal and others look random."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.full(1 << max(10, (count - 1).bit_length()), base, dtype=np.uint64)
        known[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(known)
    return known[:count]


class SpanHasher:
    """Hashes any runs of one sequence of values; equal runs hash alike."""

    def __init__(self, values: np.ndarray, base: int) -> None:
        count = len(values) + 1
        self._sums = np.zeros(count, dtype=np.uint64)
        np.cumsum(values * _powers(base, count)[:-1], dtype=np.uint64, out=self._sums[1:])
        self._inverse = _powers(pow(base, -1, 1 << 64), count)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for every span."""
    return SpanHasher(values, base)(starts, ends)


@dataclass
class Words:
    """The words of some texts: byte spans, and where each text's words begin."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, BYTE_BASE)


def split_words(texts: pa.Array) -> Words:
    """Find the words of every text; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, dtype=np.uint8)
    bounds = bounds - bounds[0]
    inside = ~_BREAKS[data]
    begins, finishes = inside.copy(), inside.copy()
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    finishes[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, bounds, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into pieces of about ``limit`` bytes, a longer text alone; gives each piece's first row too."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def windows(word_hashes: np.ndarray, offsets: np.ndarray, length: int, base: int = WORD_BASE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words inside one text, and the texts' offsets in them."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(out[-1]) - np.repeat(out[:-1] - offsets[:-1], counts)
    return span_hashes(word_hashes, starts, starts + length, base), out
