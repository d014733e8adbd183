"""Vectorised words and word shingles of whole Arrow text columns.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). The
functions work on the UTF-8 bytes of many texts at once, so that the cost is a
few NumPy passes over the bytes instead of Python work per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The same definition as a regular expression, for Spark SQL and Java.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Texts are worked on in slices of about this many bytes (one longer text is a
#: slice of its own), which bounds the memory of the temporary arrays.
SLICE_BYTES = 1 << 19

#: White space, and everything in ASCII but letters and digits.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTERS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_BYTE = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


@dataclass
class Words:
    """The words of consecutive texts: ``data[starts[i]:ends[i]]`` is word i.

    ``first`` has one entry more than there are texts: the words of text k are
    ``first[k]`` up to ``first[k + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes, A-Z taken as a-z if ``lower``."""
        n = len(self.data)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.take(_BYTE_LOWER if lower else _BYTE, self.data, mode="clip", out=total[1:])
        total[1:] *= _power("up", n)
        np.cumsum(total, out=total)
        return mix((total[self.ends] - total[self.starts]) * _power("down", n + 1)[self.starts])


def text_slices(column: pa.Array | pa.ChunkedArray,
                spaces: np.ndarray = SPACES, size: int | None = None,
                cuts: Callable[[np.ndarray], np.ndarray | None] | None = None) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, their words) for slices of a text column; a null text has no words.

    ``spaces`` tells for each byte whether it separates words, ``size`` is the
    number of bytes in a slice. ``cuts`` may mark bytes that start a new word
    although no space is before them.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    base, size = 0, size or SLICE_BYTES
    for chunk in chunks:
        if len(chunk):
            chunk = chunk.cast(pa.large_string()).fill_null("")
            offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
            raw = chunk.buffers()[2]
            data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
            low = 0
            while low < len(chunk):
                high = int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1
                high = min(max(high, low + 1), len(chunk))
                yield base + low, base + high, _split(
                    data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], spaces, cuts)
                low = high
        base += len(chunk)


def _split(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray, cuts=None) -> Words:
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.take(~spaces, data, mode="clip", out=inside[1:-1])
    edge = np.zeros(len(data) + 1, dtype=bool)
    marks = cuts(data) if cuts else None
    if marks is not None:
        edge[:-1] = marks
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and each text's first run as ``Words.first``.

    A text with fewer words, but at least one, has its whole word sequence as
    its only run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.zeros(len(first), dtype=np.int64)
    np.cumsum(runs, out=begin[1:])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    left = np.repeat(counts, runs) if (counts < width).any() else None
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, dtype=np.uint64)])
    for k in range(width):
        word = padded[at + k]
        if left is not None:
            word = np.where(left > k, word, np.uint64(0))
        out = out * np.uint64(_BASE) + word
    return mix(out), begin
