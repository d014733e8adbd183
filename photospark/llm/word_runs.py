"""CRC-32 of all short runs of words in whole text columns, without building the runs.

The CRC-32 of two byte strings in a row follows from those of both and the
length of the second. So each word is read once, and the sums of its runs are
put together with a few table look-ups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

from photospark.llm.words import NOT_LETTERS, text_slices

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Lengths with a table of their own; longer ones are put together from powers of two.
SHORT = 64


def _byte_table() -> np.ndarray:
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, value >> 1 ^ np.uint32(0xEDB88320), value >> 1)
    return value


_STEP = _byte_table()


def _shift_by(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """``table`` tells for each of the four bytes of a sum what becomes of it."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Shifts by 0 to SHORT - 1 bytes, and by SHORT times 1, 2, 4, ... bytes."""
    now = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    short = []
    for _ in range(SHORT):
        short.append(now)
        now = _STEP[now & 255] ^ now >> 8
    powers = [now]
    while len(powers) < 40:
        powers.append(_shift_by(powers[-1], powers[-1]))
    return np.array(short), powers


_SHORT, _POWERS = _tables()
_FLAT = np.ascontiguousarray(_SHORT.transpose(1, 0, 2)).reshape(4, -1)


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What each sum becomes in front of ``length`` more bytes, before theirs is added by exclusive or."""
    row = (length % SHORT).astype(np.uint32) << 8
    out = _FLAT[0][row | crc & 255] ^ _FLAT[1][row | crc >> 8 & 255] ^ _FLAT[2][row | crc >> 16 & 255] ^ _FLAT[3][row | crc >> 24]
    more = length // SHORT
    at = np.flatnonzero(more)
    for table in _POWERS:
        if not len(at):
            break
        odd = at[more[at] & 1 == 1]
        out[odd] = _shift_by(table, out[odd])
        more[at] >>= 1
        at = at[more[at] > 0]
    return out


def word_sums(data: np.ndarray, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[starts[i]:starts[i] + length[i]]`` for all i."""
    order = np.argsort(-np.minimum(length, SHORT + 1), kind="stable")
    at, size = starts[order], length[order]
    crc = np.full(len(at), 0xFFFFFFFF, dtype=np.uint32)
    long = int(np.count_nonzero(size > SHORT))
    active = np.searchsorted(-size[long:], -np.arange(SHORT), side="left") + long
    for step, n in enumerate(active.tolist()):
        if n == long:
            break
        crc[long:n] = _STEP[(crc[long:n] ^ data[at[long:n] + step]) & 255] ^ crc[long:n] >> 8
    crc ^= np.uint32(0xFFFFFFFF)
    for k in range(long):
        crc[k] = zlib.crc32(data[at[k]:at[k] + size[k]])
    out = np.empty_like(crc)
    out[order] = crc
    return out


def run_sums(texts, longest: int = 3) -> Iterator[tuple[int, int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """(first row, row after the last, words per row, runs) for slices of a text column.

    Words are runs of ASCII letters, digits and all characters outside ASCII,
    with A-Z in lower case. ``runs`` has for 1 up to ``longest`` words the
    CRC-32 of each run, its words joined by one space, and where each row's
    runs start (one entry more than there are rows).
    """
    for low, high, words in text_slices(texts, NOT_LETTERS):
        data, first = _LOWER[words.data], words.first
        length = words.ends - words.starts
        own = word_sums(data, words.starts, length)
        after_space = shifted(np.full(len(own), zlib.crc32(b" "), np.uint32), length) ^ own
        counts, runs, now = np.diff(first), [(own, first)], own
        for n in range(1, longest):
            # Runs of n + 1 words that start at each word; those that leave their text are dropped.
            now = shifted(now[:len(own) - n], length[n:] + 1) ^ after_space[n:] if len(own) > n else own[:0]
            keep = np.ones(len(own), dtype=bool)
            for k in range(n):
                ends = first[1:] - 1 - k
                keep[ends[ends >= first[:-1]]] = False
            runs.append((now[keep[:len(now)]], np.concatenate([[0], np.cumsum(np.maximum(counts - n, 0))])))
        yield low, high, counts, runs
