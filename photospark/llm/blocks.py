"""Block signatures of sets: which sets can reach a Jaccard similarity at all.

Two sets a and b with similarity t or more differ in at most
``(1 - t) / (1 + t) * (|a| + |b|)`` elements. If the hash range is cut into
more blocks than that, at least one block has the same elements in both sets.
So sets that agree in no block can be discarded by their sizes alone, and no
similar pair is lost. This also holds after the same elements have been left
out of both sets, which keeps very frequent elements from making unlike sets
agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from photospark.llm.words import mix

#: Blocks per element that a pair may differ in. Above 1 so that a set still
#: has enough filled blocks although some stay empty by chance.
BLOCKS_PER_DIFFERENCE = 1.3
#: Bytes of sketches that are compared at a time.
SKETCH_BYTES = 1 << 20


def size_levels(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower size edges of the levels, and how many elements a pair of each level may differ in.

    Sets that are similar to ``percent`` lie in the same level or in
    neighbouring ones. A pair agrees in the level of its larger set at least.
    """
    edges = [1]
    while edges[-1] <= largest or len(edges) < 3:
        edges.append(edges[-1] * 100 // percent + 1)
    edges.append(edges[-1] * 100 // percent + 1)
    edges = np.array(edges, dtype=np.int64)
    return edges, (100 - percent) * 2 * (edges[1:] - 1) // (100 + percent)


def sorted_sets(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each group of ``values`` sorted and without repeats, and the new first positions."""
    for k in range(len(first) - 1):
        values[first[k]:first[k + 1]].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[first[first < len(values)]] = True
    return select(values, first, keep)


def select(values: np.ndarray, first: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The marked values of each group, and the new first positions."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(keep, out=total[1:])
    return values[keep], total[first]


def _level_blocks(values, first, level, differ, salt):
    """(set, signature) of the filled blocks, and which sets have too few of them."""
    blocks = (differ[level] * BLOCKS_PER_DIFFERENCE).astype(np.int64) + 1
    of = np.repeat(np.arange(len(level)), np.diff(first))
    block = ((values >> np.uint64(32)) * blocks[of].astype(np.uint64)) >> np.uint64(32)
    new = np.ones(len(values), dtype=bool)
    new[1:] = (of[1:] != of[:-1]) | (block[1:] != block[:-1])
    at = np.flatnonzero(new)
    owner, block = of[at], block[at]
    content = np.add.reduceat(mix(values), at) if len(at) else np.zeros(0, np.uint64)
    place = (level[owner].astype(np.uint64) << np.uint64(40)) + block + np.uint64(salt << 60)
    filled = np.bincount(owner, minlength=len(level))
    # The first blocks are enough: one more than a similar set can differ in.
    rank = np.arange(len(owner)) - (np.cumsum(filled) - filled)[owner]
    enough = rank <= differ[level][owner]
    return owner[enough], mix(content ^ mix(place))[enough], filled <= differ[level]


def block_signatures(values: np.ndarray, first: np.ndarray, percent: int,
                     frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set index, signature) for the blocks of many non-empty sets of 64-bit hashes.

    ``values[first[k]:first[k + 1]]`` is set k, sorted and without repeats.
    Any two sets similar to ``percent`` share a signature. Elements whose first
    32 bits are in ``frequent`` (sorted) are left out. A set that has too few
    filled blocks without them also gives signatures of all its elements. If even
    these are too few, it gives its smallest elements: so many that a similar set
    can't lack them all.
    """
    sizes = np.diff(first)
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    edges, differ = size_levels(percent, int(sizes.max()))
    own = np.searchsorted(edges, sizes, side="right") - 1
    head = (values >> np.uint64(32)).astype(np.uint32)
    at = np.minimum(np.searchsorted(frequent, head), max(len(frequent) - 1, 0))
    rare = frequent[at] != head if len(frequent) else np.ones(len(values), bool)
    rare_values, rare_first = select(values, first, rare)
    owners, signatures = [], []
    for step in (0, 1):
        owner, signature, few = _level_blocks(rare_values, rare_first, own + step, differ, 0)
        owners.append(owner)
        signatures.append(signature)
        if few.any():
            again = np.flatnonzero(few)
            part, part_first = select(values, first, np.repeat(few, sizes))
            part_first = np.append(part_first[:-1][few], part_first[-1])
            level = own[again] + step
            owner, signature, few = _level_blocks(part, part_first, level, differ, 1)
            count = np.diff(part_first)
            wanted = np.where(few, count - (percent * count + 99) // 100 + 1, 0)
            of = np.repeat(np.arange(len(again)), count)
            smallest = np.arange(len(part)) - part_first[of] < wanted[of]
            owners += [again[owner], again[of[smallest]]]
            signatures += [signature, mix(part[smallest] ^ mix(level[of[smallest]].astype(np.uint64) + np.uint64(3 << 60)))]
    return np.concatenate(owners), np.concatenate(signatures)


def sketches(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each set, a string of bits in which every element has flipped one.

    There are at least as many bits as elements, and a power of two of them, so
    that a longer string can be folded to the length of a shorter one. Two strings
    never differ in more bits than their sets do in elements.
    """
    sizes = np.diff(first)
    bits = np.where(sizes > 0, 1 << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64), 0)
    start = np.concatenate([[0], np.cumsum(bits)])
    of = np.repeat(np.arange(len(sizes)), sizes)
    place = start[of] + (values & (bits[of] - 1).astype(np.uint64)).astype(np.int64)
    flipped = (np.bincount(place, minlength=start[-1]) & 1).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer((start // 8).astype(np.int32)), pa.py_buffer(np.packbits(flipped, bitorder="little"))])


def may_be_similar(size_a: np.ndarray, size_b: np.ndarray, a: pa.Array, b: pa.Array, percent: int) -> np.ndarray:
    """Which pairs of sets can be similar to ``percent``, by their sizes and sketches; no similar pair is left out."""
    most = (100 - percent) * (size_a + size_b) // (100 + percent)
    good = np.abs(size_a - size_b) <= most
    strings = []
    for column in (a, b):
        at = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1]
        strings.append((np.frombuffer(column.buffers()[2], dtype=np.uint8), at[:-1].astype(np.int64), np.diff(at)))
    (data_a, at_a, length_a), (data_b, at_b, length_b) = strings
    left = np.flatnonzero(good)
    for long_a, long_b in np.unique(np.stack([length_a[left], length_b[left]], 1), axis=0):
        rows = left[(length_a[left] == long_a) & (length_b[left] == long_b)]
        short = min(long_a, long_b)
        step = max(1, SKETCH_BYTES // max(long_a, long_b))
        for some in (rows[k:k + step] for k in range(0, len(rows), step)):
            folded = [np.bitwise_xor.reduce(data[at[some][:, None] + np.arange(length)].reshape(len(some), -1, short), axis=1)
                      for data, at, length in ((data_a, at_a, long_a), (data_b, at_b, long_b))]
            good[some] = np.bitwise_count(folded[0] ^ folded[1]).sum(axis=1, dtype=np.int64) <= most[some]
    return good
