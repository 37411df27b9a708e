"""Simple-8b: integers packed into 64-bit words, in blocks that can be decoded on their own.

A word holds a 4-bit selector and 60 bits of data: as many equal-width integers as fit. A value
of more than 60 bits is an escape: its word holds the value's place in a list of escaped values.
Blocks hold :data:`BLOCK` integers, and the offset of each block's first word is kept, so a reader
decodes all blocks at once, or only those it needs.
"""

from __future__ import annotations

import numpy as np

#: (integers per word, bits per integer) by selector; selector 0 is the escape.
SELECTORS = [
    (1, 60), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7),
    (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
]
COUNTS = np.array([n for n, _ in SELECTORS])
BLOCK = 512


def _choose(values: np.ndarray) -> np.ndarray:
    """For every position, the selector that packs the most integers from there on."""
    n = len(values)
    ends = np.minimum((np.arange(n) // BLOCK + 1) * BLOCK, n)
    choice = np.where(values >> np.uint64(60), 0, len(SELECTORS) - 1).astype(np.uint8)
    top = int(values.max())
    for selector in range(len(SELECTORS) - 2, 0, -1):
        count, bits = SELECTORS[selector]
        if top >> bits == 0:
            fits = np.ones(n, bool)
        else:
            wide = np.zeros(n + 1, np.int32)
            np.cumsum(values >> np.uint64(bits) != 0, out=wide[1:])
            fits = wide[np.minimum(np.arange(n) + count, ends)] == wide[:-1]
        choice[fits] = selector
    return choice


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, block offsets, escaped values)`` of unsigned integers below 2 to the power 64."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    choice = _choose(values)
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    starts = []
    while len(at):  # one word of every block that is not finished
        starts.append(at)
        at = at + COUNTS[choice[at]]
        keep = at < ends
        at, ends = at[keep], ends[keep]
    first = np.sort(np.concatenate(starts))
    selector = choice[first]
    words = selector.astype(np.uint64) << np.uint64(60)
    padded = np.append(values, np.zeros(60, np.uint64))
    for s in np.unique(selector).tolist():
        count, bits = SELECTORS[s]
        own = np.flatnonzero(selector == s)
        if s == 0:
            words[own] |= np.arange(len(own), dtype=np.uint64)
            continue
        places = first[own][:, None] + np.arange(count)
        data = np.where(places // BLOCK == first[own][:, None] // BLOCK, padded[places], np.uint64(0))
        words[own] |= np.bitwise_or.reduce(data << (np.arange(count, dtype=np.uint64) * np.uint64(bits)), axis=1)
    return words, np.searchsorted(first, np.arange(0, n, BLOCK)), values[first[selector == 0]]


def unpack(words: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` integers that :func:`pack` was given."""
    out = np.zeros(n + 60, np.uint64)
    if not n:
        return out[:0]
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    first = before - before[offsets][block] + block * BLOCK
    for s in np.unique(selector).tolist():
        count, bits = SELECTORS[s]
        own = np.flatnonzero(selector == s)
        if s == 0:
            out[first[own]] = escaped[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        places = first[own][:, None] + np.arange(count)
        data = words[own][:, None] >> (np.arange(count, dtype=np.uint64) * np.uint64(bits)) & np.uint64((1 << bits) - 1)
        inside = places // BLOCK == first[own][:, None] // BLOCK
        out[places[inside]] = data[inside]
    return out[:n]
