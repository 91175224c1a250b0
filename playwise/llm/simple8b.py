"""Simple-8b coding of integers: as many values per 64-bit word as their size allows.

The top four bits of a word (the selector) say how many values it holds and how
wide they are. A value too wide for any selector leaves an escape: its word holds
the value's place in a list that follows the words. Both directions work on whole
arrays; only the walk from one word's first value to the next is a loop.
"""

from __future__ import annotations

import numpy as np

# (values per word, bits per value) by selector; the last selector is the escape.
PACKINGS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
            (3, 20), (2, 30), (1, 60))
ESCAPE = 15
COUNTS = np.array([c for c, _ in PACKINGS] + [1, 1])
LONGEST = 60


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, escaped values) of an array of uint64 values."""
    values = values.astype("<u8")
    n = len(values)
    if n == 0:
        return np.zeros(0, "<u8"), np.zeros(0, "<u8")
    padded = np.concatenate([values, np.zeros(LONGEST, "<u8")])
    widest = int(values.max())
    choice = np.full(n, ESCAPE, np.uint8)
    for selector in range(len(PACKINGS) - 1, -1, -1):
        count, bits = PACKINGS[selector]
        if widest >> bits == 0:
            choice[:] = selector
            continue
        wide = np.concatenate([[0], np.cumsum(padded >= np.uint64(1 << bits), dtype=np.int32)])
        choice[wide[count:count + n] == wide[:n]] = selector
    step = COUNTS[choice].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts)
    selectors = choice[starts]
    words = selectors.astype("<u8") << np.uint64(60)
    for selector, (count, bits) in enumerate(PACKINGS):
        chosen = np.flatnonzero(selectors == selector)
        for k in range(count if len(chosen) else 0):
            words[chosen] |= padded[starts[chosen] + k] << np.uint64(k * bits)
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype="<u8")
    return words, padded[starts[escaped]]


def decode(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``encode`` turned into ``words`` and ``escaped``."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    out = np.zeros(n + LONGEST, "<u8")
    payload = words & np.uint64((1 << 60) - 1)
    for selector, (count, bits) in enumerate(PACKINGS):
        chosen = np.flatnonzero(selectors == selector)
        for k in range(count if len(chosen) else 0):
            out[starts[chosen] + k] = (payload[chosen] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    chosen = np.flatnonzero(selectors == ESCAPE)
    out[starts[chosen]] = escaped[payload[chosen].astype(np.int64)]
    return out[:n]
