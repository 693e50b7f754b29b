"""Simple-8b coding: as many small integers as fit share one 64-bit word.

The upper 4 bits of a word are its selector, the lower 60 its payload: ``n``
integers of ``60 // n`` bits each, first integer lowest.  An integer of more
than 60 bits takes two words: an escape with its upper bits, then the rest.
Offsets of every 256th word let a reader decode any stretch by itself.
"""

from __future__ import annotations

import numpy as np

#: Integers in a word, by selector.  Selector 0 is the escape: it adds its payload, shifted by 60 bits, to the next integer.
PER_WORD = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_WORDS = 256
_PAYLOAD = np.uint64((1 << 60) - 1)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of ``values`` (unsigned 64-bit) and the number of values before each block of words."""
    high, low = values >> np.uint64(60), values & _PAYLOAD
    starts, selectors = _layout(low, high > 0)
    words = np.zeros(len(starts), dtype=np.uint64)
    padded = np.concatenate((low, np.zeros(PER_WORD[-1], dtype=np.uint64)))
    for selector in np.unique(selectors).tolist():
        mine = selectors == selector
        count = int(PER_WORD[selector])
        word = np.full(int(mine.sum()), selector << 60, dtype=np.uint64)
        for place in range(count):
            word |= padded[starts[mine] + place] << np.uint64(place * (60 // count))
        words[mine] = word
    if high.any():
        escaped = np.flatnonzero(high[np.minimum(starts, len(high) - 1)])
        words = np.insert(words, escaped, high[starts[escaped]])
        starts = np.insert(starts, escaped, starts[escaped])
    return words, starts[::BLOCK_WORDS]


def _layout(low: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and its selector: greedily the most integers that fit; ``alone`` ones get their own word."""
    # Bits of each integer; frexp is exact up to 2**53 and may only round up beyond.
    width = np.frexp(low.astype(np.float64))[1].astype(np.uint8)
    width[width > 60] = 60
    width[alone] = 60
    widest = {1: np.concatenate((width, np.zeros(PER_WORD[-1], dtype=np.uint8)))}
    best = np.ones(len(low), dtype=np.uint8)
    for selector in range(2, len(PER_WORD)):
        count, shorter = int(PER_WORD[selector]), int(PER_WORD[selector - 1])
        # The rest of the window is itself a window that is already known.
        shift = count - shorter
        known = widest[shorter]
        widest[count] = np.maximum(known, np.concatenate((known[shift:], np.zeros(shift, dtype=np.uint8))))
        best[widest[count][: len(low)] <= 60 // count] = selector
    steps, at, starts = PER_WORD[best].tolist(), 0, []
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    return starts, best[starts] if len(starts) else starts


def unpack(words: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` integers of ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    held = PER_WORD[selectors]
    starts = np.cumsum(held) - held
    values = np.zeros(int(held.sum()), dtype=np.uint64)
    for selector in np.unique(selectors[selectors > 0]).tolist():
        mine = selectors == selector
        bits = 60 // int(PER_WORD[selector])
        for place in range(int(PER_WORD[selector])):
            values[starts[mine] + place] = (words[mine] >> np.uint64(place * bits)) & np.uint64((1 << bits) - 1)
    escapes = selectors == 0
    values[starts[escapes]] |= (words[escapes] & _PAYLOAD) << np.uint64(60)
    return values[:count]


def unpack_range(words: np.ndarray, block_starts: np.ndarray, start: int, count: int) -> np.ndarray:
    """Integers ``start`` to ``start + count``, decoding only the blocks that hold them."""
    first = int(np.searchsorted(block_starts, start, side="right")) - 1
    last = int(np.searchsorted(block_starts, start + count, side="left"))
    # A block may begin with the integer whose escape ended the block before.
    first -= int(first > 0 and words[first * BLOCK_WORDS - 1] >> np.uint64(60) == 0)
    skipped = start - int(block_starts[first])
    return unpack(words[first * BLOCK_WORDS : last * BLOCK_WORDS], skipped + count)[skipped:]
