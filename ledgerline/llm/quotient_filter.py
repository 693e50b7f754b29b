"""Counting quotient filters: sorted, lossless counters of whole numbers in little space.

Numbers are permuted by a function that can be undone, which spreads them
evenly.  The leading bits of a permuted number, its quotient, are stored only as
how many numbers share them; the full remainder is kept, so nothing is lost.
Filters hold their numbers in order and are merged like sorted lists.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_FACTOR = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class Permutation:
    """A one-to-one map of the numbers below ``2 ** bits`` (63 at most)."""

    bits: int

    def apply(self, numbers: np.ndarray) -> np.ndarray:
        return self._mix(numbers.astype(np.uint64), _FACTOR)

    def undo(self, numbers: np.ndarray) -> np.ndarray:
        return self._mix(numbers, pow(_FACTOR, -1, 2**self.bits))

    def _mix(self, numbers: np.ndarray, factor: int) -> np.ndarray:
        # The same steps both ways: a shift by half the bits or more undoes itself, and each factor has an inverse.
        mask, half = np.uint64(2**self.bits - 1), np.uint64((self.bits + 1) // 2)
        factor = np.uint64(factor % 2**self.bits)
        numbers = (numbers * factor) & mask
        return ((numbers ^ (numbers >> half)) * factor) & mask


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in as many bytes each as the largest needs; all lowest bytes come first, then the next ones."""
    width = (int(numbers.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(numbers.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + planes.T.tobytes()


def unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.zeros((count, 8), dtype=np.uint8)
    planes[:, : packed[0]] = np.frombuffer(packed, dtype=np.uint8, offset=1).reshape(packed[0], count).T
    return planes.view("<u8").reshape(count)


def quotient_bits(size: int, bits: int) -> int:
    """So many leading bits that about one number has each quotient."""
    return min(max(size, 1).bit_length(), bits)


def store(numbers: np.ndarray, counts: np.ndarray, bits: int) -> tuple[int, bytes, bytes, bytes]:
    """A filter of sorted distinct permuted numbers below ``2 ** bits``: its size, quotients, remainders and counts."""
    rest = np.uint64(bits - quotient_bits(len(numbers), bits))
    shared = np.bincount((numbers >> rest).astype(np.int64), minlength=2 ** quotient_bits(len(numbers), bits))
    return len(numbers), pack(shared), pack(numbers & np.uint64(2 ** int(rest) - 1)), pack(counts)


def load(size: int, quotients: bytes, remainders: bytes, counts: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted permuted numbers of a filter, and how often each was counted."""
    leading = quotient_bits(size, bits)
    shared = unpack(quotients, 2**leading).astype(np.int64)
    numbers = np.repeat(np.arange(2**leading, dtype=np.uint64), shared) << np.uint64(bits - leading)
    return numbers | unpack(remainders, size), unpack(counts, size)


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of sorted filters."""
    numbers, counts = (np.concatenate(parts) for parts in zip(*filters, strict=True))
    # A stable sort finds the filters' sorted runs and merges them.
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    starts = np.flatnonzero(np.concatenate(([True], numbers[1:] != numbers[:-1]))) if len(numbers) else np.empty(0, np.int64)
    return numbers[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts
