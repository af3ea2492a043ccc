"""SimHash fingerprints of many feature lists at once.

A fingerprint bit is 1 where more than half of the features' hashes have it.
The bits of a hash are spread into eight counters per 64-bit word, so one
addition counts eight bits and a list's counts are sums over its rows.
"""

from __future__ import annotations

import numpy as np

#: Rows that one byte-wide counter can count, and rows summed at a time to stay in the CPU's cache.
COUNTER_LIMIT, BLOCK = 255, 8192

_byte = np.arange(256, dtype=np.uint64)
#: For each value of a byte, its eight bits in one byte each.
SPREAD = sum(((_byte >> np.uint64(bit)) & np.uint64(1)) << np.uint64(8 * bit) for bit in range(8))


def spread_bits(hashes: np.ndarray) -> np.ndarray:
    """One row of eight packed counters (64 bytes) for each 64-bit hash."""
    return SPREAD[np.ascontiguousarray(hashes, dtype="<u8").view(np.uint8)].reshape(-1, 8)


def pack_bits(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fingerprints from bit counts (n, 64): 1 where a bit is set in over half of the total."""
    ones = 2 * counts.astype(np.int64) > totals[:, None]
    return np.packbits(ones, axis=1, bitorder="little").view("<u8").ravel()


def simhash(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Fingerprint of each list, the lists lying one after the other in `hashes`; an empty list gives 0."""
    lengths = np.asarray(lengths, dtype=np.int64)
    result = np.zeros(len(lengths), dtype=np.uint64)
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return result
    sizes = lengths[filled]
    # Lists longer than a counter can hold are summed in pieces.
    pieces = -(-sizes // COUNTER_LIMIT)
    first_piece = np.cumsum(pieces) - pieces
    within = np.arange(pieces.sum()) - np.repeat(first_piece, pieces)
    starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + COUNTER_LIMIT * within
    counts = np.empty((len(starts), 64), dtype=np.uint8)
    ends = np.append(starts[1:], len(hashes))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, side="right")))
        rows = spread_bits(hashes[starts[at] : ends[to - 1]])
        counts[at:to] = np.add.reduceat(rows, starts[at:to] - starts[at], axis=0).view(np.uint8)
        at = to
    summed = counts if len(counts) == len(sizes) else np.add.reduceat(counts.astype(np.int64), first_piece, axis=0)
    result[filled] = pack_bits(summed, sizes)
    return result
