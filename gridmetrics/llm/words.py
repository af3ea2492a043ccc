"""Words of many texts as 64-bit hashes, whole batches at a time."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np

#: ASCII punctuation is dropped, so "end." and "end" are the same word.
PUNCTUATION = string.punctuation.encode()
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\f"))
#: Characters of texts worked on at a time; this bounds the memory.
CHARACTERS_AT_ONCE = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)


def normalise(text: str | None) -> bytes:
    """Lower case without ASCII punctuation; a null text is an empty one."""
    return text.lower().encode().translate(None, PUNCTUATION) if text else b""


def portions(lengths: Sequence[int], most: int = CHARACTERS_AT_ONCE) -> Iterator[slice]:
    """Slices of successive items whose lengths add up to `most` at most, or of one longer item."""
    at = total = 0
    for k, length in enumerate(lengths):
        if k > at and total + length > most:
            yield slice(at, k)
            at, total = k, 0
        total += length
    if len(lengths):
        yield slice(at, len(lengths))


def list_hashes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash for each list of numbers, the lists lying one after the other in `values`; none is empty."""
    if not len(lengths):
        return np.empty(0, dtype=np.uint64)
    firsts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), _MIX))
    sums = np.add.reduceat(values * powers[np.arange(len(values)) - np.repeat(firsts, lengths)], firsts)
    sums = (sums ^ (sums >> np.uint64(32))) * _MIX
    return sums ^ (sums >> np.uint64(29))


class Words:
    """Hashes of all words of some texts, with the line that each word is in.

    Lines are counted through all texts; `first_line` has the first one of each
    text, `bounds` the first word of each text and the end of the last, and
    `sizes` the bytes of each word.
    """

    def __init__(self, texts: Sequence[str | None]) -> None:
        parts = [normalise(text) + b"\n" for text in texts]
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        inside = ~WHITE_SPACE[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.sizes = edges[1::2] - edges[::2]
        self.hashes = list_hashes(_BYTES[data[inside]], self.sizes)
        breaks = np.flatnonzero(data == ord("\n"))
        starts = np.cumsum([0, *map(len, parts)])
        self.line = np.searchsorted(breaks, edges[::2])
        self.first_line = np.searchsorted(breaks, starts[:-1])
        self.bounds = np.searchsorted(edges[::2], starts)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` successive words."""
    n = max(0, len(words) - length + 1)
    combined = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        combined = (combined ^ (combined >> np.uint64(29))) * _MIX + words[k : k + n]
    return combined
