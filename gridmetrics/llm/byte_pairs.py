"""Byte-level BPE encoding and decoding with the merge ranks of a public vocabulary.

Texts are split into pieces, mostly words. New pieces of the same length are
merged together, one step in all of them at a time. Long ones are merged alone:
pairs of neighbouring tokens wait in one bucket per merge rank. A two-level
bitmap tells which buckets are filled, so the lowest rank is found by looking
for the first set bit twice, whatever the length of the text. Tokens are a
linked list. A pair whose tokens have been merged meanwhile stays in its bucket
and is skipped when its turn comes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.tables import read_texts
from gridmetrics.llm.words import portions

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How a text is split before merging; \p{White_Space} is what the vocabulary's own library takes for white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Encoded pieces kept in memory, before those of the next portion of texts come in and older ones go.
CACHED_PIECES = 100_000
#: Pieces up to this length in bytes are merged together.
SHORT_BYTES = 40
#: Stands for the rank of a pair that the vocabulary doesn't have.
NO_RANK = np.iinfo(np.int32).max
GROUP_BITS = 8
GROUP_MASK = (1 << GROUP_BITS) - 1


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair of lowest rank is merged, the leftmost first, until none is left.

    The queue's two ends stand in the loop itself: calls would cost more than their work.
    """
    if piece in ranks:
        return [ranks[piece]]
    n, get = len(piece), ranks.get
    # ends[i]: where the token that begins at i ends; before[i]: where the token before it begins.
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pairs: list[int | None] = [None] * (n + 1)
    # Positions by rank, the filled buckets of each group of ranks, and the groups that have any.
    buckets: dict[int, list[int]] = {}
    filled: dict[int, int] = {}
    groups = 0
    changed = range(n - 1)
    while True:
        for i in changed:
            right = ends[i]
            pairs[i] = rank = get(piece[i : ends[right]]) if right < n else None
            if rank is None:
                continue
            if bucket := buckets.get(rank):
                heappush(bucket, i)
                continue
            buckets[rank] = [i]
            group = rank >> GROUP_BITS
            filled[group] = filled.get(group, 0) | 1 << (rank & GROUP_MASK)
            groups |= 1 << group
        rank = None
        while groups:
            group = (groups & -groups).bit_length() - 1
            waiting = filled[group]
            rank = group << GROUP_BITS | (waiting & -waiting).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                filled[group] = waiting = waiting & (waiting - 1)
                if not waiting:
                    groups &= groups - 1
            if pairs[i] == rank:
                break
            rank = None
        if rank is None:
            break
        right = ends[i]
        pairs[right] = None
        ends[i] = end = ends[right]
        if end < n:
            before[end] = i
        left = before[i]
        changed = (i, left) if left >= 0 else (i,)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return ids


class Pairs:
    """Ranks of all pairs of tokens that make up another token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        found = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        # the last one is larger than any pair, so that each search ends at an entry
        self.keys = np.array([*sorted(found), np.iinfo(np.int64).max])
        self.ranks = np.array([*(found[key] for key in self.keys[:-1].tolist()), NO_RANK], dtype=np.int32)
        self.bytes = np.array([ranks[bytes([k])] for k in range(256)], dtype=np.int32)
        self.first = self.find(self.bytes[:, None], self.bytes[None, :])

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def merge(self, pieces: bytes, count: int) -> Iterator[tuple[list[int], list[bytes]]]:
        """Numbers and ids (four bytes each) of `count` pieces that have the same length and lie one after the other.

        Each step merges one pair in every piece, so all keep the same number of tokens until they are done.
        """
        data = np.frombuffer(pieces, dtype=np.uint8).reshape(count, -1)
        ids, ranks, numbers = self.bytes[data], self.first[data[:, :-1], data[:, 1:]], np.arange(count)
        while len(numbers):
            width = ids.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(numbers), dtype=np.int64)
            lowest = ranks[np.arange(len(numbers)), at] if width > 1 else np.full(len(numbers), NO_RANK)
            done = lowest == NO_RANK
            yield numbers[done].tolist(), np.ascontiguousarray(ids[done], dtype="<u4").view(f"V{4 * width}").ravel().tolist()
            ids, ranks, numbers, at, lowest = (values[~done] for values in (ids, ranks, numbers, at, lowest))
            if not len(numbers):
                return
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(len(numbers), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(numbers), width - 2)
            rows = np.arange(len(numbers))
            ids[rows, at] = lowest
            for first in (at - 1, at):
                inside = (first >= 0) & (first < width - 2)
                own, k = rows[inside], first[inside]
                ranks[own, k] = self.find(ids[own, k], ids[own, k + 1])


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec(dict):
    """Text to ids (little-endian, four bytes each) and back; as a dict, the ids of pieces seen lately."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.pairs = Pairs(ranks)
        self.older: dict[str, bytes] = {}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(SPLIT).findall

    def __missing__(self, piece: str) -> bytes:
        """Long pieces are merged when their turn comes, and not kept."""
        merged = merge(piece.encode(), self.ranks)
        return struct.pack(f"<{len(merged)}I", *merged)

    def learn(self, pieces: set[str]) -> None:
        """Makes sure that the ids of all short ones among some pieces are known."""
        if len(self) >= CACHED_PIECES:
            # pieces still in use come back from here; the others go at the next turn
            self.older = dict(self)
            self.clear()
        new = pieces.difference(self)
        seen = new.intersection(self.older)
        self.update(zip(seen, map(self.older.__getitem__, seen)))
        by_length: list[list[str]] = [[] for _ in range(SHORT_BYTES + 1)]
        for piece in new.difference(seen):
            data = piece.encode()
            if data in self.ranks:
                self[piece] = struct.pack("<I", self.ranks[data])
            elif len(data) <= SHORT_BYTES:
                by_length[len(data)].append(piece)
        for same in filter(None, by_length):
            for numbers, ids in self.pairs.merge("".join(same).encode(), len(same)):
                self.update(zip(map(same.__getitem__, numbers), ids))

    def encode_all(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Ids of each text; the texts of a portion are split before any is encoded."""
        for part in portions([len(text or "") for text in texts]):
            split = [self.pieces(text or "") for text in texts[part]]
            self.learn(set().union(*split))
            for pieces in split:
                yield b"".join(map(self.__getitem__, pieces))

    def encode(self, text: str | None) -> bytes:
        return next(self.encode_all([text]))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_portions(codec: Codec, texts: pd.Series) -> Iterator[pd.Series]:
    """Ids of the texts, a portion at a time: they take more memory than the texts, and what is passed on can be freed."""
    for part in portions([len(text or "") for text in texts]):
        yield pd.Series([np.frombuffer(ids, dtype="<i4") for ids in codec.encode_all(texts.iloc[part].tolist())], dtype=object)


def token_ids(ranks: dict[bytes, int], text_column: str = "text"):
    """Ids of whole texts as array<int>; a null or empty text has none."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(ranks)
        for texts in batches:
            yield from encoded_portions(codec, texts)

    return encode(F.col(text_column))


def decoded_text(ranks: dict[bytes, int], ids_column: str = "ids"):
    """Text of token ids; ids cut out of the middle of a character give the replacement character."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(ranks)
        for rows in batches:
            yield rows.map(lambda ids: None if ids is None else codec.decode(np.asarray(ids, "<u4").tobytes()).decode("utf-8", "replace"))

    return decode(F.col(ids_column))


def encode_corpus(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    ids = token_ids(read_ranks(vocabulary_path()))
    return documents.select("doc_id", ids.alias("ids")).select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


def run_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text that they decode to."""
    ranks = read_ranks(vocabulary_path())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks)
        for texts in batches:
            rows = []
            for ids in codec.encode_all(texts.tolist()):
                digests = (hashlib.sha256(part).hexdigest() for part in (ids, codec.decode(ids)))
                rows.append((len(ids) // 4, *digests))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return read_texts(spark, folder).select("doc_id", round_trip("text").alias("found")).select("doc_id", "found.*")
