"""Documents that contain passages of a benchmark.

Windows of a document, nearly as long as an item, are compared with windows of
the items by SimHash. The windows of an item start at every word and those of a
document at every few words, so a copied item always holds two windows that
begin at the same word. Fingerprints are looked up by 16-bit blocks: of `radius`
differing bits, at least one of the four blocks has a quarter at most. A
passage found in this way counts if it is similar enough to the whole item.
Of very short items, exact copies are looked for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.fingerprints import COUNTER_LIMIT, pack_bits, spread_bits
from gridmetrics.llm.tables import read_texts, stored
from gridmetrics.llm.words import Words, normalise, portions, sequence_hashes

SHINGLE_WORDS, SIMILARITY, RADIUS = 5, 0.8, 7
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
BLOCKS, BLOCK_BITS = 4, 16
#: Characters of benchmark items that a task holds at a time; a longer benchmark takes several passes over the documents.
HELD_CHARACTERS = 20_000_000


def bit_sums(words: np.ndarray) -> np.ndarray:
    """Running sums of packed bit counters; the difference of two rows counts the words between them."""
    sums = np.zeros((len(words) + 1, 8), dtype=np.uint64)
    np.cumsum(spread_bits(words), axis=0, out=sums[1:])
    return sums


def window_fingerprints(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    counts = (sums[starts + length] - sums[starts]).view(np.uint8).reshape(len(starts), 64)
    return pack_bits(counts, np.full(len(starts), length))


def window_length(item_words: int) -> int:
    """Length of the windows for an item: one of a few lengths in steps of a quarter, at most four fifths of the item."""
    length = 4
    while (longer := max(length + 1, length * 5 // 4)) <= min(item_words * 4 // 5, COUNTER_LIMIT):
        length = longer
    return length


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles with their weights: how often each occurs."""
    return np.unique(sequence_hashes(words, SHINGLE_WORDS), return_counts=True)


def weighted_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Common weight of the shingles as a share of their joint weight."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][in_a], b[1][in_b]).sum()
    return float(common / max(1, a[1].sum() + b[1].sum() - common))


class Windows:
    """Fingerprints of all windows of one length of the items that take this length, indexed by block."""

    def __init__(self, length: int, items: list[tuple[int, np.ndarray]], radius: int) -> None:
        self.length, self.radius = length, radius
        #: A copied item leaves room for at least so many windows, so one in this many is enough.
        self.step = min(len(words) for _, words in items) - length + 1
        starts = [np.arange(len(words) - length + 1) for _, words in items]
        self.item = np.repeat([k for k, _ in items], [len(s) for s in starts])
        self.offset = np.concatenate(starts)
        self.prints = np.concatenate([window_fingerprints(bit_sums(w), s, length) for (_, w), s in zip(items, starts, strict=True)])
        near = np.array(
            [sum(1 << bit for bit in bits) for size in range(radius // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), size)]
        )
        self.index = []
        for block in range(BLOCKS):
            values = (self.block(self.prints, block)[:, None] ^ near).ravel()
            order = np.argsort(values, kind="stable")
            self.index.append((np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1)), order // len(near)))

    @staticmethod
    def block(prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> np.uint64(BLOCK_BITS * block)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def matches(self, sums: np.ndarray) -> Iterator[tuple[int, int]]:
        """(position, item) where an item would begin, for every window within the radius."""
        starts = np.arange(0, len(sums) - self.length, self.step)
        if not len(starts):
            return
        prints = window_fingerprints(sums, starts, self.length)
        for block, (first, entries) in enumerate(self.index):
            values = self.block(prints, block)
            counts = first[values + 1] - first[values]
            window = np.repeat(np.arange(len(starts)), counts)
            within = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
            entry = entries[first[values[window]] + within]
            near = np.bitwise_count(prints[window] ^ self.prints[entry]) <= self.radius
            window, entry = window[near], entry[near]
            yield from zip((starts[window] - self.offset[entry]).tolist(), self.item[entry].tolist(), strict=True)


def spaced(text: str | None) -> bytes:
    """The normalised words with one space around each."""
    return b" " + b" ".join(normalise(text).split()) + b" "


class Benchmark:
    """Items ready for the search.

    Items of fewer words than a shingle have no similarity; exact copies of
    them are looked for. They begin and end with whole words, except in scripts
    without spaces, where an item can stand anywhere in a sentence.
    """

    def __init__(self, texts: list[str], radius: int = RADIUS) -> None:
        words = Words(texts)
        self.words = [words.hashes[start:end] for start, end in pairwise(words.bounds)]
        self.shingles = [shingles(words) for words in self.words]
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for k, words in enumerate(self.words):
            if len(words) >= SHINGLE_WORDS:
                by_length.setdefault(window_length(len(words)), []).append((k, words))
        self.windows = [Windows(length, items, radius) for length, items in by_length.items()]
        self.short = {
            k: spaced(text).strip() if UNSPACED.search(text) else spaced(text)
            for k, (text, words) in enumerate(zip(texts, self.words, strict=True))
            if 0 < len(words) < SHINGLE_WORDS
        }

    def search(self, texts: list[str | None]) -> list[dict[int, float]]:
        """For each text the items it contains, with their similarity."""
        found: list[dict[int, float]] = [{} for _ in texts]
        for part in portions([len(text or "") for text in texts]):
            own = found[part]
            self._search(Words(texts[part]), own)
            if self.short:
                for text, items in zip(map(spaced, texts[part]), own, strict=True):
                    items.update((k, 1.0) for k, item in self.short.items() if item in text)
        return found

    def _search(self, documents: Words, found: list[dict[int, float]]) -> None:
        words, bounds = documents.hashes, documents.bounds
        sums = bit_sums(words)
        for start, item in {match for windows in self.windows for match in windows.matches(sums)}:
            length = len(self.words[item])
            # A window across two documents belongs to the one that holds the middle of the passage.
            middle = min(max(start + length // 2, 0), len(words) - 1)
            owner = int(np.searchsorted(bounds, middle, side="right")) - 1
            passage = words[max(start, bounds[owner]) : min(start + length, bounds[owner + 1])]
            similarity = weighted_similarity(shingles(passage), self.shingles[item])
            if similarity >= SIMILARITY:
                found[owner][item] = max(similarity, found[owner].get(item, 0.0))


def benchmark_passages(benchmark: DataFrame, text_column: str = "text"):
    """Struct column (items, similarity): ids of the items that a text contains, and the highest similarity.

    `benchmark` (item_id, text) is a list of test items that goes to every task
    as a whole, so its size must be known; `with_passages` sees to that. Items
    without id or text are left out; a null or blank text contains nothing, and
    an empty benchmark is found nowhere.
    """
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").collect()
    ids, items = [row["item_id"] for row in rows], [row["text"] for row in rows]

    @F.pandas_udf("items array<long>, similarity double")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = Benchmark(items)
        for texts in batches:
            found = index.search(texts.tolist())
            yield pd.DataFrame(
                {
                    "items": [sorted({ids[k] for k in own}) for own in found],
                    "similarity": [max(own.values(), default=0.0) for own in found],
                }
            )

    return search(F.col(text_column))


def with_passages(documents: DataFrame, benchmark: DataFrame, out: str, *, held_characters: int = HELD_CHARACTERS) -> DataFrame:
    """The documents with the benchmark items that each contains, as `benchmark_passages` gives them, in the new column `out`.

    A benchmark of more than `held_characters` is dealt into parts by hash. Each
    part takes a pass over the documents, whose result is written before the next one.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    parts = (items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) // held_characters + 1
    if parts == 1:
        return documents.withColumn(out, benchmark_passages(items))
    found, more = F.col(out), F.col(f"{out}_more")
    both = F.struct(
        F.array_sort(F.array_union(found["items"], more["items"])).alias("items"), F.greatest(found["similarity"], more["similarity"]).alias("similarity")
    )
    for part in range(parts):
        own = benchmark_passages(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part))
        searched = documents.withColumn(f"{out}_more" if part else out, own)
        documents = stored(searched.withColumn(out, both).drop(f"{out}_more") if part else searched, "benchmark-passages")
    return documents


def drop_contaminated(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = with_passages(documents, read_texts(spark, sf_dir, "benchmark"), "_passages")
    return found.where(F.size("_passages.items") == 0).select(*documents.columns)


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in every document, and whether it is kept."""
    documents = read_texts(spark, folder).select("doc_id", "text")
    found = with_passages(documents, read_texts(spark, folder, "benchmark"), "found")
    return found.select("doc_id", "found.*", (F.size("found.items") == 0).alias("kept"))
