"""Language identification with hyperdimensional profiles.

Every letter has a random vector of -1 and 1. Three successive letters are bound
into one vector: the first is rotated twice, the second once, and the three are
multiplied. A text, and likewise a language, is the sum of its vectors.
The language whose sum has the highest cosine with the text's is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.tables import read_texts
from gridmetrics.llm.words import portions

DIMENSIONS, SEED = 1024, 7
#: Letter groups turned into vectors at a time, and letters and texts compared at a time: these bound the memory.
GROUPS_AT_ONCE, LETTERS_AT_ONCE, TEXTS_AT_ONCE = 4096, 200_000, 256
UNKNOWN = "und"
GAP = ord(" ")


class Letters:
    """Letter vectors, made when a letter is first seen and the same in every process."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.rows: dict[int, int] = {}
        self.vectors = np.empty((0, dimensions), dtype=np.int8)
        self.is_letter = np.array([chr(code).isalpha() for code in range(0x110000)])

    def row_of(self, codes: np.ndarray) -> np.ndarray:
        new = [code for code in codes.tolist() if code not in self.rows]
        for code in new:
            self.rows[code] = len(self.rows)
        if new:
            made = [np.random.default_rng([SEED, code]).integers(0, 2, self.dimensions, dtype=np.int8) for code in new]
            self.vectors = np.concatenate([self.vectors, 2 * np.array(made, dtype=np.int8) - 1])
        return np.array([self.rows[code] for code in codes.tolist()], dtype=np.int64)

    def groups_of(self, text: str | None) -> np.ndarray:
        """Each three successive characters as one number, all that is no letter read as one gap; empty without a letter."""
        codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), dtype=np.uint32)
        codes = np.where(self.is_letter[codes], codes, GAP).astype(np.int64)
        codes = codes[np.append(True, (codes[1:] != GAP) | (codes[:-1] != GAP))]
        return (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]

    def bind(self, groups: np.ndarray) -> np.ndarray:
        """Vector of each group of three letters."""
        first, second, third = (groups >> 42, (groups >> 21) & 0x1FFFFF, groups & 0x1FFFFF)
        codes, places = np.unique(np.concatenate([first, second, third]), return_inverse=True)
        rows = self.row_of(codes)
        base = self.vectors[rows]
        a, b, c = places.reshape(3, -1)
        return np.roll(base, 2, axis=1)[a] * np.roll(base, 1, axis=1)[b] * base[c]

    def bundle(self, texts: list[np.ndarray]) -> np.ndarray:
        """Sum of the vectors of each text's groups."""
        total = np.zeros((len(texts), self.dimensions), dtype=np.float32)
        if not sum(map(len, texts)):
            return total
        owners = np.repeat(np.arange(len(texts)), [len(groups) for groups in texts])
        groups, places = np.unique(np.concatenate(texts), return_inverse=True)
        for at in range(0, len(groups), GROUPS_AT_ONCE):
            here = (places >= at) & (places < at + GROUPS_AT_ONCE)
            width = min(GROUPS_AT_ONCE, len(groups) - at)
            counts = np.bincount(owners[here] * width + places[here] - at, minlength=len(texts) * width)
            vectors = self.bind(groups[at : at + width]).astype(np.float32)
            total += counts.reshape(len(texts), width).astype(np.float32) @ vectors
        return total


def language_profiles(examples: DataFrame) -> dict[str, np.ndarray]:
    """Summed vector of each language over all rows of `examples` (text, lang); nulls are left out.

    Each task adds up its own texts, so a language costs one vector per task and
    the number of texts doesn't matter.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = Letters(), {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = [letters.groups_of(text) for text in batch.column("text").to_pylist()]
            for lang in sorted(set(langs)):
                own = [texts[k] for k in np.flatnonzero(langs == lang)]
                for part in portions([*map(len, own)], LETTERS_AT_ONCE):
                    # All texts of a portion count as one.
                    vector = letters.bundle([np.concatenate(own[part])])[0]
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        values = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), values], ["lang", "profile"])

    usable = examples.where("text is not null and lang is not null").select("text", "lang")
    parts = usable.mapInArrow(add_up, "lang string, profile array<double>")
    sums = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("profile")).collect()
    return {row["lang"]: np.array([value for _, value in row["profile"]]) for row in sorted(rows, key=lambda r: r["lang"])}


def predicted_language(profiles: dict[str, np.ndarray], text_column: str = "text"):
    """Struct column (lang_pred, score): the nearest profile and its cosine, at least 0.

    A null text, or one without a letter, is `und` with score 0, and so is every
    text when there are no profiles. Of equal cosines the first language in
    alphabetical order wins.
    """
    names = sorted(profiles)
    matrix = np.array([profiles[name] / max(np.linalg.norm(profiles[name]), 1e-9) for name in names], dtype=np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = Letters()
        for batch in batches:
            langs, scores = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            if names:
                texts = [letters.groups_of(text) for text in batch]
                for part in portions([max(len(groups), LETTERS_AT_ONCE // TEXTS_AT_ONCE) for groups in texts], LETTERS_AT_ONCE):
                    sums = letters.bundle(texts[part])
                    cosines = sums @ matrix.T / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
                    found = np.array([len(groups) > 0 for groups in texts[part]])
                    langs[part] = np.where(found, np.array(names, dtype=object)[cosines.argmax(axis=1)], UNKNOWN)
                    scores[part] = np.where(found, np.clip(cosines.max(axis=1), 0, 1), 0)
            yield pd.DataFrame({"lang_pred": langs, "score": scores})

    return predict(F.col(text_column))


def run_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them, chosen by id, is held out of the profiles."""
    documents = read_texts(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language_profiles(documents.where(~F.coalesce(held_out, F.lit(False))))
    return documents.select("doc_id", held_out.alias("held_out"), predicted_language(profiles).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
