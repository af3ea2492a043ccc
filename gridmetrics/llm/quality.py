"""Quality rules run as a cascade that stops at the first rule a document fails.

The cost and the selectivity of each rule are measured on a sample. The rule
that rejects most of the remaining documents per second runs first. The order
changes only the time taken: a document is kept if it fails no rule at all.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from time import perf_counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.tables import among, read_texts
from gridmetrics.llm.words import sequence_hashes

#: Documents measured to order the rules (chosen by a hash of their id).
SAMPLE_DOCUMENTS = 2_000
WINDOW_WORDS, LEAST_WORDS, MOST_REPEATED_PERCENT = 8, 20, 30
WHITE_SPACE = b" \t\n\r\x0b\f"
SYMBOLS = b"#*$%&|<>"
#: Bytes that don't begin a character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: Sequence[bytes], length: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of `length` words which occurs at least twice in the text."""
    windows = sequence_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), length)
    order = np.sort(windows)
    again = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(windows, again))
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + length] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


@dataclass(frozen=True)
class Text:
    """One document with the measures that the rules share; words end at ASCII white space."""

    raw: bytes
    words: list[bytes]
    measures: tuple[int, int, int, int, int]

    @classmethod
    def of(cls, text: str | None) -> Text:
        raw = (text or "").encode()
        words = raw.split()
        lines = [line for line in raw.split(b"\n") if line.strip(WHITE_SPACE)]
        return cls(
            raw,
            words,
            (
                len(words),
                len(raw.translate(None, WHITE_SPACE + CONTINUATION)),
                len(raw) - len(raw.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated_words(words),
            ),
        )

    @property
    def fails_base(self) -> bool:
        n_words, *_, repeated = self.measures
        return n_words < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * n_words


def many_symbols(text: Text) -> bool:
    """More than one symbol for ten characters of words: markup, tables or noise."""
    return 10 * text.measures[2] > text.measures[1]


def many_repeated_lines(text: Text) -> bool:
    """Over 30 % of the lines repeat an earlier one."""
    return 10 * text.measures[3] > 3 * (text.raw.count(b"\n") + 1)


def few_letters(text: Text) -> bool:
    """Less than 60 % of the characters of words are letters."""
    letters = sum(map(str.isalpha, text.raw.decode()))
    return 10 * letters < 6 * text.measures[1]


def shouting(text: Text) -> bool:
    """Over half of the words are in capitals."""
    return 2 * sum(word.isupper() and len(word) > 1 for word in text.words) > len(text.words)


def one_word(text: Text) -> bool:
    """One word makes up over 30 % of the text."""
    return 10 * Counter(text.words).most_common(1)[0][1] > 3 * len(text.words)


def very_compressible(text: Text) -> bool:
    """The text packs to under a tenth of its size: it says the same thing again and again."""
    return 10 * len(zlib.compress(text.raw, 1)) < len(text.raw)


#: Rules by name; each says whether a text is to be rejected. They see only texts that pass the base rules.
RULES: dict[str, Callable[[Text], bool]] = {
    rule.__name__: rule
    for rule in (many_symbols, many_repeated_lines, few_letters, shouting, one_word, very_compressible)
}


def measured(documents: DataFrame) -> list[tuple[tuple[bool, ...], tuple[float, ...]]]:
    """For each sampled document that passes the base rules: what each rule says, and the seconds it took."""
    sample = documents.where(among("doc_id", SAMPLE_DOCUMENTS, documents.count())).select("text")

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts, seconds = [], []
            for text in map(Text.of, batch.column("text").to_pylist()):
                if text.fails_base:
                    continue
                times = [perf_counter()]
                said = []
                for rule in RULES.values():
                    said.append(bool(rule(text)))
                    times.append(perf_counter())
                verdicts.append(said)
                seconds.append(np.diff(times).tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(verdicts, pa.list_(pa.bool_())), pa.array(seconds, pa.list_(pa.float64()))], ["rejects", "seconds"]
            )

    found = sample.mapInArrow(trial, "rejects array<boolean>, seconds array<double>").collect()
    return [(tuple(row["rejects"]), tuple(row["seconds"])) for row in found]


def order_rules(trials: list[tuple[tuple[bool, ...], tuple[float, ...]]]) -> list[str]:
    """Names of RULES, next always the one that rejects most of what is left per second of work."""
    names, order = list(RULES), []
    rejects = np.array([said for said, _ in trials], dtype=bool).reshape(-1, len(names))
    seconds = np.array([took for _, took in trials]).reshape(-1, len(names))
    left = list(range(len(names)))
    while left:
        if not len(rejects):
            return order + [names[k] for k in left]
        best = max(left, key=lambda k: (rejects[:, k].sum() / max(seconds[:, k].sum(), 1e-9), -seconds[:, k].sum()))
        rejects, seconds = rejects[~rejects[:, best]], seconds[~rejects[:, best]]
        left.remove(best)
        order.append(names[best])
    return order


def quality(order: Sequence[str], text_column: str = "text"):
    """Struct column: the measures, base_failed and kept. A null or blank text fails for want of words."""

    @F.pandas_udf(f"{MEASURES}, base_failed boolean, kept boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rules = [RULES[name] for name in order]
        columns = [part.split()[0] for part in MEASURES.split(", ")] + ["base_failed", "kept"]
        for texts in batches:
            rows = []
            for text in map(Text.of, texts):
                failed = text.fails_base
                rows.append((*text.measures, failed, not failed and not any(rule(text) for rule in rules)))
            yield pd.DataFrame(rows, columns=columns)

    return judge(F.col(text_column))


def assess_quality(documents: DataFrame) -> DataFrame:
    """doc_id, the measures, base_failed and kept for every row; an empty table gives an empty result."""
    order = order_rules(measured(documents))
    return documents.select("doc_id", quality(order).alias("found")).select("doc_id", "found.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document of the folder."""
    return assess_quality(read_texts(spark, folder))
