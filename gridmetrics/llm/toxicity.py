"""Toxicity as an ordered severity, by cumulative-link regression on a text's words.

The model has one weight per word, shared by all thresholds between successive
grades: P(grade > k) = logistic(weights of the text's words - threshold k).
A text's expected severity is the sum of these probabilities over k.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from gridmetrics.llm.tables import among, read_texts, stored

#: Labelled documents that the fit uses at most (chosen by a hash of their id), and words it gives a weight.
FIT_DOCUMENTS, FIT_WORDS = 20_000, 4_096
#: A word gets a weight if it is in at least so many labelled texts and its link with the grade has at least this z-score.
LEAST_TEXTS, LEAST_Z = 3, 4.5
#: Expected severity from which a document is rejected.
REJECT_AT = 0.5
LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(LETTERS.findall(text.lower())) if text else set()


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass(frozen=True)
class SeverityModel:
    """Word weights and ascending thresholds; without thresholds every text has severity 0."""

    thresholds: tuple[float, ...] = ()
    weights: dict[str, float] = field(default_factory=dict)

    def severity(self, text: str | None) -> float:
        score = sum(self.weights[word] for word in self.weights.keys() & words_of(text))
        return float(sum(_logistic(score - t) for t in self.thresholds))


def fit_cumulative_link(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, *, penalty: float = 0.1, steps: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds and weights that maximise the penalised likelihood.

    Text rows[i] has word columns[i]; grades run from 0 to at least 1. Thresholds
    are kept in order as a first value and positive gaps.
    """
    levels, n = int(grades.max()) + 1, len(grades)
    shares = np.cumsum(np.bincount(grades, minlength=levels) + 0.5)[:-1] / (n + 0.5 * levels)
    start = np.log(shares / (1 - shares))
    values = np.concatenate([start[:1], np.log(np.diff(start)), np.zeros(width)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        cuts, weights = np.cumsum(np.append(values[:1], np.exp(values[1 : levels - 1]))), values[levels - 1 :]
        score = np.bincount(rows, weights[columns], minlength=n)
        bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
        below, upto = _logistic(bounds[grades] - score), _logistic(bounds[grades + 1] - score)
        below, upto = np.where(grades == 0, 0, below), np.where(grades == levels - 1, 1, upto)
        share = np.maximum(upto - below, 1e-12)
        by_cut = np.bincount(grades, upto * (1 - upto) / share, levels)[:-1]
        by_cut -= np.bincount(grades, below * (1 - below) / share, levels)[1:]
        by_gap = np.cumsum(by_cut[::-1])[::-1]
        by_gap[1:] *= np.exp(values[1 : levels - 1])
        by_word = np.bincount(columns, (upto + below - 1)[rows], width) - penalty * weights
        slope = np.concatenate([by_gap, by_word])
        # Adam's steps: each value moves by its own scale.
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values = values + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return np.cumsum(np.append(values[:1], np.exp(values[1 : levels - 1]))), values[levels - 1 :]


@F.pandas_udf(ArrayType(StringType()))
def _words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: sorted(words_of(text)))


def fit_severity(documents: DataFrame, grades: DataFrame) -> SeverityModel:
    """Fit on the documents that `grades` (doc_id, grade from 0) covers, FIT_DOCUMENTS at most.

    Rows with a null are ignored; of several grades for a document the highest
    counts. Without any grade above 0 every text has severity 0.
    """
    grades = grades.where("doc_id is not null and grade >= 0").groupBy("doc_id").agg(F.max("grade").alias("grade"))
    chosen = grades.where(among("doc_id", FIT_DOCUMENTS, grades.count()))
    # FIT_DOCUMENTS rows of two numbers: small enough to send to every task.
    texts = stored(
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", _words("text").alias("words")),
        "labelled-words",
    )
    counts = {row["grade"]: row["count"] for row in texts.groupBy("grade").count().collect()}
    if max(counts, default=0) == 0:
        return SeverityModel()
    total = sum(counts.values())
    upto = {g: sum(n for h, n in counts.items() if h <= g) / total for g in counts}
    # The likelihood's slope at weight 0: how far a text's grade lies above or below the middle.
    pull = {g: upto[g] + upto[g] - counts[g] / total - 1 for g in counts}
    variance = sum(counts[g] * pull[g] ** 2 for g in counts) / total
    pulls = F.create_map(*(F.lit(x) for g, p in pull.items() for x in (g, p)))
    z = F.col("pull") / F.sqrt(F.col("n") * (1 - F.col("n") / (total + 1)) * F.lit(variance + 1e-12))
    telling = (
        texts.select(F.explode("words").alias("word"), pulls[F.col("grade")].alias("pull"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("pull").alias("pull"))
        .where((F.col("n") >= LEAST_TEXTS) & (F.abs(z) >= LEAST_Z))
        .orderBy(F.abs(z).desc(), "word")
        .limit(FIT_WORDS)
    )
    words = sorted(row["word"] for row in telling.select("word").collect())
    index = {word: k for k, word in enumerate(words)}
    fitted = texts.select("grade", F.array_intersect("words", F.lit(words).cast("array<string>")).alias("words"))
    found = fitted.collect()
    rows = np.array([i for i, row in enumerate(found) for _ in row["words"]], dtype=np.int64)
    columns = np.array([index[word] for row in found for word in row["words"]], dtype=np.int64)
    cuts, weights = fit_cumulative_link(rows, columns, np.array([row["grade"] for row in found]), len(words))
    return SeverityModel(tuple(map(float, cuts)), dict(zip(words, map(float, weights), strict=True)))


def expected_severity(model: SeverityModel, text_column: str = "text"):
    """Expected severity column of whole texts, from 0 to the highest grade; a null or blank text has no words."""

    @F.pandas_udf("double")
    def severity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.severity).astype(float)

    return severity(F.col(text_column))


def severity_grades(labels: DataFrame) -> DataFrame:
    """Grades from moderation labels: 0 not toxic, 1 toxic, 2 toxic and of low quality as well; none without a toxic label."""
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    return labels.select("doc_id", grade.alias("grade"))


def drop_toxic(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity stays below REJECT_AT."""
    model = fit_severity(documents, severity_grades(read_texts(spark, sf_dir, "labels")))
    return documents.where(expected_severity(model) < REJECT_AT)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document and whether it is kept."""
    documents = read_texts(spark, folder)
    model = fit_severity(documents, severity_grades(read_texts(spark, folder, "labels")))
    scored = documents.select("doc_id", expected_severity(model).alias("expected_severity"))
    return scored.withColumn("kept", F.col("expected_severity") < REJECT_AT)
