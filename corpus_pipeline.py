"""Preparation of a training corpus, from raw documents to token ids.

Each stage takes (spark, documents, folder of the raw tables) and returns the
documents it keeps, which are written as Parquet and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.llm import byte_pairs, decontamination, lines, near_duplicates, toxicity
from gridmetrics.llm.tables import read_texts, stored

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("repeated_lines", lines.drop_repeated_lines),
    ("near_duplicates", near_duplicates.keep_one_per_group),
    ("benchmark_passages", decontamination.drop_contaminated),
    ("token_ids", byte_pairs.encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    documents = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, sf_dir), name)
    return documents
