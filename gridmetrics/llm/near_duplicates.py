"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Two documents are linked when their 64-bit fingerprints differ in at most
`radius` bits. Each of 2^(radius+1) - 1 tables hides a different part of the
bits; the hidden parts are laid out so that any `radius` differing bits are
hidden together in at least one table. So every linked pair meets in some table, and a
fingerprint that meets no other one can have no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.components import connected_components
from gridmetrics.llm.fingerprints import simhash
from gridmetrics.llm.tables import read_texts, stored

BITS, SEED = 64, 42
SHINGLE_WORDS, RADIUS = 3, 2


def shingle_hashes(text: str | None, size: int) -> list[int]:
    """XXH64 of every run of `size` words, A-Z in lower case; words end at ASCII white space.

    A text with fewer words is one shingle, a text without words has none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return []
    runs = zip(*(words[k:] for k in range(size))) if len(words) > size else [words]
    return [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs]


def fingerprint(text_column: str = "text", shingle_words: int = SHINGLE_WORDS):
    """Fingerprint column of whole texts; null and blank texts have fingerprint 0."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.empty(len(texts), dtype=np.uint64)
            for at in range(0, len(texts), 64):
                hashes = [shingle_hashes(text, shingle_words) for text in texts.iloc[at : at + 64]]
                flat = np.fromiter((h for own in hashes for h in own), np.uint64)
                found[at : at + 64] = simhash(flat, [len(own) for own in hashes])
            yield pd.Series(found.view(np.int64))

    return fingerprints(F.col(text_column))


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Bits that each table looks at.

    Bit i has a vector of radius + 1 zeros and ones, not all zero. Table v hides
    the bits whose vector is orthogonal to v (modulo 2). Any `radius` vectors
    have a common orthogonal v other than zero, so some table hides them all.
    """
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(bits)]
    return [
        sum(1 << i for i, own in enumerate(vectors) if (own & table).bit_count() % 2)
        for table in range(1, 2 ** (radius + 1))
    ]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_fingerprint_links(groups: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the radius of each other.

    `groups` has one row (fingerprint, first) per distinct fingerprint. Two
    fingerprints lie within 2r bits exactly if both lie within r bits of some
    common centre, so those found in the tables are gathered around centres and
    linked to the smallest one there. A centre has few neighbours however many
    copies there are, which avoids comparing all pairs of a large group.
    """
    tables = F.array(
        *(
            F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("seen"))
            for k, mask in enumerate(covering_masks(radius))
        )
    )
    keys = groups.select("fingerprint", "first", F.inline(tables))
    shared = (
        keys.groupBy("table", "seen")
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low <> high")
        .select("table", "seen")
    )
    met = keys.join(shared, ["table", "seen"], "left_semi").select("fingerprint", "first").distinct()
    flips = [
        _signed(sum(1 << i for i in some)) for size in range(radius // 2 + 1) for some in combinations(range(BITS), size)
    ]
    centres = met.select(
        "first", F.explode(F.transform(F.lit(flips), lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("centre")
    )
    around = centres.groupBy("centre").agg(F.collect_list("first").alias("members")).where(F.size("members") > 1)
    return around.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where("a <> b")


def near_duplicates(
    documents: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `documents`.

    component_id is the smallest doc_id that links lead to, the document itself
    included. Only doc_id and text are read; other columns may have any name.
    Null and blank texts share the fingerprint 0 and are linked like any others;
    a row without doc_id gets the component of its text. An empty table gives an
    empty result. The radius must be even: 2 by default.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    prints = stored(documents.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    # Copies are reduced to one row per fingerprint before anything is compared.
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    components = connected_components(near_fingerprint_links(groups.where("first is not null"), radius))
    labelled = groups.join(components, groups["first"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without near copies: of each group the one with the smallest id stays, as do rows without id.

    Rows that repeat the id and text of a document that stays are reduced to one.
    """
    copies = near_duplicates(documents).where("component_id <> doc_id").select("doc_id")
    left = documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
    # Only the texts of repeated ids are brought together, not all of them.
    repeated = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = left.join(repeated, "doc_id", "left_anti").select(*documents.columns)
    again = left.join(repeated, "doc_id", "left_semi").select(*documents.columns)
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the folder, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_texts(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
