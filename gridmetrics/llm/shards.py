"""Shards of bounded size by extendible hashing.

A document's shard is a prefix of its key's hash. A directory lists the size of
every prefix of a common length; prefixes that fit together share one shard, and
only those that are still too large are split on further bits.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.tables import read_texts, stored

#: Bytes of text in a shard at most, and bits by which the directory goes beyond the shards that the data need.
SHARD_BYTES, SPARE_BITS = 16_000_000, 4
HASH_BITS = 64


def prefix(value: Column, bits: int) -> Column:
    """The first bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(value, HASH_BITS - bits) if bits else F.lit(0).cast("long")


def assign_shards(documents: DataFrame, *, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, n_bytes, shard, shard_size) for every row.

    `shard` is the hash prefix as zeros and ones (empty if one shard holds all)
    and shard_size the bytes of text in it. Rows with the same doc_id, null
    included, stay together: such a key has a shard of its own if it is larger
    than the limit. A null text has 0 bytes; an empty table gives an empty result.
    """
    rows = stored(
        documents.select(
            "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64("doc_id").alias("hash")
        ),
        "document-sizes",
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    start, end = 0, min(HASH_BITS, math.ceil(math.log2(max(1, total / shard_bytes))) + SPARE_BITS)
    placed = []
    while True:
        cells = rows.groupBy(prefix(F.col("hash"), end).alias("cell")).agg(
            F.sum("n_bytes").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        # The size of every bucket that each cell lies in, from the shortest prefix to the cell itself.
        depths = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("bits")
        within = cells.select("*", depths).withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {end} - bits)"))
        buckets = within.groupBy("bits", "bucket").agg(
            F.sum("size").alias("shard_size"), F.min("low").alias("first"), F.max("high").alias("last")
        )
        fitting = buckets.where((F.col("shard_size") <= shard_bytes) | (F.col("first") == F.col("last")))
        directory = stored(
            within.join(fitting, ["bits", "bucket"]).groupBy("cell").agg(F.min(F.struct("bits", "bucket", "shard_size")).alias("found")),
            "shard-directory",
        )
        known = rows.withColumn("cell", prefix(F.col("hash"), end)).join(directory, "cell", "left")
        placed.append(known.where("found is not null"))
        rows = known.where("found is null").select("doc_id", "n_bytes", "hash")
        if end == HASH_BITS or rows.isEmpty():
            break
        rows = stored(rows, "oversized-buckets")
        start, end = end, min(HASH_BITS, end + SPARE_BITS)
    shard = F.expr("if(found.bits = 0, '', lpad(bin(found.bucket), found.bits, '0'))")
    return reduce(DataFrame.unionByName, placed).select("doc_id", "n_bytes", shard.alias("shard"), "found.shard_size")


def write_shards(documents: DataFrame, path: str, *, shard_bytes: int = SHARD_BYTES) -> None:
    """Write whole documents as one folder per shard, each by one task; the ids must be unique."""
    shards = assign_shards(documents, shard_bytes=shard_bytes).select("doc_id", "shard")
    documents.join(shards, documents["doc_id"].eqNullSafe(shards["doc_id"])).drop(shards["doc_id"]).repartition(
        "shard"
    ).write.partitionBy("shard").parquet(path)


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document of the folder."""
    return assign_shards(read_texts(spark, folder))
