"""Idempotent micro-batch writes for streaming jobs.

Streams keep no unbounded in-memory state: the de-duplicated events live in a
partitioned table, and each micro-batch appends only the events not stored
yet. Copies of an event share its partition, so the check only reads the
partitions the batch touches. Re-running a batch after a failure (the
checkpoint had not recorded it) appends nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Files that one micro-batch takes at most; its tasks share them.
FILES_PER_BATCH = 1_000


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def append_new_events(
    batch: DataFrame, store: str, key: str = "event_id", partition_col: str = "day", sub_partitions: tuple = ()
) -> list:
    """Append the batch's events that the store lacks; return the partition values the batch touches.

    Results are recomputed for every touched partition, including those whose
    events were all repeats, which changes nothing; so the touched values come
    from the batch itself and nothing has to be materialised in between. Rows
    of a partition are brought together before writing, so the number of files
    follows the partitions touched, not their product with the tasks.
    """
    spark = batch.sparkSession
    touched_values = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not touched_values:
        return []
    fresh = batch
    if path_exists(spark, store):
        stored = spark.read.schema(batch.schema).parquet(store).select(partition_col, key)
        stored = stored.where(F.col(partition_col).isin([F.lit(v) for v in touched_values]))
        fresh = fresh.join(stored, [partition_col, key], "left_anti").select(*batch.columns)
    # A batch of few partitions is cut by key, so that all tasks take part in writing it.
    cuts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // len(touched_values))
    together = fresh.distinct().repartition(partition_col, *sub_partitions, F.pmod(F.xxhash64(key), F.lit(cuts)))
    together.write.mode("append").partitionBy(partition_col, *sub_partitions).parquet(store)
    return touched_values


def run_available(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Process every file that has arrived in `source_dir`, one micro-batch per group of files.

    Progress is kept in `checkpoint`, so a later call resumes with the files
    that arrived since, and a batch interrupted mid-way is run again.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
