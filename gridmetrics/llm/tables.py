"""Reading the text tables and cutting the lineage of intermediate results."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.sources.tables import table_path
from gridmetrics.sources.workspace import new_work_path

#: Spark's setting for removing shuffle files at the end of a query instead of some time later.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that `stored` has written for a result under way.
_WRITTEN: ContextVar[list[str]] = ContextVar("written")


def read_texts(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the cluster's shared folder and read it back.

    Later steps then start from the written table: it is computed once, and a
    lost executor costs no more than the tasks it was running. What was shuffled
    for it is not needed any more and leaves the executors' disks.
    """
    path, conf = new_work_path(df.sparkSession, name), df.sparkSession.conf
    _WRITTEN.get([]).append(path)
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what `build` returns, then remove the tables that were stored on the way to it."""
    written: list[str] = []
    token = _WRITTEN.set(written)
    try:
        result = stored(build(), name)
    finally:
        _WRITTEN.reset(token)
    _WRITTEN.get([]).append(written.pop())
    spark = result.sparkSession
    for path in written:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def among(key: str, most: int, total: int) -> Column:
    """Chooses about `most` of `total` rows by a hash of their key, or all rows if there are no more than that."""
    share = min(most, total) * (1 << 64) // max(total, 1)
    return F.xxhash64(key) < F.lit(share - (1 << 63)) if most < total else F.lit(True)
