"""Publishing results: catalog and file tables, day partitions, and JDBC databases.

Every sink writes columns by name. Replacing a period computes the new rows
first and only then swaps them in, so a failed computation never leaves a
period empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

JDBC_BATCH_ROWS = 10_000


def write_table(df: DataFrame, name: str) -> None:
    """Replace a catalog table with the result."""
    df.write.mode("overwrite").saveAsTable(name)


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write a partitioned table (by day unless told otherwise), replacing only the partitions present in `df`.

    Rows are brought together by partition first, so a partition gets few files;
    adaptive execution splits one that is too large for a task.
    """
    cols = partition_cols or ("day",)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def publish(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write the partitions that `df` fills and return what the table then holds, with the columns of `df`."""
    write_partitioned(df, path, *partition_cols)
    return read_partitioned(df.sparkSession, path, df.schema).select(*df.columns)


# The folder value Spark gives to rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_value(value) -> str:
    return NULL_PARTITION if value is None else str(value)


def existing_partitions(spark: SparkSession, path: str, partition_col: str = "day") -> set[str]:
    """Values of the partition folders a table already has (a metadata listing, no job)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return set()
    prefix = f"{partition_col}="
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return {n[len(prefix):] for n in names if n.startswith(prefix)}


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    values: Iterable,
    partition_col: str = "day",
) -> None:
    """Replace the given partitions of a partitioned Parquet table as units.

    Partitions with rows in `df` are overwritten in one dynamic-overwrite
    write. A requested partition that already exists but gets no rows is
    overwritten with an empty result (None names the partition of NULLs), so stale rows never survive a replay;
    only then is `df` materialised once (checkpointed) to learn which
    partitions it fills. Other partitions are untouched.
    """
    wanted = {_partition_value(v) for v in values}
    stale = wanted & existing_partitions(spark, path, partition_col)
    if stale:
        df = df.checkpoint()
    write_partitioned(df, path, partition_col)
    if not stale:
        return
    present = {_partition_value(r[0]) for r in df.select(partition_col).distinct().collect()}
    empty = df.drop(partition_col).limit(0)
    for value in sorted(stale - present):
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={value}")


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stamp_report(df: DataFrame, grain_code: int, period_key: str, loaded_at=None) -> DataFrame:
    """Add the period key, grain code and load time a published report carries."""
    ts = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return df.withColumns(
        {"period_key": F.lit(period_key), "grain_code": F.lit(grain_code), "loaded_at": ts}
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, partitions: int | None = None) -> None:
    """Append rows to a database table in batches of 10,000 per executor connection."""
    out = df if partitions is None else df.repartition(partitions)
    (
        out.write.mode("append")
        .option("batchsize", JDBC_BATCH_ROWS)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties or {})
    )


def replace_period_jdbc(
    df: DataFrame,
    url: str,
    target: str,
    staging: str,
    key_cols: Sequence[str],
    properties: dict | None = None,
) -> None:
    """Republish one period in a database table.

    The new rows are written in parallel to a staging table first; then one
    transaction on the Spark driver deletes the target's rows for the period
    keys found in staging and moves the staged rows in. A failure before the
    commit leaves the published period as it was. Columns are named.
    """
    props = dict(properties or {})
    (
        df.write.mode("overwrite")
        .option("batchsize", JDBC_BATCH_ROWS)
        .option("truncate", "true")
        .jdbc(url, staging, properties=props)
    )
    cols = ", ".join(df.columns)
    keys = " AND ".join(f"t.{k} = s.{k}" for k in key_cols)
    jvm = df.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            jprops.setProperty(k, str(v))
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(
            f"DELETE FROM {target} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {keys})"
        )
        stmt.executeUpdate(f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a whole database table."""
    return spark.read.option("fetchsize", fetch_size).jdbc(url, table, properties=properties or {})


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Run a projection, filter or aggregate in the source database and read its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_jdbc_ranges(
    spark: SparkSession, url: str, table: str, predicates: Sequence[str], properties: dict | None = None
) -> DataFrame:
    """Read a table in parallel, one partition per predicate (code value or half-open key range)."""
    return spark.read.jdbc(url, table, predicates=list(predicates), properties=properties or {})
