"""Scanning the raw extracts.

Tables are Parquet datasets under one root folder, one dataset per table.
Readers apply the declared schema and select only the columns a job needs, so
Spark prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.sources.schemas import DDL


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Scan one table with its declared schema, optionally projected."""
    df = spark.read.schema(DDL[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_days(
    spark: SparkSession,
    root: str,
    name: str,
    start,
    end,
    columns: Sequence[str] | None = None,
    day_col: str = "day",
) -> DataFrame:
    """Scan the load days in [start, end) only; on a day-partitioned table this prunes partitions."""
    df = read_table(spark, root, name)
    df = df.where((F.col(day_col) >= F.lit(start).cast("date")) & (F.col(day_col) < F.lit(end).cast("date")))
    return df.select(*columns) if columns else df


def distinct_events(df: DataFrame, key: str | Sequence[str] = "event_id") -> DataFrame:
    """Collapse exact repeats of an event log.

    Rows that share the key are copies, so a whole-row distinct keeps one of
    each; unlike keeping the first row per key it runs as a hash aggregate,
    combined map-side, with no sort. The frame must still carry the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"distinct_events needs the key columns {missing}")
    return df.distinct()


def first_match(*pairs: tuple[Column, Column], default: Column | None = None) -> Column:
    """First-match recoding: the value of the first true condition, else the default."""
    (cond, val), *rest = pairs
    out = F.when(cond, val)
    for c, v in rest:
        out = out.when(c, v)
    return out.otherwise(default) if default is not None else out
