import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridmetrics.sources.schemas import DDL
from gridmetrics.streaming import jobs


@pytest.fixture
def many_tasks(spark):
    """Small tables are written by as many tasks as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_files_follow_the_partitions_and_not_the_tasks(spark, many_tasks):
    """20 days of two sources make 40 files, however many tasks write them; a second delivery repeats nothing."""
    base = tempfile.mkdtemp(prefix="gm-stream-", dir="/tmp")
    events = spark.range(4000).select(
        F.col("id").alias("event_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 20).cast("int")).alias("day"),
        F.when(F.col("id") % 40 < 20, "link").otherwise("command").alias("source"),
    )
    missing = [field.split()[:2] for field in DDL["scada_events"].split(", ") if field.split()[0] not in events.columns]
    events = events.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in missing])
    for _ in range(2):
        events.unionByName(events.limit(100)).write.mode("append").parquet(f"{base}/incoming")
        jobs.scada_events_ingest(spark, f"{base}/incoming", f"{base}/events", f"{base}/checkpoint")
        assert len([*Path(base, "events").glob("day=*/source=*/*.parquet")]) == 40
    stored = spark.read.parquet(f"{base}/events")
    assert (stored.count(), stored.select("event_id").distinct().count()) == (4000, 4000)
