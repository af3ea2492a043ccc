"""Typing raw text at the boundary, stamping reports and replacing partitions; the rows are made up."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmetrics.sources.conform import conform_types
from gridmetrics.plans.reliability import publish_dimensions, run_org_inventory
from gridmetrics.sources.sinks import read_partitioned, replace_partitions, stamp_report


def test_malformed_values_become_null(spark):
    raw = spark.createDataFrame(
        [("1", "2.5", "2024-01-02", "2024-01-02 03:04:05"), ("x", "NaN", "2024-13-40", "not a time"), (None, "-1", None, None)],
        "event_id string, duration string, day string, off_at string",
    )
    schema = T.StructType.fromDDL("event_id bigint, duration double, day date, off_at timestamp, extra string")
    rows = conform_types(raw, schema).collect()
    assert rows[0].event_id == 1 and rows[0].duration == 2.5 and str(rows[0].day) == "2024-01-02"
    assert rows[1].event_id is None and rows[1].duration is None and rows[1].day is None and rows[1].off_at is None
    assert rows[2].duration == -1.0 and rows[2].extra is None


def test_stamp_report_adds_period_columns(spark):
    out = stamp_report(spark.range(2), 3, "202405", "2024-06-01 00:00:00").collect()
    assert {(r.period_key, r.grain_code) for r in out} == {("202405", 3)}


def test_replacing_days_clears_days_that_became_empty(spark):
    path = tempfile.mkdtemp(prefix="gm-parts-", dir="/tmp") + "/t"
    first = spark.createDataFrame([("a", "2024-01-01"), ("b", "2024-01-02")], "k string, day string").withColumn("day", F.col("day").cast("date"))
    replace_partitions(spark, first, path, ["2024-01-01", "2024-01-02"])
    second = spark.createDataFrame([("c", "2024-01-02")], "k string, day string").withColumn("day", F.col("day").cast("date"))
    replace_partitions(spark, second, path, ["2024-01-01", "2024-01-02"])
    got = sorted((r.k, str(r.day)) for r in read_partitioned(spark, path, "k string, day date").collect())
    assert got == [("c", "2024-01-02")]


def test_read_days_keeps_the_half_open_range(spark):
    from tests.conftest import data_dir

    from gridmetrics.sources.tables import read_days, read_table

    folder = f"{data_dir()}/sf0.001"
    got = read_days(spark, folder, "outage_records", "2024-03-01", "2024-04-01", ["event_id", "day"])
    all_rows = read_table(spark, folder, "outage_records", ["event_id", "day"])
    want = all_rows.where((F.col("day") >= "2024-03-01") & (F.col("day") < "2024-04-01"))
    assert got.count() == want.count() > 0
    assert got.agg(F.max("day")).first()[0].isoformat() < "2024-04-01"


def test_first_match_and_text_rules(spark):
    from gridmetrics.functions.text import classify_text
    from gridmetrics.sources.tables import first_match

    df = spark.createDataFrame([("abc",), ("xbz",), ("zzz",), (None,)], "t string")
    rows = df.select(
        first_match((F.col("t").startswith("a"), F.lit(1)), (F.col("t").contains("b"), F.lit(2)), default=F.lit(0)).alias("m"),
        classify_text("t", [("suffix", "z", "ends z"), ("contains", "b", "has b")]).alias("c"),
    ).collect()
    assert [(r.m, r.c) for r in rows] == [(1, "has b"), (2, "ends z"), (0, "ends z"), (0, None)]


def test_dimensions_are_replaced_in_the_catalog(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.sql(f"CREATE DATABASE dimensions LOCATION '{tmp_path}/dimensions'")
    try:
        for _ in range(2):
            names = publish_dimensions(spark, folder, "dimensions")
        assert spark.table("dimensions.org_inventory").count() == run_org_inventory(spark, folder).count() > 0
        assert {t.name for t in spark.catalog.listTables("dimensions")} >= set(names)
    finally:
        spark.sql("DROP DATABASE dimensions CASCADE")
