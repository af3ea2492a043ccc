import pytest
from pyspark.sql import functions as F

from gridmetrics.operators import registers
from gridmetrics.plans import automation as A
from tests.oracle import assert_same


@pytest.fixture
def large_register(spark, monkeypatch):
    """Registers count as too large to send, and Spark sends none by itself."""
    monkeypatch.setattr(registers, "SENT_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_hot_key_is_dealt_over_many_tasks(spark, large_register):
    keys = F.when(F.col("id") % 10 == 0, "hot").when(F.col("id") % 1000 == 1, None).otherwise(F.col("id").cast("string"))
    rows = spark.range(20_000).select(F.col("id").alias("event_id"), keys.alias("signal"))
    register = spark.createDataFrame([("hot", 1), ("hot", 2), ("3", 3), ("none", 4), (None, 5)], "own string, breaker int")
    assert registers.hot_keys(rows, "signal") == ["hot"]
    joined = registers.join_register(rows, register, "signal", "own")
    assert joined.columns == ["event_id", "signal", "own", "breaker"]
    assert {r["breaker"]: r["count"] for r in joined.groupBy("breaker").count().collect()} == {1: 2000, 2: 2000, 3: 1}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spread = registers.join_register(rows, register, "signal", "own").where("breaker = 1").groupBy(F.spark_partition_id()).count()
        assert spread.agg(F.max("count")).first()[0] < 1000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_signal_matches_with_a_chattering_signal(spark, tables, large_register):
    folder, con = tables
    assert_same(A.run_signal_soe_match_per_change(spark, folder), con, A.SIGNAL_SOE_MATCH_PER_CHANGE_SQL)
