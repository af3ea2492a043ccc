"""Overload records of distribution transformers, for planning their upgrade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmetrics.sources.tables import read_table

OVERLOADED_CODES = ("00130", "00131", "00132")
HEAVY_CODE = "00139"
SEVERE_LOAD_PCT = 150.0
KINDS = ("severe", "overloaded", "heavy", "loaded")


def transformer_overload_profile(alarms: DataFrame, transformers: DataFrame, meter_points: DataFrame) -> DataFrame:
    """Loaded days by kind, their longest run and the peak load of each transformer with a loaded day.

    Alarms shrink to one row per transformer and date first, so repeated rows
    change nothing and a run is counted over dates, not alarms.
    """
    load = F.when((F.col("kind") == "overload") & ~F.isnan("load_rate"), F.col("load_rate"))
    per_day = (
        alarms.where("transformer_type = '1' and occurred_on is not null and transformer_id is not null")
        .groupBy("transformer_id", "occurred_on")
        .agg(
            F.max(load).alias("peak"),
            F.max(F.col("code").isin(*OVERLOADED_CODES).cast("int")).alias("overloaded"),
            F.max((F.col("code") == HEAVY_CODE).cast("int")).alias("heavy"),
        )
        .withColumn("severe", (F.col("peak") > SEVERE_LOAD_PCT).cast("int"))
        .fillna(0, list(KINDS[:3]))
        .withColumn("loaded", F.greatest("severe", "overloaded", "heavy"))
    )
    # Within a run of loaded dates, the date and the number of loaded dates so far rise together.
    so_far = F.sum("loaded").over(Window.partitionBy("transformer_id").orderBy("occurred_on").rowsBetween(Window.unboundedPreceding, 0))
    runs = per_day.withColumn("_run", F.date_sub("occurred_on", so_far.cast("int"))).groupBy("transformer_id", "_run")
    runs = runs.agg(*(F.sum(kind).alias(kind) for kind in KINDS), F.max("peak").alias("peak"), F.max(F.when(F.col("loaded") == 1, F.col("occurred_on"))).alias("last"))
    profile = runs.groupBy("transformer_id").agg(
        *(F.sum(kind).alias(f"{kind}_days") for kind in KINDS),
        F.max("loaded").alias("longest_run"),
        F.max("last").alias("last_loaded_on"),
        F.max("peak").alias("peak_load_rate"),
    )
    customers = meter_points.groupBy("transformer_id").agg(F.count_distinct("customer_no").alias("customers"))
    return (
        profile.where("loaded_days > 0")
        .join(transformers.select("transformer_id", "line_id", "capacity_kva"), "transformer_id")
        .join(customers, "transformer_id", "left")
        .select(
            "transformer_id", "line_id", "capacity_kva", F.coalesce("customers", F.lit(0)).alias("customers"),
            *(f"{kind}_days" for kind in KINDS), "longest_run", "last_loaded_on", "peak_load_rate",
        )
    )


def run_transformer_overload_profile(spark: SparkSession, root: str) -> DataFrame:
    return transformer_overload_profile(*(read_table(spark, root, t) for t in ("transformer_alarms", "transformers", "meter_points")))


TRANSFORMER_OVERLOAD_PROFILE_SQL = """
WITH facts AS (SELECT a.*, CASE WHEN a.kind = 'overload' AND NOT isnan(load_rate) THEN load_rate END AS load
               FROM transformer_alarms a WHERE a.transformer_type = '1' AND occurred_on IS NOT NULL),
dates AS (SELECT transformer_id, occurred_on, COALESCE(bool_or(load > 150), FALSE) AS severe,
                 COALESCE(bool_or(code IN ('00130', '00131', '00132')), FALSE) AS overloaded, COALESCE(bool_or(code = '00139'), FALSE) AS heavy
          FROM facts GROUP BY ALL HAVING severe OR overloaded OR heavy),
runs AS (SELECT transformer_id, count(*) AS n
         FROM (SELECT transformer_id, occurred_on - CAST(row_number() OVER (PARTITION BY transformer_id ORDER BY occurred_on) AS INTEGER) AS run FROM dates)
         GROUP BY transformer_id, run)
SELECT t.transformer_id, t.line_id, t.capacity_kva,
       (SELECT count(DISTINCT customer_no) FROM meter_points m WHERE m.transformer_id = t.transformer_id) AS customers,
       d.* EXCLUDE (transformer_id), (SELECT max(n) FROM runs r WHERE r.transformer_id = t.transformer_id) AS longest_run,
       (SELECT max(load) FROM facts f WHERE f.transformer_id = t.transformer_id) AS peak_load_rate
FROM transformers t JOIN (
    SELECT transformer_id, count(*) FILTER (severe) AS severe_days, count(*) FILTER (overloaded) AS overloaded_days, count(*) FILTER (heavy) AS heavy_days,
           count(*) AS loaded_days, max(occurred_on) AS last_loaded_on FROM dates GROUP BY transformer_id) d ON d.transformer_id = t.transformer_id
"""
