"""Feeders: a yearly health record for renewal planning, and daily load peaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmetrics.functions.codes import FAULT
from gridmetrics.functions.time import HOUR_US
from gridmetrics.operators.hierarchy import org_closure, tree_lookup
from gridmetrics.operators.spans import merge_spans
from gridmetrics.plans import automation as A
from gridmetrics.plans import reliability as R
from gridmetrics.plans import sqlparts as S
from gridmetrics.plans import trips as T
from gridmetrics.sources.tables import read_table

CITY_LEVEL = 4
# Quarter-hour readings of a daily load curve.
SLOTS = range(1, 97)


def feeder_health_profile(
    feeder_lines: DataFrame,
    outages: DataFrame,
    events: DataFrame,
    devices: DataFrame,
    transformers: DataFrame,
    meter_points: DataFrame,
    customer_rows: DataFrame,
    orgs: DataFrame,
) -> DataFrame:
    """One row per feeder: fault outages, trips, line faults, transformers, customers and lost
    customer hours, ranked by lost hours within its city. Measures without a match are 0."""
    faults = R.feeder_outages_classified(outages).where(F.col("class") == FAULT)
    # the text of a fault isn't used here and needn't travel through the de-duplication
    silent = events.withColumn("message", F.lit(None).cast("string"))
    on_line = transformers.where(F.col("line_id").isNotNull()).select(F.col("transformer_id").alias("_tid"), "line_id")

    def per_line(rows: DataFrame, **measures: Column) -> DataFrame:
        return rows.groupBy(F.col("line_id").alias("_lid")).agg(*[c.alias(name) for name, c in measures.items()])

    def supplied(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.join(on_line, F.col("transformer_id") == F.col("_tid")).select("line_id", *columns)

    rows = F.count(F.lit(1))
    lost = merge_spans(
        supplied(customer_rows.select("transformer_id", "customer_no", "off_at", "on_at"), "customer_no", "off_at", "on_at"),
        ["line_id", "customer_no"],
    )
    measures = [
        per_line(faults, fault_outages=rows, fault_hours=F.sum("duration")),
        per_line(T.trips(events, devices), trips=rows),
        per_line(A.line_faults(silent, devices), line_faults=F.count_distinct("event_id")),
        per_line(on_line, transformers=rows),
        per_line(supplied(meter_points, "customer_no"), customers=F.count_distinct("customer_no")),
        per_line(lost, customer_micros=F.sum(F.unix_micros("on_at") - F.unix_micros("off_at"))),
    ]
    cities = org_closure(orgs).where(F.col("ancestor_level") == CITY_LEVEL).groupBy(F.col("org_id").alias("_oid")).agg(
        F.min_by("ancestor_id", "depth").alias("city_id")
    )
    out = feeder_lines.select("line_id", "org_id").join(tree_lookup(orgs, cities), F.col("org_id") == F.col("_oid"), "left")
    for measure in measures:
        out = out.join(measure, F.col("line_id") == F.col("_lid"), "left").drop("_lid")
    out = out.fillna(0, subset=[c for m in measures for c in m.columns if c != "_lid"])
    rank = F.row_number().over(Window.partitionBy("city_id").orderBy(F.desc("customer_micros"), "line_id"))
    return out.select(
        "line_id", "city_id", "fault_outages", "fault_hours", "trips", "line_faults", "transformers", "customers",
        (F.col("customer_micros") / HOUR_US).alias("customer_hours"), rank.alias("city_rank"),
    )


def feeder_load_peaks(curves: DataFrame, transformers: DataFrame) -> DataFrame:
    """Per day and feeder: peak of the load summed over its station areas with its time, mean load,
    load factor and diversity (the areas' own peaks against the common one).

    Curves stay one row wide, a column per quarter hour, so that sums combine
    before the shuffle and a curve isn't taken apart into 96 rows.
    """
    slots = [f"s{i}" for i in SLOTS]

    def reading(i: int) -> Column:
        value = F.get("readings", F.lit(i - 1))
        return F.when(~F.isnan(value), value)

    areas = curves.where(F.col("channel") == "P").groupBy("day", "zone_id").agg(
        *[F.max(reading(i)).alias(s) for i, s in zip(SLOTS, slots)]
    )
    areas = areas.withColumn("area_peak", F.greatest(*slots)).where(F.col("area_peak").isNotNull())
    lines = transformers.where(F.col("line_id").isNotNull()).select(F.col("zone_id").alias("_zone"), "line_id").distinct()
    summed = (
        areas.join(lines, F.col("zone_id") == F.col("_zone"))
        .groupBy("day", "line_id")
        .agg(
            F.count(F.lit(1)).alias("zones"),
            F.sum("area_peak").alias("_own_peaks"),
            F.array(*[F.round(F.sum(s), 3) for s in slots]).alias("_load"),
        )
    )
    loads = F.filter("_load", lambda x: x.isNotNull())
    peak = F.array_max("_load")
    total = F.aggregate(loads, F.lit(0.0), lambda acc, x: acc + x)
    out = summed.select(
        "day", "line_id", "zones", "_own_peaks",
        peak.alias("peak_load"),
        F.array_position("_load", peak).cast("int").alias("peak_slot"),
        (total / F.size(loads)).alias("mean_load"),
    )
    return out.select(
        "day", "line_id", "zones", "peak_load", "peak_slot", "mean_load",
        F.try_divide("mean_load", "peak_load").alias("load_factor"),
        F.try_divide("_own_peaks", "peak_load").alias("diversity"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def run_feeder_health_profile(spark: SparkSession, root: str) -> DataFrame:
    names = (
        "feeder_lines", "outage_records", "scada_events", "field_devices",
        "transformers", "meter_points", "customer_outages", "org_units",
    )
    return feeder_health_profile(*[read_table(spark, root, n) for n in names])


def run_feeder_load_peaks(spark: SparkSession, root: str) -> DataFrame:
    return feeder_load_peaks(read_table(spark, root, "load_curves"), read_table(spark, root, "transformers"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

FEEDER_HEALTH_PROFILE_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
hours AS (SELECT DISTINCT t.line_id, c.customer_no, off_at, on_at
          FROM customer_outages c JOIN transformers t USING (transformer_id) WHERE on_at > off_at),
covered AS (SELECT *, max(on_at) OVER (PARTITION BY line_id, customer_no ORDER BY off_at, on_at
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM hours),
lost AS (SELECT line_id, sum(greatest(0, epoch_us(on_at) - greatest(epoch_us(off_at), COALESCE(epoch_us(reached), 0)))) AS micros
         FROM covered GROUP BY line_id),
faults AS (SELECT line_id, count(*) AS n, sum(duration) AS h FROM ({R.CLASSIFIED_FEEDER_OUTAGES_SQL}) WHERE class = 1 GROUP BY 1),
trips AS (SELECT d.line_id, count(DISTINCT event_id) AS n FROM scada_events e
          JOIN field_devices d ON e.device_id = d.device_id AND d.device_type = 'switch'
          WHERE e.source = 'switch' AND e.status = 0 GROUP BY 1),
line_faults AS (SELECT line_id, count(DISTINCT event_id) AS n FROM ({A.LINE_FAULTS_SQL}) GROUP BY 1),
assets AS (SELECT t.line_id, count(DISTINCT t.transformer_id) AS n, count(DISTINCT m.customer_no) AS customers
           FROM transformers t LEFT JOIN meter_points m USING (transformer_id) GROUP BY 1),
cities AS (SELECT org_id, ancestor_id AS city_id FROM closure WHERE ancestor_level = 4)
SELECT l.line_id, c.city_id, COALESCE(f.n, 0) AS fault_outages, COALESCE(f.h, 0) AS fault_hours, COALESCE(t.n, 0) AS trips,
       COALESCE(x.n, 0) AS line_faults, COALESCE(a.n, 0) AS transformers, COALESCE(a.customers, 0) AS customers,
       COALESCE(h.micros, 0) / 3.6e9 AS customer_hours,
       row_number() OVER (PARTITION BY c.city_id ORDER BY COALESCE(h.micros, 0) DESC, l.line_id) AS city_rank
FROM feeder_lines l LEFT JOIN cities c ON l.org_id = c.org_id LEFT JOIN faults f ON l.line_id = f.line_id
LEFT JOIN trips t ON l.line_id = t.line_id LEFT JOIN line_faults x ON l.line_id = x.line_id
LEFT JOIN assets a ON l.line_id = a.line_id LEFT JOIN lost h ON l.line_id = h.line_id
"""

FEEDER_LOAD_PEAKS_SQL = """
WITH slots AS (SELECT day, zone_id, unnest(readings) AS v, unnest(range(1, len(readings) + 1)) AS slot
               FROM load_curves WHERE channel = 'P'),
areas AS (SELECT day, zone_id, slot, max(v) AS v FROM slots WHERE v IS NOT NULL AND NOT isnan(v) AND slot <= 96 GROUP BY ALL),
peaks AS (SELECT day, zone_id, max(v) AS own FROM areas GROUP BY ALL),
lines AS (SELECT DISTINCT zone_id, line_id FROM transformers WHERE line_id IS NOT NULL AND zone_id IS NOT NULL),
loads AS (SELECT day, line_id, slot, round(sum(v), 3) AS load FROM areas JOIN lines USING (zone_id) GROUP BY ALL),
own AS (SELECT day, line_id, count(*) AS zones, sum(own) AS own FROM peaks JOIN lines USING (zone_id) GROUP BY ALL),
summary AS (SELECT day, line_id, max(load) AS peak_load, avg(load) AS mean_load FROM loads GROUP BY ALL)
SELECT s.day, s.line_id, o.zones, s.peak_load, (SELECT min(slot) FROM loads l
           WHERE l.day = s.day AND l.line_id = s.line_id AND l.load = s.peak_load) AS peak_slot,
       s.mean_load, s.mean_load / NULLIF(s.peak_load, 0) AS load_factor, o.own / NULLIF(s.peak_load, 0) AS diversity
FROM summary s JOIN own o ON s.day = o.day AND s.line_id = o.line_id
"""
