"""Switch trips: monthly statistics, year-to-date tripped switches and period comparisons.

A trip is a switch state-change event with state 0 on a registered switch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmetrics.functions.codes import ROOT_ORG, area_codes
from gridmetrics.functions.periods import month_key
from gridmetrics.functions.time import local_date
from gridmetrics.operators.hierarchy import credit_units, org_closure, parent_of
from gridmetrics.operators.rollups import roll_up
from gridmetrics.operators.scorecards import unit_area_measures
from gridmetrics.plans import sqlparts as S
from gridmetrics.sources.tables import distinct_events, read_table

YEAR = 2024
TRIP_STATE = 0
LINE_CLASSES = (1, 2, 3, 4, 5)


def trips(events: DataFrame, devices: DataFrame, distinct: bool = True) -> DataFrame:
    """Trips of registered switches with the switch's unit, area and line; local day and month."""
    rows = events.where((F.col("source") == "switch") & (F.col("status") == TRIP_STATE)).select(
        "event_id", "device_id", "ts"
    )
    if distinct:
        rows = distinct_events(rows)
    switches = devices.where(F.col("device_type") == "switch").select(
        F.col("device_id").alias("_sw"), "org_id", "area", "line_id"
    )
    out = rows.join(switches, F.col("device_id") == F.col("_sw"), "inner")
    return out.drop("_sw").withColumn("day", local_date("ts")).withColumn("period_key", month_key(F.col("day")))


def tripped_switches_ytd(events: DataFrame, devices: DataFrame, orgs: DataFrame, year: int = YEAR, root: str = ROOT_ORG) -> DataFrame:
    """Per unit and local day of the year, from the unit's first trip: distinct switches tripped
    and trips so far this year.

    Each switch contributes once, on the day of its first trip, so the running
    distinct count is a running sum and no set of switches is carried along.
    """
    t = trips(events, devices).where(F.year("day") == year)
    # One row per switch, and one per unit and day, climb the tree.
    own = t.groupBy("org_id", "device_id").agg(F.min("day").alias("first_day"))
    per_switch = credit_units(own, orgs, "org_id", root=root).groupBy("unit_id", "device_id").agg(F.min("first_day").alias("first_day"))
    firsts = per_switch.groupBy("unit_id", F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("_new"))
    daily = roll_up(t, orgs, ["day"], ["org_id"], {"_trips": F.lit(1)}, unit_col="org_id", root=root)
    year_end = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    spine = daily.groupBy("unit_id").agg(F.min("day").alias("_start")).select(
        "unit_id", F.explode(F.sequence("_start", year_end)).alias("day")
    )
    joined = spine.join(daily, ["unit_id", "day"], "left").join(firsts, ["unit_id", "day"], "left")
    w = Window.partitionBy("unit_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "day",
        F.col("unit_id").alias("org_id"),
        F.sum(F.coalesce("_new", F.lit(0))).over(w).cast("bigint").alias("tripped_ytd"),
        F.sum(F.coalesce("_trips", F.lit(0))).over(w).cast("bigint").alias("trips_ytd"),
    )


def trip_period_comparison(events: DataFrame, devices: DataFrame, orgs: DataFrame, year: int = YEAR, root: str = ROOT_ORG) -> DataFrame:
    """Monthly trips per unit beside the previous month and the same month a year earlier."""
    t = trips(events, devices)
    monthly = roll_up(t, orgs, ["period_key"], ["org_id"], {"trips": F.lit(1)}, unit_col="org_id", root=root)
    active = monthly.where(F.col("period_key").startswith(str(year))).select("unit_id").distinct()
    months = [f"{year}{m:02d}" for m in range(1, 13)]
    spine = active.select("unit_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("period_key"))
    first = F.to_date(F.concat(F.col("period_key"), F.lit("01")), "yyyyMMdd")
    spine = spine.select(
        "unit_id", "period_key",
        month_key(F.add_months(first, -1)).alias("prev_key"),
        month_key(F.add_months(first, -12)).alias("year_ago_key"),
    )
    m = monthly.select("unit_id", F.col("period_key").alias("_k"), F.col("trips").alias("_n"))

    def counts(key: str, name: str):
        return m.select("unit_id", F.col("_k").alias(key), F.col("_n").alias(name))

    out = (
        spine.join(counts("period_key", "trips"), ["unit_id", "period_key"], "left")
        .join(counts("prev_key", "prev_trips"), ["unit_id", "prev_key"], "left")
        .join(counts("year_ago_key", "year_ago_trips"), ["unit_id", "year_ago_key"], "left")
    )
    return out.select(
        "period_key",
        F.col("unit_id").alias("org_id"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        "prev_key",
        F.coalesce("prev_trips", F.lit(0)).cast("bigint").alias("prev_trips"),
        "year_ago_key",
        F.coalesce("year_ago_trips", F.lit(0)).cast("bigint").alias("year_ago_trips"),
    )


def trip_report(events: DataFrame, devices: DataFrame, feeder_lines: DataFrame, orgs: DataFrame, root: str = ROOT_ORG) -> DataFrame:
    """Monthly trips per unit (levels 3-5) and area: trips, tripped switches, trips by line
    class and trips per 100 km of line. Repeated rows count each time."""
    closure = org_closure(orgs)
    classes = feeder_lines.select(F.col("line_id").alias("_lid"), "line_class")
    t = trips(events, devices, distinct=False).join(classes, F.col("line_id") == F.col("_lid"), "left")
    flags = {"trips": F.lit(True)}
    flags.update({f"trips_class{c}": F.coalesce(F.col("line_class") == c, F.lit(False)) for c in LINE_CLASSES})
    counts = unit_area_measures(
        t, orgs, "org_id", area_codes("area"), keys=["period_key"], flags=flags, closure=closure,
    )
    distinct = unit_area_measures(
        t, orgs, "org_id", area_codes("area"), keys=["period_key"],
        flags={"tripped_switches": F.lit(True)}, distinct_col="device_id", closure=closure,
    )
    lines = parent_of(feeder_lines, orgs, "crew_id", "_crew_parent")
    km = unit_area_measures(
        lines, orgs, "_crew_parent", area_codes("area"), sums={"line_km": F.col("length_km")}, closure=closure,
    )
    out = counts.join(distinct, ["period_key", "unit_id", "area_code"]).join(km, ["unit_id", "area_code"], "left")
    trip_rate = F.when(
        F.col("line_km").isNull() | (F.col("line_km") == 0), F.lit(None).cast("double")
    ).otherwise(F.lit(100.0) * F.col("trips") / F.col("line_km"))
    return out.where(F.col("trips") > 0).select(
        "period_key", F.col("unit_id").alias("org_id"), "area_code", "trips", "tripped_switches",
        *[f"trips_class{c}" for c in LINE_CLASSES], "line_km", trip_rate.alias("trip_rate"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def run_tripped_switches_ytd(spark: SparkSession, root: str) -> DataFrame:
    return tripped_switches_ytd(
        read_table(spark, root, "scada_events"), read_table(spark, root, "field_devices"), read_table(spark, root, "org_units")
    )


def run_trip_period_comparison(spark: SparkSession, root: str) -> DataFrame:
    return trip_period_comparison(
        read_table(spark, root, "scada_events"), read_table(spark, root, "field_devices"), read_table(spark, root, "org_units")
    )


def run_trip_report(spark: SparkSession, root: str) -> DataFrame:
    return trip_report(
        read_table(spark, root, "scada_events"), read_table(spark, root, "field_devices"),
        read_table(spark, root, "feeder_lines"), read_table(spark, root, "org_units"),
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL


def _trips_sql(distinct: bool) -> str:
    src = S.dedup("scada_events") if distinct else "scada_events"
    return f"""
trips AS (SELECT e.event_id, e.device_id, e.ts, d.org_id, d.area, d.line_id, {S.local_date('e.ts')} AS day,
                 {S.month_key('e.ts')} AS period_key
          FROM {src} e JOIN field_devices d ON e.device_id = d.device_id AND d.device_type = 'switch'
          WHERE e.source = 'switch' AND e.status = 0)"""


TRIPPED_SWITCHES_YTD_SQL = f"""
WITH RECURSIVE {S.CLOSURE}, {_trips_sql(True)},
t AS (SELECT * FROM trips WHERE year(day) = 2024),
u AS {S.credited('t', 'org_id')},
starts AS (SELECT unit_id, min(day) AS s FROM u GROUP BY unit_id),
days AS (SELECT st.unit_id, CAST(r.range AS DATE) AS day FROM starts st,
         range(st.s, DATE '2025-01-01', INTERVAL 1 DAY) r)
SELECT d.day, d.unit_id AS org_id,
       (SELECT count(DISTINCT device_id) FROM u WHERE u.unit_id = d.unit_id AND u.day <= d.day) AS tripped_ytd,
       (SELECT count(*) FROM u WHERE u.unit_id = d.unit_id AND u.day <= d.day) AS trips_ytd
FROM days d
"""

TRIP_PERIOD_COMPARISON_SQL = f"""
WITH RECURSIVE {S.CLOSURE}, {_trips_sql(True)},
u AS {S.credited('trips', 'org_id')},
monthly AS (SELECT unit_id, period_key, count(*) AS n FROM u GROUP BY ALL),
active AS (SELECT DISTINCT unit_id FROM monthly WHERE period_key LIKE '2024%'),
spine AS (SELECT a.unit_id, strftime(CAST(r.range AS DATE), '%Y%m') AS period_key,
                 strftime(CAST(r.range AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS prev_key,
                 strftime(CAST(r.range AS DATE) - INTERVAL 12 MONTH, '%Y%m') AS year_ago_key
          FROM active a, range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r)
SELECT s.period_key, s.unit_id AS org_id, COALESCE(m0.n, 0) AS trips, s.prev_key, COALESCE(m1.n, 0) AS prev_trips,
       s.year_ago_key, COALESCE(m2.n, 0) AS year_ago_trips
FROM spine s
LEFT JOIN monthly m0 ON m0.unit_id = s.unit_id AND m0.period_key = s.period_key
LEFT JOIN monthly m1 ON m1.unit_id = s.unit_id AND m1.period_key = s.prev_key
LEFT JOIN monthly m2 ON m2.unit_id = s.unit_id AND m2.period_key = s.year_ago_key
"""

_AREAS = """JOIN (VALUES (1), (2), (3)) a(area_code)
     ON a.area_code = 1 OR (a.area_code = 2 AND f.area = '0') OR (a.area_code = 3 AND f.area = '1')"""

TRIP_REPORT_SQL = f"""
WITH RECURSIVE {S.CLOSURE}, {_trips_sql(False)},
t AS (SELECT tr.*, l.line_class FROM trips tr LEFT JOIN feeder_lines l ON tr.line_id = l.line_id),
u AS {S.credited('t', 'org_id', levels='3, 4, 5')},
c AS (SELECT f.period_key, f.unit_id AS org_id, a.area_code, count(*) AS trips, count(DISTINCT device_id) AS tripped_switches,
             count(*) FILTER (WHERE line_class = 1) AS trips_class1, count(*) FILTER (WHERE line_class = 2) AS trips_class2,
             count(*) FILTER (WHERE line_class = 3) AS trips_class3, count(*) FILTER (WHERE line_class = 4) AS trips_class4,
             count(*) FILTER (WHERE line_class = 5) AS trips_class5
      FROM u f {_AREAS} GROUP BY ALL),
lines AS (SELECT l.*, p.parent_id AS crew_parent FROM feeder_lines l LEFT JOIN org_units p ON l.crew_id = p.org_id),
lu AS {S.credited('lines', 'crew_parent', levels='3, 4, 5')},
km AS (SELECT f.unit_id AS org_id, a.area_code, sum(length_km) AS line_km FROM lu f {_AREAS} GROUP BY ALL)
SELECT c.*, km.line_km, CASE WHEN km.line_km IS NULL OR km.line_km = 0 THEN NULL ELSE 100.0 * c.trips / km.line_km END AS trip_rate
FROM c LEFT JOIN km USING (org_id, area_code)
"""
