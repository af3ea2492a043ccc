"""Incidents of the network: outages that belong together, and how line faults were handled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmetrics.functions.time import elapsed, local_date
from gridmetrics.operators.running import running_max
from gridmetrics.plans import automation as A
from gridmetrics.plans import sqlparts as S
from gridmetrics.plans.workorders import repair_tickets
from gridmetrics.sources.tables import distinct_events, read_table

INCIDENT = ["line_id", "incident_start"]


def outages_by_incident(outages: DataFrame) -> DataFrame:
    """Every valid outage of a known feeder with the start of its incident.

    Spans of a feeder that overlap or touch, directly or through others, are one
    incident. An outage without an end, or with one before its start, is an instant.
    """
    columns = ("event_id", "line_id", "scope", "transformer_id", "notice_id", "category", "off_at", "on_at")
    valid = outages.where("valid = '1' and onoff = '0' and line_id is not null")
    spans = distinct_events(valid.select(*columns)).withColumns({"end_at": F.greatest("off_at", "on_at"), "_day": local_date("off_at")})
    order = ["off_at", "event_id"]
    covered = running_max(spans, ["line_id"], "_day", order, F.col("end_at"), "_covered_to", own=False)
    begins = F.when(F.col("_covered_to").isNull() | (F.col("off_at") > F.col("_covered_to")), F.col("off_at"))
    return running_max(covered, ["line_id"], "_day", order, begins, "incident_start").drop("_day", "_covered_to")


def incident_customers(hit: DataFrame, meter_points: DataFrame) -> DataFrame:
    """Distinct customers per incident, from its distinct transformers `hit`.

    Customers supplied by one transformer are counted there and added up. Only
    those with several are followed one by one.
    """
    supplied = meter_points.where("customer_no is not null and transformer_id is not null").select("transformer_id", "customer_no").distinct()
    supplied = supplied.withColumn("_supplies", F.count("*").over(Window.partitionBy("customer_no")))
    settled = supplied.where("_supplies = 1").groupBy("transformer_id").agg(F.count("*").alias("customers"))
    several = hit.join(supplied.where("_supplies > 1"), "transformer_id").select(*INCIDENT, "customer_no").distinct()
    parts = hit.join(settled, "transformer_id").select(*INCIDENT, "customers")
    return parts.unionByName(several.groupBy(*INCIDENT).agg(F.count("*").alias("customers"))).groupBy(*INCIDENT).agg(F.sum("customers").alias("customers"))


def outage_incident_register(outages: DataFrame, meter_points: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per incident with the transformers, customers and repair tickets it involved."""
    members = outages_by_incident(outages).checkpoint()
    incidents = members.groupBy(*INCIDENT).agg(
        F.min("event_id").alias("incident_id"),
        F.max("end_at").alias("end_at"),
        F.count("*").alias("outages"),
        F.count_if(F.col("on_at").isNull()).alias("unrestored"),
        F.coalesce(F.bool_or(F.col("category") == "2"), F.lit(False)).alias("fault"),
    )
    hit = members.where("scope = 'transformer' and transformer_id is not null").select(*INCIDENT, "transformer_id").distinct()
    notices = members.where("notice_id is not null").select(*INCIDENT, F.col("notice_id").alias("outage_id")).distinct()
    per_notice = repair_tickets(tickets).groupBy("outage_id").agg(F.count_distinct("ticket_id").alias("tickets"))
    involved = (
        hit.groupBy(*INCIDENT).agg(F.count("*").alias("transformers")),
        incident_customers(hit, meter_points),
        notices.join(per_notice, "outage_id").groupBy(*INCIDENT).agg(F.sum("tickets").alias("tickets")),
    )
    for measure in involved:
        incidents = incidents.join(measure, INCIDENT, "left")
    return incidents.select(
        "incident_id", "line_id", F.col("incident_start").alias("start_at"), "end_at", "outages", "unrestored", "fault",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("transformers", "customers", "tickets")),
    )


def run_outage_incident_register(spark: SparkSession, root: str) -> DataFrame:
    return outage_incident_register(*(read_table(spark, root, t) for t in ("outage_records", "meter_points", "repair_tickets")))


def fault_handling_trace(events: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per line fault with the automation runs and remote commands that followed it.

    A log entry belongs to the latest fault of its feeder at that time, however
    long ago; of faults at one instant, to the one with the greatest id.
    """
    silent = events.withColumn("message", F.lit(None).cast("string"))
    fault = F.struct("ts", "event_id")
    nothing = F.lit(None).cast("string")
    faults = A.line_faults(silent, devices).select("line_id", "event_id", "ts").distinct()
    faults = faults.select("line_id", "ts", fault.alias("fault"), nothing.alias("said"))
    runs = A.automation_events(events, devices).select("line_id", "ts", F.col("outcome").alias("said"))
    result = F.when(F.col("is_success"), "command").otherwise("failed command")
    commands = A.control_outcomes(events, devices).select("line_id", "ts", result.alias("said"))
    entries = runs.unionByName(commands).withColumn("fault", F.lit(None).cast(faults.schema["fault"].dataType))
    log = faults.unionByName(entries).withColumn("_day", local_date("ts")).checkpoint()
    known = log.where("line_id is not null")
    # At one instant, faults come before the entries that may belong to them.
    followed = running_max(known, ["line_id"], "_day", ["ts", F.col("said").isNotNull()], F.col("fault"), "_latest")
    traced = followed.withColumn("fault", F.coalesce("fault", "_latest")).drop("_latest")
    traced = traced.unionByName(log.where("line_id is null and said is null")).where("fault is not null")

    def entries_of(*said: str):
        return F.count_if(F.col("said").isin(*said))

    def first_of(said: str):
        return F.min(F.when(F.col("said") == said, F.col("ts")))

    return (
        traced.groupBy("line_id", "fault")
        .agg(
            entries_of("started").alias("started"),
            entries_of("succeeded").alias("succeeded"),
            first_of("started").alias("first_started_at"),
            first_of("succeeded").alias("first_succeeded_at"),
            entries_of("command", "failed command").alias("commands"),
            entries_of("failed command").alias("failed_commands"),
        )
        .select(
            "fault.event_id", "line_id", F.col("fault.ts").alias("fault_at"), "started", "succeeded", "first_started_at", "first_succeeded_at",
            elapsed("fault.ts", "first_succeeded_at").alias("success_minutes"), "commands", "failed_commands",
            F.when(F.col("succeeded") > 0, "succeeded").when(F.col("started") > 0, "started").otherwise("none").alias("result"),
        )
    )


def run_fault_handling_trace(spark: SparkSession, root: str) -> DataFrame:
    return fault_handling_trace(read_table(spark, root, "scada_events"), read_table(spark, root, "field_devices"))


OUTAGE_INCIDENT_REGISTER_SQL = f"""
WITH outages AS (SELECT *, greatest(off_at, COALESCE(on_at, off_at)) AS end_at FROM {S.dedup('outage_records')}
                 WHERE valid = '1' AND onoff = '0' AND line_id IS NOT NULL),
marked AS (SELECT *, CASE WHEN off_at <= max(end_at) OVER (PARTITION BY line_id ORDER BY off_at, event_id
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS begins FROM outages),
grouped AS (SELECT *, sum(begins) OVER (PARTITION BY line_id ORDER BY off_at, event_id ROWS UNBOUNDED PRECEDING) AS k FROM marked),
people AS (SELECT line_id, k, count(DISTINCT customer_no) AS customers FROM grouped JOIN meter_points USING (transformer_id)
           WHERE scope = 'transformer' GROUP BY ALL),
repairs AS (SELECT line_id, k, count(DISTINCT ticket_id) AS tickets FROM grouped JOIN repair_tickets t ON notice_id = outage_id
            WHERE t.source IN ('04', '88') GROUP BY ALL)
SELECT min(event_id) AS incident_id, line_id, min(off_at) AS start_at, max(end_at) AS end_at, count(*) AS outages,
       count(*) FILTER (on_at IS NULL) AS unrestored, count(*) FILTER (category = '2') > 0 AS fault,
       count(DISTINCT transformer_id) FILTER (scope = 'transformer') AS transformers,
       COALESCE(any_value(customers), 0) AS customers, COALESCE(any_value(tickets), 0) AS tickets
FROM grouped LEFT JOIN people USING (line_id, k) LEFT JOIN repairs USING (line_id, k) GROUP BY line_id, k
"""

FAULT_HANDLING_TRACE_SQL = f"""
WITH faults AS (SELECT DISTINCT event_id, line_id, ts FROM ({A.LINE_FAULTS_SQL})),
entries AS (SELECT line_id, ts, outcome AS said FROM ({A.AUTOMATION_EVENTS_SQL})
            UNION ALL SELECT line_id, ts, CASE WHEN is_success THEN 'good' ELSE 'bad' END FROM ({A.CONTROL_OUTCOMES_SQL})),
instants AS (SELECT line_id, ts AS fault_at, max(event_id) AS event_id FROM faults GROUP BY ALL),
owned AS (SELECT i.line_id, i.event_id, e.ts, e.said FROM entries e ASOF JOIN instants i ON e.line_id = i.line_id AND e.ts >= i.fault_at)
SELECT f.event_id, f.line_id, f.ts AS fault_at, count(*) FILTER (said = 'started') AS started, count(*) FILTER (said = 'succeeded') AS succeeded,
       min(o.ts) FILTER (said = 'started') AS first_started_at, min(o.ts) FILTER (said = 'succeeded') AS first_succeeded_at,
       (epoch_us(min(o.ts) FILTER (said = 'succeeded')) - epoch_us(f.ts)) / 60000000.0 AS success_minutes,
       count(*) FILTER (said IN ('good', 'bad')) AS commands, count(*) FILTER (said = 'bad') AS failed_commands,
       CASE WHEN count(*) FILTER (said = 'succeeded') > 0 THEN 'succeeded' WHEN count(*) FILTER (said = 'started') > 0 THEN 'started' ELSE 'none' END AS result
FROM faults f LEFT JOIN owned o ON f.event_id = o.event_id AND f.line_id = o.line_id GROUP BY f.event_id, f.line_id, f.ts
"""
