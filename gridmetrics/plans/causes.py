"""Fault causes behind repair tickets, per unit and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.periods import month_key
from gridmetrics.functions.time import HOUR_US, local_date
from gridmetrics.operators.rollups import roll_up, roll_up_entities
from gridmetrics.plans import sqlparts as S
from gridmetrics.plans.workorders import CAUSE_CLASS, TOP_LEVEL_PARENT, repair_tickets
from gridmetrics.sources.sinks import publish
from gridmetrics.sources.tables import read_table
from gridmetrics.sources.workspace import new_work_path


def categories_of_causes(codes: DataFrame) -> DataFrame:
    """Every different (cause, category) of the active fault-cause entries.

    A code with several entries can have several categories; an entry without an active parent gives none.
    """
    active = codes.where((F.col("class") == CAUSE_CLASS) & (F.col("active") == "1"))
    parents = active.select(F.col("code_id").alias("_pid"), F.col("code").alias("_parent_code"))
    category = F.when(F.col("parent_id") == int(TOP_LEVEL_PARENT), F.col("code")).otherwise(F.col("_parent_code"))
    joined = active.join(parents, F.col("parent_id") == F.col("_pid"), "left")
    return joined.select(F.col("code").alias("_code"), category.alias("category")).where("category is not null").distinct()


def repair_cause_report(tickets: DataFrame, codes: DataFrame, orgs: DataFrame) -> DataFrame:
    """Tickets, their share, customers and mean repair hours per month, unit and cause category.

    A ticket counts once in each of its categories, or in category NULL if it has none.
    """
    took = (F.unix_micros("repaired_at") - F.unix_micros("notified_at")) / F.lit(HOUR_US)
    rows = repair_tickets(tickets).where("registered_at is not null").select(
        month_key(local_date("registered_at")).alias("period_key"), F.col("org_id").alias("own_id"), "cause", "customer_nos", took.alias("took")
    )
    # A row per customer; the ticket itself counts in the first of them.
    customers = F.posexplode_outer(F.array_distinct("customer_nos")).alias("place", "customer_no")
    facts = rows.join(categories_of_causes(codes), F.col("cause") == F.col("_code"), "left").select("period_key", "own_id", "category", "took", customers)
    first = F.coalesce(F.col("place") == 0, F.lit(True))
    sums = {
        "tickets": F.when(first, 1).otherwise(0),
        "hours": F.when(first, F.col("took")),
        "timed": F.when(first & F.col("took").isNotNull(), 1).otherwise(0),
        "entries": F.lit(1),
    }
    credit = {"unit_col": "own_id"}
    found = roll_up_entities(
        facts, orgs, ["period_key", "category"], "customer_no", ["own_id"], sums, {"customers": ("entries", 1)}, **credit
    )
    everything = roll_up(rows, orgs, ["period_key"], ["own_id"], {"all_tickets": F.lit(1)}, **credit)
    return found.join(everything, ["period_key", "unit_id"]).select(
        "period_key",
        F.col("unit_id").alias("org_id"),
        "category",
        "tickets",
        (100.0 * F.col("tickets") / F.col("all_tickets")).alias("share_pct"),
        "customers",
        F.when(F.col("timed") > 0, F.col("hours") / F.col("timed")).alias("mean_repair_hours"),
    )


def run_repair_cause_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the report by month, each replaced as a unit, and return the stored table."""
    report = repair_cause_report(*(read_table(spark, root, t) for t in ("repair_tickets", "fault_cause_codes", "org_units")))
    return publish(report, new_work_path(spark, "repair-causes"), "period_key")


REPAIR_CAUSE_REPORT_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
valid AS (SELECT * FROM fault_cause_codes WHERE class = '500001' AND active = '1'),
categories AS (SELECT DISTINCT c.code, CASE WHEN c.parent_id = -1 THEN c.code ELSE p.code END AS category
               FROM valid c LEFT JOIN valid p ON c.parent_id = p.code_id WHERE CASE WHEN c.parent_id = -1 THEN c.code ELSE p.code END IS NOT NULL),
tickets AS (SELECT ticket_id, {S.month_key('registered_at')} AS period_key, org_id, cause, customer_nos,
                   (epoch_us(repaired_at) - epoch_us(notified_at)) / 3600000000.0 AS took
            FROM repair_tickets WHERE source IN ('04', '88') AND registered_at IS NOT NULL),
units AS {S.credited('tickets', 'org_id')},
totals AS (SELECT period_key, unit_id, count(*) AS everything FROM units GROUP BY ALL),
placed AS (SELECT u.*, c.category FROM units u LEFT JOIN categories c ON u.cause = c.code),
people AS (SELECT period_key, unit_id, category, count(DISTINCT no) AS customers
           FROM (SELECT period_key, unit_id, category, unnest(customer_nos) AS no FROM placed) GROUP BY ALL)
SELECT p.period_key, p.unit_id AS org_id, p.category, count(*) AS tickets, 100.0 * count(*) / any_value(t.everything) AS share_pct,
       COALESCE(any_value(n.customers), 0) AS customers, avg(took) AS mean_repair_hours
FROM placed p JOIN totals t USING (period_key, unit_id)
LEFT JOIN people n ON n.period_key = p.period_key AND n.unit_id = p.unit_id AND n.category IS NOT DISTINCT FROM p.category
GROUP BY p.period_key, p.unit_id, p.category
"""
