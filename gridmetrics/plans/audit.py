"""Feed rows whose asset, customer, outage, cause or unit is in no register.

Reports join the feeds with their registers and drop such rows unseen. The audit
counts them for each reference and sets them aside, whole, for repair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.operators.registers import join_register
from gridmetrics.plans import sqlparts as S
from gridmetrics.sources.sinks import write_partitioned
from gridmetrics.sources.tables import read_table
from gridmetrics.sources.workspace import new_work_path

# Feed: its references, each with the condition for rows that have it (NULL: all), its column, and the register's table, column and condition.
REFERENCES = {
    "outage_records": {
        "transformer_id": ("scope = 'transformer'", "transformer_id", "transformers", "transformer_id", None),
        "line_id": (None, "line_id", "feeder_lines", "line_id", None),
        "org_id": (None, "org_id", "org_units", "org_id", None),
    },
    "customer_outages": {"customer_no": (None, "customer_no", "meter_points", "customer_no", None)},
    "transformer_alarms": {"transformer_id": (None, "transformer_id", "transformers", "transformer_id", None)},
    "load_curves": {"zone_id": (None, "zone_id", "transformers", "zone_id", None)},
    "repair_tickets": {
        "outage_id": (None, "outage_id", "outage_records", "notice_id", None),
        "cause": (None, "cause", "fault_cause_codes", "code", None),
        "org_id": (None, "org_id", "org_units", "org_id", None),
    },
    "crew_tasks": {"crew_id": (None, "crew_id", "org_units", "org_id", None)},
    "scada_events": {
        "link": ("source = 'link'", "channel_id", "field_devices", "channel_id", "device_type = 'terminal'"),
        "command": ("source = 'command'", "device_id", "field_devices", "device_id", "device_type = 'breaker'"),
        "automation": ("source = 'automation'", "device_id", "field_devices", "device_id", "device_type = 'breaker'"),
        "switch": ("source = 'switch'", "device_id", "field_devices", "device_id", "device_type = 'switch'"),
        "signal_change": ("source = 'signal_change'", "device_id", "field_devices", "signal_id", None),
        "soe": ("source = 'soe'", "device_id", "field_devices", "signal_id", None),
        "accident": ("source = 'accident'", "device_id", "field_devices", "signal_id", None),
    },
}
TABLES = sorted({*REFERENCES, *(entry[2] for found in REFERENCES.values() for entry in found.values())})


def _references(feed: str) -> Column:
    """The references of a feed's row as (reference, value) entries, one row for each."""
    entries = [
        F.when(F.expr(has or "true"), F.struct(F.lit(f"{feed}.{name}").alias("reference"), F.col(column).cast("string").alias("value")))
        for name, (has, column, *_) in REFERENCES[feed].items()
    ]
    return F.explode(F.array_compact(F.array(*entries))).alias("r")


def _values(feed: str, rows: DataFrame) -> DataFrame:
    """(reference, value, records): how many rows of a feed hold each value. A repeated event counts once."""
    if "event_id" in rows.columns:
        rows = rows.select("event_id", _references(feed)).distinct()
    else:
        rows = rows.select(_references(feed))
    return rows.groupBy("r.reference", "r.value").agg(F.count("*").alias("records"))


def _registered(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (reference, value) that the reference's register holds, each register read once for all that look into it."""
    held: dict[tuple, list[str]] = {}
    for feed, found in REFERENCES.items():
        for name, (_, _, *register) in found.items():
            held.setdefault(tuple(register), []).append(f"{feed}.{name}")
    parts = []
    for (table, column, only), names in held.items():
        values = tables[table].where(only or "true").select(F.col(column).cast("string").alias("value")).where("value is not null").distinct()
        parts.append(values.select(F.explode(F.array(*map(F.lit, names))).alias("reference"), "value", F.lit(True).alias("known")))
    return reduce(DataFrame.unionByName, parts)


def reference_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(reference, value, records, known) for every different value that the feeds hold.

    Rows shrink to their values before they meet a register, so a device with
    very many events is looked up once.
    """
    held = reduce(DataFrame.unionByName, (_values(feed, tables[feed]) for feed in REFERENCES))
    return held.join(_registered(tables), ["reference", "value"], "left").withColumn("known", F.coalesce("known", F.lit(False)))


def feed_reference_audit(values: DataFrame) -> DataFrame:
    """Rows per reference: all, without a value, with a registered value, and with another. A feed without rows gives zeros."""
    names = [f"{feed}.{name}" for feed, found in REFERENCES.items() for name in found]
    every = values.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, names))).alias("reference"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("records"), F.lit(False).alias("known")
    )
    missing, known = F.col("value").isNull(), F.col("known")
    measures = {"missing": missing, "matched": known, "unmatched": ~missing & ~known}
    return (
        values.unionByName(every)
        .groupBy("reference")
        .agg(
            F.sum("records").alias("records"),
            *(F.sum(F.when(which, F.col("records")).otherwise(0)).alias(name) for name, which in measures.items()),
            F.count_if(measures["unmatched"]).alias("unmatched_values"),
        )
    )


def unmatched_rows(tables: dict[str, DataFrame], values: DataFrame) -> DataFrame:
    """(reference, value, record) for each feed row with a missing or unregistered value; `record` is the whole row as JSON.

    A row appears once for each of its faulty references, a repeated event once.
    """
    bad = values.where("value is not null and not known")
    parts = []
    for feed in REFERENCES:
        rows = tables[feed]
        own = bad.where(F.col("reference").startswith(f"{feed}.")).select(F.concat_ws("=", "reference", "value").alias("_bad"))
        spread = "event_id" if "event_id" in rows.columns else rows.columns[0]
        asked = rows.select("*", _references(feed)).withColumn("_asked", F.concat_ws("=", "r.reference", "r.value"))
        found = join_register(asked.where("r.value is not null"), own, "_asked", "_bad", spread).drop("_bad")
        found = found.unionByName(asked.where("r.value is null"))
        kept = found.select("r.reference", "r.value", F.to_json(F.struct(*rows.columns)).alias("record"))
        parts.append(kept.distinct() if "event_id" in rows.columns else kept)
    return reduce(DataFrame.unionByName, parts)


def audit_feeds(tables: dict[str, DataFrame], quarantine: str) -> DataFrame:
    """Write the faulty rows to the table at `quarantine`, by reference, and return the counts."""
    values = reference_values(tables).checkpoint()
    write_partitioned(unmatched_rows(tables, values), quarantine, "reference")
    return feed_reference_audit(values)


def run_feed_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit_feeds({t: read_table(spark, root, t) for t in TABLES}, new_work_path(spark, "unmatched-references"))


def _audit_sql() -> str:
    parts = []
    for feed, found in REFERENCES.items():
        rows = S.dedup(feed) if feed in ("outage_records", "customer_outages", "transformer_alarms", "scada_events") else feed
        for name, (has, column, table, key, only) in found.items():
            known = f"{column} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL AND {only or 'TRUE'})"
            parts.append(
                f"SELECT '{feed}.{name}' AS reference, count(*) AS records, count(*) FILTER ({column} IS NULL) AS missing, "
                f"count(*) FILTER ({known}) AS matched, count(*) FILTER (NOT {known}) AS unmatched, "
                f"count(DISTINCT {column}) FILTER (NOT {known}) AS unmatched_values FROM {rows} WHERE {has or 'TRUE'}"
            )
    return "\nUNION ALL ".join(parts)


FEED_REFERENCE_AUDIT_SQL = _audit_sql()
