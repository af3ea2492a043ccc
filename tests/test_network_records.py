"""Incidents, fault traces, ticket backlog, overload records and the audit of references."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridmetrics.operators.running import running_max
from gridmetrics.plans import audit, backlog, incidents, overloads
from gridmetrics.sources.schemas import DDL
from gridmetrics.sources.sinks import read_partitioned
from gridmetrics.sources.tables import read_table
from gridmetrics.sources.workspace import new_work_path
from tests.oracle import assert_same

CASES = [
    ("incidents", incidents.run_outage_incident_register, incidents.OUTAGE_INCIDENT_REGISTER_SQL),
    ("fault_trace", incidents.run_fault_handling_trace, incidents.FAULT_HANDLING_TRACE_SQL),
    ("backlog", backlog.run_repair_backlog_daily, backlog.REPAIR_BACKLOG_DAILY_SQL),
    ("overloads", overloads.run_transformer_overload_profile, overloads.TRANSFORMER_OVERLOAD_PROFILE_SQL),
    ("references", audit.run_feed_reference_audit, audit.FEED_REFERENCE_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, tables, name, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql)


def test_running_max_equals_one_pass(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), k, rng.choice([None, rng.randrange(100)])) for k in range(200)]
    frame = spark.createDataFrame(rows, "key string, at int, value int").withColumn("piece", F.floor(F.col("at") / 7))
    for own in (True, False):
        found = running_max(frame, ["key"], "piece", ["at"], F.col("value"), "top", own).collect()
        for r in found:
            before = [v for key, at, v in rows if key == r["key"] and v is not None and (at < r["at"] or own and at == r["at"])]
            assert r["top"] == max(before, default=None)
        assert len(found) == len(rows)


def table(spark, name, rows):
    """Rows given as dictionaries; columns left out are NULL."""
    schema = spark.createDataFrame([], DDL[name]).schema
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def at(hours):
    return datetime(2024, 3, 30) + timedelta(hours=hours)


def test_incident_runs_over_days_and_counts_shared_customers_once(spark):
    base = {"valid": "1", "onoff": "0", "line_id": "L", "scope": "transformer", "category": "1"}
    spans = [(9, 0, 60, "T1"), (4, 20, 30, "T2"), (5, 60, None, "T1"), (6, 61, 50, None), (7, 62, 63, "T2")]
    rows = [base | {"event_id": k, "off_at": at(off), "on_at": None if on is None else at(on), "transformer_id": t, "notice_id": f"N{k}"} for k, off, on, t in spans]
    rows += [rows[0], base | {"event_id": 8, "off_at": at(1), "line_id": None}]
    meters = [{"transformer_id": t, "customer_no": c} for t, c in (("T1", "x"), ("T2", "x"), ("T2", "y"), ("T2", "y"))]
    tickets = [{"ticket_id": f"R{k}", "source": s, "outage_id": n} for k, (s, n) in enumerate([("04", "N9"), ("88", "N4"), ("01", "N9"), ("04", None)])]
    found = incidents.outage_incident_register(table(spark, "outage_records", rows), table(spark, "meter_points", meters), table(spark, "repair_tickets", tickets))
    assert sorted(tuple(r) for r in found.collect()) == [
        (4, "L", at(0), at(60), 3, 1, False, 2, 2, 2),
        (6, "L", at(61), at(61), 1, 0, False, 0, 0, 0),
        (7, "L", at(62), at(63), 1, 0, False, 1, 2, 0),
    ]


def test_quarantine_holds_each_faulty_row_once(spark, tables):
    folder, con = tables
    feeds = {t: read_table(spark, folder, t) for t in audit.TABLES}
    place = new_work_path(spark, "test-references")
    counts = {r["reference"]: r["missing"] + r["unmatched"] for r in audit.audit_feeds(feeds, place).collect()}
    held = read_partitioned(spark, place)
    assert {r["reference"]: r["count"] for r in held.groupBy("reference").count().collect()} == {k: n for k, n in counts.items() if n}
    row = held.where("reference = 'outage_records.line_id' and value is not null").first()
    assert row is None or json.loads(row["record"])["line_id"] == row["value"]
