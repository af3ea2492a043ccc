"""Organisation trees of any depth, registers that change, and republished periods."""

import pytest
from pyspark.sql import functions as F
from gridmetrics.operators.hierarchy import org_closure
from gridmetrics.plans import ingest
from gridmetrics.plans.workorders import ticket_stage
from gridmetrics.sources.schemas import DDL

TREE = "org_id string, level int, parent_id string"


@pytest.mark.parametrize("depth", [1, 3, 80, 150])
def test_every_ancestor_of_a_deep_chain(spark, depth):
    chain = spark.createDataFrame([(str(k), k, str(k - 1) if k else None) for k in range(depth)], TREE)
    pairs = {(r["org_id"], r["ancestor_id"], r["depth"], r["ancestor_level"]) for r in org_closure(chain).collect()}
    assert pairs == {(str(a), str(b), a - b, b) for a in range(depth) for b in range(a + 1)}


def test_a_cycle_is_an_error(spark):
    with pytest.raises(ValueError, match="cycle"):
        org_closure(spark.createDataFrame([("a", 1, "b"), ("b", 1, "a")], TREE))


def test_a_register_that_grows_within_a_session(spark, tmp_path):
    for units in (3, 9):
        rows = [(str(k), 3, "0" if k else None) for k in range(units)]
        spark.createDataFrame(rows, TREE).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "units"))
        closure = org_closure(spark.read.schema(TREE).parquet(str(tmp_path / "units")))
        assert closure.select("org_id").distinct().count() == units


def test_ticket_stage_with_unknown_codes(spark):
    tickets = spark.createDataFrame([], DDL["repair_tickets"])
    row = {f.name: None for f in tickets.schema} | {"source": "04", "status": "02", "steps": [], "dispatches": []}
    step = dict.fromkeys(tickets.schema["steps"].dataType.elementType.names)
    sent = dict.fromkeys(tickets.schema["dispatches"].dataType.elementType.names)
    arrived = spark.sql("select timestamp'2024-01-01' t").first()["t"]
    rows = [
        row | {"ticket_id": "a", "dispatches": [sent]},
        row | {"ticket_id": "b", "dispatches": [sent | {"voided": "F"}], "arrived_at": arrived, "steps": [step]},
    ]
    found = ticket_stage(spark.createDataFrame([tuple(r[n] for n in tickets.columns) for r in rows], tickets.schema))
    assert {r["ticket_id"]: r["stage"] for r in found.collect()} == {"a": 100, "b": 102}


def test_corrected_rows_leave_the_quarantine(spark, tmp_path):
    names = spark.createDataFrame([], DDL["outage_records"]).schema
    good = {"event_id": 1, "day": "2024-03-01", "scope": "feeder", "line_id": "L1", "off_at": "2024-03-01 00:00:00"}
    for row, usable, held in ((good | {"off_at": None}, 0, 1), (good, 1, 0)):
        raw = spark.createDataFrame([row], ", ".join(f"{k} {'long' if k == 'event_id' else 'string'}" for k in good))
        raw = raw.select(*[(F.col(f.name) if f.name in good else F.lit(None)).cast(f.dataType).alias(f.name) for f in names])
        ingest.ingest_outage_extract(raw, str(tmp_path / "rows"), str(tmp_path / "held"))
        for name, count in (("rows", usable), ("held", held)):
            assert spark.read.schema(DDL["outage_records"]).parquet(str(tmp_path / name)).count() == count
