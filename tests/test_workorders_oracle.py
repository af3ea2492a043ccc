import pytest

from gridmetrics.plans import causes
from gridmetrics.plans import workorders as W
from tests.oracle import assert_same

CASES = [
    ("repair_cause_report", causes.run_repair_cause_report, causes.REPAIR_CAUSE_REPORT_SQL),
    ("repair_summary", W.run_repair_summary, W.REPAIR_SUMMARY_SQL),
    ("maintenance_summary", W.run_maintenance_summary, W.MAINTENANCE_SUMMARY_SQL),
    ("inspection_summary", W.run_inspection_summary, W.INSPECTION_SUMMARY_SQL),
    ("ticket_timeline", W.run_ticket_timeline, W.TICKET_TIMELINE_SQL),
    ("ticket_crews", W.run_ticket_crews, W.TICKET_CREWS_SQL),
    ("ticket_impact", W.run_ticket_impact, W.TICKET_IMPACT_SQL),
    ("ticket_stage", W.run_ticket_stage, W.TICKET_STAGE_SQL),
    ("ticket_sla", W.run_ticket_sla, W.TICKET_SLA_SQL),
    ("ticket_sla_monthly_by_unit", W.run_ticket_sla_monthly_by_unit, W.TICKET_SLA_MONTHLY_BY_UNIT_SQL),
    ("work_order_report", W.run_work_order_report, W.WORK_ORDER_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, tables, name, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql)


def test_ticket_detail_has_one_row_per_repair_ticket(spark, tables):
    folder, _ = tables
    detail = W.run_repair_ticket_detail(spark, folder)
    n = detail.count()
    assert n == detail.select("ticket_id").distinct().count()
    assert n == W.run_ticket_stage(spark, folder).count()


def test_republishing_a_period_leaves_one_copy(spark, tables):
    import tempfile

    from gridmetrics.sources.tables import read_table

    folder, _ = tables
    target = tempfile.mkdtemp(prefix="gm-wo-", dir="/tmp") + "/report"
    t, k, o = (read_table(spark, folder, n) for n in ("repair_tickets", "crew_tasks", "org_units"))
    keys = W.publish_work_order_report(spark, t, k, o, target)
    first = spark.read.parquet(target).count()
    assert first == W.work_order_report(t, k, o).count()
    again = W.publish_work_order_report(spark, t, k, o, target, run_date="2024-07-01")
    assert again == ["202406"] and "202406" in keys
    assert spark.read.parquet(target).count() == first
    weekly = W.work_order_report(t, k, o, grain="week")
    assert weekly.where("period_key NOT RLIKE '^[0-9]{8}$'").count() == 0
