"""Business time is UTC+8 whatever the session time zone is."""

import pytest

from gridmetrics.plans import automation as A
from gridmetrics.plans import reliability as R
from gridmetrics.plans import trips as T
from gridmetrics.plans import workorders as W
from tests.oracle import assert_same

CASES = [
    ("terminal_availability", A.run_terminal_availability, A.TERMINAL_AVAILABILITY_SQL),
    ("repair_summary", W.run_repair_summary, W.REPAIR_SUMMARY_SQL),
    ("ticket_sla", W.run_ticket_sla, W.TICKET_SLA_SQL),
    ("repeat_outage_transformers_monthly", R.run_repeat_outage_transformers_monthly, R.REPEAT_OUTAGE_TRANSFORMERS_MONTHLY_SQL),
    ("tripped_switches_ytd", T.run_tripped_switches_ytd, T.TRIPPED_SWITCHES_YTD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_results_do_not_depend_on_the_session_time_zone(spark, tables, name, job, sql):
    folder, con = tables
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(job(spark, folder), con, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
