import pytest

from gridmetrics.plans import automation as A
from tests.oracle import assert_same

CASES = [
    ("control_outcomes", A.run_control_outcomes, A.CONTROL_OUTCOMES_SQL),
    ("control_outcomes_flagged", A.run_control_outcomes_flagged, A.CONTROL_OUTCOMES_FLAGGED_SQL),
    ("automation_events", A.run_automation_events, A.AUTOMATION_EVENTS_SQL),
    ("line_faults", A.run_line_faults, A.LINE_FAULTS_SQL),
    ("feeder_coverage", A.run_feeder_coverage, A.FEEDER_COVERAGE_SQL),
    ("signal_soe_match_per_change", A.run_signal_soe_match_per_change, A.SIGNAL_SOE_MATCH_PER_CHANGE_SQL),
    ("signal_soe_match_per_signal", A.run_signal_soe_match_per_signal, A.SIGNAL_SOE_MATCH_PER_SIGNAL_SQL),
    ("signal_soe_match_flagged", A.run_signal_soe_match_flagged, A.SIGNAL_SOE_MATCH_FLAGGED_SQL),
    ("terminal_availability", A.run_terminal_availability, A.TERMINAL_AVAILABILITY_SQL),
    ("terminal_availability_daily", A.run_terminal_availability_daily, A.TERMINAL_AVAILABILITY_DAILY_SQL),
    ("latest_link_state_before", A.run_latest_link_state_before, A.LATEST_LINK_STATE_BEFORE_SQL),
    ("terminal_state_intervals", A.run_terminal_state_intervals, A.TERMINAL_STATE_INTERVALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, tables, name, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql)


SCORECARDS = [
    ("operations_scorecard", A.run_operations_scorecard, A.OPERATIONS_SCORECARD_SQL),
    ("rollout_scorecard", A.run_rollout_scorecard, A.ROLLOUT_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,job,sql", SCORECARDS, ids=[c[0] for c in SCORECARDS])
def test_scorecards_match_expected_sql(spark, tables, name, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql)


def test_publishing_the_automation_job_replaces_periods(spark, tables):
    import tempfile

    from gridmetrics.sources.tables import read_table

    folder, _ = tables
    if not folder.endswith("sf0.01"):
        pytest.skip("one data set is enough for the publishing mechanics")
    target = tempfile.mkdtemp(prefix="gm-da-", dir="/tmp")
    ev, dev, fl, orgs = (read_table(spark, folder, n) for n in ("scada_events", "field_devices", "feeder_lines", "org_units"))
    A.publish_automation_report(spark, ev, dev, fl, orgs, target, grain="quarter")
    first = spark.read.parquet(f"{target}/operations").count()
    A.publish_automation_report(spark, ev, dev, fl, orgs, target, grain="quarter")
    assert spark.read.parquet(f"{target}/operations").count() == first == orgs.count() * 3 * 4
    assert spark.read.parquet(f"{target}/control").count() == A.run_control_outcomes(spark, folder).count()
