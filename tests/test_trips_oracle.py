import pytest

from gridmetrics.plans import trips as T
from tests.oracle import assert_same

CASES = [
    ("tripped_switches_ytd", T.run_tripped_switches_ytd, T.TRIPPED_SWITCHES_YTD_SQL),
    ("trip_period_comparison", T.run_trip_period_comparison, T.TRIP_PERIOD_COMPARISON_SQL),
    ("trip_report", T.run_trip_report, T.TRIP_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, tables, name, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql)
