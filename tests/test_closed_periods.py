"""Closed periods and period totals over made-up days."""

from datetime import date, datetime

import pytest
from gridmetrics.plans.closed_periods import CLOSED_PERIODS_SQL, read_closed_periods, restate_closed_periods, run_closed_periods
from gridmetrics.sources.workspace import new_work_path
from tests.oracle import assert_same

ROOT = "6400000000"


def test_matches_expected_sql(spark, tables):
    folder, con = tables
    assert_same(run_closed_periods(spark, folder), con, CLOSED_PERIODS_SQL)


@pytest.fixture(scope="module")
def orgs(spark):
    return spark.createDataFrame([(ROOT, 3, None), ("c", 4, ROOT)], "org_id string, level int, parent_id string")


def outages(spark, rows):
    """Rows of (date of the outage, load day, hours) at unit c."""
    made = [(datetime(2024, *when, 4), date(2024, *loaded), "c", hours) for when, loaded, hours in rows]
    return spark.createDataFrame(made, "off_at timestamp, day date, org_id string, duration double")


def months(spark, store):
    rows = read_closed_periods(spark, store).where("grain = 'month' AND org_id = 'c'").collect()
    return {r["period_key"]: tuple(r)[3:] for r in rows}


def test_late_records_restate_only_their_periods(spark, orgs):
    rows = outages(spark, [((1, 5), (1, 5), 1.0), ((1, 31), (2, 2), 2.0), ((2, 3), (2, 29), 4.0), ((3, 1), (3, 1), None), ((1, 9), (3, 8), 8.0)])
    store = new_work_path(spark, "test-closed")

    def load(*days, **more):
        return restate_closed_periods(spark, rows, orgs, store, [date(2024, *d) for d in days], **more)

    load((1, 5), (1, 30))
    assert months(spark, store) == {}
    load((2, 2))
    assert months(spark, store) == {"202401": (1, 1.0, 1, 2.0, 2, 3.0, date(2024, 2, 2))}
    load((2, 29), (3, 1))
    assert months(spark, store)["202402"] == (1, 4.0, 0, 0.0, 1, 4.0, None)
    written = load((3, 8))
    assert "month-202401" in written and "month-202402" not in written
    assert months(spark, store)["202401"] == (1, 1.0, 2, 10.0, 3, 11.0, date(2024, 3, 8))
    before = months(spark, store)
    assert "month-202402" in load(since=date(2024, 2, 10)) and months(spark, store) == before


def test_a_replay_without_rows_clears_its_periods(spark, orgs):
    store = new_work_path(spark, "test-closed")
    rows = outages(spark, [((1, 5), (1, 5), 1.0), ((2, 5), (2, 5), 1.0)])
    days = [date(2024, 1, 5), date(2024, 2, 5), date(2024, 3, 5)]
    restate_closed_periods(spark, rows, orgs, store, days)
    assert set(months(spark, store)) == {"202401", "202402"}
    restate_closed_periods(spark, rows.where("day > '2024-02-01'"), orgs, store, days[:1])
    assert set(months(spark, store)) == {"202402"}
