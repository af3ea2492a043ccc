"""Properties: results do not depend on row order or partitioning; online and offline time tile each day."""

from pyspark.sql import functions as F

from gridmetrics.plans import automation as A
from gridmetrics.plans import reliability as R
from gridmetrics.sources.tables import read_table
from tests.oracle import assert_frames_equal


def _shuffled(df, n):
    return df.repartition(n, F.rand(7)).sortWithinPartitions(F.rand(11))


def test_unit_reliability_ignores_row_order_and_partitions(spark, tables):
    folder, _ = tables
    out, cust, tx, orgs = (read_table(spark, folder, n) for n in ("outage_records", "customer_outages", "transformers", "org_units"))
    base = R.org_reliability_daily(R.classify_outages(out, tx), R.customer_outages_classified(cust, out), tx, orgs)
    out2, cust2 = _shuffled(out, 5), _shuffled(cust, 3)
    again = R.org_reliability_daily(R.classify_outages(out2, tx), R.customer_outages_classified(cust2, out2), tx, orgs)
    assert_frames_equal(again, base)


def test_signal_matches_ignore_row_order_and_partitions(spark, tables):
    folder, _ = tables
    ev, dev = read_table(spark, folder, "scada_events"), read_table(spark, folder, "field_devices")
    assert_frames_equal(A.signal_soe_match_per_change(_shuffled(ev, 7), dev), A.signal_soe_match_per_change(ev, dev))


def test_daily_online_and_offline_time_tile_the_day(spark, tables):
    folder, _ = tables
    links = A.link_events(read_table(spark, folder, "scada_events"), read_table(spark, folder, "field_devices"))
    intervals = A.terminal_state_intervals(links)
    per_terminal = intervals.groupBy("terminal_id").agg(F.sum("hours").alias("h"))
    assert per_terminal.where(F.abs(F.col("h") - F.lit(366 * 24.0)) > 1e-6).count() == 0
    daily = A.daily_terminal_availability(links)
    assert daily.where((F.col("online_hours") < 0) | (F.col("online_hours") > 24.0 + 1e-9)).count() == 0
    assert daily.where(F.col("longest_offline_hours") > 24.0 - F.col("online_hours") + 1e-6).count() == 0
