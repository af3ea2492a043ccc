import pytest

from gridmetrics.plans import benchmark as B
from tests.oracle import assert_frames_equal, assert_same

CASES = [
    ("in_service_transformers", B.run_in_service_transformers, B.IN_SERVICE_TRANSFORMERS_SQL),
    ("capacity_per_customer", B.run_capacity_per_customer, B.CAPACITY_PER_CUSTOMER_SQL),
    ("mean_supply_radius", B.run_mean_supply_radius, B.MEAN_SUPPLY_RADIUS_SQL),
    ("monitoring_coverage", B.run_monitoring_coverage, B.MONITORING_COVERAGE_SQL),
    ("register_consistency", B.run_register_consistency, B.REGISTER_CONSISTENCY_SQL),
    ("overhead_network_ratio", B.run_overhead_network_ratio, B.OVERHEAD_NETWORK_RATIO_SQL),
    ("curve_reading_counts", B.run_curve_reading_counts, B.CURVE_READING_COUNTS_SQL),
    ("collection_rate", B.run_collection_rate, B.COLLECTION_RATE_SQL),
    ("curve_completeness", B.run_curve_completeness, B.CURVE_COMPLETENESS_SQL),
    ("load_compliance", B.run_load_compliance, B.LOAD_COMPLIANCE_SQL),
    ("phase_balance", B.run_phase_balance, B.PHASE_BALANCE_SQL),
    ("voltage_compliance", B.run_voltage_compliance, B.VOLTAGE_COMPLIANCE_SQL),
    ("benchmark_composite", B.run_benchmark_composite, B.BENCHMARK_COMPOSITE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, tables, name, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql)


def test_benchmark_report_has_one_row_per_day_unit_and_area(spark, tables):
    folder, _ = tables
    df = B.run_benchmark_report(spark, folder)
    n = df.count()
    assert n == df.select("day", "org_id", "area_code").distinct().count()
    assert n == B.run_load_compliance(spark, folder).count()


def test_benchmark_report_holds_the_values_of_every_indicator(spark, tables):
    """Each indicator is compared with its own SQL above; the report must show the same numbers."""
    folder, _ = tables
    report = B.run_benchmark_report(spark, folder).cache()
    daily = ("day", "org_id", "area_code")
    for job in (B.run_collection_rate, B.run_curve_completeness, B.run_load_compliance, B.run_voltage_compliance, B.run_benchmark_composite):
        one = job(spark, folder)
        assert_frames_equal(report.select(*one.columns), one)
    for job in (B.run_capacity_per_customer, B.run_monitoring_coverage, B.run_register_consistency, B.run_mean_supply_radius, B.run_overhead_network_ratio):
        one = job(spark, folder)
        assert_frames_equal(report.select(*one.columns).distinct(), one)
    assert report.select(*daily).distinct().count() == report.count()
