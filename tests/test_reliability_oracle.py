import pytest

from gridmetrics.plans import reliability as R
from tests.oracle import assert_same

CASES = [
    ("org_closure", R.run_org_closure, R.ORG_CLOSURE_SQL),
    ("classify_outages", R.run_classify_outages, R.CLASSIFIED_OUTAGES_SQL),
    ("customer_outages_classified", R.run_customer_outages_classified, R.CUSTOMER_OUTAGES_CLASSIFIED_SQL),
    ("feeder_outages_classified", R.run_feeder_outages_classified, R.CLASSIFIED_FEEDER_OUTAGES_SQL),
    ("transformer_outage_totals", R.run_transformer_outage_totals, R.TRANSFORMER_OUTAGE_TOTALS_SQL),
    ("customer_outage_totals", R.run_customer_outage_totals, R.CUSTOMER_OUTAGE_TOTALS_SQL),
    ("feeder_outage_totals", R.run_feeder_outage_totals, R.FEEDER_OUTAGE_TOTALS_SQL),
    ("org_reliability_daily", R.run_org_reliability_daily, R.ORG_RELIABILITY_DAILY_SQL),
    ("org_feeder_reliability_daily", R.run_org_feeder_reliability_daily, R.ORG_FEEDER_RELIABILITY_DAILY_SQL),
    ("repeat_outage_transformers_monthly", R.run_repeat_outage_transformers_monthly, R.REPEAT_OUTAGE_TRANSFORMERS_MONTHLY_SQL),
    ("transformer_profiles", R.run_transformer_profiles, R.TRANSFORMER_PROFILES_SQL),
    ("customer_supply_paths", R.run_customer_supply_paths, R.CUSTOMER_SUPPLY_PATHS_SQL),
    ("org_inventory", R.run_org_inventory, R.ORG_INVENTORY_SQL),
    ("feeder_transformer_counts", R.run_feeder_transformer_counts, R.FEEDER_TRANSFORMER_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, tables, name, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql)
