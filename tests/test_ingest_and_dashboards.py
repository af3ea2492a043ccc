import tempfile

from pyspark.sql import functions as F

from gridmetrics.plans import dashboards as Q
from gridmetrics.plans import ingest as I
from gridmetrics.plans import reliability as R
from gridmetrics.sources.tables import read_table
from tests.oracle import assert_same


def test_conform_matches_expected_sql(spark, tables):
    folder, con = tables
    assert_same(I.run_conform_outage_records(spark, folder), con, I.CONFORM_OUTAGE_RECORDS_SQL)


def test_ingest_replaces_only_the_days_it_loads(spark, tables):
    folder, _ = tables
    raw = read_table(spark, folder, "outage_records")
    out = tempfile.mkdtemp(prefix="gm-ingest-", dir="/tmp")
    target, quarantine = f"{out}/outages", f"{out}/quarantine"
    I.ingest_outage_extract(raw, target, quarantine)
    conformed = I.conform_outage_records(raw)
    stored = spark.read.parquet(target).count()
    assert stored == conformed.where("usable").count()
    unusable = conformed.where(~F.col("usable")).drop("usable")
    assert spark.read.schema(unusable.schema).parquet(quarantine).count() == unusable.count()
    first_day = conformed.agg(F.min("day")).first()[0]
    # reloading one day from a batch that holds only that day leaves every other day in place
    I.ingest_outage_extract(raw.where(F.col("day") == F.lit(first_day)), target, quarantine)
    again = spark.read.parquet(target)
    assert again.count() == stored
    assert again.select("event_id").distinct().count() == stored


def test_approx_distinct_customers_within_five_percent(spark, tables):
    folder, _ = tables
    approx = Q.run_approx_distinct_customers_affected(spark, folder)
    cust = read_table(spark, folder, "customer_outages")
    orgs = read_table(spark, folder, "org_units")
    from gridmetrics.functions.periods import month_key
    from gridmetrics.functions.time import local_date
    from gridmetrics.operators.hierarchy import credit_units

    facts = cust.select(month_key(local_date("off_at")).alias("period_key"), "org_id", "customer_no")
    exact = credit_units(facts, orgs, "org_id").groupBy("period_key", F.col("unit_id").alias("org_id")).agg(
        F.count_distinct("customer_no").alias("exact")
    )
    j = approx.join(exact, ["period_key", "org_id"], "full")
    assert j.where(F.col("customers").isNull() | F.col("exact").isNull()).count() == 0
    assert j.where(F.abs(F.col("customers") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_approx_quantiles_are_data_values_of_the_right_rank(spark, tables):
    folder, _ = tables
    got = {(r.city_id, r["class"]): r for r in Q.run_approx_outage_duration_quantiles(spark, folder).collect()}
    rows = Q.city_of(R.run_classify_outages(spark, folder).where(F.col("duration").isNotNull()),
                     read_table(spark, folder, "org_units")).select("city_id", "class", "duration").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.city_id, r["class"]), []).append(r.duration)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        g = got[key]
        assert g.n == n
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, q, v)
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1, (key, q)
