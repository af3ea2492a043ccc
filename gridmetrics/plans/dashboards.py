"""Approximate outage indicators for fast dashboards over large outage logs.

Sketches are merged map-side, so a unit that receives a third of all rows
still costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.codes import ROOT_ORG
from gridmetrics.functions.periods import month_key
from gridmetrics.functions.time import local_date
from gridmetrics.operators.hierarchy import credit_units, org_closure, tree_lookup
from gridmetrics.plans import reliability as R
from gridmetrics.sources.tables import read_table

# Size of the distinct-count sketch (log2 of its buckets): about 0.8% relative standard error,
# and exact-size coupon lists for small groups, so a 5% error is far out in the tail.
DISTINCT_LG_K = 14
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_affected(customer_rows: DataFrame, orgs: DataFrame, root: str = ROOT_ORG) -> DataFrame:
    """Estimated distinct customers out of supply per local month and unit (itself and descendants)."""
    own = customer_rows.groupBy(month_key(local_date("off_at")).alias("period_key"), "org_id").agg(
        F.hll_sketch_agg("customer_no", DISTINCT_LG_K).alias("sketch")
    )
    # One sketch per unit climbs the tree, where sketches merge.
    return credit_units(own, orgs, "org_id", root=root).groupBy("period_key", F.col("unit_id").alias("org_id")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("customers")
    )


def city_of(df: DataFrame, orgs: DataFrame, col: str = "org_id", out: str = "city_id") -> DataFrame:
    """The level-4 ancestor (or the unit itself) of each row's unit; NULL when there is none."""
    closure = org_closure(orgs).where(F.col("ancestor_level") == 4).select(
        F.col("org_id").alias("_cu"), F.col("ancestor_id").alias(out)
    )
    return df.join(tree_lookup(orgs, closure), F.col(col) == F.col("_cu"), "left").drop("_cu")


def approx_outage_duration_quantiles(transformer_rows: DataFrame, orgs: DataFrame) -> DataFrame:
    """Exact count and approximate median and 90th percentile of outage hours per city and class."""
    rows = city_of(transformer_rows.where(F.col("duration").isNotNull()), orgs)
    out = rows.groupBy("city_id", "class").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return out.select("city_id", "class", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def run_approx_distinct_customers_affected(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_affected(
        read_table(spark, root, "customer_outages"), read_table(spark, root, "org_units")
    )


def run_approx_outage_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_outage_duration_quantiles(R.run_classify_outages(spark, root), read_table(spark, root, "org_units"))
