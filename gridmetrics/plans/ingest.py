"""Daily outage ingestion and the restartable daily reliability run.

The raw outage extract is conformed once (exact repeats dropped, bad numbers
NULL, unusable rows flagged) and stored by load day. Daily totals are kept one
load day per partition; every run replaces whole day partitions and then
recomputes period-to-date totals from the store, so replays never double a
day and a late day is picked up by the next run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.codes import clean_measure
from gridmetrics.functions.periods import with_periods
from gridmetrics.plans import reliability as R
from gridmetrics.plans import sqlparts as S
from gridmetrics.plans import to_date as D
from gridmetrics.sources.conform import conform_types
from gridmetrics.sources.schemas import DDL, schema
from gridmetrics.sources.sinks import read_partitioned, replace_partitions
from gridmetrics.sources.tables import distinct_events, read_table, table_path
from gridmetrics.sources.workspace import new_work_path

CONFORMED_COLUMNS = [
    "event_id", "day", "scope", "transformer_id", "line_id", "org_id", "crew_id", "off_at", "on_at",
    "duration", "category", "plan_flag", "valid", "onoff",
]


def conform_outage_records(raw: DataFrame) -> DataFrame:
    """One row per event: declared types, duration NULL when NULL, NaN or negative, and a usable flag.

    A row is usable when it has an off time, the asset its scope needs, and an
    on time that is absent or not before the off time. Codes are not trimmed.
    """
    typed = distinct_events(conform_types(raw, schema("outage_records")))
    scope, off, on = F.col("scope"), F.col("off_at"), F.col("on_at")
    asset_ok = ((scope == "transformer") & F.col("transformer_id").isNotNull()) | (
        (scope == "feeder") & F.col("line_id").isNotNull()
    )
    usable = off.isNotNull() & asset_ok & (on.isNull() | (on >= off))
    return typed.select(
        *[clean_measure("duration").alias("duration") if c == "duration" else F.col(c) for c in CONFORMED_COLUMNS],
        F.coalesce(usable, F.lit(False)).alias("usable"),
    )


def ingest_outage_extract(raw: DataFrame, target: str, quarantine: str) -> None:
    """Store conformed rows by load day; unusable rows go to the quarantine table.

    The load days present in `raw` are replaced in both tables, so a corrected
    row leaves the quarantine; other days stay.
    """
    rows = conform_outage_records(raw)
    days = [row["day"] for row in rows.select("day").where("day is not null").distinct().collect()]
    replace_partitions(raw.sparkSession, rows.where("usable").drop("usable"), target, days)
    replace_partitions(raw.sparkSession, rows.where(~F.col("usable")).drop("usable"), quarantine, days)


# ---------------------------------------------------------------- daily store


def refresh_outage_days(
    spark: SparkSession, outages: DataFrame, transformers: DataFrame, store: str, days: Iterable
) -> None:
    """Replace the stored transformer daily totals of the given load days, each day as a unit."""
    wanted = sorted({str(d) for d in days})
    day_rows = outages.where(F.col("day").isin([F.lit(d).cast("date") for d in wanted]))
    totals = R.transformer_outage_totals(R.classify_outages(day_rows, transformers))
    replace_partitions(spark, totals, store, wanted)


DAILY_TOTALS_SCHEMA = (
    "transformer_id string, org_id string, crew_id string, total_count bigint, count_1 bigint, "
    "hours_1 double, energy_1 double, count_2 bigint, hours_2 double, energy_2 double, count_3 bigint, "
    "hours_3 double, energy_3 double, day date"
)


def read_daily_totals(spark: SparkSession, store: str) -> DataFrame:
    df = read_partitioned(spark, store, DAILY_TOTALS_SCHEMA)
    return df.select("day", *[c for c in df.columns if c != "day"])


def reliability_daily_run(spark: SparkSession, root: str, store: str, days: Iterable | None = None) -> dict[str, DataFrame]:
    """The daily reliability job for some load days (all days of the extract when None).

    Replaces the days' partitions of the stored daily tables (transformer,
    customer and feeder totals and unit reliability), then writes the to-date
    tables of all periods that hold one of these days, recomputed from everything
    stored. Returns the to-date tables as they are then.
    """
    outages = read_table(spark, root, "outage_records")
    customers = read_table(spark, root, "customer_outages")
    transformers = read_table(spark, root, "transformers")
    orgs = read_table(spark, root, "org_units")
    if days is None:
        days = [r[0] for r in outages.select("day").distinct().collect()]
    wanted = sorted({str(d) for d in days})
    in_days = F.col("day").isin([F.lit(d).cast("date") for d in wanted])
    tx_rows = R.classify_outages(outages.where(in_days), transformers)
    cu_rows = R.customer_outages_classified(customers.where(in_days), outages.where(in_days), with_times=True)
    fe_rows = R.feeder_outages_classified(outages.where(in_days))
    daily = {
        "transformer_daily": R.transformer_outage_totals(tx_rows),
        "customer_daily": R.customer_outage_totals(cu_rows),
        "feeder_daily": R.feeder_outage_totals(fe_rows),
        "org_daily": R.org_reliability_daily(tx_rows, cu_rows.drop("off_at"), transformers, orgs),
        "org_feeder_daily": R.org_feeder_reliability_daily(fe_rows, orgs),
    }
    for name, df in daily.items():
        replace_partitions(spark, df, f"{store}/{name}", wanted)
    stored = {name: read_partitioned(spark, f"{store}/{name}") for name in daily}
    profiles = R.transformer_profiles(transformers, read_table(spark, root, "meter_points"), orgs)
    inventory = R.org_inventory(transformers, orgs)
    org_todate = D.org_totals_to_date(stored["org_daily"], inventory)
    upper, lower = D.split_by_level(org_todate, orgs)
    feeders = R.feeder_transformer_counts(read_table(spark, root, "feeder_lines"), transformers, orgs)
    feeders = feeders.select(F.col("line_id").alias("_lid"), "public", "dedicated")
    to_date = {
        "transformer_to_date": D.transformer_totals_to_date(stored["transformer_daily"], profiles),
        "customer_to_date": D.customer_totals_to_date(
            stored["customer_daily"].select("day", "customer_no", *D.CUSTOMER_MEASURES)
        ),
        "feeder_to_date": D.feeder_totals_to_date(stored["feeder_daily"]).join(feeders, F.col("line_id") == F.col("_lid"), "left").drop("_lid"),
        "org_to_date_province_city": upper,
        "org_to_date_county_crew": lower,
        "org_feeder_to_date": D.org_feeder_totals_to_date(stored["org_feeder_daily"]),
    }
    return {name: _store_periods(spark, df, f"{store}/{name}", wanted) for name, df in to_date.items()}


def _store_periods(spark: SparkSession, totals: DataFrame, target: str, days: Iterable[str]) -> DataFrame:
    """Replace the periods of `totals` that hold one of the days, and return the whole stored table."""
    period = F.concat_ws("-", "grain", "period_key").alias("period")
    calendar = spark.createDataFrame([(d,) for d in days], "day string").select(F.col("day").cast("date"))
    touched = [row[0] for row in with_periods(calendar).select(period).distinct().collect()]
    rows = totals.select("*", period)
    replace_partitions(spark, rows.where(F.col("period").isin(touched)), target, touched, "period")
    return read_partitioned(spark, target, rows.schema).select(*totals.columns)


# ---------------------------------------------------------------- jobs over a table folder


def run_conform_outage_records(spark: SparkSession, root: str) -> DataFrame:
    """Store the extract by load day, with its quarantine, and return the rows of both tables."""
    raw = spark.read.schema(DDL["outage_records"]).parquet(table_path(root, "outage_records"))
    store = new_work_path(spark, "outages")
    ingest_outage_extract(raw, f"{store}/usable", f"{store}/quarantine")
    layout = conform_outage_records(raw).drop("usable").schema
    usable, rest = (read_partitioned(spark, f"{store}/{t}", layout) for t in ("usable", "quarantine"))
    rows = usable.withColumn("usable", F.lit(True)).unionByName(rest.withColumn("usable", F.lit(False)))
    return rows.select(*CONFORMED_COLUMNS, "usable")


def run_reliability_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job over every load day into a fresh store; return unit totals to date."""
    out = reliability_daily_run(spark, root, new_work_path(spark, "reliability-store"))
    return out["org_to_date_province_city"].unionByName(out["org_to_date_county_crew"])


# ---------------------------------------------------------------- expected results as DuckDB SQL

CONFORM_OUTAGE_RECORDS_SQL = f"""
SELECT event_id, day, scope, transformer_id, line_id, org_id, crew_id, off_at, on_at,
       {S.CLEAN_DURATION} AS duration, category, plan_flag, valid, onoff,
       COALESCE(off_at IS NOT NULL
                AND ((scope = 'transformer' AND transformer_id IS NOT NULL) OR (scope = 'feeder' AND line_id IS NOT NULL))
                AND (on_at IS NULL OR on_at >= off_at), FALSE) AS usable
FROM {S.dedup('outage_records')}
"""
