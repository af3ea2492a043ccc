"""Outage totals of closed periods, published once and restated when late records arrive.

Daily unit totals are stored by load day. A period is closed when records of its
last date, or of a later one, have been loaded. A run that loads some days rewrites the closed
periods which these days touch or close, and no others.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.periods import TO_DATE_GRAINS, next_period_start, period_key, period_start
from gridmetrics.functions.time import local_date
from gridmetrics.operators.hierarchy import credit_units
from gridmetrics.plans import sqlparts as S
from gridmetrics.plans.reliability import CLASSIFIED_OUTAGES_SQL, classify_outages
from gridmetrics.sources.sinks import existing_partitions, read_partitioned, replace_partitions
from gridmetrics.sources.tables import read_table
from gridmetrics.sources.workspace import new_work_path

UNIT_DAYS_SCHEMA = "occurred_on date, org_id string, outages long, hours double, day date"
PUBLISHED_SCHEMA = (
    "grain string, period_key string, org_id string, published_outages long, published_hours double, late_outages long, "
    "late_hours double, outages long, hours double, last_late_day date, period string"
)


def unit_days(outages: DataFrame, orgs: DataFrame) -> DataFrame:
    """Outages and hours per unit, date of the outage and load day, counted at the unit and its ancestors."""
    dated = outages.groupBy("day", local_date("off_at").alias("occurred_on"), F.col("org_id").alias("own_id")).agg(
        F.count("*").alias("outages"), F.coalesce(F.sum("duration"), F.lit(0.0)).alias("hours")
    )
    return (
        credit_units(dated, orgs, "own_id", out="org_id")
        .groupBy("occurred_on", "org_id", "day")
        .agg(F.sum("outages").alias("outages"), F.sum("hours").alias("hours"))
        .select("occurred_on", "org_id", "outages", "hours", "day")
    )


def periods_of(dates: DataFrame, grains: Iterable[str] = TO_DATE_GRAINS) -> DataFrame:
    """Every period (grain, period_key, first_date, last_date) with a row for each of its dates in `dates` (occurred_on)."""
    kinds = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_key("occurred_on", grain).alias("period_key"),
            period_start("occurred_on", grain).alias("first_date"),
            F.date_sub(next_period_start(period_start("occurred_on", grain), grain), 1).alias("last_date"),
        )
        for grain in grains
    ]
    return dates.select("*", F.inline(F.array(*kinds)))


def closed_totals(days: DataFrame, latest: date, grains: Iterable[str] = TO_DATE_GRAINS) -> DataFrame:
    """Totals of all periods that have ended by the load day `latest`, with what came late shown apart."""
    late = F.col("day") > F.col("last_date")
    rows = periods_of(days, grains).where(F.col("last_date") <= F.lit(latest))
    sums = {
        f"{kind}{measure}": F.sum(F.when(own, F.col(measure)).otherwise(0)).cast(number)
        for kind, own in (("published_", ~late), ("late_", late), ("", F.lit(True)))
        for measure, number in (("outages", "long"), ("hours", "double"))
    }
    return rows.groupBy("grain", "period_key", "org_id").agg(
        *(total.alias(name) for name, total in sums.items()), F.max(F.when(late, F.col("day"))).alias("last_late_day")
    )


def _dates(rows: DataFrame) -> set[date]:
    """The different dates of outages: a calendar list, however many rows there are."""
    return {row[0] for row in rows.select("occurred_on").distinct().collect() if row[0]}


def restate_closed_periods(
    spark: SparkSession, outages: DataFrame, orgs: DataFrame, store: str, days: Iterable = (), since: date | None = None
) -> set[str]:
    """Load the given load days of classified `outages` and restate the closed periods they touch.

    With `since`, every closed period that ends on or after that date is also built
    again from the stored days, whatever was published before. Returns the names
    (grain-key) of the periods that were written.
    """
    totals, published = f"{store}/unit-days", f"{store}/closed-periods"
    wanted = sorted({str(d) for d in days})
    in_days = F.col("day").isin([F.lit(d).cast("date") for d in wanted]) if wanted else F.lit(False)
    loaded = existing_partitions(spark, totals)
    # Dates that a replayed day no longer has lose their totals too.
    touched = _dates(read_partitioned(spark, totals, UNIT_DAYS_SCHEMA).where(in_days)) if loaded & set(wanted) else set()
    if wanted:
        # Each day has a row without a unit, so that a day without outages counts as loaded.
        seen = spark.createDataFrame([(date.fromisoformat(d),) for d in wanted], "day date")
        fresh = unit_days(outages.where(in_days), orgs).unionByName(seen, allowMissingColumns=True)
        replace_partitions(spark, fresh, totals, wanted)
    stored = read_partitioned(spark, totals, UNIT_DAYS_SCHEMA)
    touched |= _dates(stored.where(in_days))

    latest = max(map(date.fromisoformat, loaded | set(wanted)), default=date.min)
    closing = max(map(date.fromisoformat, loaded), default=min(touched, default=latest))
    start = min(closing, since or closing)
    touched |= {start + timedelta(days=k) for k in range((latest - start).days + 1)}
    name = F.concat_ws("-", "grain", "period_key").alias("period")
    calendar = spark.createDataFrame([(d,) for d in touched], "occurred_on date")
    due = periods_of(calendar).where(F.col("last_date") <= F.lit(latest)).select(name, "first_date", "last_date").distinct().collect()
    if not due:
        return set()
    names = {row["period"] for row in due}
    span = F.lit(min(row["first_date"] for row in due)), F.lit(max(row["last_date"] for row in due))
    restated = closed_totals(stored.where(F.col("occurred_on").between(*span)), latest).withColumn("period", name)
    replace_partitions(spark, restated.where(F.col("period").isin(list(names))), published, names, "period")
    return names


def read_closed_periods(spark: SparkSession, store: str) -> DataFrame:
    """What is published now."""
    return read_partitioned(spark, f"{store}/closed-periods", PUBLISHED_SCHEMA).drop("period")


def run_closed_periods(spark: SparkSession, root: str) -> DataFrame:
    """Load every day of the folder's outages into a new store and return the closed periods."""
    store = new_work_path(spark, "closed-periods")
    outages = read_table(spark, root, "outage_records")
    days = [row["day"] for row in outages.select("day").distinct().collect()]
    classified = classify_outages(outages, read_table(spark, root, "transformers"))
    restate_closed_periods(spark, classified, read_table(spark, root, "org_units"), store, days)
    return read_closed_periods(spark, store)


# ---------------------------------------------------------------- expected result as DuckDB SQL

CLOSED_PERIODS_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
facts AS (SELECT day AS loaded, {S.local_date('off_at')} AS day, org_id, duration FROM ({CLASSIFIED_OUTAGES_SQL}) r),
units AS {S.credited('facts', 'org_id')},
periods AS (
  SELECT u.loaded, u.unit_id, u.duration, p.* FROM units u, LATERAL (VALUES
    ('week', strftime(date_trunc('week', u.day), '%Y%m%d'), date_trunc('week', u.day) + INTERVAL 6 DAY),
    ('month', strftime(u.day, '%Y%m'), last_day(u.day)),
    ('quarter', strftime(u.day, '%Y') || '0' || quarter(u.day), date_trunc('quarter', u.day) + INTERVAL 3 MONTH - INTERVAL 1 DAY),
    ('half', strftime(u.day, '%Y') || CASE WHEN month(u.day) <= 6 THEN '01' ELSE '02' END,
     date_trunc('year', u.day) + CASE WHEN month(u.day) <= 6 THEN INTERVAL 6 MONTH ELSE INTERVAL 12 MONTH END - INTERVAL 1 DAY),
    ('year', strftime(u.day, '%Y'), date_trunc('year', u.day) + INTERVAL 1 YEAR - INTERVAL 1 DAY)) p(grain, period_key, last_date))
SELECT grain, period_key, unit_id AS org_id,
       count(*) FILTER (WHERE loaded <= last_date) AS published_outages,
       COALESCE(sum(duration) FILTER (WHERE loaded <= last_date), 0.0) AS published_hours,
       count(*) FILTER (WHERE loaded > last_date) AS late_outages,
       COALESCE(sum(duration) FILTER (WHERE loaded > last_date), 0.0) AS late_hours,
       count(*) AS outages, COALESCE(sum(duration), 0.0) AS hours, max(loaded) FILTER (WHERE loaded > last_date) AS last_late_day
FROM periods WHERE last_date <= (SELECT max(day) FROM outage_records) GROUP BY ALL
"""
