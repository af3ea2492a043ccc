"""Supply reliability indices, and outages beside earlier periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.codes import ROOT_ORG
from gridmetrics.functions.periods import GRAINS, month_key, period_key, period_start, previous_period_key, year_ago_key
from gridmetrics.functions.time import local_date
from gridmetrics.operators.hierarchy import credit_units
from gridmetrics.operators.spans import merge_spans
from gridmetrics.plans import reliability as R
from gridmetrics.plans import sqlparts as S
from gridmetrics.sources.tables import read_table

# Meter point states of customers that are supplied.
SERVED_STATES = ("01", "02")
MINUTE_US = 60_000_000


def supply_reliability_indices(
    customer_rows: DataFrame,
    meter_points: DataFrame,
    transformers: DataFrame,
    orgs: DataFrame,
    year: int = 2024,
    root: str = ROOT_ORG,
) -> DataFrame:
    """Interruption frequency and duration per customer served, for every month of a year and unit with customers.

    A customer belongs, once, to the unit of each transformer that supplies it
    and to all ancestors. Its overlapping or touching outages are one
    interruption, counted in full in the local month it begins in. Customers
    with the same units are counted together before anything goes up the tree.
    """
    supply = transformers.select(F.col("transformer_id").alias("_tid"), "org_id")
    served = meter_points.where(F.col("status").isin(*SERVED_STATES)).select("customer_no", "transformer_id").distinct()
    customers = (
        served.join(supply, F.col("transformer_id") == F.col("_tid"), "left")
        .groupBy("customer_no")
        # an unknown unit is kept as '', which the tree doesn't hold either
        .agg(F.sort_array(F.collect_set(F.coalesce("org_id", F.lit("")))).alias("units"))
    )
    counted = customers.groupBy("units").agg(F.count(F.lit(1)).alias("customers"))
    interruptions = (
        merge_spans(customer_rows.select("customer_no", "off_at", "on_at"), ["customer_no"])
        .join(customers, "customer_no")
        .groupBy("units", month_key(local_date("off_at")).alias("period_key"))
        .agg(
            F.count(F.lit(1)).alias("interruptions"),
            F.sum(F.unix_micros("on_at") - F.unix_micros("off_at")).alias("micros"),
        )
    )
    members = credit_units(counted.select("units", F.explode("units").alias("org_id")), orgs, "org_id", root=root)
    members = members.select("units", "unit_id").distinct()
    months = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(1)), F.expr("INTERVAL 1 MONTH"))
    spine = (
        counted.join(members, "units").groupBy("unit_id").agg(F.sum("customers").alias("customers"))
        .withColumn("month", F.explode(months)).withColumn("period_key", month_key("month"))
    )
    per_unit = interruptions.join(members, "units").groupBy("unit_id", "period_key").agg(
        F.sum("interruptions").alias("interruptions"), F.sum("micros").alias("micros")
    )
    out = spine.join(per_unit, ["unit_id", "period_key"], "left").select(
        "period_key",
        F.col("unit_id").alias("org_id"),
        "customers",
        F.coalesce("interruptions", F.lit(0)).alias("interruptions"),
        (F.coalesce("micros", F.lit(0)) / MINUTE_US).alias("minutes"),
        F.dayofmonth(F.last_day("month")).alias("_days"),
    )
    saidi = F.col("minutes") / F.col("customers")
    return out.select(
        "period_key", "org_id", "customers", "interruptions", "minutes",
        (F.col("interruptions") / F.col("customers")).alias("saifi"),
        saidi.alias("saidi"),
        F.try_divide("minutes", "interruptions").alias("caidi"),
        (100.0 * (1 - saidi / (1440 * F.col("_days")))).alias("availability_pct"),
    )


def reliability_period_comparison(classified: DataFrame, orgs: DataFrame, root: str = ROOT_ORG) -> DataFrame:
    """Transformer outages and hours per unit and calendar period of any length, beside the
    period before and the one a year earlier (zero where the unit had no outage then)."""
    own = classified.groupBy("day", "org_id").agg(F.count(F.lit(1)).alias("n"), F.sum("duration").alias("h"))
    daily = credit_units(own, orgs, "org_id", root=root)
    starts = F.array(*[F.struct(F.lit(g).alias("grain"), period_start("day", g).alias("start")) for g in GRAINS])
    totals = (
        daily.select("unit_id", "n", "h", F.explode(starts).alias("p"))
        .groupBy("p.grain", "p.start", "unit_id")
        .agg(F.sum("n").alias("outages"), F.coalesce(F.sum("h"), F.lit(0.0)).alias("hours"))
    )

    def by_grain(key):
        out = F.lit(None).cast("string")
        for g in GRAINS:
            out = F.when(F.col("grain") == g, key("start", g)).otherwise(out)
        return out

    keyed = totals.select(
        "grain", by_grain(period_key).alias("period_key"), F.col("unit_id").alias("org_id"), "outages", "hours",
        by_grain(previous_period_key).alias("prev_key"), by_grain(year_ago_key).alias("year_ago_key"),
    )
    out = keyed
    for name in ("prev", "year_ago"):
        earlier = keyed.select(
            "grain", "org_id", F.col("period_key").alias(f"{name}_key"),
            F.col("outages").alias(f"{name}_outages"), F.col("hours").alias(f"{name}_hours"),
        )
        out = out.join(earlier, ["grain", "org_id", f"{name}_key"], "left")
    return out.fillna({"prev_outages": 0, "prev_hours": 0.0, "year_ago_outages": 0, "year_ago_hours": 0.0}).select(
        "grain", "period_key", "org_id", "outages", "hours",
        "prev_key", "prev_outages", "prev_hours", "year_ago_key", "year_ago_outages", "year_ago_hours",
    )


# ---------------------------------------------------------------- jobs over a table folder


def run_supply_reliability_indices(spark: SparkSession, root: str) -> DataFrame:
    names = ("customer_outages", "meter_points", "transformers", "org_units")
    return supply_reliability_indices(*[read_table(spark, root, n) for n in names])


def run_reliability_period_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reliability_period_comparison(R.run_classify_outages(spark, root), read_table(spark, root, "org_units"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

SUPPLY_RELIABILITY_INDICES_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
served AS (SELECT DISTINCT m.customer_no, t.org_id FROM meter_points m LEFT JOIN transformers t USING (transformer_id)
           WHERE m.status IN ('01', '02')),
members AS (SELECT DISTINCT customer_no, unit_id FROM {S.credited('served', 'org_id')}),
rows AS (SELECT customer_no, off_at, on_at,
                max(on_at) OVER (PARTITION BY customer_no ORDER BY off_at, on_at, event_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
         FROM customer_outages WHERE on_at > off_at),
marked AS (SELECT *, sum(CASE WHEN off_at <= reached THEN 0 ELSE 1 END) OVER (
                PARTITION BY customer_no ORDER BY off_at, on_at ROWS UNBOUNDED PRECEDING) AS n FROM rows),
merged AS (SELECT customer_no, n, min(off_at) AS off_at, (epoch_us(max(on_at)) - epoch_us(min(off_at))) / 6e7 AS minutes
           FROM marked GROUP BY customer_no, n),
hits AS (SELECT {S.month_key('off_at')} AS period_key, unit_id, count(*) AS interruptions, sum(minutes) AS minutes
         FROM merged JOIN members USING (customer_no) GROUP BY ALL),
spine AS (SELECT unit_id, CAST(m.range AS DATE) AS month, count(*) AS customers
          FROM members, range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) m GROUP BY ALL),
full_rows AS (SELECT strftime(month, '%Y%m') AS period_key, s.unit_id AS org_id, customers, month,
                     COALESCE(interruptions, 0) AS interruptions, COALESCE(minutes, 0) AS minutes
              FROM spine s LEFT JOIN hits h ON s.unit_id = h.unit_id AND strftime(month, '%Y%m') = h.period_key)
SELECT period_key, org_id, customers, interruptions, minutes, interruptions / customers AS saifi, minutes / customers AS saidi,
       minutes / NULLIF(interruptions, 0) AS caidi,
       100 * (1 - minutes / customers / (1440 * day(last_day(month)))) AS availability_pct
FROM full_rows
"""

_STARTS = """CASE grain WHEN 'day' THEN {d} WHEN 'half' THEN make_date(year({d}), CASE WHEN month({d}) <= 6 THEN 1 ELSE 7 END, 1)
    ELSE CAST(date_trunc(grain, {d}) AS DATE) END"""
_KEYS = """CASE grain WHEN 'month' THEN strftime({d}, '%Y%m') WHEN 'quarter' THEN strftime({d}, '%Y') || '0' || quarter({d})
    WHEN 'half' THEN strftime({d}, '%Y') || CASE WHEN month({d}) <= 6 THEN '01' ELSE '02' END
    WHEN 'year' THEN strftime({d}, '%Y') ELSE strftime({d}, '%Y%m%d') END"""

RELIABILITY_PERIOD_COMPARISON_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
facts AS ({R.CLASSIFIED_OUTAGES_SQL}),
credited AS (SELECT * FROM {S.credited('facts', 'org_id')}),
grains AS (SELECT c.*, grain FROM credited c, (VALUES ('day'), ('week'), ('month'), ('quarter'), ('half'), ('year')) g(grain)),
totals AS (SELECT grain, {_STARTS.format(d='day')} AS start, unit_id AS org_id, count(*) AS outages,
                  COALESCE(sum(duration), 0) AS hours FROM grains GROUP BY ALL),
earlier AS (SELECT *, {_STARTS.format(d='CAST(start - INTERVAL 1 DAY AS DATE)')} AS prev,
                   {_STARTS.format(d='CAST(start - INTERVAL 1 YEAR AS DATE)')} AS ago FROM totals)
SELECT e.grain, {_KEYS.format(d='e.start').replace('CASE grain', 'CASE e.grain')} AS period_key, e.org_id, e.outages, e.hours,
       {_KEYS.format(d='e.prev').replace('CASE grain', 'CASE e.grain')} AS prev_key,
       COALESCE(p.outages, 0) AS prev_outages, COALESCE(p.hours, 0) AS prev_hours,
       {_KEYS.format(d='e.ago').replace('CASE grain', 'CASE e.grain')} AS year_ago_key,
       COALESCE(y.outages, 0) AS year_ago_outages, COALESCE(y.hours, 0) AS year_ago_hours
FROM earlier e
LEFT JOIN totals p ON p.grain = e.grain AND p.org_id = e.org_id AND p.start = e.prev
LEFT JOIN totals y ON y.grain = e.grain AND y.org_id = e.org_id AND y.start = e.ago
"""
