"""Outage reliability: classified outages, daily totals per asset and per unit.

Transformer and feeder outages come from one daily extract; customer outages
from another. An outage counts when it is valid ('1') and an outage ('0' on
the on/off flag). Classes: 1 fault, 2 planned, 3 temporary, 0 other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.codes import (
    OUTAGE_CLASSES,
    ROOT_ORG,
    area_codes,
    clean_measure,
    outage_class,
)
from gridmetrics.functions.time import local_date
from gridmetrics.functions.periods import month_key
from gridmetrics.operators.hierarchy import credit_units, org_closure, unit_names
from gridmetrics.operators.rollups import roll_up_entities
from gridmetrics.plans import sqlparts as S
from gridmetrics.sources.sinks import write_table
from gridmetrics.sources.tables import distinct_events, read_table

# Lost energy of a transformer outage is this factor times hours times capacity.
ENERGY_FACTOR = 0.8
# Each customer outage row loses this fixed amount of energy.
CUSTOMER_ENERGY = 10.0


# ---------------------------------------------------------------- classification


OUTAGE_COLUMNS = [
    "event_id", "day", "transformer_id", "line_id", "org_id", "crew_id", "off_at", "on_at",
    "duration", "category", "plan_flag",
]


def valid_outages(outages: DataFrame, scope: str) -> DataFrame:
    """Distinct valid outages of one scope ('transformer' or 'feeder').

    Only the columns the reports use are carried into the de-duplication, so
    the shuffle moves no unused text.
    """
    kept = outages.where(
        (F.col("scope") == scope) & (F.col("valid") == "1") & (F.col("onoff") == "0")
    )
    return distinct_events(kept.select(*OUTAGE_COLUMNS))


def classify_outages(outages: DataFrame, transformers: DataFrame) -> DataFrame:
    """Valid transformer outages with class, cleaned duration, lost energy and the asset's area."""
    register = transformers.select(
        F.col("transformer_id").alias("_tid"), "area", "capacity_kva"
    )
    rows = valid_outages(outages, "transformer").join(
        register, F.col("transformer_id") == F.col("_tid"), "left"
    )
    duration = clean_measure("duration")
    return rows.select(
        "event_id",
        "day",
        "transformer_id",
        "line_id",
        "org_id",
        "crew_id",
        "area",
        "off_at",
        "on_at",
        outage_class().alias("class"),
        duration.alias("duration"),
        F.coalesce(F.lit(ENERGY_FACTOR) * duration * F.col("capacity_kva"), F.lit(0.0)).alias(
            "lost_energy"
        ),
    )


def customer_outages_classified(
    customer_rows: DataFrame,
    outages: DataFrame,
    energy: float = CUSTOMER_ENERGY,
    with_times: bool = False,
) -> DataFrame:
    """Customer rows with the class of the transformer outage sharing day, transformer and times.

    Any validity counts on the transformer side; unmatched customer rows drop.
    With `with_times`, off_at is kept for picking a customer's earliest row.
    """
    tx_cols = ["event_id", "day", "transformer_id", "off_at", "on_at", "category", "plan_flag"]
    tx = distinct_events(outages.where(F.col("scope") == "transformer").select(*tx_cols)).select(
        F.col("event_id").alias("outage_event_id"),
        F.col("day").alias("_d"),
        F.col("transformer_id").alias("_t"),
        F.col("off_at").alias("_off"),
        F.col("on_at").alias("_on"),
        outage_class().alias("class"),
    )
    cust = distinct_events(customer_rows)
    joined = cust.join(
        tx,
        (F.col("day") == F.col("_d"))
        & (F.col("transformer_id") == F.col("_t"))
        & (F.col("off_at") == F.col("_off"))
        & (F.col("on_at") == F.col("_on")),
        "inner",
    )
    return joined.select(
        "event_id",
        "outage_event_id",
        "day",
        "customer_no",
        "transformer_id",
        "org_id",
        "crew_id",
        "class",
        clean_measure("duration").alias("duration"),
        F.lit(float(energy)).alias("lost_energy"),
        *(["off_at"] if with_times else []),
    )


def feeder_outages_classified(outages: DataFrame) -> DataFrame:
    """Valid feeder outages with class; feeders carry no lost energy."""
    return valid_outages(outages, "feeder").select(
        "event_id",
        "day",
        "line_id",
        "org_id",
        outage_class().alias("class"),
        clean_measure("duration").alias("duration"),
        F.lit(0.0).alias("lost_energy"),
    )


# ---------------------------------------------------------------- asset daily totals


def class_measures(with_energy: bool = True) -> list:
    """Aggregates per class: count, hours (NULL adds nothing, 0 if none) and energy."""
    aggs = [F.count(F.lit(1)).alias("total_count")]
    for c in OUTAGE_CLASSES:
        is_c = F.col("class") == c
        aggs.append(F.count_if(is_c).alias(f"count_{c}"))
        aggs.append(F.coalesce(F.sum(F.when(is_c, F.col("duration"))), F.lit(0.0)).alias(f"hours_{c}"))
        if with_energy:
            aggs.append(
                F.coalesce(F.sum(F.when(is_c, F.col("lost_energy"))), F.lit(0.0)).alias(f"energy_{c}")
            )
    return aggs


def measure_columns(with_energy: bool = True) -> list[str]:
    cols = ["total_count"]
    for c in OUTAGE_CLASSES:
        cols += [f"count_{c}", f"hours_{c}"] + ([f"energy_{c}"] if with_energy else [])
    return cols


def _earliest(*cols: str):
    """Attributes of the earliest row (by off_at, then event_id) of a group."""
    return F.min_by(F.struct(*cols), F.struct("off_at", "event_id"))


def transformer_outage_totals(classified: DataFrame) -> DataFrame:
    """Per load day and transformer: class totals; unit and crew of its earliest outage."""
    out = classified.groupBy("day", "transformer_id").agg(
        _earliest("org_id", "crew_id").alias("_a"), *class_measures()
    )
    return out.select("day", "transformer_id", "_a.org_id", "_a.crew_id", *measure_columns())


def customer_outage_totals(classified: DataFrame) -> DataFrame:
    """Per load day and customer: class totals; transformer, unit and crew of the earliest row."""
    out = classified.groupBy("day", "customer_no").agg(
        F.min_by(
            F.struct("transformer_id", "org_id", "crew_id"),
            F.struct(F.col("off_at"), F.col("event_id")),
        ).alias("_a"),
        *class_measures(),
    )
    return out.select(
        "day", "customer_no", "_a.transformer_id", "_a.org_id", "_a.crew_id", *measure_columns()
    )


def feeder_outage_totals(classified: DataFrame) -> DataFrame:
    """Per load day, feeder and unit: counts and hours by class."""
    return classified.groupBy("day", "line_id", "org_id").agg(*class_measures(with_energy=False))


# ---------------------------------------------------------------- unit daily totals


def _class_sums() -> dict[str, Column]:
    """Per row: outages, hours and energy of all classes (0) and of each class."""
    sums = {}
    for c in (0,) + OUTAGE_CLASSES:
        is_c = F.lit(True) if c == 0 else F.col("class") == c
        sums |= {
            f"outages{c}": F.when(is_c, 1).otherwise(0),
            f"hours{c}": F.when(is_c, F.col("duration")),
            f"energy{c}": F.when(is_c, F.col("lost_energy")).otherwise(0.0),
        }
    return sums


#: Entities with one outage or more of a class, and with two or more.
_CLASS_COUNTS = {
    f"{name}{c}": (f"outages{c}", least) for c in (0,) + OUTAGE_CLASSES for name, least in (("affected", 1), ("repeated", 2))
}


def _class_rows(units: DataFrame, keys: list[str], with_energy: bool = True) -> DataFrame:
    """Unit totals per class, stacked as rows with class 0 meaning all classes."""
    fields = ["outages", "hours"] + (["energy"] if with_energy else []) + ["affected", "repeated"]

    def field(name: str, c: int) -> Column:
        return (F.coalesce(f"hours{c}", F.lit(0.0)) if name == "hours" else F.col(f"{name}{c}")).alias(name)

    rows = F.array(*(F.struct(F.lit(c).alias("class"), *(field(m, c) for m in fields)) for c in (0,) + OUTAGE_CLASSES))
    return units.select(*keys, F.inline(rows))


def org_reliability_daily(
    transformer_rows: DataFrame,
    customer_rows: DataFrame,
    transformers: DataFrame,
    orgs: DataFrame,
    root: str = ROOT_ORG,
) -> DataFrame:
    """Daily reliability per unit, area segment, entity kind and class.

    Levels 3-5 count facts by unit and ancestors, crews by the fact's crew.
    Affected and repeat counts are distinct entities at every level; a NULL id is no entity.
    """
    areas = transformers.select(F.col("transformer_id").alias("_tid"), F.col("area").alias("_area"))
    tx = transformer_rows.select(
        "day",
        F.lit("transformer").alias("entity"),
        F.col("transformer_id").alias("entity_key"),
        "org_id",
        "crew_id",
        "area",
        "class",
        "duration",
        "lost_energy",
    )
    cust = customer_rows.join(areas, F.col("transformer_id") == F.col("_tid"), "left").select(
        "day",
        F.lit("customer").alias("entity"),
        F.col("customer_no").alias("entity_key"),
        "org_id",
        "crew_id",
        F.col("_area").alias("area"),
        "class",
        "duration",
        "lost_energy",
    )
    units = roll_up_entities(
        tx.unionByName(cust), orgs, ["day", "entity"], "entity_key", ["org_id", "crew_id", "area"], _class_sums(), _CLASS_COUNTS,
        areas=area_codes("area"), unit_col="org_id", levels=(3, 4, 5), crew_col="crew_id", root=root,
    )
    out = _class_rows(units, ["day", "unit_id", "area_code", "entity"])
    return out.select(
        "day",
        F.col("unit_id").alias("org_id"),
        "area_code",
        "entity",
        "class",
        "outages",
        "hours",
        "energy",
        "affected",
        "repeated",
    )


def org_feeder_reliability_daily(feeder_rows: DataFrame, orgs: DataFrame, root: str = ROOT_ORG) -> DataFrame:
    """Daily feeder reliability per unit (itself and descendants) and class; no area split."""
    units = roll_up_entities(
        feeder_rows.select("day", "line_id", F.col("org_id").alias("own_id"), "class", "duration", "lost_energy"),
        orgs, ["day"], "line_id", ["own_id"], _class_sums(), _CLASS_COUNTS, unit_col="own_id", root=root,
    )
    out = _class_rows(units, ["day", "unit_id"], with_energy=False)
    return out.select(
        "day", F.col("unit_id").alias("org_id"), "class", "outages", "hours", "affected", "repeated"
    )


def repeat_outage_transformers_monthly(
    transformer_rows: DataFrame, orgs: DataFrame, root: str = ROOT_ORG
) -> DataFrame:
    """Transformers out, and out twice or more, within each local month: distinct over the month."""
    units = roll_up_entities(
        transformer_rows.select(
            month_key(local_date("off_at")).alias("period_key"), "transformer_id", F.col("org_id").alias("own_id"), "area", "class"
        ),
        orgs,
        ["period_key"],
        "transformer_id",
        ["own_id", "area"],
        {"outages": F.lit(1), "faults": F.when(F.col("class") == 1, 1).otherwise(0)},
        {"affected": ("outages", 1), "repeated": ("outages", 2), "fault_repeated": ("faults", 2)},
        areas=area_codes("area"),
        unit_col="own_id",
        root=root,
    )
    return units.select(
        "period_key", F.col("unit_id").alias("org_id"), "area_code", "outages", "affected", "repeated", "fault_repeated"
    )


# ---------------------------------------------------------------- asset dimensions


def transformer_profiles(transformers: DataFrame, meter_points: DataFrame, orgs: DataFrame) -> DataFrame:
    """Per transformer: distinct customers served, dedicated flag, unit and parent unit."""
    served = meter_points.groupBy(F.col("transformer_id").alias("_tid")).agg(
        F.count_distinct("customer_id").alias("customers")
    )
    prof = transformers.select("transformer_id", "org_id", "kind").join(
        served, F.col("transformer_id") == F.col("_tid"), "left"
    )
    prof = unit_names(prof, orgs, "org_id")
    return prof.select(
        "transformer_id",
        "org_id",
        "org_name",
        "parent_id",
        "parent_name",
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        (F.col("kind") == "02").alias("dedicated"),
    )


def customer_supply_paths(meter_points: DataFrame, transformers: DataFrame) -> DataFrame:
    """One row per customer and unit: lowest transformer, its feeder, meter points on that unit."""
    tx = transformers.select(
        F.col("transformer_id").alias("_tid"), "org_id", "line_id"
    )
    paths = meter_points.select("customer_no", "transformer_id").join(
        tx, F.col("transformer_id") == F.col("_tid"), "inner"
    )
    out = paths.groupBy("customer_no", "org_id").agg(
        F.min_by(F.struct("transformer_id", "line_id"), F.col("transformer_id")).alias("_p"),
        F.count(F.lit(1)).alias("meter_points"),
    )
    return out.select("customer_no", "org_id", "_p.transformer_id", "_p.line_id", "meter_points")


def org_inventory(transformers: DataFrame, orgs: DataFrame, root: str = ROOT_ORG) -> DataFrame:
    """Per unit (itself and descendants): public and dedicated transformers, feeder-unit pairs."""
    facts = transformers.groupBy("org_id", "line_id").agg(
        F.count_if(F.col("kind") == "01").alias("pub"),
        F.count_if(F.col("kind") == "02").alias("ded"),
    )
    credited = credit_units(facts, orgs, "org_id", root=root)
    return credited.groupBy(F.col("unit_id").alias("org_id")).agg(
        F.sum("pub").cast("bigint").alias("public"),
        F.sum("ded").cast("bigint").alias("dedicated"),
        # facts are one row per (org_id, line_id), so each pair reaches a unit once
        F.count_if(F.col("line_id").isNotNull()).alias("feeder_units"),
    )


def feeder_transformer_counts(feeder_lines: DataFrame, transformers: DataFrame, orgs: DataFrame) -> DataFrame:
    """Per feeder: public and dedicated transformer counts, with unit and parent names."""
    counts = transformers.groupBy(F.col("line_id").alias("_lid")).agg(
        F.count_if(F.col("kind") == "01").alias("public"),
        F.count_if(F.col("kind") == "02").alias("dedicated"),
    )
    out = feeder_lines.select("line_id", "org_id").join(counts, F.col("line_id") == F.col("_lid"), "left")
    out = unit_names(out, orgs, "org_id")
    return out.select(
        "line_id",
        "org_id",
        "org_name",
        "parent_id",
        "parent_name",
        F.coalesce(F.col("public"), F.lit(0)).cast("bigint").alias("public"),
        F.coalesce(F.col("dedicated"), F.lit(0)).cast("bigint").alias("dedicated"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def _outages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outage_records")


def run_classify_outages(spark: SparkSession, root: str) -> DataFrame:
    return classify_outages(_outages(spark, root), read_table(spark, root, "transformers"))


def run_customer_outages_classified(spark: SparkSession, root: str) -> DataFrame:
    return customer_outages_classified(read_table(spark, root, "customer_outages"), _outages(spark, root))


def run_feeder_outages_classified(spark: SparkSession, root: str) -> DataFrame:
    return feeder_outages_classified(_outages(spark, root))


def run_transformer_outage_totals(spark: SparkSession, root: str) -> DataFrame:
    return transformer_outage_totals(run_classify_outages(spark, root))


def run_customer_outage_totals(spark: SparkSession, root: str) -> DataFrame:
    rows = customer_outages_classified(
        read_table(spark, root, "customer_outages"), _outages(spark, root), with_times=True
    )
    return customer_outage_totals(rows)


def run_feeder_outage_totals(spark: SparkSession, root: str) -> DataFrame:
    return feeder_outage_totals(run_feeder_outages_classified(spark, root))


def run_org_reliability_daily(spark: SparkSession, root: str) -> DataFrame:
    return org_reliability_daily(
        run_classify_outages(spark, root),
        run_customer_outages_classified(spark, root),
        read_table(spark, root, "transformers"),
        read_table(spark, root, "org_units"),
    )


def run_org_feeder_reliability_daily(spark: SparkSession, root: str) -> DataFrame:
    return org_feeder_reliability_daily(
        run_feeder_outages_classified(spark, root), read_table(spark, root, "org_units")
    )


def run_repeat_outage_transformers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return repeat_outage_transformers_monthly(
        run_classify_outages(spark, root), read_table(spark, root, "org_units")
    )


def run_transformer_profiles(spark: SparkSession, root: str) -> DataFrame:
    return transformer_profiles(
        read_table(spark, root, "transformers"),
        read_table(spark, root, "meter_points"),
        read_table(spark, root, "org_units"),
    )


def run_customer_supply_paths(spark: SparkSession, root: str) -> DataFrame:
    return customer_supply_paths(read_table(spark, root, "meter_points"), read_table(spark, root, "transformers"))


def run_org_inventory(spark: SparkSession, root: str) -> DataFrame:
    return org_inventory(read_table(spark, root, "transformers"), read_table(spark, root, "org_units"))


def run_feeder_transformer_counts(spark: SparkSession, root: str) -> DataFrame:
    return feeder_transformer_counts(
        read_table(spark, root, "feeder_lines"),
        read_table(spark, root, "transformers"),
        read_table(spark, root, "org_units"),
    )


def publish_dimensions(spark: SparkSession, root: str, database: str) -> list[str]:
    """Replace the catalog tables of asset profiles that dashboards join to the totals; returns their names."""
    tables = {
        "transformer_profiles": run_transformer_profiles,
        "customer_supply_paths": run_customer_supply_paths,
        "org_inventory": run_org_inventory,
        "feeder_transformer_counts": run_feeder_transformer_counts,
    }
    for name, job in tables.items():
        write_table(job(spark, root), f"{database}.{name}")
    return list(tables)


def run_org_closure(spark: SparkSession, root: str) -> DataFrame:
    return org_closure(read_table(spark, root, "org_units"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

ORG_CLOSURE_SQL = f"""
WITH RECURSIVE {S.CLOSURE}
SELECT org_id, ancestor_id, CAST(depth AS INTEGER) AS depth, CAST(ancestor_level AS INTEGER) AS ancestor_level
FROM closure
"""

CLASSIFIED_OUTAGES_SQL = f"""
SELECT o.event_id, o.day, o.transformer_id, o.line_id, o.org_id, o.crew_id, t.area, o.off_at, o.on_at,
       {S.OUTAGE_CLASS} AS class,
       {S.CLEAN_DURATION} AS duration,
       COALESCE(0.8 * ({S.CLEAN_DURATION}) * t.capacity_kva, 0.0) AS lost_energy
FROM {S.dedup('outage_records')} o LEFT JOIN transformers t ON o.transformer_id = t.transformer_id
WHERE o.scope = 'transformer' AND o.valid = '1' AND o.onoff = '0'
"""

CUSTOMER_OUTAGES_CLASSIFIED_SQL = f"""
SELECT c.event_id, o.event_id AS outage_event_id, c.day, c.customer_no, c.transformer_id, c.org_id, c.crew_id,
       {S.OUTAGE_CLASS.replace('category', 'o.category').replace('plan_flag', 'o.plan_flag')} AS class,
       CASE WHEN c.duration IS NULL OR isnan(c.duration) OR c.duration < 0 THEN NULL ELSE c.duration END AS duration,
       10.0 AS lost_energy
FROM {S.dedup('customer_outages')} c
JOIN {S.dedup('outage_records')} o
  ON o.scope = 'transformer' AND c.day = o.day AND c.transformer_id = o.transformer_id
 AND c.off_at = o.off_at AND c.on_at = o.on_at
"""

CLASSIFIED_FEEDER_OUTAGES_SQL = f"""
SELECT event_id, day, line_id, org_id, {S.OUTAGE_CLASS} AS class, {S.CLEAN_DURATION} AS duration, 0.0 AS lost_energy
FROM {S.dedup('outage_records')}
WHERE scope = 'feeder' AND valid = '1' AND onoff = '0'
"""


def _class_totals_sql(energy: bool) -> str:
    parts = ["count(*) AS total_count"]
    for c in OUTAGE_CLASSES:
        parts.append(f"count(*) FILTER (WHERE class = {c}) AS count_{c}")
        parts.append(f"COALESCE(sum(duration) FILTER (WHERE class = {c}), 0.0) AS hours_{c}")
        if energy:
            parts.append(f"COALESCE(sum(lost_energy) FILTER (WHERE class = {c}), 0.0) AS energy_{c}")
    return ",\n       ".join(parts)


TRANSFORMER_OUTAGE_TOTALS_SQL = f"""
SELECT day, transformer_id,
       arg_min_null(org_id, (off_at, event_id)) AS org_id, arg_min_null(crew_id, (off_at, event_id)) AS crew_id,
       {_class_totals_sql(True)}
FROM ({CLASSIFIED_OUTAGES_SQL}) r
GROUP BY day, transformer_id
"""

CUSTOMER_OUTAGE_TOTALS_SQL = f"""
SELECT day, customer_no,
       arg_min_null(transformer_id, (off_at, event_id)) AS transformer_id,
       arg_min_null(org_id, (off_at, event_id)) AS org_id, arg_min_null(crew_id, (off_at, event_id)) AS crew_id,
       {_class_totals_sql(True)}
FROM (SELECT r.*, c.off_at FROM ({CUSTOMER_OUTAGES_CLASSIFIED_SQL}) r
      JOIN {S.dedup('customer_outages')} c ON r.event_id = c.event_id) r
GROUP BY day, customer_no
"""

FEEDER_OUTAGE_TOTALS_SQL = f"""
SELECT day, line_id, org_id, {_class_totals_sql(False)}
FROM ({CLASSIFIED_FEEDER_OUTAGES_SQL}) r
GROUP BY day, line_id, org_id
"""


def _unit_stats_sql(facts: str, keys: str, energy: bool) -> str:
    """Per unit keys and class (0 = all): outages, hours, energy, affected and repeated entities."""
    en = "COALESCE(sum(e), 0.0) AS energy," if energy else ""
    return f"""
    per_entity AS (
        SELECT {keys}, c.class, entity_key, count(*) AS n, sum(duration) AS h, sum(lost_energy) AS e
        FROM {facts} f JOIN (VALUES (0), (1), (2), (3)) c(class) ON c.class = 0 OR c.class = f.class
        GROUP BY ALL
    ),
    present AS (SELECT DISTINCT {keys} FROM per_entity),
    grid AS (SELECT p.*, c.class FROM present p CROSS JOIN (VALUES (0), (1), (2), (3)) c(class)),
    stats AS (
        SELECT {keys}, class, sum(n) AS outages, COALESCE(sum(h), 0.0) AS hours, {en}
               count(entity_key) AS affected, count(entity_key) FILTER (WHERE n >= 2) AS repeated
        FROM per_entity GROUP BY ALL
    )
    SELECT g.*, COALESCE(s.outages, 0) AS outages, COALESCE(s.hours, 0.0) AS hours,
           {'COALESCE(s.energy, 0.0) AS energy,' if energy else ''}
           COALESCE(s.affected, 0) AS affected, COALESCE(s.repeated, 0) AS repeated
    FROM grid g LEFT JOIN stats s USING ({keys}, class)
    """


ORG_RELIABILITY_DAILY_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
tx AS (SELECT day, 'transformer' AS entity, transformer_id AS entity_key, org_id, crew_id, area,
              class, duration, lost_energy FROM ({CLASSIFIED_OUTAGES_SQL}) r),
cu AS (SELECT r.day, 'customer' AS entity, r.customer_no AS entity_key, r.org_id, r.crew_id, t.area,
              r.class, r.duration, r.lost_energy
       FROM ({CUSTOMER_OUTAGES_CLASSIFIED_SQL}) r LEFT JOIN transformers t ON r.transformer_id = t.transformer_id),
facts AS (SELECT * FROM tx UNION ALL SELECT * FROM cu),
units AS {S.credited('facts', 'org_id', levels='3, 4, 5', crew_col='crew_id')},
seg AS (SELECT u.*, a.area_code FROM units u JOIN (VALUES (1), (2), (3)) a(area_code)
        ON a.area_code = 1 OR (a.area_code = 2 AND u.area = '0') OR (a.area_code = 3 AND u.area = '1')),
{_unit_stats_sql('(SELECT day, unit_id AS org_id, area_code, entity, entity_key, class, duration, lost_energy FROM seg)', 'day, org_id, area_code, entity', True)}
"""

ORG_FEEDER_RELIABILITY_DAILY_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
facts AS (SELECT day, line_id AS entity_key, org_id, class, duration, lost_energy FROM ({CLASSIFIED_FEEDER_OUTAGES_SQL}) r),
units AS {S.credited('facts', 'org_id')},
{_unit_stats_sql('(SELECT day, unit_id AS org_id, entity_key, class, duration, lost_energy FROM units)', 'day, org_id', False)}
"""

REPEAT_OUTAGE_TRANSFORMERS_MONTHLY_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
facts AS (SELECT {S.month_key('off_at')} AS period_key, transformer_id, org_id, area, class FROM ({CLASSIFIED_OUTAGES_SQL}) r),
units AS {S.credited('facts', 'org_id')},
seg AS (SELECT u.*, a.area_code FROM units u JOIN (VALUES (1), (2), (3)) a(area_code)
        ON a.area_code = 1 OR (a.area_code = 2 AND u.area = '0') OR (a.area_code = 3 AND u.area = '1')),
per_tx AS (SELECT period_key, unit_id, area_code, transformer_id, count(*) AS n,
                  count(*) FILTER (WHERE class = 1) AS nf
           FROM seg GROUP BY ALL)
SELECT period_key, unit_id AS org_id, area_code, sum(n) AS outages, count(transformer_id) AS affected,
       count(transformer_id) FILTER (WHERE n >= 2) AS repeated, count(transformer_id) FILTER (WHERE nf >= 2) AS fault_repeated
FROM per_tx GROUP BY ALL
"""

TRANSFORMER_PROFILES_SQL = """
SELECT t.transformer_id, t.org_id, u.name AS org_name, u.parent_id, u.parent_name,
       COALESCE((SELECT count(DISTINCT m.customer_id) FROM meter_points m WHERE m.transformer_id = t.transformer_id), 0) AS customers,
       t.kind = '02' AS dedicated
FROM transformers t LEFT JOIN org_units u ON t.org_id = u.org_id
"""

CUSTOMER_SUPPLY_PATHS_SQL = """
SELECT m.customer_no, t.org_id, min(t.transformer_id) AS transformer_id,
       arg_min_null(t.line_id, t.transformer_id) AS line_id, count(*) AS meter_points
FROM meter_points m JOIN transformers t ON m.transformer_id = t.transformer_id
GROUP BY m.customer_no, t.org_id
"""

ORG_INVENTORY_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
units AS {S.credited('transformers', 'org_id')}
SELECT unit_id AS org_id, count(*) FILTER (WHERE kind = '01') AS public,
       count(*) FILTER (WHERE kind = '02') AS dedicated,
       count(DISTINCT CASE WHEN line_id IS NOT NULL THEN (line_id, COALESCE(org_id, chr(0))) END) AS feeder_units
FROM units GROUP BY unit_id
"""

FEEDER_TRANSFORMER_COUNTS_SQL = """
SELECT f.line_id, f.org_id, u.name AS org_name, u.parent_id, u.parent_name,
       (SELECT count(*) FROM transformers t WHERE t.line_id = f.line_id AND t.kind = '01') AS public,
       (SELECT count(*) FROM transformers t WHERE t.line_id = f.line_id AND t.kind = '02') AS dedicated
FROM feeder_lines f LEFT JOIN org_units u ON f.org_id = u.org_id
"""
