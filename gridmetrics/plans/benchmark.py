"""Peer benchmarking of distribution transformers, per unit (levels 3-5) and area.

Areas here are all (1), urban '0' (2), and rural (3) for any other value.
Most indicators are shares of N, the in-service public transformers credited
to the parent of their maintenance crew. Missing counts are 0 and a zero
denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.codes import ALL_AREAS, RURAL, URBAN
from gridmetrics.operators.hierarchy import org_closure, parent_of, unit_names
from gridmetrics.operators.rollups import roll_up_entities
from gridmetrics.operators.scorecards import default_areas, dense_spine, fill_onto, unit_area_measures
from gridmetrics.plans import sqlparts as S
from gridmetrics.sources.tables import read_table

# In-service public transformers: published, owned (not '05'), in service, public use, 10 kV class.
PUBLISHED = "发布"
IN_SERVICE_STATE = "20"
PUBLIC_USE = "03"
EXCLUDED_OWNERSHIP = "05"
VOLTAGES = ("21", "22", "24")
PUBLIC_KIND = "01"
# Report days of the daily indicators.
REPORT_DAYS = ("2024-12-22", "2024-12-31")
# Readings expected per transformer and day: 8 curves of 96 quarter-hour slots.
EXPECTED_READINGS = 8 * 96
# Alarm codes.
OVER_VOLTAGE, UNDER_VOLTAGE, UNBALANCE = "00110", "00111", "00112"
OVERLOAD_CODES = ("00130", "00131", "00132")
HEAVY_LOAD = "00139"
SEVERE_LOAD_RATE = 150.0

KEYS = ["unit_id", "area_code"]
DAY_KEYS = ["day", "unit_id", "area_code"]


def _share(num: str, den: str, scale: float = 100.0) -> Column:
    return F.when(F.col(den) == 0, F.lit(None).cast("double")).otherwise(
        F.lit(scale) * F.col(num) / F.col(den)
    )


def _complement(num: Column, den: str) -> Column:
    return F.lit(1.0) - num / F.col(den)


def _out(df: DataFrame, *cols) -> DataFrame:
    return df.select(*[F.col("unit_id").alias("org_id") if isinstance(c, str) and c == "unit_id" else c for c in cols])


# ---------------------------------------------------------------- denominators


def in_service() -> Column:
    t = F.col
    counted = (
        (t("publication") == PUBLISHED)
        & t("ownership").isNotNull()
        & (t("ownership") != EXCLUDED_OWNERSHIP)
        & (t("state") == IN_SERVICE_STATE)
        & (t("use_code") == PUBLIC_USE)
        & t("voltage").isin(list(VOLTAGES))
    )
    return F.coalesce(counted, F.lit(False))


REGISTER_ZEROS = {"n_transformers": 0, "public_registered": 0, "monitored": 0, "public_kva": 0.0}


def register_measures(transformers: DataFrame, orgs: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """All measures of the transformer register per unit and area, from one scan.

    N (n_transformers) counts transformers in service at the parent of their crew.
    Public transformers, their rated capacity and distinct monitored transformers count at their own unit.
    """
    public = F.coalesce(F.col("kind") == PUBLIC_KIND, F.lit(False))
    monitored = F.coalesce(F.col("monitor_mode").isin("01", "02"), F.lit(False))
    none, no = F.lit(None).cast("double"), F.lit(0)

    def counted(unit: str, n: Column, registered: Column, watched: Column, kva: Column) -> Column:
        return F.struct(
            F.col(unit).alias("_unit"), n.alias("n_transformers"), registered.alias("public_registered"),
            watched.alias("_monitored"), kva.alias("public_kva"),
        )

    rows = parent_of(transformers, orgs, "crew_id", "_crew_parent").select(
        "transformer_id",
        default_areas().alias("_areas"),
        F.inline(
            F.array(
                counted("_crew_parent", in_service().cast("int"), no, no, none),
                counted("org_id", no, public.cast("int"), monitored.cast("int"), F.when(public, F.col("rated_kva"))),
            )
        ),
    )
    sums = {name: F.col(name) for name in ("n_transformers", "public_registered", "_monitored", "public_kva")}
    return roll_up_entities(
        rows, orgs, [], "transformer_id", ["_unit", "_areas"], sums, {"monitored": ("_monitored", 1)},
        areas=F.col("_areas"), unit_col="_unit", levels=(3, 4, 5), closure=closure,
    ).select(*KEYS, *REGISTER_ZEROS)


def with_register(spine: DataFrame, transformers: DataFrame, orgs: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """The spine with the register's measures, absent ones as 0."""
    return fill_onto(spine, measures if measures is not None else register_measures(transformers, orgs), KEYS, REGISTER_ZEROS)


# ---------------------------------------------------------------- register indicators


def in_service_transformers(transformers: DataFrame, orgs: DataFrame) -> DataFrame:
    out = with_register(dense_spine(orgs), transformers, orgs)
    return _out(out, "unit_id", "area_code", "n_transformers")


def capacity_per_customer(transformers: DataFrame, meter_points: DataFrame, orgs: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Public rated capacity over distinct active residential customers, per unit and area."""
    zones = transformers.select(F.col("zone_id").alias("_zone"), "org_id", "area")
    residents = meter_points.where(
        F.col("status").isin("01", "02") & (F.col("usage") == "02")
    ).select("customer_id", "zone_id")
    customers = unit_area_measures(
        residents.join(zones, F.col("zone_id") == F.col("_zone"), "inner"),
        orgs,
        "org_id",
        default_areas(),
        flags={"customers": F.lit(True)},
        distinct_col="customer_id",
    )
    out = fill_onto(with_register(dense_spine(orgs), transformers, orgs, measures), customers, KEYS, {"customers": 0})
    return _out(
        out,
        "unit_id",
        "area_code",
        "public_kva",
        "customers",
        F.when(F.col("customers") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("public_kva") / F.col("customers"))
        .alias("kva_per_customer"),
    )


def mean_supply_radius(feeder_lines: DataFrame, orgs: DataFrame) -> DataFrame:
    """Mean positive supply radius in km of feeders credited to their crew's parent."""
    feeders = parent_of(
        feeder_lines.where(F.col("supply_radius_m") > 0), orgs, "crew_id", "_crew_parent"
    )
    m = unit_area_measures(
        feeders,
        orgs,
        "_crew_parent",
        default_areas(),
        flags={"feeders": F.lit(True)},
        sums={"radius_km_sum": F.col("supply_radius_m") / F.lit(1000.0)},
    )
    out = fill_onto(dense_spine(orgs), m, KEYS, {"feeders": 0, "radius_km_sum": 0.0})
    return _out(
        out,
        "unit_id",
        "area_code",
        "radius_km_sum",
        "feeders",
        F.when(F.col("feeders") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("radius_km_sum") / F.col("feeders"))
        .alias("mean_radius_km"),
    )


def monitoring_coverage(transformers: DataFrame, orgs: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    out = with_register(dense_spine(orgs), transformers, orgs, measures)
    return _out(
        out, "unit_id", "area_code", "monitored", "n_transformers",
        _share("monitored", "n_transformers").alias("coverage_pct"),
    )


def register_consistency(transformers: DataFrame, orgs: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Agreement of registered public transformers R with N: 200·R/(R+N), capped at 100."""
    out = with_register(dense_spine(orgs), transformers, orgs, measures)
    r, n = F.col("public_registered"), F.col("n_transformers")
    consistency = (
        F.when(r + n == 0, F.lit(None).cast("double"))
        .when(r * 2 > r + n, F.lit(100.0))
        .otherwise(F.lit(200.0) * r / (r + n))
    )
    return _out(out, "unit_id", "area_code", "public_registered", "n_transformers", consistency.alias("consistency"))


def _segment(area: str) -> Column:
    return F.when(F.col(area) == "0", F.lit(URBAN)).otherwise(F.lit(RURAL))


def overhead_network_ratio(field_devices: DataFrame, feeder_lines: DataFrame, orgs: DataFrame) -> DataFrame:
    """200·ties/(sectionalisers + trunk feeders) on overhead and mixed lines."""
    lines = feeder_lines.select(
        F.col("line_id").alias("_lid"), F.col("area").alias("_line_area"), "construction"
    )
    switches = (
        field_devices.where(F.col("device_type") == "switch")
        .join(lines, F.col("line_id") == F.col("_lid"), "inner")
        .where(F.col("construction").isin(1, 2))
        .select(
            "crew_id",
            F.filter(
                F.array(F.lit(ALL_AREAS), F.when(_segment("area") == _segment("_line_area"), _segment("area"))),
                lambda x: x.isNotNull(),
            ).alias("_areas"),
            (F.col("role") == "03").alias("tie"),
            (F.col("role") == "01").alias("sect"),
            F.lit(False).alias("trunk"),
        )
    )
    trunks = feeder_lines.where(F.col("trunk")).select(
        "crew_id",
        F.array(F.lit(ALL_AREAS)).alias("_areas"),
        F.lit(False).alias("tie"),
        F.lit(False).alias("sect"),
        F.lit(True).alias("trunk"),
    )
    facts = parent_of(switches.unionByName(trunks), orgs, "crew_id", "_crew_parent")
    m = unit_area_measures(
        facts, orgs, "_crew_parent", F.col("_areas"),
        flags={"ties": F.col("tie"), "sectionalisers": F.col("sect"), "trunks": F.col("trunk")},
    )
    out = fill_onto(dense_spine(orgs), m, KEYS, {"ties": 0, "sectionalisers": 0, "trunks": 0})
    den = F.col("sectionalisers") + F.col("trunks")
    ratio = F.when(den == 0, F.lit(None).cast("double")).otherwise(F.lit(200.0) * F.col("ties") / den)
    return _out(out, "unit_id", "area_code", "ties", "sectionalisers", "trunks", ratio.alias("ratio"))


# ---------------------------------------------------------------- daily curve indicators


def present_readings(readings: Column) -> Column:
    """Number of non-NULL elements of a curve array (NaN counts as present)."""
    return F.size(F.filter(readings, lambda x: x.isNotNull()))


def curve_reading_counts(load_curves: DataFrame) -> DataFrame:
    rows = load_curves.dropDuplicates(["day", "zone_id", "channel", "readings"])
    present = present_readings(F.col("readings"))
    return rows.select(
        "day",
        "zone_id",
        "channel",
        F.size("readings").alias("slots"),
        present.alias("present"),
        (F.lit(96) - present).alias("missing"),
    )


def curve_measures(load_curves: DataFrame, transformers: DataFrame, orgs: DataFrame, days, closure=None) -> DataFrame:
    """Per day, unit and area: public transformers with a curve, and present readings.

    The curve table is reduced to one row per day and zone before it meets the
    register, so it is scanned once for both indicators.
    """
    per_zone = (
        load_curves.where(
            (F.col("day") >= F.lit(days[0]).cast("date")) & (F.col("day") <= F.lit(days[1]).cast("date"))
        )
        .groupBy("day", "zone_id")
        .agg(F.sum(present_readings(F.col("readings"))).alias("_present"))
    )
    public = transformers.where(F.col("kind") == PUBLIC_KIND).select(
        F.col("zone_id").alias("_zone"), "transformer_id", "org_id", "area"
    )
    facts = per_zone.join(public, F.col("zone_id") == F.col("_zone"), "inner")
    return unit_area_measures(
        facts, orgs, "org_id", default_areas(), keys=["day"],
        flags={"collected": F.lit(True)}, sums={"readings": F.col("_present").cast("bigint")},
        distinct_col="transformer_id", closure=closure,
    )


def _daily_spine(transformers, orgs, days, closure, n=None):
    spine = dense_spine(orgs, days=days)
    n = n if n is not None else register_measures(transformers, orgs, closure).select(*KEYS, "n_transformers")
    return fill_onto(spine, n, KEYS, {"n_transformers": 0})


def curve_indicators(load_curves, transformers, orgs, days=REPORT_DAYS, closure=None, n=None) -> DataFrame:
    """Collection and completeness per day, unit and area from one scan of the curves."""
    closure = closure if closure is not None else org_closure(orgs)
    m = curve_measures(load_curves, transformers, orgs, days, closure)
    out = fill_onto(_daily_spine(transformers, orgs, days, closure, n), m, DAY_KEYS, {"collected": 0, "readings": 0})
    out = out.withColumn("expected", (F.col("n_transformers") * F.lit(EXPECTED_READINGS)).cast("bigint"))
    return out.select(
        "*",
        _share("collected", "n_transformers").alias("collection_pct"),
        _share("readings", "expected").alias("completeness_pct"),
    )


def collection_rate(load_curves, transformers, orgs, days=REPORT_DAYS) -> DataFrame:
    out = curve_indicators(load_curves, transformers, orgs, days)
    return _out(out, "day", "unit_id", "area_code", "collected", "n_transformers", "collection_pct")


def curve_completeness(load_curves, transformers, orgs, days=REPORT_DAYS) -> DataFrame:
    out = curve_indicators(load_curves, transformers, orgs, days)
    return _out(out, "day", "unit_id", "area_code", "readings", "expected", "completeness_pct")


# ---------------------------------------------------------------- daily alarm indicators

ALARM_FLAGS = ("severe", "heavy", "overloaded", "unbalanced", "over", "under", "either")


def alarm_measures(alarms: DataFrame, transformers: DataFrame, orgs: DataFrame, days, closure=None) -> DataFrame:
    """Distinct alarmed transformers per day, unit and area, for every alarm class in one scan."""
    register = transformers.select(F.col("transformer_id").alias("_tid"), F.col("area").alias("_area"))
    rows = alarms.where(
        (F.col("day") == F.col("occurred_on"))
        & (F.col("day") >= F.lit(days[0]).cast("date"))
        & (F.col("day") <= F.lit(days[1]).cast("date"))
        & (F.col("transformer_type") == "1")
    ).join(register, F.col("transformer_id") == F.col("_tid"), "inner")
    code = F.col("code")
    flags = {
        "severe": (F.col("kind") == "overload") & (F.col("load_rate") > SEVERE_LOAD_RATE),
        "heavy": code == HEAVY_LOAD,
        "overloaded": code.isin(list(OVERLOAD_CODES)),
        "unbalanced": code == UNBALANCE,
        "over": code == OVER_VOLTAGE,
        "under": code == UNDER_VOLTAGE,
        "either": code.isin(OVER_VOLTAGE, UNDER_VOLTAGE),
    }
    flags = {k: F.coalesce(v, F.lit(False)) for k, v in flags.items()}
    return unit_area_measures(
        rows, orgs, "org_id", default_areas("_area"), keys=["day"],
        flags=flags, distinct_col="transformer_id", closure=closure,
    )


def alarm_scores(alarms, transformers, orgs, days=REPORT_DAYS, closure=None, n=None) -> DataFrame:
    """Per day, unit and area: alarm counts, N and the load, balance, voltage and composite scores."""
    closure = closure if closure is not None else org_closure(orgs)
    m = alarm_measures(alarms, transformers, orgs, days, closure)
    out = fill_onto(_daily_spine(transformers, orgs, days, closure, n), m, DAY_KEYS, {f: 0 for f in ALARM_FLAGS})
    n = "n_transformers"
    has_n = F.col(n) != 0
    load = F.lit(70.0) * _complement(F.col("severe"), n) + F.lit(30.0) * _complement(
        F.col("heavy") + F.col("overloaded"), n
    )
    balance = F.lit(100.0) * _complement(F.col("unbalanced"), n)
    voltage = (
        F.lit(30.0) * _complement(F.col("over"), n)
        + F.lit(30.0) * _complement(F.col("under"), n)
        + F.lit(40.0) * _complement(F.col("either"), n)
    )
    null = F.lit(None).cast("double")
    out = out.select(
        "*",
        F.when(has_n, load).otherwise(null).alias("load_score"),
        F.when(has_n, balance).otherwise(null).alias("balance_score"),
        F.when(has_n, voltage).otherwise(null).alias("voltage_score"),
    )
    return out.withColumn(
        "composite",
        F.lit(0.5) * F.col("load_score") + F.lit(0.3) * F.col("balance_score") + F.lit(0.2) * F.col("voltage_score"),
    )


def load_compliance(alarms, transformers, orgs, days=REPORT_DAYS) -> DataFrame:
    s = alarm_scores(alarms, transformers, orgs, days)
    return _out(s, "day", "unit_id", "area_code", "severe", "heavy", "overloaded", "n_transformers", "load_score")


def phase_balance(alarms, transformers, orgs, days=REPORT_DAYS) -> DataFrame:
    s = alarm_scores(alarms, transformers, orgs, days)
    return _out(s, "day", "unit_id", "area_code", "unbalanced", "n_transformers", "balance_score")


def voltage_compliance(alarms, transformers, orgs, days=REPORT_DAYS) -> DataFrame:
    s = alarm_scores(alarms, transformers, orgs, days)
    return _out(s, "day", "unit_id", "area_code", "over", "under", "either", "n_transformers", "voltage_score")


def benchmark_composite(alarms, transformers, orgs, days=REPORT_DAYS) -> DataFrame:
    s = unit_names(alarm_scores(alarms, transformers, orgs, days), orgs, "unit_id")
    return _out(
        s, "day", "unit_id", "area_code", "org_name", "parent_id", "parent_name",
        "load_score", "balance_score", "voltage_score", "composite",
    )


def benchmark_report(transformers, meter_points, feeder_lines, field_devices, load_curves, alarms, orgs, days=REPORT_DAYS) -> DataFrame:
    """All indicators per day, unit and area, with unit names.

    The register's measures come from one scan of the transformers and are stored,
    as every indicator needs them; the curve and alarm tables are each scanned once.
    """
    keys = ["org_id", "area_code"]
    closure = org_closure(orgs)
    measures = register_measures(transformers, orgs, closure).checkpoint()
    n = measures.select(*KEYS, "n_transformers")
    static = (
        capacity_per_customer(transformers, meter_points, orgs, measures)
        .join(mean_supply_radius(feeder_lines, orgs), keys)
        .join(monitoring_coverage(transformers, orgs, measures).drop("n_transformers"), keys)
        .join(register_consistency(transformers, orgs, measures).drop("n_transformers"), keys)
        .join(overhead_network_ratio(field_devices, feeder_lines, orgs), keys)
    )
    curves = _out(
        curve_indicators(load_curves, transformers, orgs, days, closure, n),
        "day", "unit_id", "area_code", "collected", "collection_pct", "readings", "expected", "completeness_pct",
    )
    scores = _out(
        alarm_scores(alarms, transformers, orgs, days, closure, n),
        "day", "unit_id", "area_code", "n_transformers", *ALARM_FLAGS,
        "load_score", "balance_score", "voltage_score", "composite",
    )
    daily = curves.join(scores, ["day", *keys])
    return unit_names(daily.join(static, keys), orgs, "org_id")


# ---------------------------------------------------------------- jobs over a table folder


def _t(spark, root, name):
    return read_table(spark, root, name)


def run_in_service_transformers(spark: SparkSession, root: str) -> DataFrame:
    return in_service_transformers(_t(spark, root, "transformers"), _t(spark, root, "org_units"))


def run_capacity_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return capacity_per_customer(_t(spark, root, "transformers"), _t(spark, root, "meter_points"), _t(spark, root, "org_units"))


def run_mean_supply_radius(spark: SparkSession, root: str) -> DataFrame:
    return mean_supply_radius(_t(spark, root, "feeder_lines"), _t(spark, root, "org_units"))


def run_monitoring_coverage(spark: SparkSession, root: str) -> DataFrame:
    return monitoring_coverage(_t(spark, root, "transformers"), _t(spark, root, "org_units"))


def run_register_consistency(spark: SparkSession, root: str) -> DataFrame:
    return register_consistency(_t(spark, root, "transformers"), _t(spark, root, "org_units"))


def run_overhead_network_ratio(spark: SparkSession, root: str) -> DataFrame:
    return overhead_network_ratio(_t(spark, root, "field_devices"), _t(spark, root, "feeder_lines"), _t(spark, root, "org_units"))


def run_curve_reading_counts(spark: SparkSession, root: str) -> DataFrame:
    return curve_reading_counts(_t(spark, root, "load_curves"))


def run_collection_rate(spark: SparkSession, root: str) -> DataFrame:
    return collection_rate(_t(spark, root, "load_curves"), _t(spark, root, "transformers"), _t(spark, root, "org_units"))


def run_curve_completeness(spark: SparkSession, root: str) -> DataFrame:
    return curve_completeness(_t(spark, root, "load_curves"), _t(spark, root, "transformers"), _t(spark, root, "org_units"))


def run_load_compliance(spark: SparkSession, root: str) -> DataFrame:
    return load_compliance(_t(spark, root, "transformer_alarms"), _t(spark, root, "transformers"), _t(spark, root, "org_units"))


def run_phase_balance(spark: SparkSession, root: str) -> DataFrame:
    return phase_balance(_t(spark, root, "transformer_alarms"), _t(spark, root, "transformers"), _t(spark, root, "org_units"))


def run_voltage_compliance(spark: SparkSession, root: str) -> DataFrame:
    return voltage_compliance(_t(spark, root, "transformer_alarms"), _t(spark, root, "transformers"), _t(spark, root, "org_units"))


def run_benchmark_composite(spark: SparkSession, root: str) -> DataFrame:
    return benchmark_composite(_t(spark, root, "transformer_alarms"), _t(spark, root, "transformers"), _t(spark, root, "org_units"))


def run_benchmark_report(spark: SparkSession, root: str) -> DataFrame:
    return benchmark_report(
        _t(spark, root, "transformers"), _t(spark, root, "meter_points"), _t(spark, root, "feeder_lines"),
        _t(spark, root, "field_devices"), _t(spark, root, "load_curves"), _t(spark, root, "transformer_alarms"),
        _t(spark, root, "org_units"),
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL

_AREAS = """JOIN (VALUES (1), (2), (3)) a(area_code)
        ON a.area_code = 1 OR (a.area_code = 2 AND f.area = '0') OR (a.area_code = 3 AND f.area IS DISTINCT FROM '0')"""
_SPINE = "SELECT u.org_id, a.area_code FROM org_units u CROSS JOIN (VALUES (1), (2), (3)) a(area_code) WHERE u.level IN (3, 4, 5)"
_DAY_SPINE = (
    "SELECT s.*, CAST(d.range AS DATE) AS day FROM (" + _SPINE + ") s "
    "CROSS JOIN range(DATE '2024-12-22', DATE '2025-01-01', INTERVAL 1 DAY) d"
)
_IN_SERVICE = """publication = '发布' AND ownership IS NOT NULL AND ownership <> '05' AND state = '20'
      AND use_code = '03' AND voltage IN ('21', '22', '24')"""


def _counted(name: str, facts: str, unit: str, select: str, group: str = "") -> str:
    """CTE `name`: credited facts (closure in scope) segmented by area and aggregated."""
    g = f"{group}, " if group else ""
    return f"""
{name}_u AS {S.credited(facts, unit, levels='3, 4, 5')},
{name} AS (SELECT {g}f.unit_id AS org_id, a.area_code, {select} FROM {name}_u f {_AREAS} GROUP BY ALL)"""


_N = _counted(
    "n",
    f"(SELECT t.*, c.parent_id AS crew_parent FROM transformers t LEFT JOIN org_units c ON t.crew_id = c.org_id WHERE {_IN_SERVICE})",
    "crew_parent",
    "count(*) AS n_transformers",
)

IN_SERVICE_TRANSFORMERS_SQL = f"""
WITH RECURSIVE {S.CLOSURE}, {_N}
SELECT s.org_id, s.area_code, COALESCE(n.n_transformers, 0) AS n_transformers
FROM ({_SPINE}) s LEFT JOIN n USING (org_id, area_code)
"""

CAPACITY_PER_CUSTOMER_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
{_counted('k', "(SELECT * FROM transformers WHERE kind = '01')", 'org_id', 'sum(rated_kva) AS public_kva')},
{_counted('c', "(SELECT DISTINCT m.customer_id, t.org_id, t.area FROM meter_points m JOIN transformers t ON m.zone_id = t.zone_id WHERE m.status IN ('01', '02') AND m.usage = '02')", 'org_id', 'count(DISTINCT customer_id) AS customers')}
SELECT s.org_id, s.area_code, COALESCE(k.public_kva, 0.0) AS public_kva, COALESCE(c.customers, 0) AS customers,
       CASE WHEN COALESCE(c.customers, 0) = 0 THEN NULL ELSE COALESCE(k.public_kva, 0.0) / c.customers END AS kva_per_customer
FROM ({_SPINE}) s LEFT JOIN k USING (org_id, area_code) LEFT JOIN c USING (org_id, area_code)
"""

MEAN_SUPPLY_RADIUS_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
{_counted('r', "(SELECT f.*, c.parent_id AS crew_parent FROM feeder_lines f LEFT JOIN org_units c ON f.crew_id = c.org_id WHERE f.supply_radius_m > 0)", 'crew_parent', 'sum(supply_radius_m / 1000.0) AS radius_km_sum, count(DISTINCT line_id) AS feeders')}
SELECT s.org_id, s.area_code, COALESCE(r.radius_km_sum, 0.0) AS radius_km_sum, COALESCE(r.feeders, 0) AS feeders,
       CASE WHEN COALESCE(r.feeders, 0) = 0 THEN NULL ELSE r.radius_km_sum / r.feeders END AS mean_radius_km
FROM ({_SPINE}) s LEFT JOIN r USING (org_id, area_code)
"""

MONITORING_COVERAGE_SQL = f"""
WITH RECURSIVE {S.CLOSURE}, {_N},
{_counted('m', "(SELECT * FROM transformers WHERE monitor_mode IN ('01', '02'))", 'org_id', 'count(DISTINCT transformer_id) AS monitored')}
SELECT s.org_id, s.area_code, COALESCE(m.monitored, 0) AS monitored, COALESCE(n.n_transformers, 0) AS n_transformers,
       CASE WHEN COALESCE(n.n_transformers, 0) = 0 THEN NULL ELSE 100.0 * COALESCE(m.monitored, 0) / n.n_transformers END AS coverage_pct
FROM ({_SPINE}) s LEFT JOIN n USING (org_id, area_code) LEFT JOIN m USING (org_id, area_code)
"""

REGISTER_CONSISTENCY_SQL = f"""
WITH RECURSIVE {S.CLOSURE}, {_N},
{_counted('r', "(SELECT * FROM transformers WHERE kind = '01')", 'org_id', 'count(*) AS public_registered')},
j AS (SELECT s.org_id, s.area_code, COALESCE(r.public_registered, 0) AS public_registered,
             COALESCE(n.n_transformers, 0) AS n_transformers
      FROM ({_SPINE}) s LEFT JOIN n USING (org_id, area_code) LEFT JOIN r USING (org_id, area_code))
SELECT *, CASE WHEN public_registered + n_transformers = 0 THEN NULL
               WHEN 2 * public_registered > public_registered + n_transformers THEN 100.0
               ELSE 200.0 * public_registered / (public_registered + n_transformers) END AS consistency
FROM j
"""

OVERHEAD_NETWORK_RATIO_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
sw AS (SELECT d.role, c.parent_id AS crew_parent,
              CASE WHEN d.area = '0' THEN 2 ELSE 3 END AS sw_seg, CASE WHEN l.area = '0' THEN 2 ELSE 3 END AS line_seg
       FROM field_devices d JOIN feeder_lines l ON d.line_id = l.line_id
       LEFT JOIN org_units c ON d.crew_id = c.org_id
       WHERE d.device_type = 'switch' AND l.construction IN (1, 2)),
sw_u AS {S.credited('sw', 'crew_parent', levels='3, 4, 5')},
sw_c AS (SELECT f.unit_id AS org_id, a.area_code, count(*) FILTER (WHERE role = '03') AS ties,
                count(*) FILTER (WHERE role = '01') AS sectionalisers
         FROM sw_u f JOIN (VALUES (1), (2), (3)) a(area_code)
           ON a.area_code = 1 OR (a.area_code = f.sw_seg AND f.sw_seg = f.line_seg)
         GROUP BY ALL),
tr AS (SELECT c.parent_id AS crew_parent FROM feeder_lines l LEFT JOIN org_units c ON l.crew_id = c.org_id WHERE l.trunk),
tr_u AS {S.credited('tr', 'crew_parent', levels='3, 4, 5')},
tr_c AS (SELECT unit_id AS org_id, 1 AS area_code, count(*) AS trunks FROM tr_u GROUP BY ALL),
j AS (SELECT s.org_id, s.area_code, COALESCE(sw_c.ties, 0) AS ties, COALESCE(sw_c.sectionalisers, 0) AS sectionalisers,
             COALESCE(tr_c.trunks, 0) AS trunks
      FROM ({_SPINE}) s LEFT JOIN sw_c USING (org_id, area_code) LEFT JOIN tr_c USING (org_id, area_code))
SELECT *, CASE WHEN sectionalisers + trunks = 0 THEN NULL ELSE 200.0 * ties / (sectionalisers + trunks) END AS ratio FROM j
"""

CURVE_READING_COUNTS_SQL = """
SELECT day, zone_id, channel, CAST(len(readings) AS INTEGER) AS slots,
       CAST(len(list_filter(readings, lambda x: x IS NOT NULL)) AS INTEGER) AS present,
       CAST(96 - len(list_filter(readings, lambda x: x IS NOT NULL)) AS INTEGER) AS missing
FROM (SELECT DISTINCT day, zone_id, channel, readings FROM load_curves)
"""

_CURVE_FACTS = """(SELECT c.day, t.transformer_id, t.org_id, t.area, len(list_filter(c.readings, lambda x: x IS NOT NULL)) AS present
     FROM load_curves c JOIN transformers t ON c.zone_id = t.zone_id
     WHERE t.kind = '01' AND c.day BETWEEN DATE '2024-12-22' AND DATE '2024-12-31')"""

COLLECTION_RATE_SQL = f"""
WITH RECURSIVE {S.CLOSURE}, {_N},
{_counted('c', _CURVE_FACTS, 'org_id', 'count(DISTINCT transformer_id) AS collected', group='f.day')}
SELECT s.day, s.org_id, s.area_code, COALESCE(c.collected, 0) AS collected, COALESCE(n.n_transformers, 0) AS n_transformers,
       CASE WHEN COALESCE(n.n_transformers, 0) = 0 THEN NULL ELSE 100.0 * COALESCE(c.collected, 0) / n.n_transformers END AS collection_pct
FROM ({_DAY_SPINE}) s LEFT JOIN n USING (org_id, area_code) LEFT JOIN c USING (day, org_id, area_code)
"""

CURVE_COMPLETENESS_SQL = f"""
WITH RECURSIVE {S.CLOSURE}, {_N},
{_counted('c', _CURVE_FACTS, 'org_id', 'sum(present) AS readings', group='f.day')}
SELECT s.day, s.org_id, s.area_code, COALESCE(c.readings, 0) AS readings, COALESCE(n.n_transformers, 0) * 768 AS expected,
       CASE WHEN COALESCE(n.n_transformers, 0) = 0 THEN NULL ELSE 100.0 * COALESCE(c.readings, 0) / (n.n_transformers * 768) END AS completeness_pct
FROM ({_DAY_SPINE}) s LEFT JOIN n USING (org_id, area_code) LEFT JOIN c USING (day, org_id, area_code)
"""

_ALARM_FACTS = """(SELECT a.day, a.transformer_id, a.org_id, t.area, a.kind, a.code, a.load_rate
     FROM transformer_alarms a JOIN transformers t ON a.transformer_id = t.transformer_id
     WHERE a.day = a.occurred_on AND a.transformer_type = '1' AND a.day BETWEEN DATE '2024-12-22' AND DATE '2024-12-31')"""

_ALARM_COUNTS = """count(DISTINCT transformer_id) FILTER (WHERE kind = 'overload' AND load_rate > 150) AS severe,
    count(DISTINCT transformer_id) FILTER (WHERE code = '00139') AS heavy,
    count(DISTINCT transformer_id) FILTER (WHERE code IN ('00130', '00131', '00132')) AS overloaded,
    count(DISTINCT transformer_id) FILTER (WHERE code = '00112') AS unbalanced,
    count(DISTINCT transformer_id) FILTER (WHERE code = '00110') AS over,
    count(DISTINCT transformer_id) FILTER (WHERE code = '00111') AS under,
    count(DISTINCT transformer_id) FILTER (WHERE code IN ('00110', '00111')) AS either"""

_ALARM_SCORES = f"""
WITH RECURSIVE {S.CLOSURE}, {_N},
{_counted('al', _ALARM_FACTS, 'org_id', _ALARM_COUNTS, group='f.day')},
j AS (SELECT s.day, s.org_id, s.area_code, COALESCE(n.n_transformers, 0) AS n_transformers,
             COALESCE(severe, 0) AS severe, COALESCE(heavy, 0) AS heavy, COALESCE(overloaded, 0) AS overloaded,
             COALESCE(unbalanced, 0) AS unbalanced, COALESCE(over, 0) AS over, COALESCE(under, 0) AS under,
             COALESCE(either, 0) AS either
      FROM ({_DAY_SPINE}) s LEFT JOIN n USING (org_id, area_code) LEFT JOIN al USING (day, org_id, area_code)),
scores AS (
  SELECT *,
    CASE WHEN n_transformers = 0 THEN NULL ELSE 70.0 * (1 - severe / n_transformers) + 30.0 * (1 - (heavy + overloaded) / n_transformers) END AS load_score,
    CASE WHEN n_transformers = 0 THEN NULL ELSE 100.0 * (1 - unbalanced / n_transformers) END AS balance_score,
    CASE WHEN n_transformers = 0 THEN NULL ELSE 30.0 * (1 - over / n_transformers) + 30.0 * (1 - under / n_transformers) + 40.0 * (1 - either / n_transformers) END AS voltage_score
  FROM j)
"""

LOAD_COMPLIANCE_SQL = _ALARM_SCORES + "SELECT day, org_id, area_code, severe, heavy, overloaded, n_transformers, load_score FROM scores"
PHASE_BALANCE_SQL = _ALARM_SCORES + "SELECT day, org_id, area_code, unbalanced, n_transformers, balance_score FROM scores"
VOLTAGE_COMPLIANCE_SQL = _ALARM_SCORES + "SELECT day, org_id, area_code, over, under, either, n_transformers, voltage_score FROM scores"
BENCHMARK_COMPOSITE_SQL = _ALARM_SCORES + """
SELECT s.day, s.org_id, s.area_code, u.name AS org_name, u.parent_id, u.parent_name, load_score, balance_score, voltage_score,
       0.5 * load_score + 0.3 * balance_score + 0.2 * voltage_score AS composite
FROM scores s LEFT JOIN org_units u ON s.org_id = u.org_id
"""
