"""Dense per-unit, per-area measures for scorecards and benchmarks.

Every report unit gets a row for every area segment (and day or period),
whether or not it has facts; measures are computed once over the facts
credited up the tree and joined onto that spine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.codes import ROOT_ORG, area_codes
from gridmetrics.operators.rollups import roll_up, roll_up_entities


def unit_area_measures(
    facts: DataFrame,
    orgs: DataFrame,
    unit_col: str,
    area: Column,
    keys: Sequence[str] = (),
    flags: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
    distinct_col: str | None = None,
    levels: Sequence[int] | None = (3, 4, 5),
    crew_col: str | None = None,
    root: str = ROOT_ORG,
    closure: DataFrame | None = None,
) -> DataFrame:
    """Measures per (keys, unit_id, area_code).

    `area` is an array column of the segments each fact counts in. `flags` are
    counted (as distinct `distinct_col` values when given, else as rows); `sums`
    are added. Facts are added up per unit before they climb the tree.
    """
    flags, sums = dict(flags or {}), dict(sums or {})
    place = {"_unit": F.col(unit_col), "_areas": area} | ({"_crew": F.col(crew_col)} if crew_col is not None else {})
    entity = {"_entity": F.col(distinct_col)} if distinct_col is not None else {}
    rows = facts.select(
        *keys, *(c.alias(n) for n, c in (place | entity | sums).items()), *(c.cast("int").alias(n) for n, c in flags.items())
    )
    credit = {"unit_col": "_unit", "levels": levels, "crew_col": "_crew" if crew_col is not None else None, "root": root, "closure": closure}
    measures = {n: F.col(n) for n in (*flags, *sums)}
    if distinct_col is None:
        out = roll_up(rows, orgs, keys, list(place), measures, areas=F.col("_areas"), **credit)
        counted = {n: F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in flags}
    else:
        entities = {f"_{n}": (n, 1) for n in flags}
        out = roll_up_entities(rows, orgs, keys, "_entity", list(place), measures, entities, areas=F.col("_areas"), **credit)
        counted = {n: F.col(f"_{n}").cast("bigint").alias(n) for n in flags}
    return out.select(*keys, "unit_id", "area_code", *counted.values(), *sums)


def dense_spine(
    orgs: DataFrame,
    levels: Sequence[int] | None = (3, 4, 5),
    area_codes_list: Sequence[int] = (1, 2, 3),
    days: tuple[str, str] | None = None,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """Report units × area segments (× days or period keys), generated from the tree."""
    units = orgs if levels is None else orgs.where(F.col("level").isin(list(levels)))
    spine = units.select(F.col("org_id").alias("unit_id")).withColumn(
        "area_code", F.explode(F.array(*[F.lit(a) for a in area_codes_list]))
    )
    if days is not None:
        spine = spine.withColumn(
            "day",
            F.explode(F.sequence(F.lit(days[0]).cast("date"), F.lit(days[1]).cast("date"))),
        )
    if periods is not None:
        spine = spine.withColumn("period_key", F.explode(F.array(*[F.lit(p) for p in periods])))
    return spine


def fill_onto(spine: DataFrame, measures: DataFrame, keys: Sequence[str], zero: Mapping[str, object]) -> DataFrame:
    """Left-join measures onto the spine; absent measures take their zero value."""
    out = spine.join(measures, list(keys), "left")
    return out.fillna({k: v for k, v in zero.items()})


def default_areas(area: str = "area") -> Column:
    """Benchmark segments: all areas, urban '0', and rural as any other value."""
    return area_codes(area, others_rural=True)
