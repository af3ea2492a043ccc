"""Sums and distinct entities per unit of the organisation tree.

Rows are added up at their own unit before they climb the tree, so what climbs
is one row per unit, not one per event or entity.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.operators.hierarchy import credit_units


def roll_up(
    facts: DataFrame, orgs: DataFrame, keys: Sequence[str], place: Sequence[str], sums: Mapping[str, Column], *, areas: Column | None = None, **credit
) -> DataFrame:
    """Sums per keys and unit (and area_code, if `areas` gives each place's segments).

    `place` names the columns that decide which units count a row, `credit` goes to credit_units.
    """
    own = facts.groupBy(*keys, *place).agg(*(F.sum(c).alias(name) for name, c in sums.items()))
    return _climb(own, orgs, areas, credit).groupBy(*_group(keys, areas)).agg(*(F.sum(name).alias(name) for name in sums))


def _climb(own: DataFrame, orgs: DataFrame, areas: Column | None, credit: dict) -> DataFrame:
    credited = credit_units(own, orgs, **credit)
    return credited if areas is None else credited.withColumn("area_code", F.explode(areas))


def _group(keys: Sequence[str], areas: Column | None) -> list[str]:
    return [*keys, "unit_id", *([] if areas is None else ["area_code"])]


def roll_up_entities(
    facts: DataFrame,
    orgs: DataFrame,
    keys: Sequence[str],
    entity: str,
    place: Sequence[str],
    sums: Mapping[str, Column],
    counts: Mapping[str, tuple[str, int]],
    *,
    areas: Column | None = None,
    **credit,
) -> DataFrame:
    """Like roll_up, with the number of distinct entities whose sum reaches a bound.

    `counts` maps a name to (sum, bound): how many entities have at least that
    much of the sum within the unit. An entity whose rows are all in one place
    counts alike there and at every ancestor, so these are numbers to add up.
    Only strays, entities with rows in several places, stay apart until the
    last step, where their places meet. Rows with a NULL entity add to the sums
    but are no entity.
    """
    own = facts.groupBy(*keys, entity, *place).agg(*(F.sum(c).alias(name) for name, c in sums.items()))
    places = F.count("*").over(Window.partitionBy(*keys, entity))
    reached = {
        name: (F.col(entity).isNotNull() & (F.coalesce(total, F.lit(0)) >= bound)).cast("long") for name, (total, bound) in counts.items()
    }
    own = own.withColumns(reached | {"_stray": F.when(places > 1, F.col(entity))})
    added = [F.sum(name).alias(name) for name in (*sums, *counts)]
    group = _group(keys, areas)
    told = _climb(own.groupBy(*keys, *place, "_stray").agg(*added), orgs, areas, credit).groupBy(*group, "_stray")
    stray = F.col("_stray").isNotNull()
    met = [
        F.when(stray, (F.coalesce(F.sum(total), F.lit(0)) >= bound).cast("long")).otherwise(F.sum(name)).alias(name)
        for name, (total, bound) in counts.items()
    ]
    return told.agg(*(F.sum(name).alias(name) for name in sums), *met).groupBy(*group).agg(*added)
