"""Organisation-tree roll-ups.

The tree is an adjacency list (org_id, level, parent_id). Roll-ups expand each
fact to every unit that should count it (its own unit and all ancestors), then
group once, so distinct and repeat counts are exact at every level. Facts
whose unit is NULL or not in the tree count at the root only.
"""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.codes import ROOT_ORG

# The tree is a fixed-size dimension: far below this many units it is broadcast to every task.
MAX_BROADCAST_UNITS = 200_000


# Per session and tree plan: what the tree held, whether it is small enough to broadcast, and its closure.
_TREES: dict = {}
# The same for each register that a job has read, so that a job looks at it once, however many lookups it makes.
_READ: WeakKeyDictionary = WeakKeyDictionary()


def _tree(orgs: DataFrame) -> dict:
    """The tree as it was read; what was kept of an older state of the register is dropped."""
    if orgs not in _READ:
        _READ[orgs] = _look_at(orgs)
    return _READ[orgs]


def _look_at(orgs: DataFrame) -> dict:
    key = (id(orgs.sparkSession), orgs.semanticHash())
    content = F.xxhash64("org_id", "level", "parent_id").cast("decimal(38,0)")
    units, digest = orgs.agg(F.count("*"), F.sum(content)).first()
    info = _TREES.get(key)
    if info is None or info["held"] != (units, digest):
        info = _TREES[key] = {"held": (units, digest), "small": units <= MAX_BROADCAST_UNITS}
    return info


def org_closure(orgs: DataFrame) -> DataFrame:
    """Every (unit, ancestor) pair, the unit itself at depth 0, for a tree of any depth.

    The chain stops at a NULL or unknown parent; a cycle raises ValueError. The
    tree is a small dimension used by most reports, so its closure is written to
    the checkpoint folder once and used again until the register changes.
    """
    info = _tree(orgs)
    if "closure" not in info:
        info["closure"] = _walk(orgs, info["held"][0])
    return info["closure"]


def _walk(orgs: DataFrame, units: int) -> DataFrame:
    """Each round doubles the distance covered: ancestors known so far, then those `reach` levels above them."""
    below = orgs.select(F.col("org_id").alias("lower_id"), "parent_id")
    above = orgs.select(F.col("org_id").alias("upper_id"), F.col("level").cast("int").alias("upper_level"))
    jumps = below.join(above, F.col("parent_id") == F.col("upper_id")).drop("parent_id").checkpoint()
    walk = orgs.select(
        "org_id", F.col("org_id").alias("ancestor_id"), F.lit(0).alias("depth"), F.col("level").cast("int").alias("ancestor_level")
    )
    reach = 1
    while not jumps.isEmpty():
        if reach > units:
            raise ValueError("the organisation tree has a cycle")
        further = walk.join(jumps, F.col("ancestor_id") == F.col("lower_id")).select(
            "org_id",
            F.col("upper_id").alias("ancestor_id"),
            (F.col("depth") + reach).alias("depth"),
            F.col("upper_level").alias("ancestor_level"),
        )
        walk = walk.unionByName(further).checkpoint()
        middle = jumps.select("lower_id", F.col("upper_id").alias("middle_id"))
        jumps = (
            middle.join(jumps.withColumnRenamed("lower_id", "from_id"), F.col("middle_id") == F.col("from_id"))
            .select("lower_id", "upper_id", "upper_level")
            .checkpoint()
        )
        reach *= 2
    return walk


def tree_lookup(orgs: DataFrame, df: DataFrame) -> DataFrame:
    """Broadcast a tree-sized frame once the tree's size is checked; else leave the join to Spark."""
    return F.broadcast(df) if _tree(orgs)["small"] else df


def credit_units(
    facts: DataFrame,
    orgs: DataFrame,
    unit_col: str | None = "org_id",
    levels: Sequence[int] | None = None,
    crew_col: str | None = None,
    crew_level: int = 8,
    root: str = ROOT_ORG,
    closure: DataFrame | None = None,
    out: str = "unit_id",
) -> DataFrame:
    """One row per fact and unit that counts it, the unit in column `out`.

    A fact counts at its unit `unit_col` and at every ancestor whose level is in
    `levels` (all levels when None); a NULL or unknown unit counts at `root`
    only. With `crew_col`, units of level `crew_level` count the facts whose crew
    column names them instead, and are left out of the ancestor walk.

    Both attributions go through one broadcast join with a tree-sized map of
    (kind, key) to units, so the facts are read once.
    """
    closure = closure if closure is not None else org_closure(orgs)
    if levels is not None:
        level_ok = F.col("ancestor_level").isin(list(levels))
    elif crew_col is not None:
        level_ok = F.col("ancestor_level") != F.lit(crew_level)
    else:
        level_ok = F.lit(True)
    ancestors = closure.where(level_ok).select(
        F.lit("org").alias("_mkind"), F.col("org_id").alias("_mkey"), F.col("ancestor_id").alias("_munit")
    )
    # one marker row per known unit, so a known unit without counted ancestors is not taken for unknown
    known = orgs.select(
        F.lit("org").alias("_mkind"), F.col("org_id").alias("_mkey"), F.lit(None).cast("string").alias("_munit")
    )
    unit_map = ancestors.unionByName(known)
    keys = [F.struct(F.lit("org").alias("kind"), F.col(unit_col).cast("string").alias("key"))] if unit_col else []
    if crew_col is not None:
        crews = orgs.where(F.col("level") == crew_level).select(
            F.lit("crew").alias("_mkind"), F.col("org_id").alias("_mkey"), F.col("org_id").alias("_munit")
        )
        unit_map = unit_map.unionByName(crews)
        keys.append(F.struct(F.lit("crew").alias("kind"), F.col(crew_col).cast("string").alias("key")))
    unit_map = unit_map.withColumn("_known", F.lit(True))
    exploded = facts.withColumn("_k", F.explode(F.array(*keys)))
    joined = exploded.join(
        tree_lookup(orgs, unit_map),
        (F.col("_k.kind") == F.col("_mkind")) & (F.col("_k.key") == F.col("_mkey")),
        "left",
    )
    unit = F.when(F.col("_known").isNull() & (F.col("_k.kind") == "org"), F.lit(root)).otherwise(F.col("_munit"))
    return (
        joined.withColumn(out, unit)
        .where(F.col(out).isNotNull())
        .drop("_k", "_mkind", "_mkey", "_munit", "_known")
    )


def parent_of(df: DataFrame, orgs: DataFrame, col: str, out: str) -> DataFrame:
    """Replace a unit id by its parent's id (NULL when the unit is NULL or unknown)."""
    parents = orgs.select(F.col("org_id").alias("_pid_child"), F.col("parent_id").alias(out))
    return df.join(tree_lookup(orgs, parents), F.col(col) == F.col("_pid_child"), "left").drop(
        "_pid_child"
    )


def unit_names(df: DataFrame, orgs: DataFrame, col: str = "org_id") -> DataFrame:
    """Attach org_name, parent_id and parent_name of the unit in `col`."""
    names = orgs.select(
        F.col("org_id").alias("_name_id"),
        F.col("name").alias("org_name"),
        F.col("parent_id"),
        F.col("parent_name"),
    )
    return df.join(tree_lookup(orgs, names), F.col(col) == F.col("_name_id"), "left").drop("_name_id")
