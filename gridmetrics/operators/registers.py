"""Joining event logs with asset registers when some assets have very many events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Register rows up to which every task gets the whole register.
SENT_ROWS = 200_000
#: Keys followed by the frequency sketch, the share of all rows from which one counts as hot, and the parts it is cut into.
TRACKED_KEYS, HOT_SHARE, PARTS = 100, 0.01, 64


def hot_keys(rows: DataFrame, key: str) -> list:
    """Keys with at least HOT_SHARE of the rows, by a frequency sketch of bounded size."""
    found = rows.where(F.col(key).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(key), F.lit(TRACKED_KEYS), F.lit(100 * TRACKED_KEYS)).alias("top"), F.count("*").alias("total")
    ).first()
    return [item["item"] for item in found["top"] or () if item["count"] >= HOT_SHARE * found["total"]]


def join_register(rows: DataFrame, register: DataFrame, key: str, register_key: str, spread: str = "event_id") -> DataFrame:
    """Inner join of `rows` with their register entry.

    A register of up to SENT_ROWS rows is sent to every task. A larger one is
    shuffled with the rows; then the rows of a hot key are dealt over PARTS tasks by
    the column `spread`, and each of these gets the key's register entry.
    """
    same = F.col(key) == F.col(register_key)
    if register.limit(SENT_ROWS + 1).count() <= SENT_ROWS:
        return rows.join(F.broadcast(register), same)
    hot = hot_keys(rows, key)
    if not hot:
        return rows.join(register, same)
    part = F.when(F.col(key).isin(hot), F.pmod(F.xxhash64(spread), F.lit(PARTS)).cast("int")).otherwise(0)
    parts = F.when(F.col(register_key).isin(hot), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    entries = register.withColumn("_entry_part", F.explode(parts))
    return rows.withColumn("_part", part).join(entries, same & (F.col("_part") == F.col("_entry_part"))).drop("_part", "_entry_part")
