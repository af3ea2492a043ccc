"""Time spans per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, keys: Sequence[str], start: str = "off_at", end: str = "on_at") -> DataFrame:
    """One row (keys, start, end) per unbroken stretch covered by a key's spans.

    Overlapping and touching spans become one; spans without both ends, or that
    don't end after they start, are left out. Spans that start together are
    reduced map-side first, so repeated rows of one key don't meet in one task.
    """
    longest = spans.where(F.col(end) > F.col(start)).groupBy(*keys, start).agg(F.max(end).alias(end))
    in_order = Window.partitionBy(*keys).orderBy(start)
    covered_to = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col(start) <= covered_to, 0).otherwise(1)
    stretches = longest.withColumn("_begins", begins).withColumn(
        "_stretch", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return stretches.groupBy(*keys, "_stretch").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_stretch")
