"""Running values over long sorted streams that no single task has to hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(rows: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str | Column], value: Column, out: str, own: bool = True) -> DataFrame:
    """Add the greatest non-null `value` of a key's rows up to each row, as column `out`.

    `chunk` cuts a key's stream into pieces and must rise with `order`, such as the
    day of a time. A task sorts one piece; of the earlier pieces only their
    greatest values are carried over. With `own` false a row's own value doesn't
    count for itself. Rows with a NULL key or chunk get no values from others.
    """
    rows = rows.withColumn("_value", value)
    within = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(*keys, chunk)
        .agg(F.max("_value").alias("_greatest"))
        .select(*keys, chunk, F.max("_greatest").over(earlier).alias("_carried"))
        .where(F.col("_carried").isNotNull())
    )
    found = rows.withColumn("_within", F.max("_value").over(within)).join(carried, [*keys, chunk], "left")
    return found.withColumn(out, F.greatest("_within", "_carried")).drop("_value", "_within", "_carried")
