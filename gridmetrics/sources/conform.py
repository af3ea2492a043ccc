"""Typing and cleaning raw extracts at the boundary.

Malformed numbers, dates and timestamps become NULL instead of failing the
job (ANSI mode stays on for everything else), NaN becomes NULL, and rows that
cannot be used are flagged so that they can be set aside in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast every column to the declared type; values that do not parse become NULL.

    Columns already of the declared type pass untouched; floating-point NaN
    becomes NULL. Columns missing from the input are added as typed NULLs.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        name, target = field.name, field.dataType
        if name not in present:
            cols.append(F.lit(None).cast(target).alias(name))
            continue
        c = F.col(name)
        if present[name] != target:
            c = c.try_cast(target)
        if isinstance(target, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(target)).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)
