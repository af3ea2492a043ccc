"""Calendar periods: day, Monday-to-Sunday week, month, quarter, half-year, year.

Keys always name the period that contains the date: day and week 'yyyyMMdd'
(the week by its Monday), month 'yyyyMM', quarter year + '01'..'04', half-year
year + '01'/'02', year 'yyyy'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "half", "year")
TO_DATE_GRAINS = ("week", "month", "quarter", "half", "year")
GRAIN_CODES = {"day": 1, "week": 2, "month": 3, "quarter": 4, "half": 5, "year": 6}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pad2(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def week_start(day) -> Column:
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)).cast("int"))


def period_start(day, grain: str) -> Column:
    d = _col(day)
    if grain == "day":
        return d
    if grain == "week":
        return week_start(d)
    if grain == "month":
        return F.trunc(d, "month")
    if grain == "quarter":
        return F.trunc(d, "quarter")
    if grain == "half":
        return F.make_date(F.year(d), F.when(F.month(d) <= 6, 1).otherwise(7), F.lit(1))
    if grain == "year":
        return F.trunc(d, "year")
    raise ValueError(f"unknown grain {grain!r}")


def next_period_start(start, grain: str) -> Column:
    """Exclusive end of the period that begins at `start`."""
    s = _col(start)
    months = {"month": 1, "quarter": 3, "half": 6, "year": 12}
    if grain == "day":
        return F.date_add(s, 1)
    if grain == "week":
        return F.date_add(s, 7)
    return F.add_months(s, months[grain])


def trailing_start(run_date, grain: str) -> Column:
    """First day of the window of one grain's length that ends the day before `run_date`."""
    d = _col(run_date)
    if grain in ("day", "week"):
        return F.date_sub(d, 1 if grain == "day" else 7)
    return F.add_months(d, -{"month": 1, "quarter": 3, "half": 6, "year": 12}[grain])


def month_key(day) -> Column:
    d = _col(day)
    return F.concat(F.year(d).cast("string"), _pad2(F.month(d)))


def day_key(day) -> Column:
    d = _col(day)
    return F.concat(F.year(d).cast("string"), _pad2(F.month(d)), _pad2(F.dayofmonth(d)))


def period_key(day, grain: str) -> Column:
    d = _col(day)
    if grain == "day":
        return day_key(d)
    if grain == "week":
        return day_key(week_start(d))
    if grain == "month":
        return month_key(d)
    if grain == "quarter":
        return F.concat(F.year(d).cast("string"), _pad2(F.quarter(d)))
    if grain == "half":
        return F.concat(F.year(d).cast("string"), F.when(F.month(d) <= 6, "01").otherwise("02"))
    if grain == "year":
        return F.year(d).cast("string")
    raise ValueError(f"unknown grain {grain!r}")


def with_periods(df, day_col: str = "day", grains=TO_DATE_GRAINS, key_col: str = "period_key"):
    """One row per input row and grain, with `grain` and the period key of the day."""
    entries = [F.struct(F.lit(g).alias("grain"), period_key(day_col, g).alias("key")) for g in grains]
    return (
        df.withColumn("_p", F.explode(F.array(*entries)))
        .withColumn("grain", F.col("_p.grain"))
        .withColumn(key_col, F.col("_p.key"))
        .drop("_p")
    )


def previous_period_key(day, grain: str) -> Column:
    """Key of the period before the one containing `day`."""
    d = _col(day)
    start = period_start(d, grain)
    if grain in ("day", "week"):
        prev = F.date_sub(start, 1 if grain == "day" else 7)
    else:
        prev = F.add_months(start, -{"month": 1, "quarter": 3, "half": 6, "year": 12}[grain])
    return period_key(prev, grain)


def year_ago_key(day, grain: str) -> Column:
    """Key of the same period one year earlier."""
    d = _col(day)
    return period_key(F.add_months(period_start(d, grain), -12), grain)
