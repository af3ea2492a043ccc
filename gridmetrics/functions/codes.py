"""Business codes shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The province at the root of the organisation tree; facts without a known unit count here.
ROOT_ORG = "6400000000"

# Outage classes: 1 fault, 2 planned, 3 temporary, 0 anything else.
FAULT, PLANNED, TEMPORARY, OTHER = 1, 2, 3, 0
OUTAGE_CLASSES = (FAULT, PLANNED, TEMPORARY)

# Area segments of the reports: 1 all areas, 2 urban (input '0'), 3 rural (input '1').
ALL_AREAS, URBAN, RURAL = 1, 2, 3


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def outage_class(category="category", plan_flag="plan_flag") -> Column:
    cat, plan = _col(category), _col(plan_flag)
    return (
        F.when(cat == "2", F.lit(FAULT))
        .when((cat == "1") & (plan == "1"), F.lit(PLANNED))
        .when((cat == "1") & (plan == "2"), F.lit(TEMPORARY))
        .otherwise(F.lit(OTHER))
    )


def clean_measure(c) -> Column:
    """A measure that is NULL, NaN or negative becomes NULL."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x) | (x < 0), F.lit(None).cast("double")).otherwise(x)


def area_codes(area="area", others_rural: bool = False) -> Column:
    """Array of the area segments a row counts in.

    Every row counts in 1 (all areas); '0' also in 2 (urban); '1' in 3 (rural).
    With others_rural, any other value (NULL included) also counts as rural.
    """
    a = _col(area)
    second = F.when(a == "0", F.lit(URBAN))
    second = second.otherwise(F.lit(RURAL)) if others_rural else second.when(a == "1", F.lit(RURAL))
    return F.filter(F.array(F.lit(ALL_AREAS), second), lambda x: x.isNotNull())


def rate(num, den, scale: float = 100.0, on_zero: float | None = 100.0) -> Column:
    """scale·num/den; a zero (or NULL) denominator gives `on_zero` (None gives NULL)."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    zero = F.lit(on_zero).cast("double") if on_zero is not None else F.lit(None).cast("double")
    return F.when(d.isNull() | (d == 0), zero).otherwise(F.lit(scale) * n / d)
