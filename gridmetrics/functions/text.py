"""Tokenising operator messages.

Messages are whitespace-separated. Trailing whitespace is stripped first; a
leading blank yields an empty first token; positions past the end are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(message) -> Column:
    return F.split(F.regexp_replace(_col(message), r"\s+$", ""), r"\s+")


def token(message, position: int) -> Column:
    """1-based token; negative positions count from the end. NULL when missing."""
    return F.try_element_at(tokens(message), F.lit(position))


def last_token(message) -> Column:
    return token(message, -1)


def classify_text(text, rules, default=None) -> Column:
    """Ordered text rules: (kind, needle, value) with kind 'contains', 'prefix' or 'suffix'."""
    t = _col(text)
    out = None
    for kind, needle, value in rules:
        cond = {
            "contains": lambda: t.contains(needle),
            "prefix": lambda: t.startswith(needle),
            "suffix": lambda: t.endswith(needle),
        }[kind]()
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out if default is None else out.otherwise(F.lit(default))
