"""URL filtering with lists that change over time.

Dated list entries become periods in which a pattern is blocked or allowed.
Every capture is judged by the entries in force when it was fetched, so a page
isn't dropped for a listing that came later or had ended before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Host in lower case without user, port and trailing dot; null for a URL without one."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def url_patterns(url: Column, labels: Sequence[int], folders: Sequence[int]) -> Column:
    """Patterns that may cover a URL: domains of its host with so many `labels`, and its host with so many `folders` of the path.

    Only sizes that a list has are asked for, so a very long URL isn't written out once for each of its folders.
    """
    host = host_of(url)
    names = F.split(host, r"\.")
    domains = [F.when(F.size(names) >= n, F.array_join(F.slice(names, -n, n), ".")) for n in labels]
    path = F.regexp_extract(url, r"://[^/?#]*(/[^?#]*/)", 1)
    steps = F.filter(F.split(path, "/"), lambda part: part != "")
    inside = [F.when(F.size(steps) >= n, F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))) for n in folders]
    return F.when(host.isNotNull(), F.array_compact(F.array(*domains, *inside).cast("array<string>")))


def pattern_sizes(periods: DataFrame) -> tuple[list[int], list[int]]:
    """Numbers of labels of the listed domains, and of folders of the listed paths: a few small numbers."""
    host, path = F.split_part("pattern", F.lit("/"), F.lit(1)), F.regexp_extract("pattern", "/.*", 0)
    sizes = periods.select(
        F.when(path == "", F.size(F.split(host, r"\."))).alias("labels"),
        F.when(path != "", F.size(F.split(path, "/")) - 2).alias("folders"),
    )
    found = sizes.agg(*(F.sort_array(F.collect_set(name)).alias(name) for name in sizes.columns)).first()
    return found["labels"], [n for n in found["folders"] if n > 0]


def listed_periods(entries: DataFrame) -> DataFrame:
    """(pattern, action, since, until) from dated `entries` (pattern, action, listed_at).

    `action` is block, allow or remove. An entry holds until the next one for its
    pattern; of several at one instant, allow comes before block and block before
    remove. Rows with a null are left out.
    """
    entries = entries.where("pattern is not null and action is not null and listed_at is not null")
    host, folder = (F.regexp_extract("pattern", part, 0) for part in ("^[^/]*", "/.*"))
    entries = entries.withColumn("pattern", F.concat(F.lower(host), folder))
    latest = entries.groupBy("pattern", "listed_at").agg(F.min("action").alias("action"))
    following = F.lead("listed_at").over(Window.partitionBy("pattern").orderBy("listed_at"))
    return latest.select(
        "pattern", "action", F.col("listed_at").alias("since"), following.alias("until")
    ).where("action <> 'remove'")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, pattern, listed_since, kept), one row for each distinct capture.

    The longest pattern in force at fetch time decides; a capture that none
    covers is kept, and so is one without a URL or fetch time. The join is on the
    pattern, and a pattern has one entry in force at a time, so a capture meets
    at most one row for each pattern that covers it.
    """
    captures = captures.select("page_id", "url", "fetched_at").distinct()
    periods = listed_periods(entries)
    asked = captures.select("*", F.explode_outer(url_patterns(F.col("url"), *pattern_sizes(periods))).alias("asked"))
    in_force = (
        (F.col("asked") == F.col("pattern"))
        & (F.col("fetched_at") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    )
    met = asked.join(periods, in_force, "left")
    rule = F.when(F.col("pattern").isNotNull(), F.struct(F.length("pattern").alias("size"), "pattern", "action", "since"))
    return (
        met.groupBy("page_id", "url", "fetched_at")
        .agg(F.max(rule).alias("rule"))
        .select(
            "page_id",
            "url",
            "fetched_at",
            "rule.pattern",
            F.col("rule.since").alias("listed_since"),
            (F.coalesce("rule.action", F.lit("allow")) != "block").alias("kept"),
        )
    )
