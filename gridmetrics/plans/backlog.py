"""Open repair tickets per unit at the end of every day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmetrics.functions.time import local_date
from gridmetrics.operators.hierarchy import credit_units
from gridmetrics.plans import sqlparts as S
from gridmetrics.plans.automation import SPAN
from gridmetrics.plans.workorders import repair_tickets
from gridmetrics.sources.tables import read_table


def repair_backlog_daily(tickets: DataFrame, orgs: DataFrame, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Tickets opened, closed and still open per local day from `start` to `end` and unit with any ticket.

    Tickets shrink to numbers per unit and day before they climb the tree. The
    days before and after the span are one day each. The oldest open ticket
    needs no list of open ones: of the tickets closed after a day, the one
    registered first is the oldest open, or none is if it came later.
    """
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    before, after = F.lit(first - timedelta(1)), F.lit(last + timedelta(1))
    closing = F.when(F.col("closed_at").isNotNull(), F.greatest("registered_at", "closed_at"))
    known = repair_tickets(tickets).where("registered_at is not null").select("org_id", "registered_at", closing.alias("closing_at"))
    moments = F.explode(
        F.array(
            F.struct(local_date("registered_at").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed"), F.lit(None).cast("timestamp").alias("since")),
            F.struct(local_date("closing_at").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed"), F.col("registered_at").alias("since")),
        )
    )
    # A ticket without a closing time closes after the span.
    day = F.greatest(before, F.least(F.coalesce("day", after), after))
    totals = [F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.min("since").alias("since")]
    own = known.select("org_id", moments.alias("m")).select("org_id", "m.*").withColumn("day", day).groupBy("org_id", "day").agg(*totals)
    moved = credit_units(own, orgs).groupBy("unit_id", "day").agg(*totals)
    spine = moved.select("unit_id").distinct().select("unit_id", F.explode(F.sequence(before, after)).alias("day"))
    by_day = Window.partitionBy("unit_id").orderBy("day")
    so_far, later = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(1, Window.unboundedFollowing)
    days = spine.join(moved, ["unit_id", "day"], "left").fillna(0, ["opened", "closed"])
    oldest = F.min("since").over(later)
    return (
        days.withColumns({"open_tickets": F.sum(F.col("opened") - F.col("closed")).over(so_far), "oldest": oldest})
        .where((F.col("day") > before) & (F.col("day") < after))
        .select(
            "day", F.col("unit_id").alias("org_id"), "opened", "closed", "open_tickets",
            F.when(local_date("oldest") <= F.col("day"), F.col("oldest")).alias("oldest_registered_at"),
        )
    )


def run_repair_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    return repair_backlog_daily(read_table(spark, root, "repair_tickets"), read_table(spark, root, "org_units"))


REPAIR_BACKLOG_DAILY_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
tickets AS (SELECT org_id, registered_at, {S.local_date('registered_at')} AS opens,
                   CASE WHEN closed_at IS NOT NULL THEN {S.local_date('greatest(closed_at, registered_at)')} END AS closes
            FROM repair_tickets WHERE source IN ('04', '88') AND registered_at IS NOT NULL),
placed AS {S.credited('tickets', 'org_id')},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))
SELECT day, unit_id AS org_id, count(*) FILTER (opens = day) AS opened, count(*) FILTER (closes = day) AS closed,
       count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS open_tickets,
       min(registered_at) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS oldest_registered_at
FROM placed CROSS JOIN days GROUP BY day, unit_id
"""
