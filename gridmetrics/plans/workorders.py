"""Work orders: repair tickets, maintenance tasks and inspection plans.

Repair tickets carry their steps, acknowledgements and dispatches as arrays,
so per-ticket figures are array expressions on the ticket row itself, with no
shuffle; only the summaries group.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.codes import ROOT_ORG
from gridmetrics.functions.periods import GRAINS, month_key, period_key as period_key_of, period_start, trailing_start
from gridmetrics.functions.time import elapsed, local_date, local_hour, utc_hour
from gridmetrics.operators.hierarchy import credit_units, org_closure, parent_of, tree_lookup
from gridmetrics.plans import sqlparts as S
from gridmetrics.sources.sinks import publish, read_partitioned, replace_partitions
from gridmetrics.sources.tables import read_table
from gridmetrics.sources.workspace import new_work_path

# Repair channels: '04' phone, '88' another repair channel.
REPAIR_SOURCES = ("04", "88")
# Acknowledgements to the service centre count through this interface when successful.
ACK_INTERFACE = "CMS003"
# Step codes.
DISPATCH_STEP, REPAIR_BEGUN_STEP, WORK_NOTE_STEP, REASSIGNED_STEP = "03", "05", "07", "27"
# Lateness thresholds in minutes: acknowledgement, summary arrival, and arrival by site class.
ACK_LIMIT_MIN = 3.0
SUMMARY_ARRIVAL_LIMIT_MIN = 3.0
ARRIVAL_LIMIT_BY_SITE = {1: 45.0, 2: 90.0, 3: 120.0}
# Local hour from which work counts as night work, and the default run time for unrepaired tickets.
NIGHT_FROM_UTC_HOUR = 10
NIGHT_FROM_LOCAL_HOUR = 18
AS_OF = "2025-01-01 12:00:00+00:00"


def repair_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.where(F.col("source").isin(list(REPAIR_SOURCES)))


def _acks(on_day: Column | None = None, in_period: Column | None = None, grain: str = "month") -> Column:
    def keep(a):
        cond = (a["success"] == 1) & (a["interface"] == ACK_INTERFACE)
        if on_day is not None:
            cond = cond & (local_date(a["acked_at"]) == on_day)
        if in_period is not None:
            cond = cond & (period_key_of(local_date(a["acked_at"]), grain) == in_period)
        return cond

    return F.filter("acks", keep)


def latest_ack(on_day: Column | None = None, in_month: Column | None = None, grain: str = "month") -> Column:
    """Latest successful service-centre acknowledgement, optionally on a day or within a period."""
    return F.array_max(F.transform(_acks(on_day, in_month, grain), lambda a: a["acked_at"]))


def _first_late_ack_day() -> Column:
    """Local day of the earliest acknowledgement that came too long after registration."""
    late = F.filter(_acks(), lambda a: elapsed("registered_at", a["acked_at"]) > ACK_LIMIT_MIN)
    return F.array_min(F.transform(late, lambda a: local_date(a["acked_at"])))


def _steps(code: str, on_day: Column | None = None) -> Column:
    def keep(s):
        cond = s["code"] == code
        return cond & (local_date(s["step_at"]) == on_day) if on_day is not None else cond

    return F.filter("steps", keep)


def _live_dispatches() -> Column:
    return F.filter("dispatches", lambda d: d["voided"] == "F")


def channel() -> Column:
    return F.when(F.col("source") == "04", F.lit(1)).otherwise(F.lit(2))


def impact_code() -> Column:
    i = F.col("impact")
    return F.when(i == "01", "1").when(i == "02", "2").when(i == "03", "3").otherwise(i)


def _over(minutes: Column, limit) -> Column:
    return F.coalesce(minutes > limit, F.lit(False))


# ---------------------------------------------------------------- per ticket


TIMELINE = (
    "latest_ack_at", "reassigned", "work_note", "dispatched_at", "arrive_min", "ack_min", "close_min", "notice_repair_min",
    "arrive_repair_min", "report_repair_min", "dispatch_min",
)


def with_timeline(tickets: DataFrame) -> DataFrame:
    """`tickets` with the columns of TIMELINE.

    Steps and acknowledgements count only when their own time falls on the
    ticket's local registration day.
    """
    on_day = local_date("registered_at")
    notes = F.transform(_steps(WORK_NOTE_STEP, on_day), lambda s: F.struct(s["step_at"].alias("at"), s["note"].alias("note")))
    return tickets.withColumns(
        {
            "latest_ack_at": latest_ack(on_day),
            "reassigned": F.exists(_steps(REASSIGNED_STEP, on_day), lambda s: F.lit(True)),
            "work_note": F.coalesce(F.array_max(notes)["note"], F.lit("")),
            "dispatched_at": F.array_max(F.transform(_steps(DISPATCH_STEP, on_day), lambda s: s["step_at"])),
        }
    ).withColumns(
        {
            "arrive_min": elapsed("reported_at", "arrived_at"),
            "ack_min": elapsed("registered_at", "latest_ack_at"),
            "close_min": elapsed("registered_at", "closed_at"),
            "notice_repair_min": elapsed("notified_at", "repaired_at"),
            "arrive_repair_min": elapsed("arrived_at", "repaired_at"),
            "report_repair_min": elapsed("reported_at", "repaired_at"),
            "dispatch_min": elapsed("registered_at", "dispatched_at"),
        }
    )


def ticket_timeline(tickets: DataFrame) -> DataFrame:
    """Latest acknowledgement, reassignment, work note and milestone durations in minutes."""
    return with_timeline(repair_tickets(tickets)).select("ticket_id", *TIMELINE)


CREWS = ("team_ids", "crew_ids", "team_count")


def with_crews(tickets: DataFrame) -> DataFrame:
    """`tickets` with the columns of CREWS; all are NULL for a ticket without a live dispatch."""
    live = F.when(F.size(_live_dispatches()) > 0, _live_dispatches())
    crews = F.flatten(F.transform(live, lambda d: d["member_crew_ids"]))
    teams = F.array_sort(F.array_distinct(F.transform(live, lambda d: d["team_id"])))
    return tickets.withColumns(
        {
            "team_ids": teams,
            "crew_ids": F.array_sort(F.array_distinct(F.filter(crews, lambda c: c.isNotNull()))),
            "team_count": F.when(teams.isNotNull(), F.size(teams)),
        }
    )


def ticket_crews(tickets: DataFrame) -> DataFrame:
    """Teams of live (voided 'F') dispatches and their members' crews, sorted and distinct."""
    return with_crews(repair_tickets(tickets)).where("team_count is not null").select("ticket_id", *CREWS)


IMPACT = ("customer_rows", "dedicated_transformers", "public_transformers")


def with_impact(tickets: DataFrame, outages: DataFrame, transformers: DataFrame) -> DataFrame:
    """`tickets` with the columns of IMPACT; the transformers are NULL for a ticket without an outage notice."""
    register = transformers.select(F.col("transformer_id").alias("_tid"), "use_code")
    per_notice = (
        outages.where(F.col("notice_id").isNotNull())
        .select("notice_id", "transformer_id")
        .distinct()
        .join(register, F.col("transformer_id") == F.col("_tid"), "inner")
        .groupBy("notice_id")
        .agg(
            F.count_if(F.col("use_code") == "01").alias("_ded"),
            F.count_if(F.col("use_code") == "03").alias("_pub"),
        )
    )
    linked = F.col("outage_id").isNotNull()
    return (
        tickets.join(per_notice, F.col("outage_id") == F.col("notice_id"), "left")
        .withColumns(
            {
                "customer_rows": F.size("customer_nos"),
                "dedicated_transformers": F.when(linked, F.coalesce("_ded", F.lit(0))).cast("bigint"),
                "public_transformers": F.when(linked, F.coalesce("_pub", F.lit(0))).cast("bigint"),
            }
        )
        .drop("notice_id", "_ded", "_pub")
    )


def ticket_impact(tickets: DataFrame, outages: DataFrame, transformers: DataFrame) -> DataFrame:
    """Affected customer entries, and the dedicated and public transformers of the linked outage notice."""
    return with_impact(repair_tickets(tickets), outages, transformers).select("ticket_id", *IMPACT)


def stage_columns() -> list[Column]:
    """Coarse status and processing stage of a ticket row: 100 registered … 104 repaired."""
    s = F.col("status")
    status_code = F.when(s == "01", "01").when(s == "12", "02").otherwise("03")
    begun = F.exists("steps", lambda x: x["code"].eqNullSafe(REPAIR_BEGUN_STEP))
    stage = (
        F.when(~F.exists("dispatches", lambda d: d["voided"].eqNullSafe("F")), F.lit(100))
        .when(F.col("arrived_at").isNull(), F.lit(101))
        .when(~begun, F.lit(102))
        .when(F.col("repaired_at").isNull(), F.lit(103))
        .otherwise(F.lit(104))
    )
    return [status_code.alias("status_code"), stage.alias("stage")]


def ticket_stage(tickets: DataFrame) -> DataFrame:
    return repair_tickets(tickets).select("ticket_id", *stage_columns())


def sla_flags(as_of: str = AS_OF) -> list[Column]:
    """Late acknowledgement, late arrival by site class, intake mode and night work of a ticket row."""
    ack_min = elapsed("registered_at", latest_ack(local_date("registered_at")))
    limit = F.col("site_class")
    arrival_limit = None
    for cls, minutes in ARRIVAL_LIMIT_BY_SITE.items():
        arrival_limit = (F.when(limit == cls, F.lit(minutes)) if arrival_limit is None
                         else arrival_limit.when(limit == cls, F.lit(minutes)))
    arrive_min = elapsed("reported_at", "arrived_at")
    intake = (
        F.when(F.col("auto_intake") == "1", F.lit(301))
        .when(F.col("registered_at").isNotNull(), F.lit(302))
    )
    run_hour = local_hour(F.lit(as_of).cast("timestamp"))
    night = F.when(
        F.col("repaired_at").isNotNull(), utc_hour("repaired_at") >= NIGHT_FROM_UTC_HOUR
    ).otherwise(run_hour >= NIGHT_FROM_LOCAL_HOUR)
    return [
        _over(ack_min, ACK_LIMIT_MIN).alias("ack_late"),
        _over(arrive_min, arrival_limit).alias("arrive_late"),
        intake.alias("intake_mode"),
        night.alias("night"),
    ]


def ticket_sla(tickets: DataFrame, as_of: str = AS_OF) -> DataFrame:
    return repair_tickets(tickets).select("ticket_id", *sla_flags(as_of))


def ticket_sla_monthly_by_unit(tickets: DataFrame, orgs: DataFrame, root: str = ROOT_ORG) -> DataFrame:
    """Breach counts per local month and unit (itself and descendants)."""
    t = repair_tickets(tickets).where(F.col("registered_at").isNotNull()).select(
        month_key(local_date("registered_at")).alias("period_key"),
        "org_id",
        *sla_flags()[:2],
        F.coalesce(utc_hour("repaired_at") >= NIGHT_FROM_UTC_HOUR, F.lit(False)).alias("night_repair"),
    )
    per_org = t.groupBy("period_key", "org_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("ack_late").alias("late_acks"),
        F.count_if("arrive_late").alias("late_arrivals"),
        F.count_if("night_repair").alias("night_repairs"),
    )
    credited = credit_units(per_org, orgs, "org_id", root=root)
    out = credited.groupBy("period_key", "unit_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("tickets", "late_acks", "late_arrivals", "night_repairs")]
    )
    return out.select(
        "period_key",
        F.col("unit_id").alias("org_id"),
        "tickets",
        "late_acks",
        "late_arrivals",
        "night_repairs",
        (F.col("late_arrivals") / F.col("tickets")).alias("late_share"),
    )


# ---------------------------------------------------------------- summaries

TASK_STATUS = {
    # kind: (pending, in progress, done) status codes
    "maintenance": (("01",), ("02",), ("03",)),
    "inspection": (("02",), ("01", "03"), ("04",)),
}
INSPECTION_KINDS = ("inspection_indoor", "inspection_outdoor")


def _task_rows(tasks: DataFrame, family: str, grain: str = "month") -> DataFrame:
    kinds = ["maintenance"] if family == "maintenance" else list(INSPECTION_KINDS)
    pending, progress, done = TASK_STATUS[family]
    s = F.col("status")
    return tasks.where(F.col("kind").isin(kinds) & F.col("scheduled_at").isNotNull()).select(
        period_key_of(local_date("scheduled_at"), grain).alias("period_key"),
        local_date("scheduled_at").alias("day"),
        F.lit(None).cast("date").alias("late_from"),
        "crew_id",
        s.isin(list(pending)).alias("is_pending"),
        s.isin(list(progress)).alias("is_progress"),
        s.isin(list(done)).alias("is_done"),
    )


def _status_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce("is_pending", F.lit(False))).alias("pending"),
        F.count_if(F.coalesce("is_progress", F.lit(False))).alias("in_progress"),
        F.count_if(F.coalesce("is_done", F.lit(False))).alias("done"),
    ]


def task_summary(tasks: DataFrame, orgs: DataFrame, family: str) -> DataFrame:
    """Tasks per local month, credited to the parent unit of the task's crew."""
    rows = parent_of(_task_rows(tasks, family), orgs, "crew_id", "org_id")
    return rows.groupBy("period_key", "org_id").agg(*_status_counts())


def maintenance_summary(tasks: DataFrame, orgs: DataFrame) -> DataFrame:
    return task_summary(tasks, orgs, "maintenance")


def inspection_summary(tasks: DataFrame, orgs: DataFrame) -> DataFrame:
    return task_summary(tasks, orgs, "inspection")


def _repair_rows(tickets: DataFrame, grain: str = "month") -> DataFrame:
    s = F.col("status")
    t = repair_tickets(tickets).where(F.col("registered_at").isNotNull())
    period = period_key_of(local_date("registered_at"), grain)
    return t.withColumn("period_key", period).select(
        "period_key",
        local_date("registered_at").alias("day"),
        _first_late_ack_day().alias("late_from"),
        "ticket_id",
        "org_id",
        _live_dispatches().alias("_live"),
        channel().alias("channel"),
        impact_code().alias("impact"),
        (s == "01").alias("is_pending"),
        (s == "12").alias("is_done"),
        (s.isNotNull() & ~s.isin("01", "12")).alias("is_progress"),
        elapsed("notified_at", "repaired_at", "hour").alias("repair_hours"),
        _over(elapsed("reported_at", "arrived_at"), SUMMARY_ARRIVAL_LIMIT_MIN).alias("late_arrival"),
        _over(elapsed("registered_at", latest_ack(in_month=F.col("period_key"), grain=grain)), ACK_LIMIT_MIN).alias("late_ack"),
    )


def _repair_aggs() -> list[Column]:
    return _status_counts() + [
        F.avg("repair_hours").alias("mean_repair_hours"),
        F.count_if("late_arrival").alias("late_arrivals"),
        F.count_if("late_ack").alias("late_acks"),
    ]


def repair_summary(tickets: DataFrame) -> DataFrame:
    """Repair tickets per local month of registration, unit, channel and impact."""
    rows = _repair_rows(tickets)
    return rows.groupBy("period_key", "org_id", "channel", "impact").agg(*_repair_aggs())


# What the report counts, by kind of fact; tasks have no repair measures.
STATUS_COUNTS = ("total", "pending", "in_progress", "done")
REPAIR_MEASURES = ("repair_hours", "repaired", "late_arrivals", "late_acks")
REPORT_LEVELS = (3, 4, 5)


def _unit_counts(tasks: DataFrame, tickets: DataFrame, orgs: DataFrame, root: str, keys: tuple, grain: str) -> DataFrame:
    """Work-order counts per `keys`, unit, kind, channel and impact.

    Facts are counted per crew or own unit first; only these counts go up the tree.
    """
    closure = org_closure(orgs)
    crews = tree_lookup(orgs, orgs.where(F.col("level") == 8).select(F.col("org_id").alias("unit_id")))
    parts = []
    for kind, family in ((1, "inspection"), (2, "maintenance")):
        counted = _task_rows(tasks, family, grain).groupBy(*keys, "crew_id").agg(*_status_counts()).withColumn("kind", F.lit(kind))
        above = parent_of(counted, orgs, "crew_id", "_parent")
        parts.append(credit_units(above, orgs, "_parent", levels=REPORT_LEVELS, root=root, closure=closure))
        parts.append(counted.join(crews, F.col("crew_id") == F.col("unit_id")))
    sums = _status_counts() + [
        F.sum("repair_hours").alias("repair_hours"),
        F.count("repair_hours").alias("repaired"),
        F.count_if("late_arrival").alias("late_arrivals"),
        F.count_if("late_ack").alias("late_acks"),
    ]
    repairs = _repair_rows(tickets, grain).withColumn("kind", F.lit(3))
    by = (*keys, "kind", "channel", "impact")
    own = repairs.groupBy(*by, "org_id").agg(*sums)
    parts.append(credit_units(own, orgs, "org_id", levels=REPORT_LEVELS, root=root, closure=closure))
    members = F.array_distinct(F.flatten(F.transform("_live", lambda d: F.coalesce(d["member_crew_ids"], F.array().cast("array<string>")))))
    by_crew = repairs.withColumn("crew_id", F.explode(members)).groupBy(*by, "crew_id").agg(*sums)
    parts.append(by_crew.join(crews, F.col("crew_id") == F.col("unit_id")))
    stacked = parts[-1]
    for part in parts[:-1]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.groupBy(*keys, "unit_id", "kind", "channel", "impact").agg(
        *[F.sum(m).alias(m) for m in STATUS_COUNTS + REPAIR_MEASURES]
    )


def _report_columns(counts: DataFrame, orgs: DataFrame, *keys: str) -> DataFrame:
    levels = orgs.select(F.col("org_id").alias("_lid"), F.col("level").alias("org_level"))
    return counts.join(tree_lookup(orgs, levels), F.col("unit_id") == F.col("_lid"), "left").select(
        *keys, F.col("unit_id").alias("org_id"), "org_level", "kind", "channel", "impact", *STATUS_COUNTS,
        F.try_divide("repair_hours", "repaired").alias("mean_repair_hours"), "late_arrivals", "late_acks",
    )


def work_order_report(
    tickets: DataFrame, tasks: DataFrame, orgs: DataFrame, root: str = ROOT_ORG, grain: str = "month"
) -> DataFrame:
    """Work-order statistics per period (months unless told otherwise) at crew, county, city and province.

    Kind 1 inspections and kind 2 maintenance count at the task's crew and, above
    it, at the crew's parent and its ancestors. Kind 3 repairs count at each
    distinct crew of a live dispatch and, above crews, at the ticket's unit and
    its ancestors.
    """
    return _report_columns(_unit_counts(tasks, tickets, orgs, root, ("period_key",), grain), orgs, "period_key")


def work_order_trailing_report(
    tickets: DataFrame, tasks: DataFrame, orgs: DataFrame, first_run: str, last_run: str, root: str = ROOT_ORG
) -> DataFrame:
    """The work-order statistics of weekly runs over the last day, week, month, quarter, half-year and year.

    Each window ends the day before its run date. Facts are counted per day once
    and the daily counts added up per window. An acknowledgement is late in a
    window only if it was given before the run date, so counts also carry the
    day of a ticket's first late acknowledgement.
    """
    runs = F.explode(F.sequence(F.lit(first_run).cast("date"), F.lit(last_run).cast("date"), F.expr("INTERVAL 7 DAYS")))
    starts = F.array(*[F.struct(F.lit(g).alias("grain"), trailing_start("run_date", g).alias("start")) for g in GRAINS])
    windows = (
        orgs.sparkSession.range(1).select(runs.alias("run_date")).select("run_date", F.explode(starts).alias("w"))
        .select("run_date", "w.grain", F.col("w.start").alias("window_start"))
        .withColumn("day", F.explode(F.sequence("window_start", F.date_sub("run_date", 1))))
    )
    daily = _unit_counts(tasks, tickets, orgs, root, ("day", "late_from"), "day")
    keys = ("run_date", "grain", "window_start")
    late = F.when(F.col("kind") == 3, F.when(F.col("late_from") < F.col("run_date"), F.col("total")).otherwise(0))
    counts = (
        # the windows depend on the calendar only: some 700 days for each weekly run
        daily.join(F.broadcast(windows), "day").withColumn("late_acks", late)
        .groupBy(*keys, "unit_id", "kind", "channel", "impact")
        .agg(*[F.sum(m).alias(m) for m in STATUS_COUNTS + REPAIR_MEASURES])
    )
    return _report_columns(counts, orgs, *keys)


def publish_trailing_report(report: DataFrame, target: str, run_dates: Iterable) -> None:
    """Replace the rows of the given run dates, grain by grain; all are computed before any old row goes."""
    report = report.checkpoint()
    for grain in GRAINS:
        rows = report.where(F.col("grain") == grain).drop("grain")
        replace_partitions(report.sparkSession, rows, f"{target}/grain={grain}", run_dates, partition_col="run_date")


def publish_work_order_report(
    spark: SparkSession,
    tickets: DataFrame,
    tasks: DataFrame,
    orgs: DataFrame,
    target: str,
    grain: str = "month",
    run_date: str | None = None,
) -> list[str]:
    """Republish the work-order report in a table partitioned by grain and period key.

    With a run date, only the last period that has ended by then is published; without one, every period. The new rows are
    computed in full before a period's old rows are replaced, and a rerun of a
    period leaves exactly one copy. Returns the period keys replaced.
    """
    report = work_order_report(tickets, tasks, orgs, grain=grain)
    if run_date is not None:
        key = spark.range(1).select(
            period_key_of(F.date_sub(period_start(F.lit(run_date).cast("date"), grain), 1), grain).alias("k")
        ).first()["k"]
        report = report.where(F.col("period_key") == key)
        keys = [key]
    else:
        keys = [r[0] for r in report.select("period_key").distinct().collect()]
    replace_partitions(spark, report, f"{target}/grain={grain}", keys, partition_col="period_key")
    return keys


def repair_ticket_detail(tickets, meter_points, outages, transformers, codes, as_of: str = AS_OF) -> DataFrame:
    """One row per repair ticket: ticket columns, timeline, stage, crews, impact, cause category and SLA flags.

    registered_customers counts the distinct affected customers found in the meter
    register. Tickets are read once for all that their own row tells.
    """
    repairs = repair_tickets(tickets)
    known = meter_points.select(F.col("customer_no").alias("_cno")).distinct()
    affected = (
        repairs.select(F.col("ticket_id").alias("_tk"), F.explode(F.array_distinct("customer_nos")).alias("_cust"))
        .join(known, F.col("_cust") == F.col("_cno"), "left_semi")
        .groupBy("_tk")
        .agg(F.count(F.lit(1)).alias("registered_customers"))
    )
    own = with_crews(with_timeline(repairs)).select(
        "ticket_id", "org_id", "crew_id", "source", "impact", "status", "site_class", "cause",
        "outage_id", "reported_at", "registered_at", "notified_at", "arrived_at", "repaired_at",
        "closed_at", local_date("registered_at").alias("registration_day"), "customer_nos",
        *TIMELINE, *stage_columns(), *CREWS, *sla_flags(as_of),
    )
    categories = cause_categories(codes).withColumnRenamed("cause", "_cause")
    return (
        with_impact(own, outages, transformers)
        .drop("customer_nos")
        .join(categories, F.col("cause") == F.col("_cause"), "left")
        .join(affected, F.col("ticket_id") == F.col("_tk"), "left")
        .drop("_tk", "_cause")
        .fillna({"registered_customers": 0})
    )


# Dictionary class of fault causes, and the parent id that marks a top-level code.
CAUSE_CLASS = "500001"
TOP_LEVEL_PARENT = "-1"


def cause_categories(codes: DataFrame, cause_class: str = CAUSE_CLASS, active_value: str = "1") -> DataFrame:
    """(cause, cause_category), one row per cause code of the dictionary (code_id, code, parent_id, class, active).

    Among active entries of the cause class, a code's category is its parent's
    code, or the code itself when it is top level.
    """
    active = codes.where((F.col("class") == cause_class) & (F.col("active") == active_value))
    child = active.select(F.col("code").alias("cause"), F.col("parent_id").alias("_parent"))
    parent = active.select(F.col("code_id").alias("_pid"), F.col("code").alias("_parent_code"))
    category = F.when(F.col("_parent") == TOP_LEVEL_PARENT, F.col("cause")).otherwise(F.col("_parent_code"))
    return child.join(parent, F.col("_parent") == F.col("_pid"), "left").groupBy("cause").agg(F.min(category).alias("cause_category"))


def ticket_cause_category(tickets: DataFrame, codes: DataFrame) -> DataFrame:
    """Each repair ticket's cause code with its category; unknown causes get NULL."""
    return repair_tickets(tickets).select("ticket_id", "cause").join(cause_categories(codes), "cause", "left").select(
        "ticket_id", "cause", "cause_category"
    )


def publish_ticket_detail(spark: SparkSession, detail: DataFrame, target: str, days=None) -> list:
    """Publish the ticket detail by local registration day, replacing each given day as a unit
    (every day present when `days` is None). A day of None stands for tickets never registered."""
    if days is None:
        days = [r[0] for r in detail.select("registration_day").distinct().collect()]
        rows = detail
    else:
        day = F.col("registration_day")
        rows = detail.where(day.isin([F.lit(str(d)).cast("date") for d in days if d is not None]) | (F.lit(None in days) & day.isNull()))
    replace_partitions(spark, rows, target, days, partition_col="registration_day")
    return [None if d is None else str(d) for d in days]


# ---------------------------------------------------------------- jobs over a table folder


def _tickets(spark, root):
    return read_table(spark, root, "repair_tickets")


def run_repair_summary(spark: SparkSession, root: str) -> DataFrame:
    return repair_summary(_tickets(spark, root))


def run_maintenance_summary(spark: SparkSession, root: str) -> DataFrame:
    return maintenance_summary(read_table(spark, root, "crew_tasks"), read_table(spark, root, "org_units"))


def run_inspection_summary(spark: SparkSession, root: str) -> DataFrame:
    return inspection_summary(read_table(spark, root, "crew_tasks"), read_table(spark, root, "org_units"))


def run_ticket_timeline(spark: SparkSession, root: str) -> DataFrame:
    return ticket_timeline(_tickets(spark, root))


def run_ticket_crews(spark: SparkSession, root: str) -> DataFrame:
    return ticket_crews(_tickets(spark, root))


def run_ticket_impact(spark: SparkSession, root: str) -> DataFrame:
    return ticket_impact(_tickets(spark, root), read_table(spark, root, "outage_records"), read_table(spark, root, "transformers"))


def run_ticket_stage(spark: SparkSession, root: str) -> DataFrame:
    return ticket_stage(_tickets(spark, root))


def run_ticket_sla(spark: SparkSession, root: str) -> DataFrame:
    return ticket_sla(_tickets(spark, root))


def run_ticket_sla_monthly_by_unit(spark: SparkSession, root: str) -> DataFrame:
    return ticket_sla_monthly_by_unit(_tickets(spark, root), read_table(spark, root, "org_units"))


def run_work_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the monthly report by period and return the stored table."""
    report = work_order_report(_tickets(spark, root), read_table(spark, root, "crew_tasks"), read_table(spark, root, "org_units"))
    return publish(report, new_work_path(spark, "work-orders"), "period_key")


def run_work_order_trailing_report(spark: SparkSession, root: str) -> DataFrame:
    """Every Monday's run from 2024-01-08 to 2025-01-06, published by grain and run date."""
    tasks, orgs = read_table(spark, root, "crew_tasks"), read_table(spark, root, "org_units")
    report = work_order_trailing_report(_tickets(spark, root), tasks, orgs, "2024-01-08", "2025-01-06")
    target = new_work_path(spark, "work-orders-trailing")
    first = date(2024, 1, 8)
    publish_trailing_report(report, target, [first + timedelta(weeks=w) for w in range(53)])
    return read_partitioned(spark, target, report.schema).select(*report.columns)


def run_ticket_cause_category(spark: SparkSession, root: str) -> DataFrame:
    return ticket_cause_category(
        read_table(spark, root, "repair_tickets"), read_table(spark, root, "fault_cause_codes")
    )


def run_repair_ticket_detail(spark: SparkSession, root: str) -> DataFrame:
    """Publish the detail by registration day and return the stored table."""
    detail = repair_ticket_detail(
        _tickets(spark, root), read_table(spark, root, "meter_points"), read_table(spark, root, "outage_records"),
        read_table(spark, root, "transformers"), read_table(spark, root, "fault_cause_codes"),
    )
    return publish(detail, new_work_path(spark, "ticket-detail"), "registration_day")


# ---------------------------------------------------------------- expected results as DuckDB SQL

_REPAIRS = "(SELECT * FROM repair_tickets WHERE source IN ('04', '88'))"
_REG_DAY = S.local_date("registered_at")


def _minutes(a: str, b: str) -> str:
    return f"((epoch_us({b}) - epoch_us({a})) / 60000000.0)"


def _latest_ack_sql(extra: str) -> str:
    return (
        "list_max(list_transform(list_filter(acks, lambda a: a.success = 1 AND a.interface = 'CMS003'"
        f" AND {extra}), lambda a: a.acked_at))"
    )


TICKET_TIMELINE_SQL = f"""
WITH t AS (
  SELECT *, {_latest_ack_sql(S.local_date('a.acked_at') + ' = ' + _REG_DAY)} AS latest_ack_at,
         len(list_filter(steps, lambda s: s.code = '27' AND {S.local_date('s.step_at')} = {_REG_DAY})) > 0 AS reassigned,
         COALESCE(list_max(list_transform(list_filter(steps, lambda s: s.code = '07' AND {S.local_date('s.step_at')} = {_REG_DAY}),
                  lambda s: {{'at': s.step_at, 'note': s.note}})).note, '') AS work_note,
         list_max(list_transform(list_filter(steps, lambda s: s.code = '03' AND {S.local_date('s.step_at')} = {_REG_DAY}),
                  lambda s: s.step_at)) AS dispatched_at
  FROM {_REPAIRS})
SELECT ticket_id, latest_ack_at, COALESCE(reassigned, FALSE) AS reassigned, work_note, dispatched_at,
       {_minutes('reported_at', 'arrived_at')} AS arrive_min, {_minutes('registered_at', 'latest_ack_at')} AS ack_min,
       {_minutes('registered_at', 'closed_at')} AS close_min, {_minutes('notified_at', 'repaired_at')} AS notice_repair_min,
       {_minutes('arrived_at', 'repaired_at')} AS arrive_repair_min, {_minutes('reported_at', 'repaired_at')} AS report_repair_min,
       {_minutes('registered_at', 'dispatched_at')} AS dispatch_min
FROM t
"""

TICKET_CREWS_SQL = f"""
WITH t AS (SELECT ticket_id, list_filter(dispatches, lambda d: d.voided = 'F') AS live FROM {_REPAIRS})
SELECT ticket_id, list_sort(list_distinct(list_transform(live, lambda d: d.team_id))) AS team_ids,
       list_sort(list_distinct(list_filter(flatten(list_transform(live, lambda d: d.member_crew_ids)), lambda c: c IS NOT NULL))) AS crew_ids,
       CAST(len(list_distinct(list_transform(live, lambda d: d.team_id))) AS INTEGER) AS team_count
FROM t WHERE len(live) > 0
"""

TICKET_IMPACT_SQL = f"""
WITH n AS (
  SELECT o.notice_id, count(*) FILTER (WHERE t.use_code = '01') AS ded, count(*) FILTER (WHERE t.use_code = '03') AS pub
  FROM (SELECT DISTINCT notice_id, transformer_id FROM outage_records WHERE notice_id IS NOT NULL) o
  JOIN transformers t ON o.transformer_id = t.transformer_id GROUP BY o.notice_id)
SELECT r.ticket_id, CAST(len(r.customer_nos) AS INTEGER) AS customer_rows,
       CASE WHEN r.outage_id IS NULL THEN NULL ELSE COALESCE(n.ded, 0) END AS dedicated_transformers,
       CASE WHEN r.outage_id IS NULL THEN NULL ELSE COALESCE(n.pub, 0) END AS public_transformers
FROM {_REPAIRS} r LEFT JOIN n ON r.outage_id = n.notice_id
"""

TICKET_STAGE_SQL = f"""
SELECT ticket_id, CASE WHEN status = '01' THEN '01' WHEN status = '12' THEN '02' ELSE '03' END AS status_code,
       CASE WHEN len(list_filter(dispatches, lambda d: d.voided = 'F')) = 0 THEN 100
            WHEN arrived_at IS NULL THEN 101
            WHEN len(list_filter(steps, lambda s: s.code = '05')) = 0 THEN 102
            WHEN repaired_at IS NULL THEN 103 ELSE 104 END AS stage
FROM {_REPAIRS}
"""

_SLA_COLUMNS = f"""
  COALESCE({_minutes('registered_at', _latest_ack_sql(S.local_date('a.acked_at') + ' = ' + _REG_DAY))} > 3, FALSE) AS ack_late,
  COALESCE({_minutes('reported_at', 'arrived_at')} > CASE site_class WHEN 1 THEN 45 WHEN 2 THEN 90 WHEN 3 THEN 120 END, FALSE) AS arrive_late"""

TICKET_SLA_SQL = f"""
SELECT ticket_id, {_SLA_COLUMNS},
  CASE WHEN auto_intake = '1' THEN 301 WHEN registered_at IS NOT NULL THEN 302 END AS intake_mode,
  CASE WHEN repaired_at IS NOT NULL THEN (epoch_us(repaired_at) // 3600000000) % 24 >= 10 ELSE TRUE END AS night
FROM {_REPAIRS}
"""

TICKET_SLA_MONTHLY_BY_UNIT_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
t AS (SELECT {S.month_key('registered_at')} AS period_key, org_id, {_SLA_COLUMNS},
             COALESCE((epoch_us(repaired_at) // 3600000000) % 24 >= 10, FALSE) AS night_repair
      FROM {_REPAIRS} WHERE registered_at IS NOT NULL),
u AS {S.credited('t', 'org_id')}
SELECT period_key, unit_id AS org_id, count(*) AS tickets, count(*) FILTER (WHERE ack_late) AS late_acks,
       count(*) FILTER (WHERE arrive_late) AS late_arrivals, count(*) FILTER (WHERE night_repair) AS night_repairs,
       (count(*) FILTER (WHERE arrive_late)) / count(*) AS late_share
FROM u GROUP BY ALL
"""


def _task_summary_sql(kinds: str, pending: str, progress: str, done: str) -> str:
    return f"""
SELECT {S.month_key('t.scheduled_at')} AS period_key, c.parent_id AS org_id, count(*) AS total,
       count(*) FILTER (WHERE t.status IN ({pending})) AS pending,
       count(*) FILTER (WHERE t.status IN ({progress})) AS in_progress,
       count(*) FILTER (WHERE t.status IN ({done})) AS done
FROM crew_tasks t LEFT JOIN org_units c ON t.crew_id = c.org_id
WHERE t.kind IN ({kinds}) AND t.scheduled_at IS NOT NULL
GROUP BY ALL
"""


MAINTENANCE_SUMMARY_SQL = _task_summary_sql("'maintenance'", "'01'", "'02'", "'03'")
INSPECTION_SUMMARY_SQL = _task_summary_sql("'inspection_indoor', 'inspection_outdoor'", "'02'", "'01', '03'", "'04'")

def _repair_rows_sql(period: str, ack_in_period: str, windows: str = "") -> str:
    return f"""
SELECT *, {period} AS period_key,
       CASE WHEN source = '04' THEN 1 ELSE 2 END AS channel,
       CASE impact WHEN '01' THEN '1' WHEN '02' THEN '2' WHEN '03' THEN '3' ELSE impact END AS impact_code,
       (epoch_us(repaired_at) - epoch_us(notified_at)) / 3600000000.0 AS repair_hours,
       COALESCE({_minutes('reported_at', 'arrived_at')} > 3, FALSE) AS late_arrival,
       COALESCE({_minutes('registered_at', _latest_ack_sql(ack_in_period))} > 3, FALSE) AS late_ack
FROM {_REPAIRS} {windows} WHERE registered_at IS NOT NULL
"""


_REPAIR_ROWS = _repair_rows_sql(
    S.month_key("registered_at"), S.month_key("a.acked_at") + " = " + S.month_key("registered_at")
)

_REPAIR_AGGS = """count(*) AS total, count(*) FILTER (WHERE status = '01') AS pending,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('01', '12')) AS in_progress,
       count(*) FILTER (WHERE status = '12') AS done, avg(repair_hours) AS mean_repair_hours,
       count(*) FILTER (WHERE late_arrival) AS late_arrivals, count(*) FILTER (WHERE late_ack) AS late_acks"""

REPAIR_SUMMARY_SQL = f"""
SELECT period_key, org_id, channel, impact_code AS impact, {_REPAIR_AGGS}
FROM ({_REPAIR_ROWS}) r GROUP BY period_key, org_id, channel, impact_code
"""


def _task_rows_sql(period: str, windows: str = "") -> str:
    return f"""
SELECT {period} AS period_key, t.crew_id, c.parent_id AS crew_parent,
       CASE WHEN t.kind = 'maintenance' THEN 2 ELSE 1 END AS kind,
       CASE WHEN t.kind = 'maintenance' THEN t.status = '01' ELSE t.status = '02' END AS is_pending,
       CASE WHEN t.kind = 'maintenance' THEN t.status = '02' ELSE t.status IN ('01', '03') END AS is_progress,
       CASE WHEN t.kind = 'maintenance' THEN t.status = '03' ELSE t.status = '04' END AS is_done
FROM crew_tasks t LEFT JOIN org_units c ON t.crew_id = c.org_id {windows}
WHERE t.kind IN ('maintenance', 'inspection_indoor', 'inspection_outdoor') AND t.scheduled_at IS NOT NULL
"""


def _report_sql(task_rows: str, repair_rows: str) -> str:
    return f"""
WITH RECURSIVE {S.CLOSURE},
tasks AS ({task_rows}),
task_units AS (
  SELECT * FROM {S.credited('tasks', 'crew_parent', levels='3, 4, 5')}
  UNION ALL
  SELECT t.*, u.org_id AS unit_id FROM tasks t JOIN org_units u ON t.crew_id = u.org_id AND u.level = 8),
task_stats AS (
  SELECT period_key, unit_id, kind, NULL::INTEGER AS channel, NULL::VARCHAR AS impact, count(*) AS total,
         count(*) FILTER (WHERE is_pending) AS pending, count(*) FILTER (WHERE is_progress) AS in_progress,
         count(*) FILTER (WHERE is_done) AS done, NULL::DOUBLE AS mean_repair_hours,
         NULL::BIGINT AS late_arrivals, NULL::BIGINT AS late_acks
  FROM task_units GROUP BY ALL),
reps AS ({repair_rows}),
rep_units AS (
  SELECT * FROM {S.credited('reps', 'org_id', levels='3, 4, 5')}
  UNION ALL
  SELECT r.*, u.org_id AS unit_id
  FROM reps r
  JOIN (SELECT DISTINCT ticket_id, c AS crew
        FROM (SELECT ticket_id, unnest(flatten(list_transform(list_filter(dispatches, lambda d: d.voided = 'F'),
                                                              lambda d: d.member_crew_ids))) AS c FROM reps)
        WHERE c IS NOT NULL) m ON r.ticket_id = m.ticket_id
  JOIN org_units u ON m.crew = u.org_id AND u.level = 8),
rep_stats AS (
  SELECT period_key, unit_id, 3 AS kind, channel, impact_code AS impact, {_REPAIR_AGGS}
  FROM rep_units GROUP BY period_key, unit_id, channel, impact_code),
allrows AS (SELECT * FROM task_stats UNION ALL SELECT * FROM rep_stats)
SELECT a.period_key, a.unit_id AS org_id, u.level AS org_level, a.kind, a.channel, a.impact, a.total, a.pending,
       a.in_progress, a.done, a.mean_repair_hours, a.late_arrivals, a.late_acks
FROM allrows a LEFT JOIN org_units u ON a.unit_id = u.org_id
"""


WORK_ORDER_REPORT_SQL = _report_sql(_task_rows_sql(S.month_key("t.scheduled_at")), _REPAIR_ROWS)

_WINDOWS = """(
SELECT CAST(d AS DATE) AS run_date, grain, CAST(d - step AS DATE) AS window_start, strftime(d, '%Y%m%d') || grain AS window_key
FROM range(DATE '2024-01-08', DATE '2025-01-07', INTERVAL 7 DAY) r(d),
     (VALUES ('day', INTERVAL 1 DAY), ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH), ('quarter', INTERVAL 3 MONTH),
             ('half', INTERVAL 6 MONTH), ('year', INTERVAL 12 MONTH)) g(grain, step)) w"""


def _in_window(ts: str) -> str:
    return f"{S.local_date(ts)} >= w.window_start AND {S.local_date(ts)} < w.run_date"


_TRAILING_ROWS_SQL = _report_sql(
    _task_rows_sql("w.window_key", f"JOIN {_WINDOWS} ON {_in_window('t.scheduled_at')}"),
    _repair_rows_sql("w.window_key", _in_window("a.acked_at"), f"JOIN {_WINDOWS} ON {_in_window('registered_at')}"),
)
WORK_ORDER_TRAILING_REPORT_SQL = f"""
SELECT w.run_date, w.grain, w.window_start, r.* FROM ({_TRAILING_ROWS_SQL}) r JOIN {_WINDOWS} ON r.period_key = w.window_key
"""
