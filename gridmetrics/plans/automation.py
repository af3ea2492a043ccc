"""Distribution automation: terminal availability, remote control, signal matching,
feeder-automation runs, feeder coverage, line faults and the two scorecards.

All detail tables are built from the SCADA event log and the automation
register. Windows (day, week, month, quarter, half-year or year, local time)
are columns, so one plan serves every period of a span at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmetrics.functions.codes import area_codes, rate
from gridmetrics.functions.periods import next_period_start, period_key, period_start
from gridmetrics.functions.text import last_token, token
from gridmetrics.functions.time import HOUR_US, local_date, local_midnight
from gridmetrics.operators.hierarchy import org_closure
from gridmetrics.operators.registers import join_register
from gridmetrics.operators.scorecards import unit_area_measures
from gridmetrics.plans import sqlparts as S
from gridmetrics.sources.sinks import publish, replace_partitions
from gridmetrics.sources.tables import distinct_events, read_table
from gridmetrics.sources.workspace import new_work_path

# The span the reports cover, as local dates (inclusive).
SPAN = ("2024-01-01", "2024-12-31")
# Control results: close or open, then success or failure.
CONTROL_TOKENS = ("控合成功", "控合失败", "控分成功", "控分失败")
CLOSE_PREFIX, SUCCESS_SUFFIX = "控合", "成功"
# Sequence-of-events actions by status: 0 open, 1 close; records carry them with this suffix.
SOE_ACTIONS = {0: "分闸", 1: "合闸"}
SOE_SUFFIX = "(SOE)"
CHANGE_STATUSES = (1, 2, 24)
MATCH_WINDOW_US = 15 * 60 * 1_000_000
# Feeder-automation log phrases.
AUTOMATION_SUCCEEDED = "故障处理成功结束"
AUTOMATION_STARTED = "DA启动分析"
# Availability: link status codes and the longest offline spell still counted as good.
ONLINE_STATUS, OFFLINE_STATUS = 1, 4
GOOD_OFFLINE_HOURS = 72.0
GOOD_MEAN_ONLINE_PCT = 95.0

STEPS = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH",
         "quarter": "INTERVAL 3 MONTHS", "half": "INTERVAL 6 MONTHS", "year": "INTERVAL 1 YEAR"}


# ---------------------------------------------------------------- registers


def breakers(devices: DataFrame, flagged: bool = False) -> DataFrame:
    b = devices.where(F.col("device_type") == "breaker")
    return b.where(F.col("in_scope") == "1") if flagged else b


def terminals(devices: DataFrame, flagged: bool = False) -> DataFrame:
    t = devices.where(F.col("device_type") == "terminal")
    return t.where(F.col("in_scope") == "1") if flagged else t


def _breaker_attrs(devices: DataFrame, key: str, flagged: bool) -> DataFrame:
    return breakers(devices, flagged).select(
        F.col(key).alias("_bkey"),
        F.col("device_id").alias("breaker_id"),
        "line_id",
        "org_id",
        "crew_id",
        "area",
    )


# Columns of the log that every detail may use; the message itself is read for what it says, and only faults keep it.
EVENT_COLUMNS = ("event_id", "channel_id", "device_id", "ts", "status")


def _message_facts() -> dict[str, tuple[tuple[str, ...], Column]]:
    """What the details take from a message, and the sources that have it."""
    msg = F.col("message")
    outcome = F.when(msg.contains(AUTOMATION_SUCCEEDED), "succeeded").when(msg.contains(AUTOMATION_STARTED), "started")
    return {
        "third": (("command",), token("message", 3)),
        "fourth": (("command", "signal_change", "soe"), token("message", 4)),
        "last": (("signal_change",), last_token("message")),
        "outcome": (("automation",), outcome),
        "text": (("accident",), msg),
    }


def event_facts(events: DataFrame) -> DataFrame:
    """The log read once for all details: each event once, with what its source's message says in typed columns.

    The result can stand in for the raw log in every function here.
    """
    facts = _message_facts()
    sources = {source for owners, _ in facts.values() for source in owners} | {"link"}
    said = (F.when(F.col("source").isin(*owners), value).alias(name) for name, (owners, value) in facts.items())
    return distinct_events(events.where(F.col("source").isin(*sources)).select("source", *EVENT_COLUMNS, *said))


def _source(events: DataFrame, source: str, *columns: str) -> DataFrame:
    """Each event of one source once, from the raw log or from its facts.

    Facts replace the message before copies are dropped, so no text is moved for it.
    """
    own = events.where(F.col("source") == source)
    if "message" not in events.columns:
        return own.select("event_id", *columns)
    facts = _message_facts()
    return distinct_events(own.select("event_id", *(facts[c][1].alias(c) if c in facts else c for c in columns)))


# ---------------------------------------------------------------- control, automation, faults


def control_outcomes(events: DataFrame, devices: DataFrame, position: int = 3, flagged: bool = False) -> DataFrame:
    """Remote-control commands on registered breakers with close and success flags."""
    said = {3: "third", 4: "fourth"}[position]
    cmd = _source(events, "command", "device_id", "ts", said).withColumnRenamed(said, "_tok")
    cmd = cmd.where(F.col("_tok").isin(list(CONTROL_TOKENS)))
    joined = join_register(cmd, _breaker_attrs(devices, "device_id", flagged), "device_id", "_bkey")
    return joined.select(
        "event_id", "breaker_id", "ts", "line_id", "org_id", "crew_id", "area",
        F.col("_tok").startswith(CLOSE_PREFIX).alias("is_close"),
        F.col("_tok").endswith(SUCCESS_SUFFIX).alias("is_success"),
    )


def automation_events(events: DataFrame, devices: DataFrame, flagged: bool = False) -> DataFrame:
    """Feeder-automation log entries of registered breakers: 'succeeded' or 'started'."""
    log = _source(events, "automation", "device_id", "ts", "outcome").where(F.col("outcome").isNotNull())
    joined = join_register(log, _breaker_attrs(devices, "device_id", flagged), "device_id", "_bkey")
    return joined.select("event_id", "breaker_id", "ts", "line_id", "org_id", "crew_id", "area", "outcome")


def line_faults(events: DataFrame, devices: DataFrame, flagged: bool = False) -> DataFrame:
    """Line faults attributed to the breaker (and its feeder) owning the faulted signal."""
    acc = _source(events, "accident", "device_id", "ts", "text")
    joined = join_register(acc, _breaker_attrs(devices, "signal_id", flagged), "device_id", "_bkey")
    return joined.select(
        "event_id", "ts", F.col("device_id").alias("signal_id"), "breaker_id",
        "line_id", "org_id", "crew_id", "area", F.col("text").alias("message"),
    )


def feeder_coverage(feeder_lines: DataFrame, devices: DataFrame, flagged: bool = False) -> DataFrame:
    """Per feeder: whether any automation terminal (of the flagged scope, if asked) is installed on it."""
    installed = terminals(devices, flagged).where(F.col("line_id").isNotNull()).select(F.col("line_id").alias("_lid")).distinct()
    out = feeder_lines.join(installed, F.col("line_id") == F.col("_lid"), "left")
    return out.select(
        "line_id", "org_id", "crew_id", "area", "configured", F.col("_lid").isNotNull().alias("covered")
    )


# ---------------------------------------------------------------- signal matching


def _local_hour_number(ts: Column) -> Column:
    """Hours since the epoch in local time: one number per local clock hour."""
    return F.floor((F.unix_micros(ts) + F.lit(8 * HOUR_US)) / F.lit(HOUR_US))


def signal_soe_matches(
    events: DataFrame, devices: DataFrame, flagged: bool = False
) -> DataFrame:
    """For every signal change, the nearest compatible sequence-of-events record.

    A pair needs the same signal, the same local day, a gap under 15 minutes
    and compatible actions. Records and changes meet in one sorted stream per
    (signal, day, record action); a running maximum carries the latest record
    at or before each change and, over the reversed order, a running minimum
    the earliest one at or after it. Only those two can be nearest, so no pairs
    are enumerated, however many events a signal has.
    """
    said = "fourth" if flagged else "last"
    changes = _source(events, "signal_change", "device_id", "ts", "status", said).where(F.col("status").isin(list(CHANGE_STATUSES)))
    records = _source(events, "soe", "device_id", "ts", "fourth" if flagged else "status")
    change_action = F.col(said)
    actions = list(SOE_ACTIONS.values())
    if flagged:
        record_keys = [a + SOE_SUFFIX for a in actions]
        records = records.withColumn("_key", F.col("fourth")).where(F.col("_key").isin(record_keys))
        candidates = F.filter(
            F.array(*[F.lit(k) for k in record_keys]), lambda k: k.startswith(change_action)
        )
    else:
        status = F.col("status")
        mapping = F.when(status == 0, F.lit(SOE_ACTIONS[0])).when(status == 1, F.lit(SOE_ACTIONS[1]))
        records = records.withColumn("_key", mapping).where(F.col("_key").isNotNull())
        candidates = F.filter(F.array(*[F.lit(a) for a in actions]), lambda k: change_action.startswith(k))

    signals = _breaker_attrs(devices, "signal_id", flagged).select("_bkey", "breaker_id")
    changes = join_register(changes, signals, "device_id", "_bkey").select(
        F.col("event_id").alias("change_event_id"),
        F.col("device_id").alias("signal_id"),
        "breaker_id",
        F.col("ts").alias("change_ts"),
        local_date("ts").alias("day"),
        F.coalesce(candidates, F.array().cast("array<string>")).alias("_cands"),
    )
    # Streams are cut into local hours so that one chattering signal spreads over many
    # tasks; a record also joins the neighbouring hour when it lies within the match
    # window of it, so every pair closer than the window still meets in one stream.
    stream_changes = changes.select(
        "signal_id", "day", F.explode("_cands").alias("_key"), _local_hour_number(F.col("change_ts")).alias("_hour"),
        F.lit(1).alias("_kind"), F.col("change_ts").alias("ts"), F.col("change_event_id").alias("event_id"),
    )
    window_us = F.expr(f"INTERVAL {MATCH_WINDOW_US // 1_000_000} SECONDS")
    record_hours = F.array_distinct(F.array(
        _local_hour_number(F.col("ts") - window_us),
        _local_hour_number(F.col("ts")),
        _local_hour_number(F.col("ts") + window_us),
    ))
    stream_records = records.select(
        F.col("device_id").alias("signal_id"), local_date("ts").alias("day"), "_key",
        F.explode(record_hours).alias("_hour"), F.lit(0).alias("_kind"), "ts", "event_id",
    )
    stream = stream_changes.unionByName(stream_records)
    part = Window.partitionBy("signal_id", "day", "_key", "_hour")
    is_rec = F.col("_kind") == 0
    before = part.orderBy("ts", "_kind", "event_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = part.orderBy(F.col("ts").desc(), F.col("_kind").asc(), F.col("event_id").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    near = stream.select(
        "*",
        F.max(F.when(is_rec, F.struct(F.col("ts").alias("ts"), (-F.col("event_id")).alias("neg_id")))).over(before).alias("_prev"),
        F.min(F.when(is_rec, F.struct(F.col("ts").alias("ts"), F.col("event_id").alias("id")))).over(after).alias("_next"),
    ).where(F.col("_kind") == 1)

    cand = near.select(
        F.col("event_id").alias("_cid"),
        F.explode(
            F.array(
                F.struct(
                    (F.unix_micros("ts") - F.unix_micros("_prev.ts")).alias("gap"),
                    F.col("_prev.ts").alias("soe_ts"),
                    (-F.col("_prev.neg_id")).alias("soe_event_id"),
                    F.col("_key").alias("soe_key"),
                ),
                F.struct(
                    (F.unix_micros("_next.ts") - F.unix_micros("ts")).alias("gap"),
                    F.col("_next.ts").alias("soe_ts"),
                    F.col("_next.id").alias("soe_event_id"),
                    F.col("_key").alias("soe_key"),
                ),
            )
        ).alias("c"),
    ).where(F.col("c.gap").isNotNull() & (F.col("c.gap") < MATCH_WINDOW_US))
    best = cand.groupBy("_cid").agg(
        F.min(F.struct("c.gap", "c.soe_ts", "c.soe_event_id", "c.soe_key")).alias("b")
    )
    out = changes.join(best, F.col("change_event_id") == F.col("_cid"), "left")
    return out.select(
        "change_event_id",
        "signal_id",
        "breaker_id",
        "change_ts",
        "day",
        F.col("b.soe_event_id").alias("soe_event_id"),
        F.col("b.soe_ts").alias("soe_ts"),
        (F.col("b.gap") / F.lit(1e6)).alias("gap_seconds"),
        F.col("b.soe_key").alias("soe_key"),
        F.col("b.gap").isNotNull().alias("matched"),
    )


def signal_soe_match_per_change(events: DataFrame, devices: DataFrame) -> DataFrame:
    m = signal_soe_matches(events, devices)
    return m.select("change_event_id", "signal_id", "breaker_id", "change_ts", "soe_event_id", "soe_ts", "gap_seconds", "matched")


def signal_soe_match_per_signal(events: DataFrame, devices: DataFrame, flagged: bool = False) -> DataFrame:
    """Per signal and day: the earliest unmatched change if any, else the closest pair."""
    m = signal_soe_matches(events, devices, flagged)
    order = F.struct(
        F.col("matched"),
        F.coalesce(F.col("gap_seconds"), F.lit(0.0)).alias("g"),
        F.col("change_ts"),
        F.col("change_event_id"),
        F.col("soe_ts"),
        F.col("soe_event_id"),
        F.col("soe_key"),
        F.col("breaker_id"),
    )
    best = m.groupBy("day", "signal_id").agg(F.min(order).alias("p"))
    action = F.col("p.soe_key") if flagged else F.concat(F.col("p.soe_key"), F.lit(SOE_SUFFIX))
    return best.select(
        "day",
        "signal_id",
        F.col("p.breaker_id").alias("breaker_id"),
        F.col("p.change_event_id").alias("change_event_id"),
        F.col("p.soe_event_id").alias("soe_event_id"),
        F.col("p.matched").alias("matched"),
        F.when(F.col("p.matched"), action).alias("soe_action"),
    )


# ---------------------------------------------------------------- terminal availability


def link_events(events: DataFrame, devices: DataFrame, flagged: bool = False) -> DataFrame:
    """Distinct online/offline link events of registered terminals."""
    link = _source(events, "link", "channel_id", "ts", "status").where(
        F.col("status").isin(ONLINE_STATUS, OFFLINE_STATUS)
    )
    term = terminals(devices, flagged).select(F.col("channel_id").alias("_ch"), F.col("device_id").alias("terminal_id"))
    return link.join(term, F.col("channel_id") == F.col("_ch"), "inner").select(
        "terminal_id", "ts", "event_id", (F.col("status") == ONLINE_STATUS).alias("online")
    )


def _event_struct() -> Column:
    return F.struct(F.col("ts").alias("ts"), F.col("event_id").alias("event_id"), F.col("online").alias("online"))


def _kept_in_windows(inside: DataFrame) -> DataFrame:
    """Kept events of each (terminal, window) with the instant their state lasts to.

    Keeps the first event of each online run and the last of each offline run;
    each kept state lasts to the next kept event, the last one to the window end
    `_E`. The event-level work runs in (terminal, window, local day) chunks, so
    a terminal holding a large share of all events still spreads over many
    tasks; only one summary row per chunk crosses chunk borders.
    """
    chunk = ["terminal_id", "pstart", "_d"]
    ev = inside.withColumn("_d", local_date("ts"))
    w = Window.partitionBy(*chunk).orderBy("ts", "event_id")
    ev = ev.select("*", F.lag("online").over(w).alias("_prev_in"), F.lead("online").over(w).alias("_next_in"))
    chunks = ev.groupBy(*chunk).agg(F.min(_event_struct()).alias("_cfirst"), F.max(_event_struct()).alias("_clast"))
    cw = Window.partitionBy("terminal_id", "pstart").orderBy("_d")
    borders = chunks.select(
        *chunk,
        F.lag("_clast").over(cw)["online"].alias("_prev_chunk"),
        F.lead("_cfirst").over(cw)["online"].alias("_next_chunk"),
    )
    ev = ev.join(borders, chunk, "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_chunk"))
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_chunk"))
    keep = (F.col("online") & (prev.isNull() | ~prev)) | (~F.col("online") & (nxt.isNull() | nxt))
    kept = ev.where(keep).select("terminal_id", "pstart", "_d", "_E", "ts", "event_id", "online")
    kept = kept.withColumn("_next_kept_in", F.lead("ts").over(w))
    first_kept = kept.groupBy(*chunk).agg(F.min("ts").alias("_first_kept"))
    following = cw.rowsBetween(1, Window.unboundedFollowing)
    first_kept = first_kept.select(
        *chunk, F.first("_first_kept", ignorenulls=True).over(following).alias("_next_chunk_kept")
    )
    kept = kept.join(first_kept, chunk, "left")
    return kept.select(
        "terminal_id", "pstart", "ts", "event_id", "online",
        F.coalesce("_next_kept_in", "_next_chunk_kept", "_E").alias("_end"),
    )


def _window_columns(grain: str) -> list[Column]:
    start = period_start(local_date("ts"), grain)
    return [start.alias("pstart")]


def window_states(links: DataFrame, grain: str, span=SPAN) -> DataFrame:
    """Per terminal and window of the span: in-window online time, longest offline spell,
    and the newest earlier event carried into windows without events.

    A terminal gets rows from its first window with an event before the window end.
    """
    first_p = period_start(F.lit(span[0]).cast("date"), grain)
    last_p = period_start(F.lit(span[1]).cast("date"), grain)
    ev = links.select("*", *_window_columns(grain))
    pre = ev.where(F.col("pstart") < first_p).groupBy("terminal_id").agg(F.max(_event_struct()).alias("_pre"))
    inside = ev.where((F.col("pstart") >= first_p) & (F.col("pstart") <= last_p)).withColumn(
        "_E", local_midnight(next_period_start("pstart", grain))
    )
    kept = _kept_in_windows(inside)
    start_at = local_midnight("pstart")
    dur = F.unix_micros("_end") - F.unix_micros("ts")
    stats = kept.groupBy("terminal_id", "pstart").agg(
        F.sum(F.when(F.col("online"), dur).otherwise(F.lit(0))).alias("_on_us"),
        F.max(F.when(~F.col("online"), dur)).alias("_off_max_us"),
        F.min(_event_struct()).alias("_first"),
    )
    newest = inside.groupBy("terminal_id", "pstart").agg(F.max(_event_struct()).alias("_newest"))
    lead_us = F.unix_micros(F.col("_first.ts")) - F.unix_micros(start_at)
    stats = stats.join(newest, ["terminal_id", "pstart"]).select(
        "terminal_id",
        "pstart",
        (F.col("_on_us") + F.when(~F.col("_first.online"), lead_us).otherwise(F.lit(0))).alias("active_on_us"),
        F.greatest(
            F.coalesce(F.col("_off_max_us"), F.lit(0)), F.when(F.col("_first.online"), lead_us).otherwise(F.lit(0))
        ).alias("active_off_max_us"),
        "_newest",
    )
    starts = (
        newest.groupBy("terminal_id").agg(F.min("pstart").alias("_s"))
        .join(pre.select("terminal_id", F.lit(True).alias("_has_pre")), "terminal_id", "full")
        .select("terminal_id", F.when(F.col("_has_pre"), first_p).otherwise(F.col("_s")).alias("_s"))
    )
    spine = starts.select(
        "terminal_id", F.explode(F.sequence(F.col("_s"), last_p, F.expr(STEPS[grain]))).alias("pstart")
    )
    spine = spine.join(stats, ["terminal_id", "pstart"], "left").join(pre, "terminal_id", "left")
    carry_w = Window.partitionBy("terminal_id").orderBy("pstart").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.last("_newest", ignorenulls=True).over(carry_w), F.col("_pre"))
    return spine.select(
        "terminal_id",
        "pstart",
        local_midnight("pstart").alias("start_at"),
        local_midnight(next_period_start("pstart", grain)).alias("end_at"),
        "active_on_us",
        "active_off_max_us",
        carried.alias("before"),
    )


def terminal_availability(links: DataFrame, grain: str = "month", span=SPAN) -> DataFrame:
    """Online hours, longest offline spell, window hours and online percentage per terminal and window."""
    s = window_states(links, grain, span)
    length_us = F.unix_micros("end_at") - F.unix_micros("start_at")
    active = F.col("active_on_us").isNotNull()
    carried_on = F.col("before.online")
    on_us = F.when(active, F.col("active_on_us")).when(carried_on, length_us).otherwise(F.lit(0))
    off_us = F.when(active, F.col("active_off_max_us")).when(~carried_on, length_us).otherwise(F.lit(0))
    out = s.where(active | F.col("before").isNotNull()).select(
        "terminal_id",
        "pstart",
        (on_us / F.lit(float(HOUR_US))).alias("online_hours"),
        (off_us / F.lit(float(HOUR_US))).alias("longest_offline_hours"),
        (length_us / F.lit(float(HOUR_US))).alias("expected_hours"),
    )
    return out.withColumn("online_pct", F.lit(100.0) * F.col("online_hours") / F.col("expected_hours"))


def monthly_terminal_availability(links: DataFrame, span=SPAN) -> DataFrame:
    a = terminal_availability(links, "month", span)
    return a.select(
        period_key("pstart", "month").alias("period_key"),
        "terminal_id", "online_hours", "longest_offline_hours", "expected_hours", "online_pct",
    )


def daily_terminal_availability(links: DataFrame, span=SPAN) -> DataFrame:
    a = terminal_availability(links, "day", span)
    return a.select(F.col("pstart").alias("day"), "terminal_id", "online_hours", "longest_offline_hours", "online_pct")


def latest_link_state_before(links: DataFrame, span=SPAN) -> DataFrame:
    """Per month start of the span and terminal: the newest link event before it."""
    s = window_states(links, "month", span).where(F.col("before").isNotNull())
    return s.select(
        period_key("pstart", "month").alias("period_key"),
        "terminal_id",
        F.col("before.ts").alias("last_ts"),
        F.col("before.event_id").alias("last_event_id"),
        F.col("before.online").alias("online"),
    )


def terminal_state_intervals(links: DataFrame, span=SPAN) -> DataFrame:
    """Online and offline intervals tiling the span, per terminal with events in it."""
    start = local_midnight(F.lit(span[0]).cast("date"))
    end = local_midnight(F.date_add(F.lit(span[1]).cast("date"), 1))
    inside = links.where((F.col("ts") >= start) & (F.col("ts") < end)).select(
        "*", F.lit(span[0]).cast("date").alias("pstart"), end.alias("_E")
    )
    kept = _kept_in_windows(inside)
    first = kept.groupBy("terminal_id").agg(F.min(_event_struct()).alias("_first"))
    leading = first.where(F.col("_first.ts") > start).select(
        "terminal_id", start.alias("start_at"), F.col("_first.ts").alias("end_at"), (~F.col("_first.online")).alias("online")
    )
    out = kept.select(
        "terminal_id", F.col("ts").alias("start_at"), F.col("_end").alias("end_at"), "online"
    ).unionByName(leading)
    return out.withColumn("hours", (F.unix_micros("end_at") - F.unix_micros("start_at")) / F.lit(float(HOUR_US)))


# ---------------------------------------------------------------- scorecards


def _period_list(grain: str, span=SPAN) -> Column:
    first_p = period_start(F.lit(span[0]).cast("date"), grain)
    last_p = period_start(F.lit(span[1]).cast("date"), grain)
    return F.sequence(first_p, last_p, F.expr(STEPS[grain]))


def scorecard_spine(orgs: DataFrame, grain: str, span=SPAN) -> DataFrame:
    """Every unit × area segment × period of the span."""
    return (
        orgs.select(F.col("org_id").alias("unit_id"))
        .withColumn("area_code", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))))
        .withColumn("pstart", F.explode(_period_list(grain, span)))
        .withColumn("period_key", period_key("pstart", grain))
        .drop("pstart")
    )


def _device_measures(facts: DataFrame, orgs, closure, flags=None, sums=None, keys=("period_key",)) -> DataFrame:
    """Unit measures of device facts: crews by crew_id, levels 3-5 by org_id and ancestors."""
    return unit_area_measures(
        facts, orgs, "org_id", area_codes("area"), keys=list(keys), flags=flags, sums=sums,
        levels=(3, 4, 5), crew_col="crew_id", closure=closure,
    )


def _in_span(df: DataFrame, ts: str, grain: str, span=SPAN) -> DataFrame:
    d = local_date(ts)
    df = df.where((d >= F.lit(span[0]).cast("date")) & (d <= F.lit(span[1]).cast("date")))
    return df.withColumn("period_key", period_key(d, grain))


def operations_scorecard(
    events, devices, orgs, grain: str = "month", span=SPAN, flagged: bool = False,
    details: dict | None = None,
) -> DataFrame:
    """Control, signal-matching, automation and availability scores per unit, area and period."""
    closure = org_closure(orgs)
    d = details or automation_details(events, devices, None, grain, span, flagged)
    keys = ["period_key", "unit_id", "area_code"]
    attrs = devices.select(F.col("device_id").alias("_dev"), "org_id", "crew_id", "area")
    ctl = _device_measures(
        _in_span(d["control"], "ts", grain, span), orgs, closure,
        flags={"commands": F.lit(True), "successes": F.col("is_success")},
    )
    sig = d["signals"].join(attrs, F.col("breaker_id") == F.col("_dev"), "inner")
    sig = _device_measures(
        _in_span(sig, "change_ts", grain, span), orgs, closure,
        flags={"changes": F.lit(True), "matched": F.col("matched")},
    )
    auto = _device_measures(
        _in_span(d["automation"], "ts", grain, span), orgs, closure,
        flags={"started": F.col("outcome") == "started", "succeeded": F.col("outcome") == "succeeded"},
    )
    avail = d["availability"].join(attrs, F.col("terminal_id") == F.col("_dev"), "inner")
    av = _device_measures(
        avail, orgs, closure,
        flags={"_rows": F.lit(True), "_good": F.col("longest_offline_hours") <= GOOD_OFFLINE_HOURS},
        sums={"_pct": F.col("online_pct"), "_on": F.col("online_hours"), "_exp": F.col("expected_hours")},
    )
    registered = _device_measures(
        terminals(devices, flagged), orgs, closure, flags={"_terminals": F.lit(True)}, keys=(),
    )
    out = (
        scorecard_spine(orgs, grain, span)
        .join(ctl, keys, "left").join(sig, keys, "left").join(auto, keys, "left").join(av, keys, "left")
        .join(registered, ["unit_id", "area_code"], "left")
    )
    zero = {c: 0 for c in ("commands", "successes", "changes", "matched", "started", "succeeded", "_rows", "_good", "_terminals")}
    out = out.fillna(zero).fillna({"_pct": 0.0, "_on": 0.0, "_exp": 0.0})
    mean_pct = F.when(F.col("_rows") == 0, F.lit(100.0)).otherwise(F.col("_pct") / F.col("_rows"))
    mean_pct = F.when(mean_pct == 0, F.lit(100.0)).otherwise(mean_pct)
    out = out.withColumn("mean_online_pct", mean_pct)
    availability = F.when(F.col("mean_online_pct") >= GOOD_MEAN_ONLINE_PCT, F.lit(25.0)).otherwise(
        F.lit(12.5) * (rate("_on", "_exp", 1.0, 0.0) + rate("_good", "_terminals", 1.0, 0.0))
    )
    out = out.select(
        "period_key",
        F.col("unit_id").alias("org_id"),
        "area_code",
        "commands",
        "successes",
        (F.col("commands") - F.col("successes")).alias("failures"),
        "changes",
        "matched",
        "started",
        "succeeded",
        "mean_online_pct",
        (F.lit(0.25) * rate("successes", "commands")).alias("control_score"),
        (F.lit(0.2) * rate("matched", "changes")).alias("signal_score"),
        (F.lit(0.3) * rate("succeeded", "started")).alias("automation_score"),
        availability.alias("availability_score"),
    )
    return out.withColumn(
        "total_score",
        F.col("control_score") + F.col("signal_score") + F.col("automation_score") + F.col("availability_score"),
    )


def rollout_scorecard(
    events, devices, feeder_lines, orgs, grain: str = "month", span=SPAN, flagged: bool = False,
    details: dict | None = None,
) -> DataFrame:
    """Feeder coverage, configuration and fault-handling scores per unit, area and period."""
    closure = org_closure(orgs)
    d = details or automation_details(events, devices, feeder_lines, grain, span, flagged)
    keys = ["period_key", "unit_id", "area_code"]
    feeders = _device_measures(
        d["coverage"], orgs, closure, keys=(),
        flags={"feeders": F.lit(True), "covered": F.col("covered"), "configured": F.col("configured") == 1},
    )
    parents = orgs.select(F.col("org_id").alias("_c"), F.col("parent_id").alias("_crew_parent"))
    class5 = feeder_lines.where(F.col("line_class") == 5).join(parents, F.col("crew_id") == F.col("_c"), "left")
    class5 = unit_area_measures(
        class5, orgs, "_crew_parent", area_codes("area"), flags={"class5_lines": F.lit(True)},
        levels=(3, 4, 5), closure=closure,
    )
    faults = _device_measures(_in_span(d["faults"], "ts", grain, span), orgs, closure, flags={"faults": F.lit(True)})
    started = _device_measures(
        _in_span(d["automation"], "ts", grain, span), orgs, closure,
        flags={"started": F.col("outcome") == "started"},
    )
    out = (
        scorecard_spine(orgs, grain, span)
        .join(feeders, ["unit_id", "area_code"], "left")
        .join(class5, ["unit_id", "area_code"], "left")
        .join(faults, keys, "left")
        .join(started, keys, "left")
    )
    out = out.fillna({c: 0 for c in ("feeders", "covered", "configured", "class5_lines", "faults", "started")})
    out = out.withColumn("coverage_rate", rate("covered", "class5_lines"))
    area_score = F.lit(0.25) * F.col("coverage_rate")
    w = Window.partitionBy("period_key", "unit_id")
    urban = F.max(F.when(F.col("area_code") == 2, area_score)).over(w)
    rural = F.max(F.when(F.col("area_code") == 3, area_score)).over(w)
    out = out.withColumn(
        "coverage_score",
        F.when(F.col("area_code") == 1, F.lit(0.4) * rural + F.lit(0.6) * urban).otherwise(area_score),
    )
    total = (
        F.lit(30.0) + F.col("coverage_score")
        + F.lit(0.2) * rate("configured", "covered")
        + F.lit(0.25) * rate("started", "faults")
    )
    return out.select(
        "period_key", F.col("unit_id").alias("org_id"), "area_code", "feeders", "covered", "configured",
        "class5_lines", "faults", "started", "coverage_rate", "coverage_score", total.alias("total_score"),
    )


def automation_details(
    events, devices, feeder_lines, grain: str = "month", span=SPAN, flagged: bool = False, shared: dict | None = None
) -> dict:
    """The six detail tables of the automation job for one grain.

    `shared` passes details already built for another grain: only availability
    depends on the grain, the event details are reused as they are.
    """
    if shared is not None:
        details = dict(shared)
        details["availability"] = terminal_availability(shared["links"], grain, span).withColumn(
            "period_key", period_key("pstart", grain)
        )
        return details
    position = 4 if flagged else 3
    events = event_facts(events).checkpoint()
    links = link_events(events, devices, flagged)
    availability = terminal_availability(links, grain, span).withColumn("period_key", period_key("pstart", grain))
    details = {
        "links": links,
        "availability": availability,
        "control": control_outcomes(events, devices, position, flagged),
        "signals": signal_soe_matches(events, devices, flagged),
        "automation": automation_events(events, devices, flagged),
        "faults": line_faults(events, devices, flagged),
    }
    if feeder_lines is not None:
        details["coverage"] = feeder_coverage(feeder_lines, devices, flagged)
    return details


def automation_report(events, devices, feeder_lines, orgs, grains=("month",), span=SPAN, flagged: bool = False) -> DataFrame:
    """Both scorecards side by side per grain, period, unit and area.

    The event log is read once per job, into typed facts. The event details, which
    do not depend on the grain, are built from these and checkpointed too; they
    feed both scorecards of every grain.
    """
    out = None
    base = automation_details(events, devices, feeder_lines, grains[0], span, flagged)
    shared = {k: (v.checkpoint() if k != "availability" else v) for k, v in base.items()}
    for grain in grains:
        d = automation_details(events, devices, feeder_lines, grain, span, flagged, shared)
        ops = operations_scorecard(events, devices, orgs, grain, span, flagged, d)
        roll = rollout_scorecard(events, devices, feeder_lines, orgs, grain, span, flagged, d).select(
            "period_key", "org_id", "area_code", "feeders", "covered", "configured", "class5_lines",
            "faults", "coverage_rate", "coverage_score", F.col("total_score").alias("rollout_score"),
        )
        one = ops.withColumnRenamed("total_score", "operations_score").join(
            roll, ["period_key", "org_id", "area_code"]
        ).withColumn("grain", F.lit(grain))
        out = one if out is None else out.unionByName(one)
    return out


def publish_automation_report(
    spark: SparkSession, events, devices, feeder_lines, orgs, target: str, grain: str = "month",
    span=SPAN, flagged: bool = False,
) -> None:
    """Write the six detail tables and both scorecards of one grain under `target`.

    Every table is partitioned by grain and period key and each period present is
    replaced as a unit, so rerunning a period leaves one copy.
    """
    base = automation_details(events, devices, feeder_lines, grain, span, flagged)
    d = automation_details(
        events, devices, feeder_lines, grain, span, flagged,
        {k: (v.checkpoint() if k != "availability" else v) for k, v in base.items()},
    )
    tables = {
        "availability": d["availability"].drop("pstart"),
        "control": _in_span(d["control"], "ts", grain, span),
        "signals": _in_span(d["signals"], "change_ts", grain, span),
        "automation": _in_span(d["automation"], "ts", grain, span),
        "faults": _in_span(d["faults"], "ts", grain, span),
        "operations": operations_scorecard(events, devices, orgs, grain, span, flagged, d),
        "rollout": rollout_scorecard(events, devices, feeder_lines, orgs, grain, span, flagged, d),
    }
    keys = [r[0] for r in spark.range(1).select(F.explode(_period_list(grain, span)).alias("p"))
            .select(period_key("p", grain)).collect()]
    for name, df in tables.items():
        replace_partitions(spark, df.drop("grain"), f"{target}/{name}/grain={grain}", keys, partition_col="period_key")
    d["coverage"].write.mode("overwrite").parquet(f"{target}/coverage")


def automation_detail_tables(events, devices, feeder_lines, span=SPAN) -> dict[str, DataFrame]:
    """The six details of the automation job in one layout, each row with its local month and its asset's place."""
    place = ("line_id", "org_id", "crew_id", "area")
    register = devices.select(F.col("device_id").alias("_did"), *place)

    def detail(name: str, rows: DataFrame, asset: str, period, event=None, success=None, online_pct=None) -> DataFrame:
        if "line_id" not in rows.columns:
            rows = rows.join(register, F.col(asset) == F.col("_did"), "left")
        return rows.select(
            F.lit(name).alias("detail"), period.alias("period_key"), F.col(asset).alias("asset_id"),
            (F.lit(None) if event is None else F.col(event)).cast("bigint").alias("event_id"), *place,
            (F.lit(None) if success is None else success).cast("boolean").alias("success"),
            (F.lit(None) if online_pct is None else F.col(online_pct)).cast("double").alias("online_pct"),
        )

    def month_of(ts: str) -> Column:
        return period_key(local_date(ts), "month")

    # the text of a fault isn't part of the layout
    events = event_facts(events.withColumn("message", F.when(F.col("source") != "accident", F.col("message")))).checkpoint()
    availability = monthly_terminal_availability(link_events(events, devices), span)
    coverage = feeder_coverage(feeder_lines, devices).withColumn("month", F.explode(_period_list("month", span)))
    parts = [
        detail("availability", availability, "terminal_id", F.col("period_key"), online_pct="online_pct"),
        detail("command", control_outcomes(events, devices), "breaker_id", month_of("ts"), "event_id", F.col("is_success")),
        detail("signal", signal_soe_match_per_change(events, devices), "breaker_id", month_of("change_ts"), "change_event_id", F.col("matched")),
        detail("automation", automation_events(events, devices), "breaker_id", month_of("ts"), "event_id", F.col("outcome") == "succeeded"),
        detail("coverage", coverage, "line_id", period_key("month", "month"), success=F.col("covered")),
        detail("fault", line_faults(events, devices), "breaker_id", month_of("ts"), "event_id"),
    ]
    return dict(zip(("availability", "command", "signal", "automation", "coverage", "fault"), parts))


# ---------------------------------------------------------------- jobs over a table folder


def _ev(spark, root):
    return read_table(spark, root, "scada_events")


def _dev(spark, root):
    return read_table(spark, root, "field_devices")


def run_control_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return control_outcomes(_ev(spark, root), _dev(spark, root))


def run_control_outcomes_flagged(spark: SparkSession, root: str) -> DataFrame:
    return control_outcomes(_ev(spark, root), _dev(spark, root), position=4, flagged=True)


def run_automation_events(spark: SparkSession, root: str) -> DataFrame:
    return automation_events(_ev(spark, root), _dev(spark, root))


def run_line_faults(spark: SparkSession, root: str) -> DataFrame:
    return line_faults(_ev(spark, root), _dev(spark, root))


def run_feeder_coverage(spark: SparkSession, root: str) -> DataFrame:
    return feeder_coverage(read_table(spark, root, "feeder_lines"), _dev(spark, root))


def run_signal_soe_match_per_change(spark: SparkSession, root: str) -> DataFrame:
    return signal_soe_match_per_change(_ev(spark, root), _dev(spark, root))


def run_signal_soe_match_per_signal(spark: SparkSession, root: str) -> DataFrame:
    return signal_soe_match_per_signal(_ev(spark, root), _dev(spark, root))


def run_signal_soe_match_flagged(spark: SparkSession, root: str) -> DataFrame:
    return signal_soe_match_per_signal(_ev(spark, root), _dev(spark, root), flagged=True)


def run_terminal_availability(spark: SparkSession, root: str) -> DataFrame:
    return monthly_terminal_availability(link_events(_ev(spark, root), _dev(spark, root)))


def run_terminal_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_terminal_availability(link_events(_ev(spark, root), _dev(spark, root)))


def run_latest_link_state_before(spark: SparkSession, root: str) -> DataFrame:
    return latest_link_state_before(link_events(_ev(spark, root), _dev(spark, root)))


def run_terminal_state_intervals(spark: SparkSession, root: str) -> DataFrame:
    return terminal_state_intervals(link_events(_ev(spark, root), _dev(spark, root)))


def run_operations_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return operations_scorecard(_ev(spark, root), _dev(spark, root), read_table(spark, root, "org_units"))


def run_rollout_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return rollout_scorecard(
        _ev(spark, root), _dev(spark, root), read_table(spark, root, "feeder_lines"), read_table(spark, root, "org_units")
    )


def run_automation_report(spark: SparkSession, root: str) -> DataFrame:
    return automation_report(
        _ev(spark, root), _dev(spark, root), read_table(spark, root, "feeder_lines"), read_table(spark, root, "org_units")
    )


def run_automation_report_flagged(spark: SparkSession, root: str) -> DataFrame:
    return automation_report(
        _ev(spark, root), _dev(spark, root), read_table(spark, root, "feeder_lines"),
        read_table(spark, root, "org_units"), flagged=True,
    )


def run_automation_report_all_grains(spark: SparkSession, root: str) -> DataFrame:
    return automation_report(
        _ev(spark, root), _dev(spark, root), read_table(spark, root, "feeder_lines"),
        read_table(spark, root, "org_units"), grains=("day", "week", "month", "quarter", "half", "year"),
    )


def run_automation_detail_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish every detail to a table of its own by month, and return the stored rows of all six."""
    details = automation_detail_tables(_ev(spark, root), _dev(spark, root), read_table(spark, root, "feeder_lines"))
    target = new_work_path(spark, "automation-details")
    stored = [publish(rows, f"{target}/{name}", "period_key") for name, rows in details.items()]
    return reduce(DataFrame.unionByName, stored)


# ---------------------------------------------------------------- expected results as DuckDB SQL

_EVENTS = S.dedup("scada_events")


def _tok(pos: int) -> str:
    return f"regexp_split_to_array(regexp_replace(message, '\\s+$', ''), '\\s+')[{pos}]"


def _control_sql(pos: int, flagged: bool) -> str:
    scope = " AND b.in_scope = '1'" if flagged else ""
    return f"""
WITH c AS (SELECT *, {_tok(pos)} AS tok FROM {_EVENTS} WHERE source = 'command')
SELECT c.event_id, b.device_id AS breaker_id, c.ts, b.line_id, b.org_id, b.crew_id, b.area,
       starts_with(c.tok, '控合') AS is_close, suffix(c.tok, '成功') AS is_success
FROM c JOIN field_devices b ON c.device_id = b.device_id AND b.device_type = 'breaker'{scope}
WHERE c.tok IN ('控合成功', '控合失败', '控分成功', '控分失败')
"""


CONTROL_OUTCOMES_SQL = _control_sql(3, False)
CONTROL_OUTCOMES_FLAGGED_SQL = _control_sql(4, True)

AUTOMATION_EVENTS_SQL = f"""
WITH a AS (SELECT *, CASE WHEN strpos(message, '故障处理成功结束') > 0 THEN 'succeeded'
                          WHEN strpos(message, 'DA启动分析') > 0 THEN 'started' END AS outcome
           FROM {_EVENTS} WHERE source = 'automation')
SELECT a.event_id, b.device_id AS breaker_id, a.ts, b.line_id, b.org_id, b.crew_id, b.area, a.outcome
FROM a JOIN field_devices b ON a.device_id = b.device_id AND b.device_type = 'breaker'
WHERE a.outcome IS NOT NULL
"""

LINE_FAULTS_SQL = f"""
SELECT e.event_id, e.ts, e.device_id AS signal_id, b.device_id AS breaker_id, b.line_id, b.org_id, b.crew_id, b.area, e.message
FROM {_EVENTS} e JOIN field_devices b ON e.device_id = b.signal_id AND b.device_type = 'breaker'
WHERE e.source = 'accident'
"""

FEEDER_COVERAGE_SQL = """
SELECT f.line_id, f.org_id, f.crew_id, f.area, f.configured,
       EXISTS (SELECT 1 FROM field_devices d WHERE d.device_type = 'terminal' AND d.line_id = f.line_id) AS covered
FROM feeder_lines f
"""


def _pairs_sql(flagged: bool) -> str:
    """Every change with its best record, found by comparing all candidate pairs."""
    if flagged:
        ch_act, rec_act = _tok(4), _tok(4)
        rec_filter = f"{rec_act} IN ('分闸(SOE)', '合闸(SOE)')"
        compat = "starts_with(r.act, c.act)"
        scope = " AND b.in_scope = '1'"
        action = "r.act"
    else:
        ch_act = _tok(-1)
        rec_act = "CASE status WHEN 0 THEN '分闸' WHEN 1 THEN '合闸' END"
        rec_filter = "status IN (0, 1)"
        compat = "starts_with(c.act, r.act)"
        scope = ""
        action = "r.act || '(SOE)'"
    return f"""
ch AS (SELECT e.event_id, e.device_id, e.ts, {S.local_date('e.ts')} AS day, {ch_act} AS act, b.device_id AS breaker_id
       FROM {_EVENTS} e JOIN field_devices b ON e.device_id = b.signal_id AND b.device_type = 'breaker'{scope}
       WHERE e.source = 'signal_change' AND e.status IN (1, 2, 24)),
rec AS (SELECT event_id, device_id, ts, {S.local_date('ts')} AS day, {rec_act} AS act
        FROM {_EVENTS} WHERE source = 'soe' AND {rec_filter}),
pairs AS (SELECT c.event_id AS cid, r.event_id AS rid, r.ts AS rts, {action} AS soe_action,
                 abs(epoch_us(c.ts) - epoch_us(r.ts)) AS gap
          FROM ch c JOIN rec r ON c.device_id = r.device_id AND c.day = r.day
           AND abs(epoch_us(c.ts) - epoch_us(r.ts)) < 900000000 AND {compat}),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY cid ORDER BY gap, rts, rid) = 1),
per_change AS (SELECT c.event_id AS change_event_id, c.device_id AS signal_id, c.breaker_id, c.ts AS change_ts, c.day,
                      b.rid AS soe_event_id, b.rts AS soe_ts, b.gap / 1e6 AS gap_seconds, b.rid IS NOT NULL AS matched,
                      b.soe_action
               FROM ch c LEFT JOIN best b ON c.event_id = b.cid)"""


SIGNAL_SOE_MATCH_PER_CHANGE_SQL = f"""
WITH {_pairs_sql(False)}
SELECT change_event_id, signal_id, breaker_id, change_ts, soe_event_id, soe_ts, gap_seconds, matched FROM per_change
"""


def _per_signal_sql(flagged: bool) -> str:
    return f"""
WITH {_pairs_sql(flagged)}
SELECT day, signal_id, breaker_id, change_event_id, soe_event_id, matched, CASE WHEN matched THEN soe_action END AS soe_action
FROM per_change
QUALIFY row_number() OVER (PARTITION BY day, signal_id
        ORDER BY matched, COALESCE(gap_seconds, 0), change_ts, change_event_id, soe_ts, soe_event_id) = 1
"""


SIGNAL_SOE_MATCH_PER_SIGNAL_SQL = _per_signal_sql(False)
SIGNAL_SOE_MATCH_FLAGGED_SQL = _per_signal_sql(True)

_S_US = "(epoch_us(CAST({d} AS TIMESTAMP)) - 28800000000)"
_LINKS = f"""
links AS (SELECT t.device_id AS terminal_id, e.ts, epoch_us(e.ts) AS ts_us, e.event_id, e.status = 1 AS online,
                 {S.local_date('e.ts')} AS d
          FROM {_EVENTS} e JOIN field_devices t ON e.channel_id = t.channel_id AND t.device_type = 'terminal'
          WHERE e.source = 'link' AND e.status IN (1, 4))"""


def _availability_sql(unit: str, step: str, first: str, stop: str) -> str:
    """Availability per terminal and window; silent windows carry the newest earlier event."""
    s_us = _S_US.format(d="w.ps")
    e_us = _S_US.format(d=f"(w.ps + INTERVAL {step})")
    return f"""
WITH {_LINKS},
wins AS (SELECT CAST(range AS DATE) AS ps FROM range(DATE '{first}', DATE '{stop}', INTERVAL {step})),
bounds AS (SELECT w.ps, {s_us} AS s_us, {e_us} AS e_us FROM wins w),
ev AS (SELECT l.*, b.ps, b.s_us, b.e_us FROM links l JOIN bounds b ON l.ts_us >= b.s_us AND l.ts_us < b.e_us),
marked AS (SELECT *, lag(online) OVER w AS prv, lead(online) OVER w AS nxt FROM ev
           WINDOW w AS (PARTITION BY terminal_id, ps ORDER BY ts_us, event_id)),
kept AS (SELECT * FROM marked WHERE (online AND (prv IS NULL OR NOT prv)) OR (NOT online AND (nxt IS NULL OR nxt))),
iv AS (SELECT *, COALESCE(lead(ts_us) OVER w, e_us) - ts_us AS dur, row_number() OVER w AS rn FROM kept
       WINDOW w AS (PARTITION BY terminal_id, ps ORDER BY ts_us, event_id)),
active AS (SELECT terminal_id, ps, s_us, e_us,
                  sum(CASE WHEN online THEN dur ELSE 0 END) + sum(CASE WHEN rn = 1 AND NOT online THEN ts_us - s_us ELSE 0 END) AS on_us,
                  greatest(COALESCE(max(CASE WHEN NOT online THEN dur END), 0),
                           COALESCE(max(CASE WHEN rn = 1 AND online THEN ts_us - s_us END), 0)) AS off_us
           FROM iv GROUP BY ALL),
silent AS (SELECT l.terminal_id, b.ps, b.s_us, b.e_us, arg_max(l.online, (l.ts_us, l.event_id)) AS carried
           FROM bounds b JOIN links l ON l.ts_us < b.s_us
           WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.terminal_id = l.terminal_id AND ev.ps = b.ps)
           GROUP BY ALL),
rows AS (SELECT terminal_id, ps, s_us, e_us, on_us, off_us FROM active
         UNION ALL
         SELECT terminal_id, ps, s_us, e_us, CASE WHEN carried THEN e_us - s_us ELSE 0 END,
                CASE WHEN carried THEN 0 ELSE e_us - s_us END FROM silent)
SELECT {unit}, terminal_id, on_us / 3600000000.0 AS online_hours, off_us / 3600000000.0 AS longest_offline_hours,
       (e_us - s_us) / 3600000000.0 AS expected_hours, 100.0 * on_us / (e_us - s_us) AS online_pct
FROM rows
"""


TERMINAL_AVAILABILITY_SQL = _availability_sql("strftime(ps, '%Y%m') AS period_key", "1 MONTH", "2024-01-01", "2025-01-01")
TERMINAL_AVAILABILITY_DAILY_SQL = _availability_sql("ps AS day", "1 DAY", "2024-01-01", "2025-01-01")

LATEST_LINK_STATE_BEFORE_SQL = f"""
WITH {_LINKS},
months AS (SELECT CAST(range AS DATE) AS ps FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))
SELECT strftime(m.ps, '%Y%m') AS period_key, l.terminal_id,
       arg_max(l.ts, (l.ts_us, l.event_id)) AS last_ts,
       arg_max(l.event_id, (l.ts_us, l.event_id)) AS last_event_id, arg_max(l.online, (l.ts_us, l.event_id)) AS online
FROM months m JOIN links l ON l.ts_us < {_S_US.format(d='m.ps')}
GROUP BY ALL
"""

TERMINAL_STATE_INTERVALS_SQL = f"""
WITH {_LINKS},
b AS (SELECT {_S_US.format(d="DATE '2024-01-01'")} AS s_us, {_S_US.format(d="DATE '2025-01-01'")} AS e_us),
ev AS (SELECT l.*, b.s_us, b.e_us FROM links l, b WHERE l.ts_us >= b.s_us AND l.ts_us < b.e_us),
marked AS (SELECT *, lag(online) OVER w AS prv, lead(online) OVER w AS nxt FROM ev
           WINDOW w AS (PARTITION BY terminal_id ORDER BY ts_us, event_id)),
kept AS (SELECT * FROM marked WHERE (online AND (prv IS NULL OR NOT prv)) OR (NOT online AND (nxt IS NULL OR nxt))),
iv AS (SELECT terminal_id, ts_us AS a, COALESCE(lead(ts_us) OVER w, e_us) AS z, online, row_number() OVER w AS rn, s_us
       FROM kept WINDOW w AS (PARTITION BY terminal_id ORDER BY ts_us, event_id)),
allv AS (SELECT terminal_id, a, z, online FROM iv
         UNION ALL SELECT terminal_id, s_us, a, NOT online FROM iv WHERE rn = 1 AND a > s_us)
SELECT terminal_id, timezone('UTC', make_timestamp(a)) AS start_at, timezone('UTC', make_timestamp(z)) AS end_at, online,
       (z - a) / 3600000000.0 AS hours
FROM allv
"""

_AREA_JOIN = """JOIN (VALUES (1), (2), (3)) a(area_code)
     ON a.area_code = 1 OR (a.area_code = 2 AND f.area = '0') OR (a.area_code = 3 AND f.area = '1')"""
_MONTH_SPINE = """SELECT u.org_id, a.area_code, strftime(CAST(m.range AS DATE), '%Y%m') AS period_key
    FROM org_units u CROSS JOIN (VALUES (1), (2), (3)) a(area_code)
    CROSS JOIN range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) m"""
_IN_2024 = "BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"


def _device_counts(name: str, facts: str, select: str, by_period: bool = True) -> str:
    g = "f.period_key, " if by_period else ""
    return f"""
{name}_u AS {S.credited(facts, 'org_id', levels='3, 4, 5', crew_col='crew_id')},
{name} AS (SELECT {g}f.unit_id AS org_id, a.area_code, {select} FROM {name}_u f {_AREA_JOIN} GROUP BY ALL)"""


def _rate_sql(a: str, b: str) -> str:
    return f"CASE WHEN {b} = 0 THEN 100.0 ELSE 100.0 * {a} / {b} END"


OPERATIONS_SCORECARD_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
ctl_f AS (SELECT {S.month_key('ts')} AS period_key, org_id, crew_id, area, is_success
          FROM ({CONTROL_OUTCOMES_SQL}) x WHERE {S.local_date('ts')} {_IN_2024}),
sig_f AS (SELECT {S.month_key('x.change_ts')} AS period_key, d.org_id, d.crew_id, d.area, x.matched
          FROM ({SIGNAL_SOE_MATCH_PER_CHANGE_SQL}) x JOIN field_devices d ON x.breaker_id = d.device_id
          WHERE {S.local_date('x.change_ts')} {_IN_2024}),
auto_f AS (SELECT {S.month_key('ts')} AS period_key, org_id, crew_id, area, outcome
           FROM ({AUTOMATION_EVENTS_SQL}) x WHERE {S.local_date('ts')} {_IN_2024}),
av_f AS (SELECT x.*, d.org_id, d.crew_id, d.area FROM ({TERMINAL_AVAILABILITY_SQL}) x
         JOIN field_devices d ON x.terminal_id = d.device_id),
term_f AS (SELECT * FROM field_devices WHERE device_type = 'terminal'),
{_device_counts('ctl', 'ctl_f', 'count(*) AS commands, count(*) FILTER (WHERE is_success) AS successes')},
{_device_counts('sig', 'sig_f', 'count(*) AS changes, count(*) FILTER (WHERE matched) AS matched')},
{_device_counts('aut', 'auto_f', "count(*) FILTER (WHERE outcome = 'started') AS started, count(*) FILTER (WHERE outcome = 'succeeded') AS succeeded")},
{_device_counts('av', 'av_f', 'count(*) AS n_rows, sum(online_pct) AS pct_sum, sum(online_hours) AS on_sum, sum(expected_hours) AS exp_sum, count(*) FILTER (WHERE longest_offline_hours <= 72) AS good')},
{_device_counts('reg', 'term_f', 'count(*) AS registered', by_period=False)},
j AS (SELECT s.period_key, s.org_id, s.area_code,
             COALESCE(commands, 0) AS commands, COALESCE(successes, 0) AS successes,
             COALESCE(changes, 0) AS changes, COALESCE(matched, 0) AS matched,
             COALESCE(started, 0) AS started, COALESCE(succeeded, 0) AS succeeded,
             COALESCE(n_rows, 0) AS n_rows, COALESCE(pct_sum, 0) AS pct_sum, COALESCE(on_sum, 0) AS on_sum,
             COALESCE(exp_sum, 0) AS exp_sum, COALESCE(good, 0) AS good, COALESCE(registered, 0) AS registered
      FROM ({_MONTH_SPINE}) s
      LEFT JOIN ctl USING (period_key, org_id, area_code) LEFT JOIN sig USING (period_key, org_id, area_code)
      LEFT JOIN aut USING (period_key, org_id, area_code) LEFT JOIN av USING (period_key, org_id, area_code)
      LEFT JOIN reg USING (org_id, area_code)),
k AS (SELECT *, CASE WHEN n_rows = 0 OR pct_sum / n_rows = 0 THEN 100.0 ELSE pct_sum / n_rows END AS mean_online_pct FROM j),
sc AS (SELECT *, 0.25 * {_rate_sql('successes', 'commands')} AS control_score,
              0.2 * {_rate_sql('matched', 'changes')} AS signal_score,
              0.3 * {_rate_sql('succeeded', 'started')} AS automation_score,
              CASE WHEN mean_online_pct >= 95 THEN 25.0
                   ELSE 12.5 * ((CASE WHEN exp_sum = 0 THEN 0 ELSE on_sum / exp_sum END)
                                + (CASE WHEN registered = 0 THEN 0 ELSE good / registered END)) END AS availability_score
       FROM k)
SELECT period_key, org_id, area_code, commands, successes, commands - successes AS failures, changes, matched,
       started, succeeded, mean_online_pct, control_score, signal_score, automation_score, availability_score,
       control_score + signal_score + automation_score + availability_score AS total_score
FROM sc
"""

ROLLOUT_SCORECARD_SQL = f"""
WITH RECURSIVE {S.CLOSURE},
cov_f AS (SELECT * FROM ({FEEDER_COVERAGE_SQL}) x),
c5_f AS (SELECT l.*, c.parent_id AS crew_parent FROM feeder_lines l LEFT JOIN org_units c ON l.crew_id = c.org_id
         WHERE l.line_class = 5),
fault_f AS (SELECT {S.month_key('ts')} AS period_key, org_id, crew_id, area FROM ({LINE_FAULTS_SQL}) x
            WHERE {S.local_date('ts')} {_IN_2024}),
start_f AS (SELECT {S.month_key('ts')} AS period_key, org_id, crew_id, area FROM ({AUTOMATION_EVENTS_SQL}) x
            WHERE outcome = 'started' AND {S.local_date('ts')} {_IN_2024}),
{_device_counts('cov', 'cov_f', 'count(*) AS feeders, count(*) FILTER (WHERE covered) AS covered, count(*) FILTER (WHERE configured = 1) AS configured', by_period=False)},
c5_u AS {S.credited('c5_f', 'crew_parent', levels='3, 4, 5')},
c5 AS (SELECT f.unit_id AS org_id, a.area_code, count(*) AS class5_lines FROM c5_u f {_AREA_JOIN} GROUP BY ALL),
{_device_counts('flt', 'fault_f', 'count(*) AS faults')},
{_device_counts('sta', 'start_f', 'count(*) AS started')},
j AS (SELECT s.period_key, s.org_id, s.area_code, COALESCE(feeders, 0) AS feeders, COALESCE(covered, 0) AS covered,
             COALESCE(configured, 0) AS configured, COALESCE(class5_lines, 0) AS class5_lines,
             COALESCE(faults, 0) AS faults, COALESCE(started, 0) AS started
      FROM ({_MONTH_SPINE}) s
      LEFT JOIN cov USING (org_id, area_code) LEFT JOIN c5 USING (org_id, area_code)
      LEFT JOIN flt USING (period_key, org_id, area_code) LEFT JOIN sta USING (period_key, org_id, area_code)),
r AS (SELECT *, {_rate_sql('covered', 'class5_lines')} AS coverage_rate FROM j),
b AS (SELECT r.*, CASE WHEN area_code = 1
                   THEN 0.4 * (SELECT 0.25 * x.coverage_rate FROM r x WHERE x.period_key = r.period_key AND x.org_id = r.org_id AND x.area_code = 3)
                      + 0.6 * (SELECT 0.25 * x.coverage_rate FROM r x WHERE x.period_key = r.period_key AND x.org_id = r.org_id AND x.area_code = 2)
                   ELSE 0.25 * coverage_rate END AS coverage_score
      FROM r)
SELECT period_key, org_id, area_code, feeders, covered, configured, class5_lines, faults, started, coverage_rate,
       coverage_score, 30 + coverage_score + 0.2 * {_rate_sql('configured', 'covered')} + 0.25 * {_rate_sql('started', 'faults')} AS total_score
FROM b
"""

_EVENT_DETAILS = (
    ("command", CONTROL_OUTCOMES_SQL, "event_id", "ts", "is_success"),
    ("signal", SIGNAL_SOE_MATCH_PER_CHANGE_SQL, "change_event_id", "change_ts", "matched"),
    ("automation", AUTOMATION_EVENTS_SQL, "event_id", "ts", "outcome = 'succeeded'"),
    ("fault", LINE_FAULTS_SQL, "event_id", "ts", "NULL"),
)
AUTOMATION_DETAIL_TABLES_SQL = f"""
SELECT 'availability' AS detail, a.period_key, a.terminal_id AS asset_id, NULL::BIGINT AS event_id, d.line_id, d.org_id, d.crew_id,
       d.area, NULL::BOOLEAN AS success, a.online_pct
FROM ({TERMINAL_AVAILABILITY_SQL}) a LEFT JOIN field_devices d ON a.terminal_id = d.device_id
UNION ALL
SELECT 'coverage', strftime(m.range, '%Y%m'), line_id, NULL, line_id, org_id, crew_id, area, covered, NULL
FROM ({FEEDER_COVERAGE_SQL}), range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) m
""" + "".join(
    f"""UNION ALL
SELECT '{name}', {S.month_key(ts)}, breaker_id, {event}, d.line_id, d.org_id, d.crew_id, d.area, {success}, NULL
FROM (SELECT * FROM ({sql})) e LEFT JOIN field_devices d ON e.breaker_id = d.device_id
"""
    for name, sql, event, ts, success in _EVENT_DETAILS
)
