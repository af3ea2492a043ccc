"""Streaming jobs over arriving extracts.

Each job reads new files of an extract as micro-batches, stores the distinct
events by partition, and rewrites only the result partitions the batch
affects, recomputed from the stored events. Results therefore do not depend
on arrival order or batch sizes, late rows revise their own partitions, and a
restart from the checkpoint neither loses nor repeats anything.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.time import local_date
from gridmetrics.plans import automation as A
from gridmetrics.plans import ingest as I
from gridmetrics.sources.schemas import DDL
from gridmetrics.sources.sinks import read_partitioned, replace_partitions
from gridmetrics.streaming.store import append_new_events, path_exists, run_available


def scada_events_ingest(spark: SparkSession, source_dir: str, target: str, checkpoint: str) -> None:
    """Keep a de-duplicated copy of the SCADA event log, partitioned by day and then by source.

    The source level lets every report that reads one kind of event (links,
    commands, signal changes, ...) prune the others at the scan.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        append_new_events(batch, target, sub_partitions=("source",))

    run_available(spark, source_dir, DDL["scada_events"], process, checkpoint)


def outage_daily_totals(
    spark: SparkSession, source_dir: str, transformers: DataFrame, work: str, checkpoint: str
) -> None:
    """Keep per-transformer daily outage totals current as outage rows arrive.

    Rows are stored by load day; each batch recomputes the totals of the load
    days it touched and replaces those day partitions of `work`/totals.
    """
    events, totals = f"{work}/outages", f"{work}/totals"

    def process(batch: DataFrame, batch_id: int) -> None:
        days = append_new_events(batch, events)
        if days:
            stored = spark.read.schema(DDL["outage_records"]).parquet(events)
            I.refresh_outage_days(spark, stored, transformers, totals, days)

    run_available(spark, source_dir, DDL["outage_records"], process, checkpoint)


def read_outage_daily_totals(spark: SparkSession, work: str) -> DataFrame:
    return I.read_daily_totals(spark, f"{work}/totals")


COMMAND_COUNTS_SCHEMA = "breaker_id string, commands bigint, successes bigint, closes bigint, day date"


def command_counts(spark: SparkSession, source_dir: str, devices: DataFrame, work: str, checkpoint: str) -> None:
    """Running per-breaker daily counts of control commands, successes and close commands.

    Kept commands are stored by the local day of their time stamp; each batch
    recounts only the days it touched.
    """
    events, counts = f"{work}/commands", f"{work}/counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = A.control_outcomes(batch, devices).withColumn("day", local_date("ts"))
        days = append_new_events(kept.select("event_id", "breaker_id", "ts", "is_close", "is_success", "day"), events)
        if days:
            stored = read_partitioned(spark, events).where(F.col("day").isin([F.lit(d) for d in days]))
            daily = stored.groupBy("day", "breaker_id").agg(
                F.count(F.lit(1)).alias("commands"),
                F.count_if("is_success").alias("successes"),
                F.count_if("is_close").alias("closes"),
            )
            replace_partitions(spark, daily, counts, days)

    run_available(spark, source_dir, DDL["scada_events"], process, checkpoint)


def read_command_counts(spark: SparkSession, work: str) -> DataFrame:
    df = read_partitioned(spark, f"{work}/counts", COMMAND_COUNTS_SCHEMA)
    return df.select("day", "breaker_id", "commands", "successes", "closes")


AVAILABILITY_SCHEMA = "terminal_id string, online_hours double, longest_offline_hours double, online_pct double, day date"


def terminal_availability(
    spark: SparkSession, source_dir: str, devices: DataFrame, work: str, checkpoint: str, span=A.SPAN
) -> None:
    """Keep daily terminal availability current while link events arrive.

    A late event changes its own day and every later day that carries its
    state, so each batch recomputes the days from the earliest one it touched
    to the end of the span, from all stored link events, and replaces them.
    """
    events, out = f"{work}/links", f"{work}/availability"

    def process(batch: DataFrame, batch_id: int) -> None:
        links = A.link_events(batch, devices).withColumn("day", local_date("ts"))
        days = append_new_events(links, events)
        if not days:
            return
        first = min(days)
        if str(first) > span[1]:
            return
        start = max(str(first), span[0])
        stored = read_partitioned(spark, events).select("terminal_id", "ts", "event_id", "online")
        daily = A.daily_terminal_availability(stored, (start, span[1]))
        first_day, last_day = date.fromisoformat(start), date.fromisoformat(span[1])
        all_days = [first_day + timedelta(days=i) for i in range((last_day - first_day).days + 1)]
        replace_partitions(spark, daily, out, all_days)

    run_available(spark, source_dir, DDL["scada_events"], process, checkpoint)


def read_terminal_availability(spark: SparkSession, work: str) -> DataFrame:
    if not path_exists(spark, f"{work}/availability"):
        return spark.createDataFrame([], AVAILABILITY_SCHEMA)
    df = read_partitioned(spark, f"{work}/availability", AVAILABILITY_SCHEMA)
    return df.select("day", "terminal_id", "online_hours", "longest_offline_hours", "online_pct")
