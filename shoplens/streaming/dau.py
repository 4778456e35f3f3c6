"""Daily active devices kept current from the launch stream.

Each micro-batch:

1. sets aside launches without a device or time (batch-scoped rejects);
2. keeps each device's earliest launch per day within the batch;
3. adds those rows to the DAU table (partitioned by ``log_date``), whose readers
   take the earliest row per device and day, so a late launch with a lower
   ``ts`` replaces the stored one. When asked, the same write also counts how many
   launches remain after each dedup step.

The DAU table itself is the cross-batch state, and its keys are the devices seen
per day: nothing is dropped for lateness, no stored day is rewritten, and a
replayed batch stores the same rows again. Hourly counts are an aggregate of that
table; ``write_hourly`` stores them for the days that changed. ``backfill_dau`` adds
what stored launches say about chosen days (for example from the archive after an outage).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import launches as L
from shoplens.operators.ranking import first_per_key
from shoplens.schemas import DAU_COLUMNS, DAU_STORED, STARTUP_LOGS
from shoplens.sources.appended import AppendedTable
from shoplens.sources.sinks import replace_partitions, write_batch_scoped
from shoplens.sources.tables import stream_table
from shoplens.streaming.runner import run_available

# Rebuilt days are stored as if by a batch before the first one.
BACKFILL = -1


@dataclass(frozen=True)
class DauStore:
    """Tables and folders of the DAU job under one root.

    ``rule="earliest"`` keeps each device's lowest ``(ts, msg_offset)`` launch per day;
    ``rule="first_arrival"`` keeps the lowest offset (the first message to arrive), whose row
    never changes once stored.
    """

    root: str
    rule: str = "earliest"

    @property
    def dau(self) -> AppendedTable:
        order = ["ts", "msg_offset"] if self.rule == "earliest" else ["msg_offset", "ts"]
        return AppendedTable(f"{self.root}/dau", DAU_STORED, ["mid", "log_date"], order, keep="first", day="log_date")

    @property
    def hourly(self) -> str:
        return f"{self.root}/dau_hourly"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def stage_counts(self) -> str:
        return f"{self.root}/stage_counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def seen_devices(spark: SparkSession, store: DauStore, days: list | None = None, before: int | None = None) -> DataFrame:
    """Devices already counted per day, on ``days`` only and by batches earlier than ``before`` if given."""
    return store.dau.rows(spark, days, before).select("log_date", "mid").distinct()


def hourly_counts(spark: SparkSession, store: DauStore) -> DataFrame:
    """First launches per (day, hour), from the DAU table; a filter on ``log_date`` reads those days alone."""
    hours = store.dau.read(spark, ["log_date", "log_hour"])
    return hours.groupBy("log_date", "log_hour").agg(F.count("*").alias("dau"))


def write_hourly(spark: SparkSession, store: DauStore, days: list | None = None) -> None:
    """Store the hourly counts of ``days`` (default: all) anew."""
    counts = hourly_counts(spark, store)
    replace_partitions(counts if days is None else counts.where(F.col("log_date").isin(days)), store.hourly, "log_date")


def append_counted(spark: SparkSession, valid: DataFrame, batch_id: int, store: DauStore) -> dict[str, int]:
    """Adds a batch's first launches to the DAU table and counts, in the same pass, its launches at each dedup step.

    ``input`` counts all launches, ``after_seen`` those of devices not stored for that day yet, and
    ``after_first`` one launch for each of these devices and days. ``valid`` holds each message once.
    """
    days = [r[0] for r in valid.select("log_date").distinct().collect()]
    seen = seen_devices(spark, store, days, before=batch_id).withColumn("seen", F.lit(True))
    firsts = first_per_key(valid.select(*store.dau.schema.names), store.dau.keys, store.dau.order)
    sizes = valid.groupBy("mid", "log_date").agg(F.count("*").alias("launches"))
    marked = firsts.join(sizes, ["mid", "log_date"]).join(seen, ["mid", "log_date"], "left")
    new, stages = F.col("seen").isNull(), Observation("launches per dedup step")
    counted = marked.observe(
        stages,
        F.coalesce(F.sum("launches"), F.lit(0)).alias("input"),
        F.coalesce(F.sum(F.when(new, F.col("launches"))), F.lit(0)).alias("after_seen"),
        F.count_if(new).alias("after_first"),
    )
    store.dau.append(counted, batch_id)
    return stages.get


def process_launches(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    store: DauStore,
    tz: str = "UTC",
    record_stages: bool = False,
) -> None:
    """One micro-batch of raw launch messages into the DAU table.

    ``record_stages`` also stores the batch's row counts after each dedup step.
    """
    batch = batch.persist()
    try:
        write_batch_scoped(L.launch_rejects(batch), store.rejects, batch_id)
        # Copies cannot change a first launch; only stage counts need them removed.
        valid = L.valid_launches(batch, tz, dedupe=record_stages)
        if record_stages:
            counts = append_counted(spark, valid, batch_id, store)
            write_batch_scoped(spark.createDataFrame([*counts.items()], "stage string, row_count long"), store.stage_counts, batch_id)
        else:
            store.dau.append(valid, batch_id)
    finally:
        batch.unpersist()


def run_dau_stream(
    spark: SparkSession, folder: str, store: DauStore, max_files_per_trigger: int | None = None, tz: str = "UTC"
) -> DauStore:
    """Processes every launch file present under ``folder`` and stops."""
    source = stream_table(spark, folder, "startup_logs", STARTUP_LOGS, max_files_per_trigger)
    run_available(source, lambda df, bid: process_launches(spark, df, bid, store, tz), store.checkpoint)
    return store


def start_dau_stream(
    spark: SparkSession, launches: DataFrame, store: DauStore, trigger: str = "5 seconds", tz: str = "UTC"
):
    """Starts the DAU job on a launch stream (typed columns, e.g. from ``launches_from_messages``)."""
    from shoplens.streaming.runner import start

    return start(launches, lambda df, bid: process_launches(spark, df, bid, store, tz), store.checkpoint, trigger, "dau")


def backfill_dau(
    spark: SparkSession, launches: DataFrame, store: DauStore, start: str | None = None, end: str | None = None
) -> list:
    """Adds to the DAU table what all stored launches say about days in ``[start, end]``; returns these days.

    Other days stay as they are; a rerun leaves the same table. The stream may go on meanwhile.
    """
    valid = L.valid_launches(launches, dedupe=False)
    if start:
        valid = valid.where(F.col("log_date") >= F.lit(start).cast("date"))
    if end:
        valid = valid.where(F.col("log_date") <= F.lit(end).cast("date"))
    store.dau.append(valid, BACKFILL)
    return sorted(r[0] for r in valid.select("log_date").distinct().collect())


def read_dau(spark: SparkSession, store: DauStore) -> DataFrame:
    """The DAU table with its public columns."""
    return store.dau.read(spark).select(*DAU_COLUMNS)


def read_hourly(spark: SparkSession, store: DauStore) -> DataFrame:
    """First launches per (day, hour) as last stored by ``write_hourly``."""
    return spark.read.schema("log_hour string, dau long, log_date date").parquet(store.hourly).select("log_date", "log_hour", "dau")
