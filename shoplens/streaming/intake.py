"""Log intake kept running over landed log files.

Each micro-batch stamps accepted bodies with the receive time and writes three
batch-scoped outputs: the archive (text, partitioned by ``log_date``), the two
topics (partitioned by ``topic``) and the rejects. A replayed batch overwrites
its own partitions only, so every line lands exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import intake as I
from shoplens.schemas import LOG_LINES
from shoplens.sources.sinks import write_batch_scoped
from shoplens.sources.tables import stream_table
from shoplens.streaming.runner import run_available


@dataclass(frozen=True)
class IntakeStore:
    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def topics(self) -> str:
        return f"{self.root}/topics"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def process_log_lines(spark: SparkSession, batch: DataFrame, batch_id: int, store: IntakeStore) -> None:
    batch = batch.persist()
    try:
        stamped = I.stamp_and_route(batch).persist()
        write_batch_scoped(stamped.select("value", "log_date"), store.archive, batch_id, ["log_date"], fmt="text")
        write_batch_scoped(stamped.select("line_id", "log_date", "value", "topic"), store.topics, batch_id, ["topic"])
        write_batch_scoped(I.intake_rejects(batch), store.rejects, batch_id)
        stamped.unpersist()
    finally:
        batch.unpersist()


def run_intake(
    spark: SparkSession, folder: str, store: IntakeStore, max_files_per_trigger: int | None = None
) -> IntakeStore:
    source = stream_table(spark, folder, "log_lines", LOG_LINES, max_files_per_trigger)
    run_available(source, lambda df, bid: process_log_lines(spark, df, bid, store), store.checkpoint)
    return store


def start_intake(spark: SparkSession, log_lines: DataFrame, store: IntakeStore, trigger: str = "5 seconds"):
    """Starts the intake job on a stream of received lines (``line_id``, ``received_ms``, ``body``)."""
    from shoplens.streaming.runner import start

    return start(log_lines, lambda df, bid: process_log_lines(spark, df, bid, store), store.checkpoint, trigger, "intake")


def launches_from_archive(spark: SparkSession, archive: str, days: list[str] | None = None) -> DataFrame:
    """Launch records read back from the archive, for rebuilding DAU days.

    Archive lines are stamped JSON bodies; launch lines are those whose
    ``type`` is exactly 'startup', and ``ts`` is the intake stamp. The archive
    keeps no topic offset, so ``msg_offset`` is a hash of the line: it only
    breaks ties between launches of one device at the same millisecond.
    ``days`` limits the read to those archive partitions.
    """
    from pyspark.sql import functions as F

    from shoplens.operators.launches import launches_from_messages

    lines = spark.read.text(archive)
    if days:
        lines = lines.where(F.col("log_date").isin(*[F.lit(d).cast("date") for d in days]))
    messages = lines.select(F.col("value"), F.xxhash64("value").alias("msg_offset"))
    launches = launches_from_messages(messages)
    return launches.where(F.col("type") == F.lit("startup"))


def read_topics(spark: SparkSession, store: IntakeStore) -> DataFrame:
    return spark.read.parquet(store.topics).select("line_id", "topic", "log_date", "value")
