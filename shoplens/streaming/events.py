"""Hourly event counts per kind, kept current from the event stream.

Copies of a message share its number. Spark's state remembers the numbers that arrived during the
last days, so a copy counts once across batches and restarts, and older numbers are forgotten. The
clock of that state is the time of arrival: however old an event is, it isn't dropped for it. Each
batch stores what it adds to the counts; their sum is the current count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from shoplens.operators import events as E
from shoplens.schemas import EVENT_LOGS
from shoplens.session import path_exists
from shoplens.sources.sinks import write_batch_scoped
from shoplens.sources.tables import stream_table
from shoplens.streaming.runner import AVAILABLE, finish, start

COUNTS = StructType(
    [StructField("event_hour", StringType()), StructField("evid", StringType()), StructField("events", LongType()),
     StructField("event_date", DateType())]
)


@dataclass(frozen=True)
class EventStore:
    root: str

    @property
    def added(self) -> str:
        """What each batch adds to the counts, by day."""
        return f"{self.root}/added_counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def arrived_once(events: DataFrame, remember: str) -> DataFrame:
    """Typed events of a stream without copies that arrive within ``remember`` of the first."""
    timed = E.valid_events(events, ["evid"]).withColumn("arrived", F.current_timestamp())
    return timed.withWatermark("arrived", remember).dropDuplicatesWithinWatermark(["msg_offset"])


def add_counts(batch: DataFrame, batch_id: int, store: EventStore) -> None:
    """Store how many events a micro-batch adds to each hour and kind."""
    counts = batch.groupBy("event_date", "event_hour", "evid").agg(F.count("*").alias("events"))
    write_batch_scoped(counts, store.added, batch_id, ["event_date"])


def start_event_counts(
    spark: SparkSession, events: DataFrame, store: EventStore, trigger: str = "5 seconds", remember: str = "7 days"
):
    """Starts the hourly event-count job on an event stream."""
    return start(arrived_once(events, remember), lambda df, bid: add_counts(df, bid, store), store.checkpoint, trigger, "events")


def run_event_counts(
    spark: SparkSession, folder: str, store: EventStore, max_files_per_trigger: int | None = None
) -> EventStore:
    """Counts every event file present under ``folder`` and stops."""
    source = stream_table(spark, folder, "event_logs", EVENT_LOGS, max_files_per_trigger)
    finish(start_event_counts(spark, source, store, AVAILABLE))
    return store


def read_event_counts(spark: SparkSession, store: EventStore) -> DataFrame:
    if not path_exists(spark, store.added):
        return spark.createDataFrame([], COUNTS).select("event_date", "event_hour", "evid", "events")
    added = spark.read.schema(COUNTS).parquet(store.added)
    return added.groupBy("event_date", "event_hour", "evid").agg(F.sum("events").alias("events"))
