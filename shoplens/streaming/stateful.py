"""Daily first launch with Structured Streaming state instead of a stored table.

The launch stream gets an event time from ``ts`` and a watermark. Launches are
grouped by device and a one-day tumbling window (aligned to midnight of the
chosen zone by shifting the event time), and the state keeps the smallest
``(ts, msg_offset)`` row per group. In ``update`` mode each micro-batch emits
the groups whose first launch changed; a ``foreachBatch`` sink adds them
to the DAU table. Once the watermark passes the end of a day, that day's
state is dropped, so state stays bounded by the devices of the open days.

Launches later than the watermark are dropped by the stream; the backfill job
(``dau.backfill_dau``) rebuilds those days from the archive. The table-as-state
job in ``dau.py`` needs no backfill but rereads touched days each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.timecols import MS_PER_DAY, local_millis, ms_to_hour
from shoplens.operators import launches as L
from shoplens.schemas import LAUNCH_FIELDS
from shoplens.streaming.dau import DauStore


def first_launch_updates(launches: DataFrame, watermark: str = "1 hour", tz: str = "UTC") -> DataFrame:
    """Streaming aggregate: per device and day, the earliest launch seen so far."""
    payload = [c for c in LAUNCH_FIELDS if c != "mid"]
    timed = launches.where(L.is_valid_launch()).withColumn(
        "event_time", F.timestamp_millis(local_millis(F.col("ts"), tz))
    )
    grouped = (
        timed.withWatermark("event_time", watermark)
        .groupBy("mid", F.window("event_time", "1 day"))
        .agg(F.min(F.struct("ts", "msg_offset", *payload)).alias("r"))
    )
    day = F.date_from_unix_date(F.floor(F.unix_millis(F.col("window.start")) / F.lit(MS_PER_DAY)).cast("int"))
    return grouped.select(
        F.col("r.msg_offset").alias("msg_offset"),
        "mid",
        *[F.col(f"r.{c}").alias(c) for c in payload],
        F.col("r.ts").alias("ts"),
        day.alias("log_date"),
        ms_to_hour(F.col("r.ts"), tz).alias("log_hour"),
    )


def start_stateful_dau(
    spark: SparkSession,
    launches: DataFrame,
    store: DauStore,
    watermark: str = "1 hour",
    trigger: str = "5 seconds",
    tz: str = "UTC",
) -> StreamingQuery:
    """Starts the state-store DAU job; ``trigger='available'`` processes what is present and stops."""
    writer = (
        first_launch_updates(launches, watermark, tz)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: store.dau.append(df, bid))
        .option("checkpointLocation", f"{store.root}/_checkpoint_stateful")
    )
    if trigger == "available":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
