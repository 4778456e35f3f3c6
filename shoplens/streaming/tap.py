"""A tap that shows every raw message of a topic as it arrives.

For eyes: the console sink prints each micro-batch. For checks: a Parquet file
sink records every row exactly once (its commit log makes replays harmless).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.schemas import STARTUP_LOGS
from shoplens.sources.tables import stream_table


def start_console_tap(source: DataFrame, trigger: str = "5 seconds") -> StreamingQuery:
    """Prints each micro-batch of raw messages to the console."""
    return (
        source.writeStream.format("console")
        .option("truncate", "false")
        .trigger(processingTime=trigger)
        .start()
    )


def run_file_tap(spark: SparkSession, folder: str, out: str, checkpoint: str, name: str = "startup_logs") -> str:
    """Copies every message of the launch topic present now to ``out`` and stops."""
    source = stream_table(spark, folder, name, STARTUP_LOGS)
    q = (
        source.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    q.awaitTermination()
    return out
