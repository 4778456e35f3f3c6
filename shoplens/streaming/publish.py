"""Sends stamped app logs and newly inserted orders to their topics.

Each micro-batch goes to the broker, if one is given, and to a table of everything sent. A batch that
was stopped is sent again, so no message is lost; readers drop copies by their content or place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from shoplens.operators import messages as M
from shoplens.schemas import CHANGE_ENTRIES, LOG_LINES
from shoplens.sources.sinks import publish_kafka, write_batch_scoped
from shoplens.sources.tables import stream_table
from shoplens.streaming.runner import run_available

SENT = StructType(
    [StructField("source", StringType()), StructField("source_id", LongType()), StructField("row_index", IntegerType()),
     StructField("topic", StringType()), StructField("value", StringType())]
)
SOURCES = {"log_lines": (LOG_LINES, M.log_messages), "change_entries": (CHANGE_ENTRIES, M.order_messages)}


def process_messages(messages: DataFrame, batch_id: int, path: str, send: Callable[[DataFrame], None] | None) -> None:
    """Send one micro-batch and note what was sent."""
    messages = messages.persist()
    try:
        if send is not None:
            send(messages)
        write_batch_scoped(messages, path, batch_id, ["topic"])
    finally:
        messages.unpersist()


def run_publish(
    spark: SparkSession, folder: str, root: str, servers: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """Send the messages of every log and change-entry file present under ``folder``, then stop."""
    send = None if servers is None else lambda df: publish_kafka(df, servers)
    for name, (schema, to_messages) in SOURCES.items():
        source = to_messages(stream_table(spark, folder, name, schema, max_files_per_trigger))
        run_available(
            source, lambda df, bid, name=name: process_messages(df, bid, f"{root}/{name}", send), f"{root}/_checkpoint-{name}"
        )


def read_sent(spark: SparkSession, root: str) -> DataFrame:
    """Everything sent so far, one row per message."""
    logs, orders = (spark.read.schema(SENT).parquet(f"{root}/{name}").select(*SENT.names) for name in SOURCES)
    return logs.unionByName(orders)
