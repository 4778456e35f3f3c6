"""Readers for the shop's tables and their streaming counterparts.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of parquet
files). Batch reads rely on Parquet column pruning and filter pushdown, so
callers select and filter and let the scan read only what they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(folder, name))


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of parquet files landing under ``path``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    The schema is explicit, as streams must not infer it.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name`` under ``folder``.

    A table stored as a folder streams its files as they land; a table stored
    as one file streams that file (the folder is watched with a name filter).
    """
    from shoplens.session import is_dir

    path = table_path(folder, name)
    if is_dir(spark, path):
        return read_stream(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def message_id() -> Column:
    """One number for a Kafka message: unique over up to 4,096 partitions of a topic, and rising with the offset in each.

    Offsets repeat from partition to partition. Messages about the same order or device share a
    partition when they are sent with it as key, so the later one has the higher number.
    """
    return F.expr("shiftleft(offset, 12) | bigint(partition)")


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Messages of a Kafka topic as ``value STRING`` and ``msg_offset`` (needs the Kafka connector).

    Offsets come from the query checkpoint; ``starting`` only applies to a new query.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
        .selectExpr("CAST(value AS STRING) AS value", "partition", "offset")
        .select("value", message_id().alias("msg_offset"))
    )


def read_text_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Landed log files, one JSON body per line, as ``value STRING``."""
    return (spark.readStream if streaming else spark.read).text(path)
