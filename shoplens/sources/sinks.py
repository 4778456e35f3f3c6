"""Parquet sinks for streaming and batch jobs: whole partitions, micro-batch outputs and topics.

Keyed tables that batches add to are in ``sources.appended``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.session import path_exists


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The stored table, or None when nothing was written yet."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def balanced(df: DataFrame, *cols: str) -> DataFrame:
    """Lets AQE size write tasks by the partition columns.

    Rows of one partition value go to few tasks (few files per partition),
    while a very large partition value is split across several tasks.
    """
    return df.hint("rebalance", *cols) if cols else df.hint("rebalance")


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite exactly the partitions present in ``df``; others stay as they were."""
    (
        balanced(df, partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_batch_scoped(
    df: DataFrame, path: str, batch_id: int, partition_cols: Sequence[str] = (), fmt: str = "parquet"
) -> None:
    """Writes one micro-batch's output under ``batch_id=<n>`` partitions.

    Replaying the batch overwrites exactly its own partitions, so the output
    is written once however often the batch runs.
    """
    out = balanced(df.withColumn("batch_id", F.lit(batch_id).cast("long")), *partition_cols)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, "batch_id")
        .format(fmt)
        .save(path)
    )


def sink_projection(df: DataFrame, columns: Sequence[str], upper: bool = True) -> DataFrame:
    """Selects ``columns`` in order, renamed for a store with upper-case column names."""
    return df.select(*[F.col(c).alias(c.upper() if upper else c) for c in columns])


def publish_kafka(messages: DataFrame, servers: str) -> None:
    """Sends each row's ``value`` without a key to the topic it names in ``topic`` (needs the Kafka connector)."""
    messages.select("topic", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()
