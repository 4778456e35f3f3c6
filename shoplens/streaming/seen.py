"""Devices counted per day, remembered in Spark's own state, and a check of that state against the table.

The stream lets each device of a day through once and stores it. State and table are saved one after
the other, so a crash at the wrong moment, or a lost folder, can leave a device that the state takes
for counted without its row. The audit reads the saved state as a table and names such devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from shoplens.operators import launches as L
from shoplens.sources.appended import AppendedTable
from shoplens.streaming.runner import start

COUNTED = StructType([StructField("mid", StringType()), StructField("log_date", DateType())])


def counted_devices(root: str) -> AppendedTable:
    return AppendedTable(f"{root}/devices", COUNTED, ["log_date", "mid"], [], day="log_date")


def _checkpoint(root: str) -> str:
    return f"{root}/_checkpoint"


def start_counted_devices(spark: SparkSession, launches: DataFrame, root: str, trigger: str = "5 seconds"):
    """Starts storing each device once per day; no day is ever forgotten."""
    seen = L.valid_launches(launches, dedupe=False).select(*COUNTED.names).dropDuplicates(["log_date", "mid"])
    return start(seen, lambda df, bid: counted_devices(root).append(df, bid), _checkpoint(root), trigger, "counted-devices")


def remembered_devices(spark: SparkSession, root: str) -> DataFrame:
    """``log_date``, ``mid`` of every device in the stream's saved state."""
    return spark.read.format("statestore").load(_checkpoint(root)).select("key.log_date", "key.mid")


def _compared(spark: SparkSession, root: str) -> DataFrame:
    """Each device of a day with ``seen`` (in the state) and ``stored`` (in the table)."""
    seen = remembered_devices(spark, root).select("log_date", "mid", F.lit(True).alias("seen"), F.lit(False).alias("stored"))
    rows = counted_devices(root).rows(spark).select("log_date", "mid", F.lit(False).alias("seen"), F.lit(True).alias("stored"))
    return seen.unionByName(rows).groupBy("log_date", "mid").agg(F.max("seen").alias("seen"), F.max("stored").alias("stored"))


def missing_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices that the stream takes for counted although their row is gone, by day."""
    return _compared(spark, root).where("seen AND NOT stored").select("log_date", "mid")


def restore_missing(spark: SparkSession, root: str) -> None:
    """Store the rows of missing devices again, as if by a batch before the first one."""
    counted_devices(root).append(missing_devices(spark, root), -1)


def audit_days(spark: SparkSession, root: str) -> DataFrame:
    """Per day: devices in the state, in the table, and in one of them alone."""
    return _compared(spark, root).groupBy("log_date").agg(
        F.count_if("seen").alias("seen"), F.count_if("stored").alias("stored"),
        F.count_if(F.expr("seen AND NOT stored")).alias("missing"), F.count_if(F.expr("stored AND NOT seen")).alias("unseen"),
    )
