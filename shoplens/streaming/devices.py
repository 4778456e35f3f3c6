"""New devices per day kept current from the launch stream.

Each micro-batch adds the first day on which it shows each device; readers take a
device's earliest day, so a late launch on an earlier day moves the device there.
The table survives restarts, so first-seen history is never rebuilt from the
stream. ``write_new_devices`` stores the counts for reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from shoplens.operators import launches as L
from shoplens.schemas import STARTUP_LOGS
from shoplens.sources.appended import AppendedTable
from shoplens.sources.sinks import replace_partitions
from shoplens.sources.tables import stream_table
from shoplens.streaming.runner import run_available


FIRST_SEEN = StructType([StructField("mid", StringType()), StructField("first_date", DateType())])


@dataclass(frozen=True)
class DeviceStore:
    root: str

    @property
    def first_seen(self) -> AppendedTable:
        return AppendedTable(f"{self.root}/first_seen", FIRST_SEEN, ["mid"], ["first_date"], keep="first")

    @property
    def counts(self) -> str:
        return f"{self.root}/new_devices"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def process_device_launches(spark: SparkSession, batch: DataFrame, batch_id: int, store: DeviceStore) -> None:
    seen = L.valid_launches(batch, dedupe=False).withColumnRenamed("log_date", "first_date")
    store.first_seen.append(seen, batch_id)


def run_new_devices(
    spark: SparkSession, folder: str, store: DeviceStore, max_files_per_trigger: int | None = None
) -> DeviceStore:
    source = stream_table(spark, folder, "startup_logs", STARTUP_LOGS, max_files_per_trigger)
    run_available(source, lambda df, bid: process_device_launches(spark, df, bid, store), store.checkpoint)
    return store


def start_new_devices(spark: SparkSession, launches: DataFrame, store: DeviceStore, trigger: str = "5 seconds"):
    """Starts the new-device job on a launch stream."""
    from shoplens.streaming.runner import start

    return start(launches, lambda df, bid: process_device_launches(spark, df, bid, store), store.checkpoint, trigger)


def read_new_devices(spark: SparkSession, store: DeviceStore) -> DataFrame:
    """New devices per day, from the devices' first days."""
    return store.first_seen.read(spark).groupBy(F.col("first_date").alias("log_date")).agg(F.count("*").alias("new_devices"))


def write_new_devices(spark: SparkSession, store: DeviceStore) -> DataFrame:
    """Store the new devices of every day for reports, and return the stored table."""
    replace_partitions(read_new_devices(spark, store), store.counts, "log_date")
    return spark.read.schema("new_devices long, log_date date").parquet(store.counts).select("log_date", "new_devices")
