"""Daily active devices published once a day is over, and corrected if launches arrive later.

A day closes some time after the midnight that ends it. Launches that arrive by then make up the
published figure. Later ones are kept in a table of their own, and each micro-batch counts anew the
days for which that table has launches, and no others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from shoplens.functions.timecols import MS_PER_DAY
from shoplens.operators import launches as L
from shoplens.session import path_exists
from shoplens.sources.appended import AppendedTable
from shoplens.sources.sinks import replace_partitions
from shoplens.streaming.runner import start

DEVICES = StructType([StructField("mid", StringType()), StructField("log_date", DateType())])
LATE = StructType(
    [StructField("msg_offset", LongType()), StructField("mid", StringType()), StructField("ts", LongType()),
     StructField("arrived_ms", LongType()), StructField("log_date", DateType())]
)


@dataclass(frozen=True)
class ClosedDays:
    root: str

    @property
    def in_time(self) -> AppendedTable:
        return AppendedTable(f"{self.root}/in_time", DEVICES, ["log_date", "mid"], [], day="log_date")

    @property
    def late(self) -> AppendedTable:
        return AppendedTable(f"{self.root}/late_launches", LATE, ["log_date", "msg_offset"], ["ts"], day="log_date")

    @property
    def corrections(self) -> str:
        return f"{self.root}/corrections"


def with_arrival(launches: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Launches with the time at which their message first arrived; null if unknown."""
    first = arrivals.groupBy("msg_offset").agg(F.min("arrived_ms").alias("arrived_ms"))
    return launches.join(first, "msg_offset", "left")


def process_closing(spark: SparkSession, batch: DataFrame, batch_id: int, store: ClosedDays, grace_minutes: int) -> None:
    """Store one micro-batch of launches with ``arrived_ms``, and correct the days that have late ones."""
    valid = L.with_log_time(batch.where(L.is_valid_launch())).select(*LATE.names).persist()
    try:
        closes = (F.unix_date("log_date").cast("long") + 1) * MS_PER_DAY + grace_minutes * 60_000
        late = F.coalesce(F.col("arrived_ms") >= closes, F.lit(False))
        store.in_time.append(valid.where(~late), batch_id)
        store.late.append(valid.where(late), batch_id)
        days = [r[0] for r in valid.select("log_date").distinct().collect()]
        open_again = [r[0] for r in store.late.rows(spark, days).select("log_date").distinct().collect()]
        if open_again:
            devices = store.in_time.rows(spark, open_again).unionByName(store.late.rows(spark, open_again).select(*DEVICES.names))
            counts = devices.distinct().groupBy("log_date").agg(F.count("*").alias("corrected_dau"))
            replace_partitions(counts, store.corrections, "log_date")
    finally:
        valid.unpersist()


def start_closing(
    spark: SparkSession, launches: DataFrame, store: ClosedDays, grace_minutes: int = 60,
    arrivals: DataFrame | None = None, trigger: str = "5 seconds",
):
    """Starts the job on launches with ``arrived_ms``, which a table of ``arrivals`` may supply."""
    def process(batch: DataFrame, batch_id: int) -> None:
        timed = batch if arrivals is None else with_arrival(batch, arrivals)
        process_closing(spark, timed, batch_id, store, grace_minutes)

    return start(launches, process, f"{store.root}/_checkpoint", trigger, "closing")


def read_closed_days(spark: SparkSession, store: ClosedDays) -> DataFrame:
    """Per day the published and the corrected number of active devices, and the late launches in between."""
    published = store.in_time.read(spark).groupBy("log_date").agg(F.count("*").alias("published_dau"))
    late = store.late.read(spark, ["log_date"]).groupBy("log_date").agg(F.count("*").alias("late_launches"))
    kind = "corrected_dau long, log_date date"
    corrected = spark.read.schema(kind).parquet(store.corrections) if path_exists(spark, store.corrections) else spark.createDataFrame([], kind)
    days = published.join(late, "log_date", "full").join(corrected, "log_date", "left")
    none = F.lit(0).cast("long")
    return days.select(
        "log_date", F.coalesce("published_dau", none).alias("published_dau"), F.coalesce("late_launches", none).alias("late_launches"),
        F.coalesce("corrected_dau", "published_dau").alias("corrected_dau"),
    )
