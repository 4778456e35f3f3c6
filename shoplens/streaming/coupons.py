"""Coupon alerts raised while events stream in.

Coupon events are stored by day. Each micro-batch counts the windows that it adds events to anew,
from everything stored for them, and adds the alerts it finds. Late events and copies therefore end
in the same alerts as events in order. The last count of a window is the one that holds.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from shoplens.operators import coupons as K
from shoplens.schemas import EVENT_LOGS
from shoplens.sources.appended import AppendedTable
from shoplens.sources.sinks import write_batch_scoped
from shoplens.sources.tables import stream_table
from shoplens.streaming.runner import run_available, start

COUPON_EVENTS = StructType(
    [StructField("msg_offset", LongType()), StructField("mid", StringType()), StructField("uid", StringType()),
     StructField("ts", LongType()), StructField("event_date", DateType())]
)
ALERTS = StructType(
    [StructField("mid", StringType()), StructField("window_start", LongType()), StructField("users", LongType()),
     StructField("coupons", LongType())]
)


def alert_table(root: str) -> AppendedTable:
    # Counts of a window only grow, so the largest are the latest.
    return AppendedTable(f"{root}/alerts", ALERTS, ["mid", "window_start"], ["coupons", "users"])


def process_coupons(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, min_users: int) -> None:
    """Store one micro-batch of behaviour events and the alerts of the windows that it touches."""
    new = K.coupon_events(batch).persist()
    try:
        path = f"{root}/coupon_events"
        write_batch_scoped(new, path, batch_id, ["event_date"])
        days = {r[0] + datetime.timedelta(d) for r in new.select("event_date").distinct().collect() for d in (-1, 0, 1)}
        stored = spark.read.schema(COUPON_EVENTS).parquet(path).where(F.col("event_date").isin(sorted(days)))
        touched = K.with_windows(new).select("mid", "window_start").distinct()
        near = stored.join(new.select("mid").distinct(), "mid", "left_semi")
        found = K.alerts(near.dropDuplicates(["msg_offset"]), min_users)
        alert_table(root).append(found.join(touched, ["mid", "window_start"], "left_semi"), batch_id)
    finally:
        new.unpersist()


def run_coupon_alerts(
    spark: SparkSession, folder: str, root: str, min_users: int, max_files_per_trigger: int | None = None
) -> None:
    """Watch every event file present under ``folder``, then stop."""
    source = stream_table(spark, folder, "event_logs", EVENT_LOGS, max_files_per_trigger)
    run_available(source, lambda df, bid: process_coupons(spark, df, bid, root, min_users), f"{root}/_checkpoint")


def start_coupon_alerts(spark: SparkSession, events: DataFrame, root: str, min_users: int = 3, trigger: str = "5 seconds"):
    """Watch a stream of behaviour events."""
    return start(
        events, lambda df, bid: process_coupons(spark, df, bid, root, min_users), f"{root}/_checkpoint", trigger, "coupons"
    )


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alert_table(root).read(spark).select("mid", "window_start", "users", "coupons")
