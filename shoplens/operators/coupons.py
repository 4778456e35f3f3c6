"""Devices on which several accounts collect coupons within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timecols import ms_to_date

STEP_MS = 600_000
STEPS_PER_WINDOW = 6


def coupon_events(event_logs: DataFrame) -> DataFrame:
    """Coupon events that name a device, a user and a time; one row per message."""
    return (
        event_logs.where((F.col("evid") == "coupon") & F.col("mid").isNotNull() & F.col("uid").isNotNull())
        .where(F.col("ts").isNotNull())
        .select("msg_offset", "mid", "uid", "ts", ms_to_date(F.col("ts")).alias("event_date"))
        .dropDuplicates(["msg_offset"])
    )


def with_windows(events: DataFrame, *counted: str) -> DataFrame:
    """Events per device and hour-long window; a window starts every ten minutes, so an event lies in six.

    Events of the same ten minutes are counted together before they are spread over their windows.
    """
    step = F.floor(F.col("ts") / F.lit(STEP_MS)).alias("step")
    steps = events.groupBy("mid", *counted, step).agg(F.count("*").alias("n"))
    starts = F.sequence(F.col("step") - (STEPS_PER_WINDOW - 1), F.col("step"))
    return steps.select("mid", *counted, "n", F.explode(starts).alias("s")).select(
        "mid", *counted, "n", (F.col("s") * STEP_MS).alias("window_start")
    )


def alerts(events: DataFrame, min_users: int) -> DataFrame:
    """Windows in which at least ``min_users`` users collected coupons on one device."""
    per_user = with_windows(events, "uid").groupBy("mid", "window_start", "uid").agg(F.sum("n").alias("n"))
    found = per_user.groupBy("mid", "window_start").agg(F.count("*").alias("users"), F.sum("n").alias("coupons"))
    return found.where(F.col("users") >= min_users)
