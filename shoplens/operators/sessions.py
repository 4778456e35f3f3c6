"""Sessions: a device's launches of one day, split where it stays silent for long.

One device may send a large part of all launches, so a day is cut into hours that are sorted
each on its own. What an hour leaves open, whether its first launch continues the session
before it, is settled between the hours of a day, at most 24 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import MS_PER_HOUR


def sessions_per_day(launches: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions, launches and longest session per ``mid`` and ``log_date``.

    ``launches`` holds distinct launches with ``mid``, ``log_date`` and ``ts``. A launch more than
    ``gap_ms`` after the one before it starts a new session, and so does the first of a day.
    """
    day = ["mid", "log_date"]
    hour = F.floor(F.col("ts") / F.lit(MS_PER_HOUR)).alias("hour")
    times = launches.groupBy(*day, hour, "ts").agg(F.count("*").alias("n"))

    in_hour = Window.partitionBy(*day, "hour").orderBy("ts")
    after_gap = F.col("ts") - F.lag("ts").over(in_hour) > F.lit(gap_ms)
    started = F.max(F.when(F.col("after_gap"), F.col("ts"))).over(in_hour)
    hours = (
        times.withColumn("after_gap", after_gap)
        .withColumn("started", started)
        .groupBy(*day, "hour")
        .agg(
            F.sum("n").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if("after_gap").alias("gaps"),
            F.max(F.when(F.col("started").isNull(), F.col("ts"))).alias("first_end"),
            F.max("started").alias("last_start"),
            F.max(F.col("ts") - F.col("started")).alias("longest"),
        )
    )

    in_day = Window.partitionBy(*day).orderBy("hour")
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    continues = F.coalesce(F.col("first_ts") - F.lag("last_ts").over(in_day) <= F.lit(gap_ms), F.lit(False))
    # The latest session start of an hour; an hour that only continues a session has none.
    own_start = F.coalesce("last_start", F.when(~F.col("continues"), F.col("first_ts")))
    first_start = F.when(F.col("continues"), F.max("own_start").over(before)).otherwise(F.col("first_ts"))
    return (
        hours.withColumn("continues", continues)
        .withColumn("own_start", own_start)
        .withColumn("first_start", first_start)
        .groupBy(*day)
        .agg(
            (F.sum("gaps") + F.count_if(~F.col("continues"))).alias("sessions"),
            F.sum("n").alias("launches"),
            F.max(F.greatest(F.col("first_end") - F.col("first_start"), F.col("longest"))).alias("longest_ms"),
        )
    )
