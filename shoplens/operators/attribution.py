"""The last launch of the app before each order, to credit the order to a channel.

Launches and orders of a user are lined up by time. A user may hold a large part of all rows, so
each hour is sorted on its own, and the last launch of earlier hours comes from one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import MS_PER_HOUR


def with_last_launch_channel(orders: DataFrame, launches: DataFrame) -> DataFrame:
    """``orders`` with ``ch``, the channel of the user's last launch at or before ``ordered_ms``.

    ``orders`` has ``user_id`` and ``ordered_ms``; ``launches`` has ``uid``, ``ts``, ``msg_offset`` and
    ``ch``, copies allowed. Of launches at the same time the highest offset counts. ``ch`` is null
    for orders without a user or without such a launch.
    """
    known = orders.where(F.col("user_id").isNotNull())
    launch = F.struct("ts", "msg_offset", "ch")
    order = F.struct(*orders.columns)
    seen = launches.where(F.col("uid").isNotNull()).select(
        F.col("uid").alias("user"), F.col("ts").alias("ms"), launch.alias("launch"),
        F.lit(None).cast(known.select(order).schema[0].dataType).alias("order"),
    )
    bought = known.select(
        F.col("user_id").alias("user"), F.col("ordered_ms").alias("ms"),
        F.lit(None).cast(launches.select(launch).schema[0].dataType).alias("launch"), order.alias("order"),
    )
    rows = seen.unionByName(bought).withColumn("hour", F.floor(F.col("ms") / F.lit(MS_PER_HOUR)))

    in_hour = Window.partitionBy("user", "hour").orderBy("ms").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("user").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("user", "hour").agg(F.max("launch").alias("last"), F.max(F.col("order").isNotNull()).alias("sold"))
    carried = hours.withColumn("carried", F.max("last").over(earlier)).where("sold").select("user", "hour", "carried")
    found = (
        rows.withColumn("launch", F.max("launch").over(in_hour))
        .where(F.col("order").isNotNull())
        .join(carried, ["user", "hour"])
        .select("order.*", F.coalesce("launch", "carried")["ch"].alias("ch"))
    )
    return found.unionByName(orders.where(F.col("user_id").isNull()).withColumn("ch", F.lit(None).cast("string")))
