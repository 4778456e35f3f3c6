"""The real-time dashboard: headline cards, hourly series and day-over-day change.

Daily active devices are first launches per device and day; order value is the
amount at insert time of each kept order, whatever its later status.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timecols import ms_to_date, ms_to_hour
from shoplens.operators import launches as L
from shoplens.operators import orders as O
from shoplens.operators import reports as R
from shoplens.sources.tables import read_table

DEFAULT_DAY = "2024-03-08"
METRICS = ("dau", "new_mid", "order_amount")


HOUR_COLUMNS = ["log_date", "log_hour"]
ORDER_COLUMNS = ["total_amount", "create_date", "create_hour"]


def _prev(d: str) -> str:
    return (datetime.date.fromisoformat(d) - datetime.timedelta(days=1)).isoformat()


def _dau(spark: SparkSession, folder: str, columns: list[str] | None = None, days: list[str] | None = None) -> DataFrame:
    return L.dau_rows(read_table(spark, folder, "startup_logs"), columns=columns, days=days)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return O.kept_orders(read_table(spark, folder, "order_info"), ORDER_COLUMNS)


def _new_device_firsts(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's earliest launch ever, with its date and hour.

    That launch is also the first launch of the device's first day, so the
    new-device series needs one aggregate per device and no join.
    """
    valid = L.valid_launches(read_table(spark, folder, "startup_logs"), dedupe=False)
    firsts = valid.groupBy("mid").agg(F.min("ts").alias("ts"))
    return firsts.select("mid", ms_to_date(F.col("ts")).alias("log_date"), ms_to_hour(F.col("ts")).alias("log_hour"))


def dau_total(spark: SparkSession, folder: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Daily active devices of day ``d`` (0 when none)."""
    return R.count_on_day(_dau(spark, folder, ["log_date"], [d]), "log_date", d, "dau")


def dau_by_hour(spark: SparkSession, folder: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Daily active devices of day ``d`` by hour of first launch; empty hours absent."""
    return R.by_hour(_dau(spark, folder, HOUR_COLUMNS, [d]), "log_date", "log_hour", F.count("*"), d, "dau")


def gmv_total(spark: SparkSession, folder: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Order value created on day ``d`` as a double (null when no amount)."""
    return R.sum_on_day(_orders(spark, folder), "create_date", "total_amount", d, "gmv")


def gmv_by_hour(spark: SparkSession, folder: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Order value of day ``d`` by creation hour, as doubles."""
    return R.by_hour(
        _orders(spark, folder), "create_date", "create_hour", F.sum("total_amount").cast("double"), d, "gmv"
    )


def _pair(spark: SparkSession, folder: str, metric: str, d: str) -> DataFrame:
    if metric == "dau":
        return R.hourly_pair(_dau(spark, folder, HOUR_COLUMNS, [_prev(d), d]), "log_date", "log_hour", F.lit(1), d)
    if metric == "order_amount":
        return R.hourly_pair(_orders(spark, folder), "create_date", "create_hour", F.col("total_amount"), d)
    if metric == "new_mid":
        return R.hourly_pair(_new_device_firsts(spark, folder), "log_date", "log_hour", F.lit(1), d)
    raise ValueError(f"unknown metric id {metric!r}; expected one of {', '.join(METRICS)}")


def dau_hourly_comparison(spark: SparkSession, folder: str, d: str = DEFAULT_DAY) -> DataFrame:
    """24 rows: each hour's active devices on ``d`` and on the day before, zero-filled."""
    return R.fill_hours(_pair(spark, folder, "dau", d))


def gmv_hourly_comparison(spark: SparkSession, folder: str, d: str = DEFAULT_DAY) -> DataFrame:
    """24 rows: each hour's order value on ``d`` and on the day before, zero-filled."""
    return R.fill_hours(_pair(spark, folder, "order_amount", d))


def realtime_hours_response(
    spark: SparkSession, folder: str, d: str = DEFAULT_DAY, id: str = "dau"
) -> DataFrame:
    """One row of sparse hour -> value maps for ``d`` and the day before.

    ``id`` names the metric: 'dau', 'order_amount' or 'new_mid'; anything else raises.
    """
    return R.hour_maps(_pair(spark, folder, id, d))


def realtime_totals(spark: SparkSession, folder: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Three cards for day ``d``: active devices, new devices, order value."""
    dau = _dau(spark, folder, ["log_date"], [d])
    dau_card = R.count_on_day(dau, "log_date", d, "value").select(
        F.lit(1).alias("position"), F.lit("dau").alias("id"), F.col("value").cast("double").alias("value")
    )
    history = L.valid_launches(read_table(spark, folder, "startup_logs"), dedupe=False)
    firsts = L.first_days(history.select("mid", "log_date"))
    new_card = R.count_on_day(firsts, "first_date", d, "value").select(
        F.lit(2).alias("position"), F.lit("new_mid").alias("id"), F.col("value").cast("double").alias("value")
    )
    gmv_card = R.sum_on_day(_orders(spark, folder), "create_date", "total_amount", d, "value").select(
        F.lit(3).alias("position"), F.lit("order_amount").alias("id"), "value"
    )
    return dau_card.unionByName(new_card).unionByName(gmv_card)


def _daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: launches, dau, new devices, orders, gmv; stacked then summed, no joins.

    All launch figures come from one per-(device, day) aggregate: its row
    count per day is the DAU, its launch sum the launch count, and each
    device's earliest day the new-device count. Both consumers share one scan
    and one shuffle of the launch table (the exchange is reused).
    """
    device_days = (
        L.valid_launches(read_table(spark, folder, "startup_logs"))
        .groupBy("mid", "log_date")
        .agg(F.count("*").alias("n"))
    )
    z = F.lit(0).cast("long")
    nul = F.lit(None).cast("decimal(38,2)")
    launch_counts = (
        device_days.groupBy(F.col("log_date").alias("day"))
        .agg(F.sum("n").alias("launches"), F.count("*").alias("dau"))
        .select("day", "launches", "dau", z.alias("new_devices"), z.alias("orders"), nul.alias("gmv"))
    )
    new_counts = L.new_per_day(device_days, "mid", "new_devices").select(
        F.col("log_date").alias("day"), z.alias("launches"), z.alias("dau"), "new_devices", z.alias("orders"), nul.alias("gmv")
    )
    order_counts = (
        O.kept_orders(read_table(spark, folder, "order_info"), ["total_amount", "create_date"])
        .groupBy(F.col("create_date").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("gmv"))
        .select("day", z.alias("launches"), z.alias("dau"), z.alias("new_devices"), "orders", "gmv")
    )
    stacked = launch_counts.unionByName(new_counts).unionByName(order_counts)
    return stacked.groupBy("day").agg(
        F.sum("launches").alias("launches"),
        F.sum("dau").alias("dau"),
        F.sum("new_devices").alias("new_devices"),
        F.sum("orders").alias("orders"),
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"),
    )


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline figures per day across the whole history."""
    return _daily_metrics(spark, folder)


def day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Signed percentage change of DAU and order value against the previous calendar day.

    The previous day is matched by date arithmetic (a gap day gives null), not
    by row order.
    """
    daily = _daily_metrics(spark, folder)
    long = daily.select(
        "day",
        F.explode(
            F.array(
                F.struct(F.lit("dau").alias("metric"), F.col("dau").cast("decimal(38,2)").alias("v")),
                F.struct(
                    F.lit("order_amount").alias("metric"),
                    F.coalesce(F.col("gmv"), F.lit(0)).cast("decimal(38,2)").alias("v"),
                ),
            )
        ).alias("m"),
    ).select("day", "m.metric", "m.v")
    prev = long.select(F.date_add("day", 1).alias("day"), "metric", F.col("v").alias("p"))
    joined = long.join(prev, ["day", "metric"], "left")
    # Whole numbers of cents, so the exact quotient is rounded once, half away from zero.
    hundredths = F.expr("(20000 * abs(v - p) + abs(p)) div (2 * abs(p))")
    change = F.when(F.col("p") != 0, F.signum(F.col("v") - F.col("p")) * F.signum("p") * hundredths / 100)
    return joined.select(
        "day",
        "metric",
        F.col("v").cast("double").alias("value"),
        F.col("p").cast("double").alias("previous"),
        change.alias("change_pct"),
    )
