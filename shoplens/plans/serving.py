"""Dashboard reports over the tables the streaming jobs maintain.

The DAU table is partitioned by day, so a one-day report reads one or two
partitions instead of the raw history. An order may be sent again with another
day, so its reports read the few columns they need of all stored orders;
new-device counts come from the first-seen table. Results equal the raw-table reports in
``plans.dashboard`` once the jobs have processed the same input.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import reports as R
from shoplens.streaming.devices import DeviceStore, read_new_devices
from shoplens.streaming.dau import DauStore
from shoplens.streaming.orders import OrderStore, read_orders

DEFAULT_DAY = "2024-03-08"


def _days(d: str) -> list:
    day = datetime.date.fromisoformat(d)
    return [day - datetime.timedelta(days=1), day]


def _dau(spark: SparkSession, store: DauStore) -> DataFrame:
    return store.dau.read(spark, ["log_date", "log_hour"])


def _orders(spark: SparkSession, store: OrderStore) -> DataFrame:
    return read_orders(spark, store, ["create_date", "create_hour", "total_amount"])


def dau_total(spark: SparkSession, store: DauStore, d: str = DEFAULT_DAY) -> DataFrame:
    """Active devices of day ``d`` from the DAU table (one partition)."""
    return R.count_on_day(_dau(spark, store), "log_date", d, "dau")


def dau_by_hour(spark: SparkSession, store: DauStore, d: str = DEFAULT_DAY) -> DataFrame:
    """Active devices of day ``d`` by hour of first launch."""
    return R.by_hour(_dau(spark, store), "log_date", "log_hour", F.count("*"), d, "dau")


def gmv_total(spark: SparkSession, store: OrderStore, d: str = DEFAULT_DAY) -> DataFrame:
    """Order value created on day ``d`` from the order table."""
    return R.sum_on_day(_orders(spark, store), "create_date", "total_amount", d, "gmv")


def gmv_by_hour(spark: SparkSession, store: OrderStore, d: str = DEFAULT_DAY) -> DataFrame:
    """Order value of day ``d`` by creation hour."""
    return R.by_hour(
        _orders(spark, store), "create_date", "create_hour", F.sum("total_amount").cast("double"), d, "gmv"
    )


def dau_hourly_comparison(spark: SparkSession, store: DauStore, d: str = DEFAULT_DAY) -> DataFrame:
    """24 rows of active devices per hour for ``d`` and the day before."""
    two_days = _dau(spark, store).where(F.col("log_date").isin(_days(d)))
    return R.fill_hours(R.hourly_pair(two_days, "log_date", "log_hour", F.lit(1), d))


def gmv_hourly_comparison(spark: SparkSession, store: OrderStore, d: str = DEFAULT_DAY) -> DataFrame:
    """24 rows of order value per hour for ``d`` and the day before."""
    two_days = _orders(spark, store).where(F.col("create_date").isin(_days(d)))
    return R.fill_hours(R.hourly_pair(two_days, "create_date", "create_hour", F.col("total_amount"), d))


def realtime_totals(
    spark: SparkSession, dau_store: DauStore, device_store: DeviceStore, order_store: OrderStore, d: str = DEFAULT_DAY
) -> DataFrame:
    """The three headline cards for day ``d`` from the maintained tables."""
    dau = dau_total(spark, dau_store, d).select(
        F.lit(1).alias("position"), F.lit("dau").alias("id"), F.col("dau").cast("double").alias("value")
    )
    counts = read_new_devices(spark, device_store)
    new = counts.where(F.col("log_date") == F.lit(d).cast("date")).agg(
        F.coalesce(F.sum("new_devices"), F.lit(0)).cast("double").alias("value")
    ).select(F.lit(2).alias("position"), F.lit("new_mid").alias("id"), "value")
    gmv = gmv_total(spark, order_store, d).select(F.lit(3).alias("position"), F.lit("order_amount").alias("id"), F.col("gmv").alias("value"))
    return dau.unionByName(new).unionByName(gmv)
