"""Orders: change capture, order message parsing and data-quality counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import changes as C
from shoplens.operators import intake as I
from shoplens.operators import launches as L
from shoplens.operators import orders as O
from shoplens.operators.ranking import last_per_key
from shoplens.schemas import STORED_ORDER_COLUMNS
from shoplens.sources.tables import read_table


def order_capture(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON order message per inserted ``shop.order_info`` row of the change feed."""
    images = C.order_inserts(read_table(spark, folder, "change_entries"))
    return C.order_messages_from_images(images)


def captured_orders(entries: DataFrame) -> DataFrame:
    """Stored order rows from change entries: parsed, masked, latest (seq, row) per id."""
    rows = C.order_rows_from_images(C.order_inserts(entries))
    typed = O.type_orders(O.usable_orders(rows), keep=("seq", "row_index"))
    return last_per_key(typed, ["id"], ["seq", "row_index"])


def capture_rejects(entries: DataFrame) -> DataFrame:
    """Captured order rows that fail the order tests, with their reason."""
    rows = C.order_rows_from_images(C.order_inserts(entries))
    return O.order_reject_reason(rows).where(F.col("reason").isNotNull())


def change_feed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order table the change-feed job maintains, computed in one batch."""
    return captured_orders(read_table(spark, folder, "change_entries")).select(*STORED_ORDER_COLUMNS)


def parse_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable order message, typed and masked, repeated ids kept."""
    return O.parse_orders(read_table(spark, folder, "order_info"))


def order_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Order messages set aside, with reason ``bad_create_time`` or ``bad_amount``."""
    return O.order_rejects(read_table(spark, folder, "order_info"))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each ingest job sets aside, counted by source and first failing reason."""
    logs = I.intake_rejects(read_table(spark, folder, "log_lines")).select(
        F.lit("log_lines").alias("source"), "reason"
    )
    launches = L.launch_rejects(read_table(spark, folder, "startup_logs")).select(
        F.lit("startup_logs").alias("source"), "reason"
    )
    orders = O.order_rejects(read_table(spark, folder, "order_info")).select(
        F.lit("order_info").alias("source"), "reason"
    )
    return logs.unionByName(launches).unionByName(orders).groupBy("source", "reason").agg(F.count("*").alias("rows"))


def gmv_alerts(spark: SparkSession, folder: str, low: float = 0.5, high: float = 2.0, days: int = 7, least: int = 3) -> DataFrame:
    """Hours whose order value is below ``low`` or above ``high`` times what the same hour usually brings.

    Usual is the median of the same hour on the ``days`` before that have orders, of which there
    must be ``least``. Hours without any order count with 0. Amounts are compared as decimals.
    """
    kept = O.kept_orders(read_table(spark, folder, "order_info"), ["total_amount", "create_date", "create_hour"])
    sums = kept.groupBy("create_date", "create_hour").agg(F.sum("total_amount").alias("gmv"))
    hours = F.explode(F.array(*(F.lit(f"{h:02d}") for h in range(24)))).alias("create_hour")
    every = sums.select("create_date").distinct().select("create_date", hours).join(sums, ["create_date", "create_hour"], "left")
    amount = F.coalesce("gmv", F.lit(0)).cast("decimal(24,2)")
    before = Window.partitionBy("create_hour").orderBy(F.unix_date("create_date")).rangeBetween(-days, -1)
    near = every.withColumn("gmv", amount).withColumn("past", F.array_sort(F.collect_list("gmv").over(before)))
    n = F.size("past")
    near = near.where(n >= least).withColumn("middle", F.get("past", F.floor((n - 1) / 2).cast("int")) + F.get("past", F.floor(n / 2).cast("int")))
    bound = lambda times: F.col("middle") * F.lit(Decimal(str(times))).cast("decimal(9,6)")
    odd = near.where((F.col("gmv") * 2 < bound(low)) | (F.col("gmv") * 2 > bound(high)))
    return odd.select("create_date", "create_hour", F.col("gmv").cast("double").alias("gmv"), (F.col("middle").cast("double") / 2).alias("usual"))
