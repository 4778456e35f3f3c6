"""Order lines joined with their orders while both stream in.

Spark keeps both sides of the join as state, so a line finds its order whichever comes first and
however far apart. That state grows with the orders; keep it in RocksDB on a cluster
(``spark.sql.streaming.stateStore.providerClass``). An order that is sent again meets its lines
again, and readers take the values of its latest message. All lines are stored on arrival as well:
one that has waited too long for its order is shown without it until the order comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampType

from shoplens.operators import orders as O
from shoplens.operators.sales import line_amount
from shoplens.sources.appended import AppendedTable
from shoplens.streaming.runner import start

LINE = [
    StructField("order_detail_id", StringType()), StructField("order_id", StringType()), StructField("sku_id", StringType()),
    StructField("sku_num", LongType()), StructField("order_amount", DecimalType(38, 2)),
]
OF_ORDER = [
    StructField("user_id", StringType()), StructField("province_id", StringType()), StructField("order_status", StringType()),
    StructField("dt", DateType()),
]


def arrived_lines(root: str) -> AppendedTable:
    schema = StructType([*LINE, StructField("arrived", TimestampType())])
    return AppendedTable(f"{root}/lines", schema, ["order_detail_id"], ["arrived"], keep="first")


def matched_lines(root: str) -> AppendedTable:
    schema = StructType([StructField("order_detail_id", StringType()), StructField("msg_offset", LongType()), *OF_ORDER])
    return AppendedTable(f"{root}/matched", schema, ["order_detail_id"], ["msg_offset"])


def start_details(spark: SparkSession, order_detail: DataFrame, order_info: DataFrame, root: str, trigger: str = "5 seconds") -> list:
    """Starts both queries: one stores lines as they arrive, one joins them with their orders."""
    lines = order_detail.withColumn("order_amount", line_amount()).withColumn("arrived", F.current_timestamp())
    parsed = O.parse_orders(order_info).select(
        F.col("id").alias("order_id"), "msg_offset", "user_id", "province_id", "order_status", F.col("create_date").alias("dt")
    )
    both = order_detail.select("order_detail_id", "order_id").join(parsed, "order_id")
    return [
        start(lines, lambda df, bid: arrived_lines(root).append(df, bid), f"{root}/_checkpoint_lines", trigger, "lines"),
        start(both, lambda df, bid: matched_lines(root).append(df, bid), f"{root}/_checkpoint_matched", trigger, "line-orders"),
    ]


def read_details(spark: SparkSession, root: str, patience: str = "0 seconds") -> DataFrame:
    """Every line with its order's values; lines without an order only after waiting for ``patience``."""
    matched = matched_lines(root).read(spark).withColumn("matched", F.lit(True))
    rows = arrived_lines(root).read(spark).join(matched, "order_detail_id", "left").withColumn("matched", F.coalesce("matched", F.lit(False)))
    shown = rows.where(F.col("matched") | (F.col("arrived") <= F.current_timestamp() - F.expr(f"INTERVAL {patience}")))
    return shown.select(*(f.name for f in [*LINE, *OF_ORDER]), "matched")
