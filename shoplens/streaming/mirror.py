"""A copy of the shop's order table that follows its change feed.

Inserts, updates and deletes are stored as they come; the copy is the last change of each order,
without those that were deleted. Deletes stay in storage, so that an older change that arrives
late doesn't bring an order back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from shoplens.functions.masking import mask_phone
from shoplens.operators import changes as C
from shoplens.schemas import CHANGE_ENTRIES, ORDER_COLUMNS
from shoplens.sources.appended import AppendedTable
from shoplens.sources.tables import stream_table
from shoplens.streaming.runner import run_available, start

MIRRORED = StructType(
    [StructField("seq", LongType()), StructField("row_index", IntegerType()), StructField("deleted", BooleanType())]
    + [StructField(c, StringType()) for c in ORDER_COLUMNS]
)


def mirror_table(root: str) -> AppendedTable:
    return AppendedTable(f"{root}/order_changes", MIRRORED, ["id"], ["seq", "row_index"])


def process_changes(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store one micro-batch of change entries."""
    rows = C.order_rows_from_images(C.order_changes(batch), keep=("deleted",)).where(F.col("id").isNotNull())
    mirror_table(root).append(rows.withColumn("consignee_tel", mask_phone(F.col("consignee_tel"))), batch_id)


def run_order_mirror(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Apply every change-entry file present under ``folder``, then stop."""
    source = stream_table(spark, folder, "change_entries", CHANGE_ENTRIES, max_files_per_trigger)
    run_available(source, lambda df, bid: process_changes(df, bid, root), f"{root}/_checkpoint")


def start_order_mirror(spark: SparkSession, entries: DataFrame, root: str, trigger: str = "5 seconds"):
    """Follow a stream of change entries."""
    return start(entries, lambda df, bid: process_changes(df, bid, root), f"{root}/_checkpoint", trigger, "mirror")


def read_mirror(spark: SparkSession, root: str) -> DataFrame:
    """Orders as they stand now, with the place of their last change in the feed."""
    return mirror_table(root).read(spark).where(~F.col("deleted")).select(*ORDER_COLUMNS, "seq")
