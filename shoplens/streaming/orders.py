"""Order value kept current from the order topic or straight from the change feed.

Each micro-batch sets aside unusable messages with their reason, types and
masks the rest, and adds them to the order table (partitioned by
``create_date``), whose readers take the latest message of each order id. An id
re-sent with another creation day thereby leaves its old day, and counts once in
hourly order value, in the hour of its kept row. Nothing is dropped for lateness,
and no stored day is rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shoplens.operators import changes as C
from shoplens.operators import orders as O
from shoplens.schemas import CHANGE_ENTRIES, ORDER_INFO, STORED_ORDER, STORED_ORDER_COLUMNS
from shoplens.sources.appended import AppendedTable
from shoplens.sources.sinks import write_batch_scoped
from shoplens.sources.tables import stream_table
from shoplens.streaming.runner import run_available, start


# Where a message stands: its topic offset (for the change feed: its entry) and the row in it.
PLACE = [StructField("seq", LongType()), StructField("row_index", IntegerType())]


@dataclass(frozen=True)
class OrderStore:
    """Tables and folders of an order job under one root."""

    root: str

    @property
    def orders(self) -> AppendedTable:
        schema = StructType([*PLACE, *STORED_ORDER.fields])
        return AppendedTable(f"{self.root}/orders", schema, ["id"], ["seq", "row_index"], day="create_date")

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def topic(self) -> str:
        return f"{self.root}/order_topic"

    @property
    def undecodable(self) -> str:
        return f"{self.root}/undecodable"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def process_order_messages(spark: SparkSession, batch: DataFrame, batch_id: int, store: OrderStore) -> None:
    """One micro-batch of order messages (order topic columns) into the order tables."""
    batch = batch.persist()
    try:
        write_batch_scoped(O.order_rejects(batch), store.rejects, batch_id)
        parsed = O.parse_orders(batch).where(F.col("id").isNotNull())
        store.orders.append(parsed.withColumn("seq", F.col("msg_offset")).withColumn("row_index", F.lit(0)), batch_id)
    finally:
        batch.unpersist()


def run_gmv_stream(
    spark: SparkSession, folder: str, store: OrderStore, max_files_per_trigger: int | None = None
) -> OrderStore:
    """Processes every order-topic file present under ``folder`` and stops."""
    source = stream_table(spark, folder, "order_info", ORDER_INFO, max_files_per_trigger)
    run_available(source, lambda df, bid: process_order_messages(spark, df, bid, store), store.checkpoint)
    return store


def start_gmv_stream(spark: SparkSession, messages: DataFrame, store: OrderStore, trigger: str = "5 seconds"):
    """Starts the GMV job on an order-message stream (columns of the order topic)."""
    return start(messages, lambda df, bid: process_order_messages(spark, df, bid, store), store.checkpoint, trigger, "gmv")


def start_change_feed(spark: SparkSession, entries: DataFrame, store: OrderStore, trigger: str = "5 seconds"):
    """Starts the change-feed job (publish inserted orders and upsert them)."""
    return start(
        entries, lambda df, bid: process_change_entries(spark, df, bid, store), store.checkpoint, trigger, "capture"
    )


def undecodable_entries(entries: DataFrame) -> DataFrame:
    """Row-change entries whose after-images cannot be read (missing or empty)."""
    return entries.where(
        (F.col("entry_type") == "ROWDATA") & (F.col("rows").isNull() | (F.size("rows") == 0))
    ).select("seq", "exec_ms", "db_name", "table_name", "event_type")


def process_capture(
    spark: SparkSession, batch: DataFrame, batch_id: int, store: OrderStore, subscription: str | None = None
) -> None:
    """One micro-batch of change entries: store undecodable ones, publish inserted orders.

    ``subscription`` limits both to tables whose ``db.table`` matches it.
    """
    if subscription is not None:
        batch = batch.where(C.table_matches(F.col("db_name"), F.col("table_name"), subscription))
    batch = batch.persist()
    try:
        write_batch_scoped(undecodable_entries(batch), store.undecodable, batch_id)
        write_batch_scoped(C.order_messages_from_images(C.order_inserts(batch)), store.topic, batch_id)
    finally:
        batch.unpersist()


def run_capture(
    spark: SparkSession, folder: str, store: OrderStore, max_files_per_trigger: int | None = None, subscription: str | None = None
) -> OrderStore:
    """Publishes the order messages of every change-entry file present, then stops."""
    source = stream_table(spark, folder, "change_entries", CHANGE_ENTRIES, max_files_per_trigger)
    run_available(source, lambda df, bid: process_capture(spark, df, bid, store, subscription), store.checkpoint)
    return store


def process_change_entries(spark: SparkSession, batch: DataFrame, batch_id: int, store: OrderStore) -> None:
    """One micro-batch of change entries: publish inserted orders and upsert them."""
    batch = batch.persist()
    try:
        write_batch_scoped(undecodable_entries(batch), store.undecodable, batch_id)
        images = C.order_inserts(batch).persist()
        write_batch_scoped(C.order_messages_from_images(images), store.topic, batch_id)
        rows = C.order_rows_from_images(images)
        write_batch_scoped(O.order_rejects(rows), store.rejects, batch_id)
        typed = O.type_orders(O.usable_orders(rows), keep=("seq", "row_index"))
        store.orders.append(typed.where(F.col("id").isNotNull()), batch_id)
        images.unpersist()
    finally:
        batch.unpersist()


def run_change_feed(
    spark: SparkSession, folder: str, store: OrderStore, max_files_per_trigger: int | None = None
) -> OrderStore:
    """Processes every change-entry file present under ``folder`` and stops."""
    source = stream_table(spark, folder, "change_entries", CHANGE_ENTRIES, max_files_per_trigger)
    run_available(source, lambda df, bid: process_change_entries(spark, df, bid, store), store.checkpoint)
    return store


def read_orders(spark: SparkSession, store: OrderStore, columns: list[str] | None = None) -> DataFrame:
    """The order table with its public columns, or only ``columns``."""
    return store.orders.read(spark, columns or STORED_ORDER_COLUMNS)


def read_hourly_gmv(spark: SparkSession, store: OrderStore) -> DataFrame:
    """Orders and value per creation hour, each order in the hour of its kept message."""
    kept = read_orders(spark, store, ["create_date", "create_hour", "total_amount"])
    return kept.groupBy("create_date", "create_hour").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("gmv")
    )
