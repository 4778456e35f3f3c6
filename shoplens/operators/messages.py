"""Messages for the topics, and the ones refused on the way, each with the place it came from.

``source`` names the table, ``source_id`` its log line or change entry, and ``row_index`` the row within
that entry (0 for log lines), so a message can be traced back, repaired and sent again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.jsonlog import is_startup, object_fields
from shoplens.operators import changes as C
from shoplens.operators import intake as I
from shoplens.operators import orders as O


def _origin(source: str, source_id: str, row_index: Column) -> list[Column]:
    return [F.lit(source).alias("source"), F.col(source_id).alias("source_id"), row_index.cast("int").alias("row_index")]


def log_messages(log_lines: DataFrame) -> DataFrame:
    """Stamped log bodies for the topics ``startup`` and ``event``."""
    return I.stamp_and_route(log_lines).select(*_origin("log_lines", "line_id", F.lit(0)), "topic", "value")


def order_messages(change_entries: DataFrame) -> DataFrame:
    """Inserted orders for the topic ``order_info``."""
    messages = C.order_messages_from_images(C.order_inserts(change_entries))
    origin = _origin("change_entries", "seq", F.col("row_index"))
    return messages.select(*origin, F.lit("order_info").alias("topic"), "value")


def refused_logs(log_lines: DataFrame) -> DataFrame:
    """Bodies that aren't JSON objects, and launches without a device."""
    fields = F.col("fields")
    mid = F.coalesce(F.to_json(F.try_element_at(fields, F.lit("mid"))), F.lit("null"))
    reason = F.when(fields.isNull(), "not_json_object").when(is_startup(fields) & (mid == "null"), "missing_mid")
    rows = log_lines.withColumn("fields", object_fields(F.col("body"))).withColumn("reason", reason)
    return rows.where(F.col("reason").isNotNull()).select(
        *_origin("log_lines", "line_id", F.lit(0)), "reason", F.col("body").alias("message")
    )


def refused_orders(change_entries: DataFrame) -> DataFrame:
    """Inserted orders without a usable creation time or amount."""
    images = C.order_inserts(change_entries).select(
        "seq", "row_index", "after",
        C.image_value(F.col("after"), "create_time").alias("create_time"),
        C.image_value(F.col("after"), "total_amount").alias("total_amount"),
    )
    refused = O.order_reject_reason(images).where(F.col("reason").isNotNull())
    return refused.select(
        *_origin("change_entries", "seq", F.col("row_index")), "reason", C.image_json(F.col("after")).alias("message")
    )
