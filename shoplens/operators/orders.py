"""Order messages: validation, typing, masking and the latest version per id.

An order is usable when ``create_time`` is exactly ``yyyy-MM-dd HH:mm:ss`` and
``total_amount`` is null or a decimal number once trimmed. The amount becomes
``DECIMAL(18,2)`` (text to double would lose cents), date and hour are cut from
the creation time with no zone shift, and the phone number is masked.
Unusable messages go to rejects with the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.masking import mask_phone
from shoplens.functions.money import is_amount_ok, to_amount
from shoplens.functions.timecols import is_order_time, order_date, order_hour
from shoplens.operators.ranking import last_per_key
from shoplens.schemas import ORDER_COLUMNS, STORED_ORDER_COLUMNS


def orders_from_messages(messages: DataFrame, value_col: str = "value", offset_col: str = "msg_offset") -> DataFrame:
    """Order messages bound from JSON text: the 18 columns as text, offset kept.

    Every order value travels as a JSON string (the amount included), so the
    columns are bound as text and typed afterwards by :func:`type_orders`.
    """
    ddl = ", ".join(f"{c} string" for c in ORDER_COLUMNS)
    rec = F.from_json(F.col(value_col), ddl)
    return messages.select(F.col(offset_col).alias("msg_offset"), *[rec[c].alias(c) for c in ORDER_COLUMNS])


def order_reject_reason(df: DataFrame) -> DataFrame:
    """Adds ``reason``: null for a usable order, else the first failing test."""
    reason = (
        F.when(~is_order_time(F.col("create_time")), F.lit("bad_create_time"))
        .when(~is_amount_ok(F.col("total_amount")), F.lit("bad_amount"))
        .otherwise(F.lit(None).cast("string"))
    )
    return df.withColumn("reason", reason)


def usable_orders(df: DataFrame) -> DataFrame:
    """Rows that pass both order tests (no typing yet)."""
    return df.where(is_order_time(F.col("create_time")) & is_amount_ok(F.col("total_amount")))


def type_orders(df: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Typed, masked order records with ``create_date`` and ``create_hour``.

    ``keep`` names extra leading columns to carry along (offsets, sequence numbers).
    """
    cols = []
    for c in ORDER_COLUMNS:
        if c == "total_amount":
            cols.append(to_amount(F.col(c)).alias(c))
        elif c == "consignee_tel":
            cols.append(mask_phone(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(
        *[F.col(k) for k in keep],
        *cols,
        order_date(F.col("create_time")).alias("create_date"),
        order_hour(F.col("create_time")).alias("create_hour"),
    )


def parse_orders(order_messages: DataFrame) -> DataFrame:
    """Every usable order message, typed and masked; repeated ids all kept."""
    return type_orders(usable_orders(order_messages))


def order_rejects(order_messages: DataFrame) -> DataFrame:
    """Unusable order messages with the reason they were set aside."""
    return order_reject_reason(order_messages).where(F.col("reason").isNotNull())


def kept_orders(order_messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order id: the usable message with the highest ``msg_offset``.

    An id re-sent with another status replaces the earlier message; the amount
    at insert time is what order value counts. ``columns`` names the fields the
    caller needs: only they travel through the shuffle (Catalyst cannot prune
    fields inside the aggregated row, so the choice is made here).
    """
    parsed = parse_orders(order_messages)
    if columns is not None:
        parsed = parsed.select("msg_offset", "id", *[c for c in columns if c not in ("msg_offset", "id")])
    return last_per_key(parsed, ["id"], ["msg_offset"])


def stored_orders(order_messages: DataFrame) -> DataFrame:
    """Kept orders with the stored table's columns (no offset)."""
    return kept_orders(order_messages).select(*STORED_ORDER_COLUMNS)
