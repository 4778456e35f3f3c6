"""Database change feed: inserted order rows become order messages.

A change entry carries one to three after-images, each a list of (name, value)
columns. Only ``ROWDATA`` entries of ``shop.order_info`` with event ``INSERT``
count (all exact, case-sensitive); updates and deletes never reach order value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import ORDER_COLUMNS


def table_matches(db_col: Column, table_col: Column, pattern: str) -> Column:
    """Subscription filter: ``db.table`` fully matches a regular expression."""
    return F.concat_ws(".", db_col, table_col).rlike(f"^(?:{pattern})$")


def decode_entries(messages: DataFrame, column: str = "value") -> DataFrame:
    """Change entries from JSON text; ``decoded`` is false for text that does not parse.

    Undecodable messages are kept (with null fields and their text as ``message``) so
    the caller can store, count and skip them instead of failing the batch.
    """
    from shoplens.schemas import CHANGE_ENTRIES

    parsed = messages.select(F.col(column).alias("message"), F.from_json(F.col(column), CHANGE_ENTRIES).alias("e"))
    decoded = F.col("e").isNotNull() & F.col("e.entry_type").isNotNull()
    return parsed.select("e.*", decoded.alias("decoded"), "message")


def order_inserts(
    entries: DataFrame,
    db: str = "shop",
    table: str = "order_info",
    event: str = "INSERT",
    subscription: str | None = None,
) -> DataFrame:
    """One row per after-image of an inserted row: ``seq``, ``row_index``, ``after``.

    ``subscription`` is an optional regular expression on ``db.table`` applied
    first, as a change-feed subscription would. Filters run before the explode,
    so markers and other tables never expand.
    """
    if subscription is not None:
        entries = entries.where(table_matches(F.col("db_name"), F.col("table_name"), subscription))
    return (
        entries.where(
            (F.col("entry_type") == "ROWDATA")
            & (F.col("db_name") == db)
            & (F.col("table_name") == table)
            & (F.col("event_type") == event)
        )
        .select("seq", F.posexplode("rows").alias("row_index", "image"))
        .select("seq", "row_index", F.col("image.after").alias("after"))
    )


def order_changes(entries: DataFrame, db: str = "shop", table: str = "order_info") -> DataFrame:
    """One row per after-image of an inserted, updated or deleted row: its place in the feed, ``deleted`` and ``after``."""
    return (
        entries.where(
            (F.col("entry_type") == "ROWDATA")
            & (F.col("db_name") == db)
            & (F.col("table_name") == table)
            & F.col("event_type").isin("INSERT", "UPDATE", "DELETE")
        )
        .select("seq", (F.col("event_type") == "DELETE").alias("deleted"), F.posexplode("rows").alias("row_index", "image"))
        .select("seq", "row_index", "deleted", F.col("image.after").alias("after"))
    )


def last_wins(after: Column) -> Column:
    """The column list with earlier repeats of a name removed (the last one wins)."""
    return F.filter(
        after,
        lambda x, i: ~F.exists(F.slice(after, i + 2, F.size(after)), lambda y: y["name"] == x["name"]),
    )


def image_value(after: Column, name: str) -> Column:
    """Value of the last column called ``name`` in an after-image, else null."""
    hits = F.filter(after, lambda x: x["name"] == F.lit(name))
    return F.get(hits, F.size(hits) - 1)["value"]


def image_json(after: Column) -> Column:
    """An after-image as a JSON object from column name to string value, nulls left out."""
    return F.to_json(F.map_from_entries(F.filter(last_wins(after), lambda x: x["value"].isNotNull())))


def order_messages_from_images(images: DataFrame) -> DataFrame:
    """JSON message per inserted row: column name to string value, nulls left out."""
    return images.select(
        "seq",
        F.col("row_index").cast("int").alias("row_index"),
        image_value(F.col("after"), "id").alias("order_id"),
        image_json(F.col("after")).alias("value"),
    )


def order_rows_from_images(images: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 18 order columns taken by name from each after-image; ``keep`` names further columns to carry along."""
    return images.select(
        "seq",
        F.col("row_index").cast("int").alias("row_index"),
        *keep,
        *[image_value(F.col("after"), c).alias(c) for c in ORDER_COLUMNS],
    )
