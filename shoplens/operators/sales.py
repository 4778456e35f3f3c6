"""Sold order lines joined with their order, buyer and product.

Sale lines are order lines whose order is a kept order (usable, latest message
per id). Buyer and product attributes are optional (left joins). The product
table is a fixed catalogue of a few thousand rows and is broadcast behind a
row-count check. Orders and buyers grow with the business: those joins
shuffle, and the rows of a hot buyer are dealt out to several tasks
(``joins.join_hot_split``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import shares_token
from shoplens.operators.joins import broadcast_if_small, join_hot_split

def products(sku_info: DataFrame) -> DataFrame:
    """Product attributes, broadcast when the catalogue is within the size bound."""
    return broadcast_if_small(sku_info)


def sale_lines(
    order_detail: DataFrame,
    kept: DataFrame,
    user_info: DataFrame | None = None,
    sku_info: DataFrame | None = None,
) -> DataFrame:
    """Order lines of kept orders with ``dt``, ``user_id``, ``province_id``.

    Adds buyer columns when ``user_info`` is given and product columns (``p_*``)
    when ``sku_info`` is given.
    """
    orders = kept.select(
        F.col("id").alias("order_id"), "user_id", "province_id", F.col("create_date").alias("dt")
    )
    # An order has few lines, so its id is never a hot key.
    lines = order_detail.select("order_detail_id", "order_id", "sku_id", "sku_name", "order_price", "sku_num").join(
        orders, "order_id"
    )
    if user_info is not None:
        users = user_info.select("user_id", "user_gender", "user_age", "user_level")
        # A buyer with a large share of the lines has a large share of the orders.
        lines = join_hot_split(lines, users, ["user_id"], "left", counted=kept.select("user_id"))
    if sku_info is not None:
        prods = sku_info.select(
            "sku_id",
            F.col("spu_id").alias("p_spu_id"),
            F.col("sku_name").alias("p_sku_name"),
            F.col("tm_id").alias("p_tm_id"),
            *[F.col(f"category{i}_{k}").alias(f"p_category{i}_{k}") for i in (1, 2, 3) for k in ("id", "name")],
        )
        lines = lines.join(products(prods), "sku_id", "left")
    return lines


def line_amount() -> F.Column:
    """Price times units as ``DECIMAL(38,2)``; null when the price is null."""
    return (F.col("order_price") * F.col("sku_num")).cast("decimal(38,2)")


def keyword_lines(lines: DataFrame, keyword: str | None) -> DataFrame:
    """Lines whose own ``sku_name`` shares a token with ``keyword``; an empty keyword matches every line."""
    if keyword is None or keyword.strip() == "":
        return lines
    return lines.where(shares_token(F.col("sku_name"), keyword))


def age_band() -> F.Column:
    a = F.col("user_age")
    return F.when(a < 20, "<20").when(a < 30, "20-29").when(a >= 30, ">=30")
