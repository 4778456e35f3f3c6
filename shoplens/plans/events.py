"""Behaviour events: counts by kind, most clicked items and page transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import events as E
from shoplens.operators.ranking import top_n_per_group
from shoplens.sources.tables import read_table


def _events(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return E.valid_events(read_table(spark, folder, "event_logs"), columns)


def event_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct devices per day and event kind (kind as stored)."""
    ev = _events(spark, folder, ["evid", "mid"])
    return ev.groupBy("event_date", "evid").agg(
        F.count("*").alias("events"), F.countDistinct("mid").alias("devices")
    )


def top_clicked_items(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` most clicked items of each day."""
    raw = read_table(spark, folder, "event_logs").where(
        (F.col("evid") == "clickItem") & F.col("itemid").isNotNull()
    )
    clicks = E.valid_events(raw, ["itemid"]).groupBy("event_date", "itemid").agg(F.count("*").alias("clicks"))
    ranked = top_n_per_group(clicks, ["event_date"], [F.desc("clicks"), F.asc("itemid")], top)
    return ranked.select("event_date", F.col("rank").cast("int").alias("rank"), "itemid", "clicks")


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves from each page to each next page."""
    raw = read_table(spark, folder, "event_logs").where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
    return E.valid_events(raw, ["pgid", "npgid"]).groupBy("pgid", "npgid").agg(F.count("*").alias("moves"))


def parse_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed behaviour events straight from the intake's raw log bodies."""
    return E.events_from_log_lines(read_table(spark, folder, "log_lines"))


def funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-in users per day who clicked an item, then also carted, then also ordered.

    A user reaches a step on a day when they did it and every earlier step that
    day: ``clicked`` counts users with a ``clickItem`` event, ``carted`` those
    of them with an ``addCart`` event, ``ordered`` those of them with a kept
    order created that day. Step flags of events and orders are stacked and
    folded per (day, user) in one aggregate, so no join is needed.
    """
    from shoplens.operators import orders as O

    ev = (
        E.valid_events(read_table(spark, folder, "event_logs"), ["uid", "evid"], dedupe=False)
        .where(F.col("uid").isNotNull() & F.col("evid").isin("clickItem", "addCart"))
        .select(
            F.col("event_date").alias("day"),
            "uid",
            (F.col("evid") == "clickItem").alias("click"),
            (F.col("evid") == "addCart").alias("cart"),
            F.lit(False).alias("order"),
        )
    )
    od = (
        O.kept_orders(read_table(spark, folder, "order_info"), ["user_id", "create_date"])
        .where(F.col("user_id").isNotNull())
        .select(
            F.col("create_date").alias("day"),
            F.col("user_id").alias("uid"),
            F.lit(False).alias("click"),
            F.lit(False).alias("cart"),
            F.lit(True).alias("order"),
        )
    )
    per_user = ev.unionByName(od).groupBy("day", "uid").agg(
        F.bool_or("click").alias("c"), F.bool_or("cart").alias("a"), F.bool_or("order").alias("o")
    )
    return per_user.groupBy("day").agg(
        F.count_if(F.col("c")).alias("clicked"),
        F.count_if(F.col("c") & F.col("a")).alias("carted"),
        F.count_if(F.col("c") & F.col("a") & F.col("o")).alias("ordered"),
    )


def product_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Users who clicked each product, and how many of them bought it at the time of their first click or later."""
    from shoplens.functions.timecols import order_millis
    from shoplens.operators import orders as O

    clicks = E.valid_events(read_table(spark, folder, "event_logs"), ["uid", "evid", "itemid"], dedupe=False)
    clicks = clicks.where((F.col("evid") == "clickItem") & F.col("uid").isNotNull() & F.col("itemid").isNotNull())
    viewed = clicks.groupBy("uid", F.col("itemid").cast("string").alias("sku_id")).agg(F.min("ts").alias("first_click"))
    kept = O.kept_orders(read_table(spark, folder, "order_info"), ["user_id", "create_time"]).where(F.col("user_id").isNotNull())
    lines = read_table(spark, folder, "order_detail").select("order_id", "sku_id")
    # Whether any purchase follows the first click depends on the last purchase alone.
    bought = lines.join(kept.select(F.col("id").alias("order_id"), F.col("user_id").alias("uid"), order_millis(F.col("create_time")).alias("at")), "order_id")
    bought = bought.groupBy("uid", "sku_id").agg(F.max("at").alias("last_bought"))
    per_sku = viewed.join(bought, ["uid", "sku_id"], "left").groupBy("sku_id").agg(
        F.count("*").alias("viewers"), F.count_if(F.col("last_bought") >= F.col("first_click")).alias("buyers")
    )
    return per_sku.select("*", (F.col("buyers") / F.col("viewers")).alias("rate"))
