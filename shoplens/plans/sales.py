"""Sales: order lines with buyer and product attributes, and their breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timecols import order_millis
from shoplens.operators import launches as L
from shoplens.operators import orders as O
from shoplens.operators import sales as S
from shoplens.operators.attribution import with_last_launch_channel
from shoplens.operators.joins import broadcast_if_small
from shoplens.operators.ranking import first_per_key, top_n_per_group
from shoplens.sources.tables import read_table

DEFAULT_DAY = "2024-03-08"
DEFAULT_KEYWORD = "red phone"
BANDS = ["<20", "20-29", ">=30"]
# Number of map colour bands and units per band.
PROVINCE_BANDS = 6
UNITS_PER_BAND = 100


def _kept(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return O.kept_orders(read_table(spark, folder, "order_info"), columns)


def _lines(spark: SparkSession, folder: str, users: bool = False, skus: bool = False) -> DataFrame:
    return S.sale_lines(
        read_table(spark, folder, "order_detail"),
        _kept(spark, folder, ["user_id", "province_id", "create_date"]),
        read_table(spark, folder, "user_info") if users else None,
        read_table(spark, folder, "sku_info") if skus else None,
    )


def sale_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sold order line with order, buyer and product attributes."""
    lines = _lines(spark, folder, users=True, skus=True)
    return lines.select(
        "order_detail_id",
        "order_id",
        "user_id",
        "sku_id",
        "user_gender",
        "user_age",
        "user_level",
        F.col("order_price").alias("sku_price"),
        "sku_name",
        F.col("p_tm_id").alias("sku_tm_id"),
        "dt",
        "sku_num",
        S.line_amount().alias("order_amount"),
        "province_id",
    )


def _matches(spark: SparkSession, folder: str, d: str, keyword: str) -> DataFrame:
    """The day's matching lines with their buyers; both filters come before any join."""
    kept = _kept(spark, folder, ["user_id", "province_id", "create_date"]).where(F.col("create_date") == F.lit(d).cast("date"))
    details = S.keyword_lines(read_table(spark, folder, "order_detail"), keyword)
    return S.sale_lines(details, kept, read_table(spark, folder, "user_info"))


def sale_detail_search(
    spark: SparkSession,
    folder: str,
    d: str = DEFAULT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    offset: int = 0,
    size: int = 20,
) -> DataFrame:
    """One page of a day's keyword-matched lines, ordered by line id, with the total."""
    from pyspark.sql import Window

    matched = _matches(spark, folder, d, keyword).select(
        "order_detail_id", "sku_name", "user_gender", "user_age", "sku_num"
    )
    page = matched.orderBy("order_detail_id").offset(offset).limit(size)
    ranked = page.select(
        (F.row_number().over(Window.orderBy("order_detail_id")) + F.lit(offset)).cast("long").alias("position"),
        "order_detail_id", "sku_name", "user_gender", "user_age", "sku_num",
        F.lit(None).cast("long").alias("total"),
    )
    total = matched.agg(F.count("*").alias("total")).select(
        *[F.lit(None).cast(ranked.schema[c].dataType).alias(c) for c in ranked.columns if c != "total"], "total"
    )
    # At most size + 1 rows: the page and the one-row total, so one task spreads the total.
    stacked = ranked.unionByName(total)
    return stacked.withColumn("total", F.max("total").over(Window.partitionBy())).where(
        F.col("position").isNotNull()
    )


def age_band_share(
    spark: SparkSession, folder: str, d: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Three buyer age bands of a day's matched lines, with their percentage shares."""
    matched = _matches(spark, folder, d, keyword)
    band = S.age_band()
    counts = matched.agg(*[F.count_if(band == F.lit(b)).alias(f"b{i}") for i, b in enumerate(BANDS)])
    rows = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"b{i}").alias("lines")) for i, b in enumerate(BANDS)])
        ).alias("r"),
        (F.col("b0") + F.col("b1") + F.col("b2")).alias("all_lines"),
    )
    return rows.select(
        "r.band",
        "r.lines",
        F.when(F.col("all_lines") > 0, F.col("r.lines") * F.lit(100.0) / F.col("all_lines")).alias("share_pct"),
    )


def gender_share(
    spark: SparkSession, folder: str, d: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Lines of a day's matches per buyer gender code (as stored), with shares."""
    from pyspark.sql import Window

    matched = _matches(spark, folder, d, keyword).where(F.col("user_gender").isNotNull())
    counts = matched.groupBy("user_gender").agg(F.count("*").alias("lines"))
    # A handful of gender codes: the share window runs over the aggregated rows only.
    total = F.sum("lines").over(Window.partitionBy())
    return counts.select("user_gender", "lines", (F.col("lines") * F.lit(100.0) / total).alias("share_pct"))


def user_sku_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Units, distinct orders and amount per buyer, product and day, with attributes.

    Lines are aggregated before the buyer and product joins, so the joins see
    one row per group rather than one per line.
    """
    lines = _lines(spark, folder)
    agg = lines.groupBy("user_id", "sku_id", "dt").agg(
        F.sum("sku_num").alias("sku_num"),
        F.countDistinct("order_id").alias("order_count"),
        F.sum(S.line_amount()).cast("decimal(38,2)").alias("order_amount"),
    )
    users = read_table(spark, folder, "user_info").select("user_id", "user_gender", "user_age", "user_level")
    skus = S.products(
        read_table(spark, folder, "sku_info").select(
            "sku_id",
            "spu_id",
            "sku_name",
            F.col("tm_id").alias("sku_tm_id"),
            *[F.col(f"category{i}_{k}").alias(f"sku_category{i}_{k}") for i in (1, 2, 3) for k in ("id", "name")],
        )
    )
    return (
        agg.join(users, "user_id", "left")
        .join(skus, "sku_id", "left")
        .select(
            "user_id",
            "sku_id",
            "dt",
            "user_gender",
            "user_age",
            "user_level",
            "spu_id",
            "sku_name",
            "sku_tm_id",
            *[f"sku_category{i}_{k}" for i in (1, 2, 3) for k in ("id", "name")],
            "sku_num",
            "order_count",
            "order_amount",
        )
    )


def sales_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per province over all days (all provinces listed), with a colour band."""
    units = _lines(spark, folder).groupBy("province_id").agg(F.sum("sku_num").alias("units"))
    provinces = read_table(spark, folder, "provinces").select("province_id", "name")
    joined = broadcast_if_small(provinces).join(units, "province_id", "left")
    u = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    band = F.least(F.floor(u / F.lit(UNITS_PER_BAND)), F.lit(PROVINCE_BANDS - 1)).cast("int")
    return joined.select("province_id", "name", u.alias("units"), band.alias("band"))


def gmv_by_province_day(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and value per province and creation day."""
    per = _kept(spark, folder, ["province_id", "total_amount", "create_date"]).groupBy("create_date", "province_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("gmv")
    )
    provinces = broadcast_if_small(read_table(spark, folder, "provinces").select("province_id", "name"))
    return per.join(provinces, "province_id", "left").select("create_date", "province_id", "name", "orders", "gmv")


def top_skus_by_day(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` products of each day by units sold, with catalogue names."""
    units = _lines(spark, folder).groupBy("dt", "sku_id").agg(F.sum("sku_num").alias("units"))
    ranked = top_n_per_group(units, ["dt"], [F.desc("units"), F.asc("sku_id")], top)
    names = S.products(read_table(spark, folder, "sku_info").select("sku_id", "sku_name"))
    return ranked.join(names, "sku_id", "left").select(
        "dt", F.col("rank").cast("int").alias("rank"), "sku_id", "sku_name", "units"
    )


def category_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Units, amount and lines per top-level product category and day."""
    lines = _lines(spark, folder, skus=True)
    return lines.groupBy("dt", F.col("p_category1_id").alias("category1_id")).agg(
        F.sum("sku_num").alias("units"),
        F.sum(S.line_amount()).cast("decimal(38,2)").alias("amount"),
        F.count("*").alias("lines"),
    )


def sale_detail_response(
    spark: SparkSession,
    folder: str,
    d: str = DEFAULT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    offset: int = 0,
    size: int = 20,
) -> DataFrame:
    """One row answering a sales search: total, age bands, gender shares and a page of lines.

    ``age_bands``, ``genders`` and ``detail`` are arrays (bands in their fixed
    order, genders by code, lines by position). All parts derive from one
    matched-lines plan, so its joins are planned (and their shuffles reused)
    once.
    """
    from pyspark.sql import Window

    from shoplens.operators.reports import single_row

    matched = _matches(spark, folder, d, keyword).select(
        "order_detail_id", "sku_name", "user_gender", "user_age", "sku_num"
    )
    band = S.age_band()
    counts = matched.agg(
        F.count("*").alias("total"),
        *[F.count_if(band == F.lit(b)).alias(f"b{i}") for i, b in enumerate(BANDS)],
    )
    banded = F.col("b0") + F.col("b1") + F.col("b2")
    totals = counts.select(
        "total",
        F.array(
            *[
                F.struct(
                    F.lit(b).alias("band"),
                    F.col(f"b{i}").alias("lines"),
                    F.when(banded > 0, F.col(f"b{i}") * F.lit(100.0) / banded).alias("share_pct"),
                )
                for i, b in enumerate(BANDS)
            ]
        ).alias("age_bands"),
    )
    per_gender = matched.where(F.col("user_gender").isNotNull()).groupBy("user_gender").agg(F.count("*").alias("lines"))
    genders = per_gender.agg(
        F.sum("lines").alias("n"), F.sort_array(F.collect_list(F.struct("user_gender", "lines"))).alias("g")
    ).select(
        F.transform(
            "g",
            lambda x: F.struct(
                x["user_gender"].alias("user_gender"),
                x["lines"].alias("lines"),
                (x["lines"] * F.lit(100.0) / F.col("n")).alias("share_pct"),
            ),
        ).alias("genders")
    )
    page = matched.orderBy("order_detail_id").offset(offset).limit(size)
    ranked = page.select(
        (F.row_number().over(Window.orderBy("order_detail_id")) + F.lit(offset)).cast("long").alias("position"),
        "order_detail_id", "sku_name", "user_gender", "user_age", "sku_num",
    )
    detail = ranked.agg(F.sort_array(F.collect_list(F.struct(*ranked.columns))).alias("detail"))
    return single_row(totals, genders, detail)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products sold in the same order, and how much more often than by chance.

    Orders with the same products are counted together before their pairs are formed, so a
    common basket is spread out once. An order's products are few, whatever the size of the tables.
    """
    kept = O.kept_orders(read_table(spark, folder, "order_info"), []).select(F.col("id").alias("order_id"))
    lines = read_table(spark, folder, "order_detail").select("order_id", "sku_id").join(kept, "order_id")
    baskets = (
        lines.groupBy("order_id").agg(F.array_sort(F.collect_set("sku_id")).alias("skus"))
        .groupBy("skus").agg(F.count("*").alias("orders"))
    )
    per_sku = baskets.select(F.explode("skus").alias("sku"), "orders").groupBy("sku").agg(F.sum("orders").alias("n"))
    pairs = (
        baskets.where(F.size("skus") > 1)
        .select("orders", "skus", F.posexplode("skus").alias("i", "sku_a"))
        .select("orders", "sku_a", F.explode(F.slice("skus", F.col("i") + 2, F.size("skus"))).alias("sku_b"))
        .groupBy("sku_a", "sku_b")
        .agg(F.sum("orders").alias("orders_together"))
    )
    total = baskets.agg(F.sum("orders")).scalar()
    together = pairs.join(per_sku.select(F.col("sku").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a").join(
        per_sku.select(F.col("sku").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b"
    )
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def net_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Units and value sold per day of the order, before and after finished refunds.

    A line gives back at most the units it sold; a line without a price counts as free.
    """
    kept = O.kept_orders(read_table(spark, folder, "order_info"), ["create_date"])
    returned = (
        read_table(spark, folder, "order_refunds").where(F.col("refund_status") == "done")
        .groupBy("order_detail_id").agg(F.sum("refund_num").alias("given_back"))
    )
    lines = (
        read_table(spark, folder, "order_detail")
        .select("order_detail_id", "order_id", "sku_num", F.coalesce("order_price", F.lit(0)).alias("price"))
        .join(kept.select(F.col("id").alias("order_id"), F.col("create_date").alias("dt")), "order_id")
        .join(returned, "order_detail_id", "left")
        .withColumn("back", F.least(F.coalesce("given_back", F.lit(0)), "sku_num"))
    )
    money = lambda units: F.sum((F.col("price") * F.col(units)).cast("decimal(28,2)")).cast("decimal(38,2)")
    sums = lines.groupBy("dt").agg(
        F.sum("sku_num").alias("units"),
        F.sum("back").alias("returned_units"),
        money("sku_num").alias("gross_amount"),
        money("back").alias("refund_amount"),
    )
    return sums.withColumn("net_amount", (F.col("gross_amount") - F.col("refund_amount")).cast("decimal(38,2)"))


def gmv_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and their value per day and channel through which the buyer last opened the app."""
    kept = O.kept_orders(
        read_table(spark, folder, "order_info"), ["user_id", "total_amount", "create_time", "create_date"]
    ).select("user_id", "total_amount", "create_date", order_millis(F.col("create_time")).alias("ordered_ms"))
    launches = L.valid_launches(read_table(spark, folder, "startup_logs"), dedupe=False)
    credited = with_last_launch_channel(kept, launches.select("uid", "ts", "msg_offset", "ch"))
    return credited.groupBy("create_date", "ch").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("gmv")
    )


def category_levels_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Units, orders and amount per day in total (level 0) and for each category of the three levels, in one pass."""
    ids = [f"category{i}_id" for i in (1, 2, 3)]
    lines = _lines(spark, folder, skus=True).select("dt", "order_id", "sku_num", S.line_amount().alias("amount"), *(F.col(f"p_{c}").alias(c) for c in ids))
    # An order's lines of one category are added up first: fewer rows are repeated for the levels.
    per_order = lines.groupBy("dt", "order_id", *ids).agg(F.sum("sku_num").alias("units"), F.sum("amount").alias("amount"))
    day = F.col("dt")
    sums = per_order.groupingSets([[day], *([day, F.col(c)] for c in ids)], day, *ids).agg(
        F.grouping_id().alias("left_out"), F.sum("units").alias("sku_num"), F.countDistinct("order_id").alias("order_count"),
        F.sum("amount").cast("decimal(38,2)").alias("order_amount"),
    )
    # Bits of left_out from the first id down to the last: 1 where the id takes no part.
    level = F.when(F.col("left_out") == 0b111, 0).when(F.col("left_out") == 0b011, 1).when(F.col("left_out") == 0b101, 2).otherwise(3)
    return sums.select("dt", level.alias("level"), F.coalesce(*ids).alias("category_id"), "sku_num", "order_count", "order_amount")


def buyer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per registered user: orders, money spent, favourite top category, and use of the app."""
    kept = _kept(spark, folder, ["user_id", "total_amount", "create_date"]).where(F.col("user_id").isNotNull())
    bought = kept.groupBy("user_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("spent"), F.max("create_date").alias("last_order_date")
    )
    units = _lines(spark, folder, skus=True).where(F.col("user_id").isNotNull() & F.col("p_category1_id").isNotNull())
    units = units.groupBy("user_id", F.col("p_category1_id").alias("top_category1_id")).agg((-F.sum("sku_num")).alias("order"))
    favourite = first_per_key(units, ["user_id"], ["order", "top_category1_id"]).drop("order")
    launches = L.valid_launches(read_table(spark, folder, "startup_logs")).where(F.col("uid").isNotNull())
    used = launches.groupBy(F.col("uid").alias("user_id"), "mid").agg(F.count("*").alias("n"), F.max("ts").alias("ts")).groupBy("user_id").agg(
        F.sum("n").alias("launches"), F.count("*").alias("devices"), F.max("ts").alias("last_launch_ts")
    )
    users = read_table(spark, folder, "user_info").select("user_id")
    none = F.lit(0).cast("long")
    return users.join(bought, "user_id", "left").join(favourite, "user_id", "left").join(used, "user_id", "left").select(
        "user_id", F.coalesce("orders", none).alias("orders"), F.coalesce("spent", F.lit(0)).cast("decimal(38,2)").alias("spent"),
        "last_order_date", "top_category1_id", F.coalesce("launches", none).alias("launches"), F.coalesce("devices", none).alias("devices"), "last_launch_ts",
    )
