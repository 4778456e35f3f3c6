"""A device holding a third of all launches (made-up rows): exact results, split work."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from shoplens.operators import launches as L
from shoplens.schemas import STARTUP_LOGS

DAY = 1709856000000


def _skewed(spark, scratch):
    n = 30_000
    rows = spark.range(n).select(
        F.col("id").alias("msg_offset"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("m"), (F.col("id") % 997).cast("string"))).alias("mid"),
        F.lit("u").alias("uid"), F.lit("shop").alias("appid"), F.lit("anda").alias("area"), F.lit("ios").alias("os"),
        F.lit("store").alias("ch"), F.lit("startup").alias("type"), F.lit("1.2.0").alias("vs"),
        (F.lit(DAY) + (F.col("id") * 7919) % 172_800_000).alias("ts"),
    )
    path = os.path.join(scratch, "skewed.parquet")
    rows.repartition(8).write.parquet(path)
    return spark.read.schema(STARTUP_LOGS).parquet(path)


def test_hot_device_is_split_off_the_anti_join_and_results_are_exact(spark, scratch):
    from shoplens.operators.joins import hot_keys

    launches = _skewed(spark, scratch)
    valid = L.valid_launches(launches)
    history = valid.where(F.col("msg_offset") % 2 == 0)
    batch = valid.where(F.col("msg_offset") % 2 == 1)
    assert {k[0] for k in hot_keys(batch, ["mid", "log_date"])} == {"hot"}
    kept = L.exclude_seen_by_day(batch, L.seen_devices(history))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        kept.explain(mode="formatted")
    assert "BroadcastHashJoin LeftAnti" in buf.getvalue()
    got = len(kept.collect())
    rows = [tuple(r) for r in valid.select("msg_offset", "mid", "log_date").collect()]
    seen = {(m, d) for o, m, d in rows if o % 2 == 0}
    assert got == sum(1 for o, m, d in rows if o % 2 == 1 and (m, d) not in seen)
    as_of = L.exclude_seen_as_of(batch, L.seen_devices(history), "2024-03-08").count()
    seen_day = {m for o, m, d in rows if o % 2 == 0 and d.isoformat() == "2024-03-08"}
    assert as_of == sum(1 for o, m, d in rows if o % 2 == 1 and m not in seen_day)


def test_hot_buyer_sale_lines_are_exact(spark):
    from shoplens.operators.sales import sale_lines

    # made-up orders: buyer "b0" places a third of all orders, order "o0" holds many lines
    orders = spark.createDataFrame(
        [(f"o{i}", "b0" if i % 3 == 0 else f"b{i % 11}", "110000", None) for i in range(300)],
        "id string, user_id string, province_id string, create_date date",
    )
    lines = spark.createDataFrame(
        [(f"d{j}", "o0" if j % 3 == 0 else f"o{j % 300}", "s1", "x", None, 1) for j in range(900)]
        + [("dx", "missing", "s1", "x", None, 1)],
        "order_detail_id string, order_id string, sku_id string, sku_name string, order_price decimal(18,2), sku_num bigint",
    )
    users = spark.createDataFrame([(f"b{i}", "F", 20 + i, 1) for i in range(11)],
                                  "user_id string, user_gender string, user_age int, user_level int")
    got = sale_lines(lines, orders, users).select("order_detail_id", "user_id", "user_age").collect()
    plain = (lines.join(orders.withColumnRenamed("id", "order_id"), "order_id").join(users, "user_id", "left")
             .select("order_detail_id", "user_id", "user_age").collect())
    assert sorted(map(tuple, got)) == sorted(map(tuple, plain)) and len(got) == 900


def test_joins_split_hot_keys_in_one_pass(spark, scratch):
    from shoplens.operators.joins import join_hot_split

    # made-up rows: a third has the same key, some keys are null
    spark.range(9000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 <> 1 THEN concat('k', id % 700) END AS k", "map('a', id) AS m"
    ).write.parquet(f"{scratch}/big")
    big = spark.read.parquet(f"{scratch}/big")
    small = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2", 3), ("none", 4)], "k string, v int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for how in ("inner", "left", "left_semi", "left_anti"):
            joined = join_hot_split(big, small, ["k"], how)
            assert joined.columns == big.join(small, ["k"], how).columns
            assert sorted(r.id for r in joined.collect()) == sorted(r.id for r in big.join(small, ["k"], how).collect())
        spread = join_hot_split(big, small, ["k"], "left").where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
        assert len(spread) > 1
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            join_hot_split(big, small, ["k"], "left").explain(mode="formatted")
        assert buf.getvalue().count("/big]") == 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_hot_device_first_launch_is_exact(spark, scratch):
    launches = _skewed(spark, scratch)
    got = {(r.mid, r.log_date.isoformat()): r.ts for r in L.dau_rows(launches).collect()}
    rows = launches.select("mid", "ts").collect()
    want = {}
    import datetime

    for r in rows:
        day = datetime.datetime.fromtimestamp(r.ts / 1000, tz=datetime.timezone.utc).date().isoformat()
        key = (r.mid, day)
        want[key] = min(want.get(key, r.ts), r.ts)
    assert got == want
