"""Column expressions on small hand-built rows, odd values included (made up for the tests)."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from shoplens.functions.masking import mask_phone
from shoplens.functions.money import is_amount_ok, to_amount
from shoplens.functions.text import tokens
from shoplens.functions.timecols import is_order_time, ms_to_date, ms_to_hour, order_date, order_hour
from shoplens.operators.changes import decode_entries, order_inserts, table_matches
from shoplens.sources.sinks import sink_projection


def test_time_cuts_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(0,), (1709856000000 - 1,), (1709856000000,)], "ts long")
        rows = df.select(ms_to_date(F.col("ts")).alias("d"), ms_to_hour(F.col("ts")).alias("h")).collect()
        assert [(r.d, r.h) for r in rows] == [
            (datetime.date(1970, 1, 1), "00"),
            (datetime.date(2024, 3, 7), "23"),
            (datetime.date(2024, 3, 8), "00"),
        ]
        shanghai = df.select(ms_to_date(F.col("ts"), "Asia/Shanghai"), ms_to_hour(F.col("ts"), "Asia/Shanghai")).collect()
        assert tuple(shanghai[2]) == (datetime.date(2024, 3, 8), "08")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_order_time_shape_and_cuts(spark):
    values = ["2024-03-08 09:05:01", "2024-03-08", None, "2024-02-30 10:00:00", "2024-03-08 24:00:00",
              " 2024-03-08 09:05:01", "2024-03-08T09:05:01"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(is_order_time(F.col("t")).alias("ok"), order_date(F.col("t")).alias("d"),
                     order_hour(F.col("t")).alias("h")).collect()
    assert [bool(r.ok) for r in rows] == [True, False, False, False, False, False, False]
    assert (rows[0].d, rows[0].h) == (datetime.date(2024, 3, 8), "09")


def test_amounts(spark):
    values = ["19.90", " 19.90 ", "n/a", None, "-3", "1e3", ""]
    df = spark.createDataFrame([(v,) for v in values], "a string")
    rows = df.select(is_amount_ok(F.col("a")).alias("ok"), to_amount(F.col("a")).alias("v")).collect()
    assert [r.ok for r in rows] == [True, True, False, True, True, False, False]
    assert str(rows[1].v) == "19.90"


def test_mask_keeps_four_characters(spark):
    df = spark.createDataFrame([("13912345678",), ("12",), (None,), ("+86 139 0000 1111",)], "t string")
    assert [r[0] for r in df.select(mask_phone(F.col("t"))).collect()] == [
        "1391********", "12********", None, "+86 ********",
    ]


def test_tokens_split_han_characters_and_words(spark):
    df = spark.createDataFrame([("足球、Basketball and 乒乓球",), (None,), ("",), ("Red-PHONE x2",)], "t string")
    assert [r[0] for r in df.select(tokens(F.col("t"))).collect()] == [
        ["足", "球", "basketball", "and", "乒", "乓", "球"], [], [], ["red", "phone", "x2"],
    ]


def test_subscription_pattern_and_entry_decoding(spark):
    df = spark.createDataFrame([("shop", "order_info"), ("shop", "order_detail"), ("Shop", "order_info")],
                               "db_name string, table_name string")
    got = [r[0] for r in df.select(table_matches(F.col("db_name"), F.col("table_name"), r"shop\.order_.*")).collect()]
    assert got == [True, True, False]
    text = spark.createDataFrame(
        [('{"seq":1,"exec_ms":5,"entry_type":"ROWDATA","db_name":"shop","table_name":"order_info",'
          '"event_type":"INSERT","rows":[{"after":[{"name":"id","value":"7"}]}]}',),
         ("not json",)], "value string")
    entries = decode_entries(text)
    assert [r.decoded for r in entries.collect()] == [True, False]
    images = order_inserts(entries.where("decoded"), subscription=r"shop\.order_info").collect()
    assert [(r.seq, r.row_index) for r in images] == [(1, 0)]


def test_sink_projection_upper_cases(spark):
    df = spark.createDataFrame([("m", 1)], "mid string, ts long")
    assert sink_projection(df, ["ts", "mid"]).columns == ["TS", "MID"]


def test_launch_and_order_messages_round_trip(spark, sf001):
    import os

    from shoplens.operators.launches import launches_from_messages
    from shoplens.operators.orders import orders_from_messages

    for name, bind in (("startup_logs", launches_from_messages), ("order_info", orders_from_messages)):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        body = [c for c in table.columns if c != "msg_offset"]
        messages = table.select("msg_offset", F.to_json(F.struct(*body)).alias("value"))
        back = bind(messages)
        assert back.columns == table.columns
        assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
