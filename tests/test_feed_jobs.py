"""Order mirror, coupon alerts, publishing and refused messages on small made-up inputs."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators.sessions import sessions_per_day
from shoplens.plans import jobs
from shoplens.schemas import CHANGE_ENTRIES, EVENT_LOGS, LOG_LINES
from shoplens.streaming import coupons, mirror, publish


def entry(seq, event, *images, db="shop", table="order_info", kind="ROWDATA"):
    rows = [([(k, v) for k, v in image.items()],) for image in images]
    return (seq, 0, kind, db, table, event, rows)


def add_file(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


FEED = [
    [entry(1, "INSERT", {"id": "1", "consignee": "a", "consignee_tel": "13812345678"}, {"id": "2", "order_status": "1001"}),
     entry(2, "INSERT", {"id": "3"}), entry(3, "DELETE", {"id": "3"})],
    [entry(4, "UPDATE", {"id": "1", "order_status": "1002", "consignee_tel": "12"}), entry(5, "DELETE", {"id": "2"}),
     entry(6, "update", {"id": "1", "order_status": "9"}), entry(7, "UPDATE", {"id": "9"})],
    [entry(8, "INSERT", {"id": "3", "consignee": "again"}), entry(9, "INSERT", {"id": "5"}, db="shop_archive"),
     entry(10, "UPDATE", {"id": "9", "order_status": "1"}, {"id": "9", "order_status": "2"})],
]
MIRROR = {("1", None, "12********", "1002", 4), ("3", "again", None, None, 8), ("9", None, None, "2", 10)}


def mirrored(spark, root):
    rows = mirror.read_mirror(spark, root).select("id", "consignee", "consignee_tel", "order_status", "seq").collect()
    assert len({r.id for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


def test_mirror_follows_updates_and_deletes_over_several_runs(spark, scratch):
    for batch in FEED:
        add_file(spark, scratch, "change_entries", batch, CHANGE_ENTRIES)
        mirror.run_order_mirror(spark, scratch, f"{scratch}/store")
    assert mirrored(spark, f"{scratch}/store") == MIRROR


def test_mirror_is_the_same_after_repeats(spark, scratch):
    batches = [spark.createDataFrame(b, CHANGE_ENTRIES) for b in FEED]
    for k in (0, 0, 1, 2, 2):
        mirror.process_changes(batches[k], k, scratch)
    assert mirrored(spark, scratch) == MIRROR


def test_stop_while_writing_a_batch_loses_nothing(spark, scratch):
    batches = [spark.createDataFrame(b, CHANGE_ENTRIES) for b in FEED]
    mirror.process_changes(batches[0], 0, scratch)
    os.makedirs(f"{scratch}/order_changes/_temporary/0/batch_id=1")  # what a stopped write leaves
    assert {r[0] for r in mirrored(spark, scratch)} == {"1", "2"}
    mirror.process_changes(batches[1], 1, scratch)
    mirror.process_changes(batches[2], 2, scratch)
    assert mirrored(spark, scratch) == MIRROR


def coupon(offset, mid, uid, minute, evid="coupon"):
    row = {"msg_offset": offset, "mid": mid, "uid": uid, "evid": evid, "ts": None if minute is None else minute * 60_000}
    return tuple(row.get(f.name) for f in EVENT_LOGS)


def test_coupon_alerts_do_not_depend_on_arrival(spark, scratch):
    day = 1440
    rows = [coupon(1, "m", "a", day - 5), coupon(2, "m", "b", day + 3), coupon(3, "m", "c", day + 20), coupon(3, "m", "c", day + 20),
            coupon(4, "m", "a", day + 21), coupon(5, "m", None, day), coupon(6, "m", "d", None), coupon(7, "n", "a", day),
            coupon(8, "m", "e", day, "addCart"), coupon(9, "n", "b", day + 60), coupon(10, "n", "c", day + 30)]
    # The last window starts after the first coupon, so it holds one fewer.
    expected = {("m", (day + start) * 60_000, 3, n) for start, n in ((-30, 4), (-20, 4), (-10, 4), (0, 3))}
    for k, order in enumerate((rows, rows[::-1], rows[1::2] + rows[::2])):
        folder = f"{scratch}/{k}"
        for part in (order[:4], order[4:5], order[5:]):
            add_file(spark, folder, "event_logs", part, EVENT_LOGS)
            coupons.run_coupon_alerts(spark, folder, f"{folder}/store", 3)
        assert {tuple(r) for r in coupons.read_alerts(spark, f"{folder}/store").collect()} == expected


LOGS = [
    (1, 50, '{"type":"startup","mid":"m","ts":7}'), (2, 51, '{"type":"event","n":{"a":[1]}}'), (3, 52, "{'type':'startup'}"),
    (4, 53, '{"type":"startup","mid":null}'), (5, 54, '{"type":"startup"}'), (6, 55, '{"type":"Startup"}'), (7, 56, '{"a":1} x'),
]
TIME = "2024-03-08 10:00:00"
ORDERS = [
    entry(1, "INSERT", {"id": "1", "create_time": TIME, "total_amount": " 1.50 "}, {"id": "2", "create_time": None}),
    entry(2, "INSERT", {"id": "3", "create_time": TIME, "total_amount": "n/a"}, {"id": "4", "create_time": TIME}),
    entry(3, "UPDATE", {"id": "5"}),
]


@pytest.fixture
def messages(spark, scratch):
    add_file(spark, scratch, "log_lines", LOGS, LOG_LINES)
    add_file(spark, scratch, "change_entries", ORDERS, CHANGE_ENTRIES)
    return scratch


def test_every_message_goes_to_one_topic(spark, messages):
    sent = {(r.source, r.source_id, r.row_index): (r.topic, json.loads(r.value)) for r in jobs.publish_topics(spark, messages).collect()}
    assert sent == {
        ("log_lines", 1, 0): ("startup", {"type": "startup", "mid": "m", "ts": 50}),
        ("log_lines", 2, 0): ("event", {"type": "event", "n": {"a": [1]}, "ts": 51}),
        ("log_lines", 4, 0): ("startup", {"type": "startup", "mid": None, "ts": 53}),
        ("log_lines", 5, 0): ("startup", {"type": "startup", "ts": 54}),
        ("log_lines", 6, 0): ("event", {"type": "Startup", "ts": 55}),
        ("change_entries", 1, 0): ("order_info", {"id": "1", "create_time": TIME, "total_amount": " 1.50 "}),
        ("change_entries", 1, 1): ("order_info", {"id": "2"}),
        ("change_entries", 2, 0): ("order_info", {"id": "3", "create_time": TIME, "total_amount": "n/a"}),
        ("change_entries", 2, 1): ("order_info", {"id": "4", "create_time": TIME}),
    }


def test_a_batch_that_failed_to_send_is_sent_again(spark, messages, monkeypatch):
    sent = []

    def broker(df, servers):
        if not sent:
            sent.append(None)
            raise ConnectionError("made up for the test")
        sent.extend((r.topic, r.value) for r in df.collect())

    monkeypatch.setattr(publish, "publish_kafka", broker)
    with pytest.raises(Exception):
        publish.run_publish(spark, messages, f"{messages}/store", "broker:1")
    publish.run_publish(spark, messages, f"{messages}/store", "broker:1")
    assert len(sent) == 10 and publish.read_sent(spark, f"{messages}/store").count() == 9


def test_refused_messages_keep_their_text(spark, messages):
    found = {(r.source, r.source_id, r.row_index): (r.reason, r.message) for r in jobs.rejected_messages(spark, messages).collect()}
    orders = {k: (reason, json.loads(text)) for k, (reason, text) in found.items() if k[0] == "change_entries"}
    assert {k: v for k, v in found.items() if k[0] == "log_lines"} == {
        ("log_lines", 3, 0): ("not_json_object", LOGS[2][2]), ("log_lines", 7, 0): ("not_json_object", LOGS[6][2]),
        ("log_lines", 4, 0): ("missing_mid", LOGS[3][2]), ("log_lines", 5, 0): ("missing_mid", LOGS[4][2]),
    }
    assert orders == {
        ("change_entries", 1, 1): ("bad_create_time", {"id": "2"}),
        ("change_entries", 2, 0): ("bad_amount", {"id": "3", "create_time": TIME, "total_amount": "n/a"}),
    }


def test_sessions_that_span_hours(spark):
    minutes = [0, 20, 45, 70, 95, 125, 156, 156, 300, 358, 362]
    rows = spark.createDataFrame([("m", m * 60_000) for m in minutes], "mid string, ts long").withColumn("log_date", F.lit("d"))
    found = sessions_per_day(rows, 30 * 60_000).collect()
    # 0-125 without a silence of over 30 minutes, then 156, 300 and 358-362.
    assert [tuple(r) for r in found] == [("m", "d", 4, 11, 125 * 60_000)]
