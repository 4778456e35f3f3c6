"""Late launches, counted devices, line-order joins and row history over several micro-batches.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from shoplens.functions.timecols import ms_to_date
from shoplens.operators import log_fields
from shoplens.schemas import CHANGE_ENTRIES, ORDER_DETAIL, ORDER_INFO, STARTUP_LOGS
from shoplens.streaming import closing, details, history, seen
from shoplens.streaming.runner import AVAILABLE, finish

DAY = 1709856000000  # 2024-03-08 00:00 UTC in ms
H = 3_600_000


def add_file(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema(schema).parquet(path)


def launch(offset, mid, ts):
    return (offset, mid, "u", "shop", "a", "ios", "c", "startup", "1", ts)


def test_only_days_with_late_launches_are_corrected(spark, scratch):
    store = closing.ClosedDays(f"{scratch}/store")
    arrivals = spark.createDataFrame(
        [(1, DAY + H), (2, DAY + 25 * H - 1), (3, DAY + 25 * H), (4, DAY + 30 * H), (5, DAY + 40 * H), (7, DAY + 99 * H)],
        "msg_offset long, arrived_ms long",
    )
    batches = [
        [launch(1, "a", DAY + H), launch(2, "b", DAY + 23 * H), launch(8, "x", DAY - H), launch(9, None, DAY)],
        [launch(3, "b", DAY + 2 * H), launch(4, "c", DAY + 3 * H), launch(4, "c", DAY + 3 * H), launch(5, "a", DAY + 26 * H)],
        [launch(4, "c", DAY + 3 * H), launch(6, "d", DAY + H), launch(7, "e", DAY + 24 * H)],
    ]
    for rows in batches:
        launches = add_file(spark, f"{scratch}/in", rows, STARTUP_LOGS)
        finish(closing.start_closing(spark, launches, store, 60, arrivals, AVAILABLE))
    days = {r.log_date.day: tuple(r)[1:] for r in closing.read_closed_days(spark, store).collect()}
    # d has no known arrival, so it isn't late, and counts in both figures of the 8th.
    assert days == {7: (1, 0, 1), 8: (3, 2, 4), 9: (1, 1, 2)}
    assert sorted(r.msg_offset for r in store.late.read(spark).collect()) == [3, 4, 7]
    assert sorted(d for d in os.listdir(store.corrections) if "=" in d) == ["log_date=2024-03-08", "log_date=2024-03-09"]


def test_devices_whose_row_was_lost_are_found_and_restored(spark, scratch, monkeypatch):
    root = f"{scratch}/store"
    launches = add_file(spark, f"{scratch}/in", [launch(1, "a", DAY), launch(2, "b", DAY), launch(3, "a", DAY + 30 * H)], STARTUP_LOGS)
    finish(seen.start_counted_devices(spark, launches, root, AVAILABLE))
    launches = add_file(spark, f"{scratch}/in", [launch(4, "a", DAY + 1), launch(5, "c", DAY)], STARTUP_LOGS)
    finish(seen.start_counted_devices(spark, launches, root, AVAILABLE))
    assert {tuple(r)[1:] for r in seen.audit_days(spark, root).collect()} == {(3, 3, 0, 0), (1, 1, 0, 0)}
    # The second batch's rows are lost, and a row that no stream counted appears.
    table = seen.counted_devices(root)
    day = datetime.date(2024, 3, 8)
    table.append(spark.createDataFrame([("z", day)], seen.COUNTED), 1)
    assert {tuple(r) for r in seen.audit_days(spark, root).where("missing > 0").collect()} == {(day, 3, 3, 1, 1)}
    assert [tuple(r) for r in seen.missing_devices(spark, root).collect()] == [(day, "c")]
    seen.restore_missing(spark, root)
    assert seen.missing_devices(spark, root).count() == 0


def order(offset, oid, user, status="1001", at="2024-03-08 10:00:00"):
    row = {"msg_offset": offset, "id": oid, "user_id": user, "order_status": status, "create_time": at, "total_amount": "1"}
    return tuple(row.get(f.name) for f in ORDER_INFO)


def line(lid, oid):
    return (lid, oid, "s", "n", None, 2, "t")


def test_lines_find_their_orders_before_and_after(spark, scratch):
    root = f"{scratch}/store"
    batches = [
        ([line("l1", "o1"), line("l2", "o2")], [order(1, "o2", "u2"), order(2, "o3", "u3")]),
        ([line("l3", "o3"), line("l4", "none")], [order(3, "o1", "u1"), order(4, "o9", "u9"), order(5, "none", "u", at="2024-03-08")]),
        ([line("l5", "o2")], [order(6, "o2", "u2", "1005")]),
    ]
    for k, (lines, orders) in enumerate(batches):
        streams = [add_file(spark, f"{scratch}/{n}", rows, schema) for n, rows, schema in (("l", lines, ORDER_DETAIL), ("o", orders, ORDER_INFO))]
        finish(*details.start_details(spark, *streams, root, AVAILABLE))
        if k == 0:
            assert {r.order_detail_id: r.matched for r in details.read_details(spark, root).collect()} == {"l1": False, "l2": True}
            assert [r.order_detail_id for r in details.read_details(spark, root, "1 hour").collect()] == ["l2"]
    found = {r.order_detail_id: (r.user_id, r.order_status, r.matched) for r in details.read_details(spark, root).collect()}
    assert found == {"l1": ("u1", "1001", True), "l2": ("u2", "1005", True), "l3": ("u3", "1001", True), "l4": (None, None, False),
                     "l5": ("u2", "1005", True)}


def entry(seq, event, *images, table="user_info"):
    return (seq, seq * 10, "ROWDATA", "shop", table, event, [([*image],) for image in images])


def test_versions_end_where_the_next_change_begins(spark, scratch):
    batches = [
        [entry(1, "INSERT", [("id", "1"), ("a", "x"), ("consignee_tel", "13812345678")], [("a", "no id")]), entry(4, "UPDATE", [("id", "1"), ("a", None)])],
        [entry(2, "UPDATE", [("id", "1"), ("a", "old"), ("a", "y"), (None, "?")]), entry(3, "INSERT", [("id", "1")], table="cart_info")],
        [entry(5, "DELETE", [("id", "1")]), entry(6, "INSERT", [("id", "1")], [("id", "1"), ("a", "z")])],
    ]
    for rows in batches:
        finish(history.start_history(spark, add_file(spark, f"{scratch}/in", rows, CHANGE_ENTRIES), f"{scratch}/store", trigger=AVAILABLE))
    found = {(r.seq, r.row_index): (r.table_name, r.valid_to, r["values"]) for r in history.read_history(spark, f"{scratch}/store").collect()}
    assert found == {
        (1, 0): ("user_info", 20, {"id": "1", "a": "x", "consignee_tel": "1381********"}), (2, 0): ("user_info", 40, {"id": "1", "a": "y"}),
        (3, 0): ("cart_info", None, {"id": "1"}), (4, 0): ("user_info", 50, {"id": "1", "a": None}),
        (6, 0): ("user_info", 60, {"id": "1"}), (6, 1): ("user_info", None, {"id": "1", "a": "z"}),
    }
    at = lambda ms: {(r.table_name, r["values"].get("a")) for r in history.read_as_of(spark, f"{scratch}/store", ms).collect()}
    assert at(25) == {("user_info", "y")} and at(55) == {("cart_info", None)} and at(5) == set()


BODIES = [
    (0, '{"type":"startup","ts":"text","ext":{"battery":3,"on":true,"deep":{"x":null,"y":[{"z":1}]}}}'), (0, '{"a":1,"a":"s","ext":"flat"}'),
    (0, "{'a':1}"), (0, '{"a":NaN}'), (0, '{"a":1} x'), (0, "[1]"), (0, ""), (0, None), (1, '{"ext":{"battery":1.5},"new":1e300}'), (2, '{"ext":{"battery":"3"}}'),
]


def test_fields_and_types_are_marked_when_they_appear(spark):
    rows = spark.createDataFrame([(DAY + d * 24 * H, b) for d, b in BODIES], "ms long, body string").select(ms_to_date(F.col("ms")).alias("log_date"), "body")
    found = {(r.log_date.day - 8, r.field, r.type): (r.logs, r.change) for r in log_fields.with_changes(log_fields.daily_fields(rows)).collect()}
    first = {("type", "string"): 1, ("ts", "number"): 2, ("ext", "object"): 1, ("ext.battery", "number"): 1, ("ext.on", "boolean"): 1,
             ("ext.deep", "object"): 1, ("ext.deep.y", "array"): 1, ("a", "string"): 1, ("ext", "string"): 1}
    later = {(1, "ext", "object"): (1, None), (1, "ext.battery", "number"): (1, None), (1, "new", "number"): (1, "new_field"), (1, "ts", "number"): (1, None),
             (2, "ext", "object"): (1, None), (2, "ext.battery", "string"): (1, "new_type"), (2, "ts", "number"): (1, None)}
    assert found == {(0, *k): (n, "new_field") for k, n in first.items()} | later
    assert log_fields.fields_of("[" * 10**5) is None and json.loads(BODIES[1][1]) == {"a": "s", "ext": "flat"}
