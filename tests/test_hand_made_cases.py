"""Small made-up inputs with results written by hand."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.functions.jsonlog import is_object, object_fields
from shoplens.functions.money import is_amount_ok
from shoplens.functions.timecols import is_order_time
from shoplens.plans import activity, dashboard, events, sales
from shoplens.schemas import ORDER_INFO, STARTUP_LOGS
from shoplens.sources.appended import AppendedTable
from shoplens.sources.tables import message_id

DAY = lambda d: datetime.date(2024, 3, d)
MS = lambda d, h=0: int(datetime.datetime(2024, 3, d, h, tzinfo=datetime.timezone.utc).timestamp() * 1000)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def orders(*rows):
    """Order messages from (id, user_id, amount, create_time)."""
    values = [dict(zip(("id", "user_id", "total_amount", "create_time"), r), msg_offset=k) for k, r in enumerate(rows)]
    return [tuple(v.get(f.name) for f in ORDER_INFO) for v in values]


def launches(*rows):
    values = [{"msg_offset": k, "mid": mid, "type": "startup", "ts": MS(d, h)} for k, (mid, d, h) in enumerate(rows)]
    return [tuple(v.get(f.name) for f in STARTUP_LOGS) for v in values]


def test_only_whole_json_objects_are_bodies(spark):
    bodies = {
        '{"a":1}': True, ' {"a":{"b":[1]}} ': True, "{}": True, "{'a':1}": False, '{"a":NaN}': False, '{"a":1} trailing': False,
        '{"a":1}}': False, "[1]": False, "": False, "1": False, '{"a":': False, None: False,
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = rows.select("body", is_object(F.col("body")).alias("a"), object_fields(F.col("body")).isNotNull().alias("b")).collect()
    assert {r.body: (bool(r.a), bool(r.b)) for r in found} == {b: (ok, ok) for b, ok in bodies.items()}


def test_order_times_and_amounts(spark):
    times = {"2024-03-08 10:00:00": True, "2024-03-08 10:00:00\n": False, "2024-02-30 10:00:00": False, "2024-03-08": False}
    rows = spark.createDataFrame([(t,) for t in times], "t string").select("t", is_order_time(F.col("t")).alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == times
    amounts = {" 19.90 ": True, None: True, "99999999999999999999.00": False, "1\n": False, ".50": False, "5.": False, "n/a": False}
    rows = spark.createDataFrame([(a,) for a in amounts], "a string").select("a", is_amount_ok(F.col("a")).alias("ok")).collect()
    assert {r.a: r.ok for r in rows} == amounts


def test_change_is_rounded_once(spark, scratch):
    write(spark, scratch, "order_info", orders(
        ("1", "u", "1000000000.00", "2024-03-08 10:00:00"), ("2", "u", "1000049999.99", "2024-03-09 10:00:00"),
        ("3", "u", "500024999.99", "2024-03-10 10:00:00")), ORDER_INFO)
    write(spark, scratch, "startup_logs", launches(("a", 8, 1), ("b", 8, 1), ("c", 8, 1), ("a", 9, 1), ("a", 9, 2), ("b", 9, 1)), STARTUP_LOGS)
    found = {(r.day.day, r.metric): r.change_pct for r in dashboard.day_over_day(spark, scratch).collect()}
    assert found[9, "order_amount"] == 0.0 and found[10, "order_amount"] == -50.0
    assert found[9, "dau"] == -33.33 and found[8, "dau"] is None


def test_retention_is_unknown_past_the_last_day(spark, scratch):
    write(spark, scratch, "startup_logs", launches(("a", 8, 1), ("b", 8, 1), ("a", 9, 1)), STARTUP_LOGS)
    found = {(r.log_date.day, r.days_later): (r.active, r.retained, r.retention) for r in activity.dau_retention(spark, scratch).collect()}
    assert found == {(8, 1): (2, 1, 0.5), (8, 7): (2, None, None), (9, 1): (1, None, None), (9, 7): (1, None, None)}


def test_funnel_ignores_copies(spark, scratch):
    rows = [(1, "u", "clickItem", MS(8)), (1, "u", "clickItem", MS(8)), (2, "u", "addCart", MS(8)), (3, "v", "clickItem", MS(8)), (4, "w", "addCart", MS(8))]
    write(spark, scratch, "event_logs", rows, "msg_offset long, uid string, evid string, ts long")
    write(spark, scratch, "order_info", orders(("1", "u", "1.00", "2024-03-08 10:00:00"), ("2", "v", "1.00", "2024-03-08 10:00:00")), ORDER_INFO)
    assert [tuple(r) for r in events.funnel_by_day(spark, scratch).collect()] == [(DAY(8), 2, 1, 1)]


def test_a_days_search_filters_before_it_joins(spark, sf001):
    plan = sales.sale_detail_search(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    joins = [n for n, line in enumerate(plan.splitlines()) if "Join" in line]
    filters = [n for n, line in enumerate(plan.splitlines()) if "Filter" in line and "2024-03-08" in line]
    assert filters and filters[0] > joins[0]


def test_messages_of_all_partitions_are_told_apart(spark):
    rows = [(p, o) for p in (0, 1, 4095) for o in (0, 1, 10**12)]
    found = spark.createDataFrame(rows, "partition int, offset long").select("partition", "offset", message_id().alias("id")).orderBy("id").collect()
    assert len({r.id for r in found}) == 9
    for p in (0, 1, 4095):  # a later message of a partition has a higher number, whatever its producer's clock says
        assert [r.offset for r in found if r.partition == p] == [0, 1, 10**12]


@pytest.mark.parametrize("stopped", [0, 1, 2])
def test_stored_rows_survive_a_stop(spark, scratch, stopped):
    schema = StructType.fromDDL("id string, seq long, day date")
    table = AppendedTable(f"{scratch}/table", schema, ["id"], ["seq"], day="day")
    first = [(str(i), i, DAY(8 + i % 2)) for i in range(6)]
    batches = [first, [("9", 9, DAY(8)), ("0", 10, DAY(9))], [("7", 11, DAY(9))]]
    for batch, rows in enumerate(batches):
        if batch == stopped:  # what a stopped write leaves: some of the batch's rows, and unfinished files
            table.append(spark.createDataFrame(rows[:1], schema), batch)
            os.makedirs(f"{scratch}/table/_temporary/0/day=2024-03-20/batch_id={batch}")
        table.append(spark.createDataFrame(rows, schema), batch)
    assert sorted(map(tuple, table.read(spark).collect())) == sorted(
        [("0", 10, DAY(9)), ("7", 11, DAY(9)), ("9", 9, DAY(8))] + [(str(i), i, DAY(8 + i % 2)) for i in range(1, 6)]
    )
