"""Streaming jobs over hand-built micro-batches: late rows, copies, restarts and replays.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplens.operators import launches as L
from shoplens.operators import orders as O
from shoplens.schemas import EVENT_LOGS, ORDER_INFO, STARTUP_LOGS
from shoplens.streaming import dau, devices, events, orders

DAY = 1709856000000  # 2024-03-08 00:00 UTC in ms
H = 3_600_000


def launch(off, mid, ts, uid="u1", area="anda"):
    return (off, mid, uid, "shop", area, "ios", "appstore", "startup", "1.2.0", ts)


BATCHES = [
    [launch(0, "m1", DAY + 5 * H), launch(1, "m2", DAY + 6 * H), launch(2, None, DAY), launch(3, "m3", None)],
    [launch(4, "m1", DAY + 2 * H), launch(1, "m2", DAY + 6 * H), launch(5, "m2", DAY - 3 * H)],
    [launch(6, "m1", DAY + 2 * H), launch(7, "m4", DAY + 25 * H), launch(8, "m3", DAY - 26 * H)],
]


def land(spark, rows, schema, table_dir, n):
    """Writes one file elsewhere, then moves it into the table folder in one rename."""
    staging = os.path.join(os.path.dirname(table_dir), f"_landing-{n:03d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    os.makedirs(table_dir, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, f), os.path.join(table_dir, f"batch-{n:03d}.parquet"))


def landed_table(spark, folder, name, schema):
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))


def test_dau_stream_equals_batch_answer_across_batches_and_restarts(spark, scratch):
    from shoplens.schemas import STARTUP_LOGS as SCHEMA
    from shoplens.streaming.runner import run_available

    folder = os.path.join(scratch, "in")
    table = os.path.join(folder, "startup_logs.parquet")
    store = dau.DauStore(os.path.join(scratch, "dau"))
    for n, rows in enumerate(BATCHES):
        land(spark, rows, STARTUP_LOGS, table, n)
        source = spark.readStream.schema(SCHEMA).parquet(table)
        # a fresh query each time: restart from checkpoint
        run_available(
            source, lambda df, bid: dau.process_launches(spark, df, bid, store, record_stages=True), store.checkpoint
        )
    got = sorted(tuple(r) for r in dau.read_dau(spark, store).collect())
    want = sorted(tuple(r) for r in L.dau_rows(landed_table(spark, folder, "startup_logs", STARTUP_LOGS)).collect())
    assert got == want
    m1 = [r for r in got if r[0] == "m1"]
    assert len(m1) == 1 and m1[0][8] == DAY + 2 * H  # the later-arriving earlier launch won
    dau.write_hourly(spark, store)
    hourly = {(r.log_date.isoformat(), r.log_hour): r.dau for r in dau.read_hourly(spark, store).collect()}
    assert hourly[("2024-03-08", "02")] == 1 and ("2024-03-08", "05") not in hourly
    rejects = spark.read.parquet(store.rejects).select("msg_offset", "reason").collect()
    assert sorted(tuple(r) for r in rejects) == [(2, "missing_mid"), (3, "missing_ts")]
    assert dau.seen_devices(spark, store).count() == len(want)
    stages = {(r.batch_id, r.stage): r.row_count for r in spark.read.parquet(store.stage_counts).collect()}
    # batch 1: m1 and the redelivered m2 launch were seen on their day in batch 0
    assert [stages[(1, s)] for s in ("input", "after_seen", "after_first")] == [3, 1, 1]


def test_replaying_a_launch_batch_changes_nothing(spark, scratch):
    store = dau.DauStore(os.path.join(scratch, "dau"))
    batch = spark.createDataFrame(BATCHES[0] + BATCHES[1], STARTUP_LOGS)
    dau.process_launches(spark, batch, 0, store)
    before = sorted(tuple(r) for r in dau.read_dau(spark, store).collect())
    dau.process_launches(spark, batch, 0, store)
    dau.process_launches(spark, batch, 1, store)
    after = sorted(tuple(r) for r in dau.read_dau(spark, store).collect())
    assert before == after
    dau.write_hourly(spark, store, [before[0][9]])
    dau.write_hourly(spark, store)
    assert dau.read_hourly(spark, store).agg(F.sum("dau")).first()[0] == len(after)


def test_backfill_rewrites_only_days_in_range(spark, scratch):
    store = dau.DauStore(os.path.join(scratch, "dau"))
    all_rows = spark.createDataFrame([r for b in BATCHES for r in b], STARTUP_LOGS)
    dau.process_launches(spark, spark.createDataFrame(BATCHES[0], STARTUP_LOGS), 0, store)
    days = dau.backfill_dau(spark, all_rows, store, "2024-03-08", "2024-03-08")
    assert [d.isoformat() for d in days] == ["2024-03-08"]
    got = {(r.mid, r.log_date.isoformat()): r.ts for r in dau.read_dau(spark, store).collect()}
    assert got == {("m1", "2024-03-08"): DAY + 2 * H, ("m2", "2024-03-08"): DAY + 6 * H}
    dau.backfill_dau(spark, all_rows, store, "2024-03-08", "2024-03-08")
    assert {(r.mid, r.log_date.isoformat()): r.ts for r in dau.read_dau(spark, store).collect()} == got


def test_new_devices_move_to_earlier_days(spark, scratch):
    folder = os.path.join(scratch, "in")
    table = os.path.join(folder, "startup_logs.parquet")
    store = devices.DeviceStore(os.path.join(scratch, "dev"))
    for n, rows in enumerate(BATCHES):
        land(spark, rows, STARTUP_LOGS, table, n)
        devices.run_new_devices(spark, folder, store)
    got = {r.log_date.isoformat(): r.new_devices for r in devices.read_new_devices(spark, store).collect()}
    # m2 and m3 moved to earlier days; m4 is new on the 9th.
    assert got == {"2024-03-06": 1, "2024-03-07": 1, "2024-03-08": 1, "2024-03-09": 1}


def order(off, oid, create_time, amount="10.00", tel="13800001111"):
    vals = {c: None for c in ORDER_INFO.fieldNames()}
    vals.update(msg_offset=off, id=oid, create_time=create_time, total_amount=amount, consignee_tel=tel)
    return tuple(vals[c] for c in ORDER_INFO.fieldNames())


def test_gmv_stream_counts_a_resent_order_once_in_its_kept_hour(spark, scratch):
    folder = os.path.join(scratch, "in")
    table = os.path.join(folder, "order_info.parquet")
    store = orders.OrderStore(os.path.join(scratch, "gmv"))
    batches = [
        [order(0, "a", "2024-03-07 10:00:00"), order(1, "b", "2024-03-08 11:00:00", " 5.50 "),
         order(2, "c", "2024-03-08", "1.00"), order(3, "d", "2024-03-08 12:00:00", "n/a")],
        [order(4, "a", "2024-03-08 09:30:00", "12.00"), order(5, "e", "2024-03-08 11:59:59", None, "12")],
    ]
    for n, rows in enumerate(batches):
        land(spark, rows, ORDER_INFO, table, n)
        orders.run_gmv_stream(spark, folder, store)
    got = {r.id: r for r in orders.read_orders(spark, store).collect()}
    assert sorted(got) == ["a", "b", "e"]
    assert str(got["a"].total_amount) == "12.00" and got["a"].create_date.isoformat() == "2024-03-08"
    assert got["e"].consignee_tel == "12********" and got["b"].consignee_tel == "1380********"
    hourly = {(r.create_date.isoformat(), r.create_hour): (r.orders, str(r.gmv))
              for r in orders.read_hourly_gmv(spark, store).collect()}
    assert hourly == {("2024-03-08", "09"): (1, "12.00"), ("2024-03-08", "11"): (2, "5.50")}
    reasons = sorted(r.reason for r in spark.read.parquet(store.rejects).collect())
    assert reasons == ["bad_amount", "bad_create_time"]
    want = O.kept_orders(landed_table(spark, folder, "order_info", ORDER_INFO)).count()
    assert want == len(got)


def event(off, ts, evid="clickItem"):
    return (off, "event", "m1", "u1", "ios", "shop", "anda", evid, 1, 2, 3, ts)


def test_event_counts_ignore_redelivered_copies_across_batches_and_restarts(spark, scratch):
    folder = os.path.join(scratch, "in")
    table = os.path.join(folder, "event_logs.parquet")
    store = events.EventStore(os.path.join(scratch, "ev"))
    # Numbers as a topic of several partitions gives them: far apart.
    first, second = (lambda p, o: o << 12 | p), (lambda p, o: (o + 10**9) << 12 | p)
    batches = [
        [event(first(0, 0), DAY + H), event(first(1, 0), DAY + H, "coupon"), event(first(2, 0), None)],
        [event(first(0, 0), DAY + H), event(second(0, 1), DAY - 30 * H), event(second(3, 7), DAY + H, None)],
        [event(first(1, 0), DAY + H, "coupon"), event(second(0, 1), DAY - 30 * H)],
    ]
    for n, rows in enumerate(batches):
        land(spark, rows, EVENT_LOGS, table, n)
        events.run_event_counts(spark, folder, store)  # a new query each time: restart from checkpoint
    got = sorted((r.event_date.isoformat(), r.event_hour, r.evid or "", r.events)
                 for r in events.read_event_counts(spark, store).collect())
    assert got == [
        ("2024-03-06", "18", "clickItem", 1),
        ("2024-03-08", "01", "", 1),
        ("2024-03-08", "01", "clickItem", 1),
        ("2024-03-08", "01", "coupon", 1),
    ]
    assert sum(d.startswith("event_date=") for d in os.listdir(store.added)) == 2  # days, not message numbers
    added = spark.createDataFrame([(got_date, "01", "x") for got_date in ("2024-03-08",)], "d string, event_hour string, evid string")
    added = added.selectExpr("cast(d as date) AS event_date", "event_hour", "evid")
    for _ in range(2):  # a replayed batch replaces what it added before
        events.add_counts(added, 9, store)
    assert events.read_event_counts(spark, store).agg(F.sum("events")).first()[0] == 5


def test_stateful_dau_keeps_first_launch_and_drops_only_rows_past_the_watermark(spark, scratch):
    from shoplens.streaming import stateful

    folder = os.path.join(scratch, "in")
    table = os.path.join(folder, "startup_logs.parquet")
    store = dau.DauStore(os.path.join(scratch, "dau"))
    late = [launch(9, "m5", DAY - 40 * H)]  # more than a day behind the stream's progress
    for n, rows in enumerate(BATCHES + [late]):
        land(spark, rows, STARTUP_LOGS, table, n)
        source = spark.readStream.schema(STARTUP_LOGS).parquet(table)
        q = stateful.start_stateful_dau(spark, source, store, watermark="1 hour", trigger="available")
        q.awaitTermination()
    got = sorted(tuple(r) for r in dau.read_dau(spark, store).collect())
    everything = landed_table(spark, folder, "startup_logs", STARTUP_LOGS)
    want = sorted(tuple(r) for r in L.dau_rows(everything).collect())
    missing = set(want) - set(got)
    assert set(got) <= set(want)
    assert {r[0] for r in missing} <= {"m3", "m2", "m5"}  # only rows behind the watermark
    assert ("m1", DAY + 2 * H) in {(r[0], r[8]) for r in got}
    dau.backfill_dau(spark, everything, store)
    assert sorted(tuple(r) for r in dau.read_dau(spark, store).collect()) == want


def test_capture_resumes_after_a_stop_without_repeats(spark, scratch):
    from shoplens.schemas import CHANGE_ENTRIES

    folder = os.path.join(scratch, "in")
    table = os.path.join(folder, "change_entries.parquet")
    store = orders.OrderStore(os.path.join(scratch, "cap"))

    def entry(seq, table_name="order_info", event="INSERT", rows=None):
        images = rows if rows is not None else [[("id", str(seq)), ("create_time", "2024-03-08 10:00:00")]]
        return (seq, 0, "ROWDATA", "shop", table_name, event,
                [{"after": [{"name": n, "value": v} for n, v in img]} for img in images])

    batches = [
        [entry(1), entry(2, event="UPDATE"), entry(3, "cart_info"), entry(4, rows=[])],
        [entry(5, rows=[[("id", "5"), ("id", "6"), ("note", None)], [("id", "7")]])],
    ]
    for n, rows in enumerate(batches):
        land(spark, rows, CHANGE_ENTRIES, table, n)
        orders.run_capture(spark, folder, store)
    orders.run_capture(spark, folder, store)  # nothing new: no repeats
    got = sorted((r.seq, r.row_index, r.order_id, r.value) for r in spark.read.parquet(store.topic).collect())
    assert got == [
        (1, 0, "1", '{"id":"1","create_time":"2024-03-08 10:00:00"}'),
        (5, 0, "6", '{"id":"6"}'),
        (5, 1, "7", '{"id":"7"}'),
    ]
    assert [r.seq for r in spark.read.parquet(store.undecodable).collect()] == [4]
    from shoplens.plans import jobs

    assert jobs.order_capture(spark, folder, r"shop\.order_.*").count() == 3
    assert jobs.order_capture(spark, folder, r"shop\.user_.*|order_info").count() == 0


def test_stateful_dau_state_shrinks_when_days_close(spark, scratch):
    from shoplens.streaming import stateful

    folder = os.path.join(scratch, "in")
    table = os.path.join(folder, "startup_logs.parquet")
    day1 = [launch(i, f"d{i}", DAY + i * 60_000) for i in range(6)]
    day3 = [launch(100 + i, f"d{i}", DAY + 49 * H + i) for i in range(2)]
    land(spark, day1, STARTUP_LOGS, table, 0)
    land(spark, day3, STARTUP_LOGS, table, 1)
    source = spark.readStream.schema(STARTUP_LOGS).option("maxFilesPerTrigger", "1").parquet(table)
    store = dau.DauStore(os.path.join(scratch, "dau"))
    q = stateful.start_stateful_dau(spark, source, store, watermark="1 hour", trigger="available")
    q.awaitTermination()
    state_rows = [p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"]]
    assert max(state_rows) >= 6
    assert state_rows[-1] == 2  # the first day's six devices were evicted
    assert dau.read_dau(spark, store).count() == 8


def test_first_arrival_rule_keeps_the_first_stored_row(spark, scratch):
    store = dau.DauStore(os.path.join(scratch, "dau"), rule="first_arrival")
    for n, rows in enumerate(BATCHES):
        dau.process_launches(spark, spark.createDataFrame(rows, STARTUP_LOGS), n, store)
    got = {(r.mid, r.log_date.isoformat()): r.ts for r in dau.read_dau(spark, store).collect()}
    assert got[("m1", "2024-03-08")] == DAY + 5 * H  # arrived first, kept although a later message is earlier
    everything = spark.createDataFrame([r for b in BATCHES for r in b], STARTUP_LOGS)
    assert len(got) == L.dau_rows(everything).count()


def test_a_moved_order_counts_on_its_new_day_alone_after_a_crash(spark, scratch, monkeypatch):
    import pytest

    store = orders.OrderStore(os.path.join(scratch, "gmv"))
    first = spark.createDataFrame([order(0, "a", "2024-03-07 10:00:00"), order(1, "b", "2024-03-07 11:00:00")], ORDER_INFO)
    moved = spark.createDataFrame([order(2, "a", "2024-03-08 09:00:00")], ORDER_INFO)
    orders.process_order_messages(spark, first, 0, store)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the orders were stored")

    monkeypatch.setattr(orders.O, "parse_orders", stop)
    with pytest.raises(RuntimeError):
        orders.process_order_messages(spark, moved, 1, store)
    monkeypatch.undo()
    orders.process_order_messages(spark, moved, 1, store)
    hourly = {(r.create_date.isoformat(), r.create_hour): r.orders for r in orders.read_hourly_gmv(spark, store).collect()}
    assert hourly == {("2024-03-07", "11"): 1, ("2024-03-08", "09"): 1}


def test_backfill_from_the_intake_archive_rebuilds_dau(spark, scratch):
    import json

    from shoplens.schemas import LOG_LINES
    from shoplens.streaming import intake

    # made-up collector input: launches, an event, a client ts that the stamp replaces, a broken body
    bodies = [
        {"type": "startup", "mid": "m1", "uid": "1", "os": "ios", "appid": "shop", "area": "a", "ch": "c", "vs": "1"},
        {"type": "startup", "mid": "m1", "uid": "1", "os": "ios", "appid": "shop", "area": "a", "ch": "c", "vs": "1", "ts": 5},
        {"type": "event", "mid": "m1", "evid": "coupon", "pgid": 1, "npgid": 2, "itemid": 3},
        {"type": "startup", "mid": "m2", "uid": None, "os": "android", "appid": "shop", "area": "b", "ch": "d", "vs": "2"},
    ]
    rows = [(i, DAY + i * H, json.dumps(b)) for i, b in enumerate(bodies)] + [(9, DAY, '{"type": "startup"')]
    store = intake.IntakeStore(os.path.join(scratch, "intake"))
    intake.process_log_lines(spark, spark.createDataFrame(rows, LOG_LINES), 0, store)
    launches = intake.launches_from_archive(spark, store.archive)
    dstore = dau.DauStore(os.path.join(scratch, "dau"))
    dau.backfill_dau(spark, launches, dstore)
    got = sorted((r.mid, r.log_date.isoformat(), r.ts, r.log_hour) for r in dau.read_dau(spark, dstore).collect())
    assert got == [("m1", "2024-03-08", DAY, "00"), ("m2", "2024-03-08", DAY + 3 * H, "03")]
