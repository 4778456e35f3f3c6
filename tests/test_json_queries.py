"""JSON-producing queries checked against a plain-Python reading of the same rows."""

from __future__ import annotations

import datetime
import json
import os

import pyarrow.parquet as pq
import pytest

from shoplens.plans import events, intake, jobs, orders

from .conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _utc_date(ms):
    return datetime.datetime.fromtimestamp(ms / 1000, tz=datetime.timezone.utc).date()


def _object(body):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("intake_fn", [intake.log_intake, jobs.log_intake])
@pytest.mark.parametrize("folder_name", FOLDERS)
def test_log_intake_stamps_and_routes_every_object(spark, folder_name, intake_fn):
    folder = os.path.join(data_dir(), folder_name)
    expected = {}
    for r in _table(folder, "log_lines"):
        obj = _object(r["body"])
        if obj is None:
            continue
        topic = "startup" if obj.get("type") == "startup" else "event"
        obj["ts"] = r["received_ms"]
        expected[r["line_id"]] = (topic, _utc_date(r["received_ms"]), obj)
    got = intake_fn(spark, folder).collect()
    assert len(got) == len(expected)
    for row in got:
        topic, day, obj = expected[row.line_id]
        assert (row.topic, row.log_date) == (topic, day)
        assert json.loads(row.value) == obj


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_intake_rejects_are_the_non_objects(spark, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    expected = {r["line_id"] for r in _table(folder, "log_lines") if _object(r["body"]) is None}
    got = {r.line_id for r in intake.intake_rejects(spark, folder).collect()}
    assert got == expected


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _int(v):
    if isinstance(v, bool) or not isinstance(v, int) or not (-(2**31) <= v < 2**31):
        return None
    return v


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_parse_event_logs_types_fields(spark, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    expected = {}
    for r in _table(folder, "log_lines"):
        obj = _object(r["body"])
        if obj is None or obj.get("type") == "startup":
            continue
        expected[r["line_id"]] = (
            *[_text(obj.get(f)) for f in ["type", "mid", "uid", "os", "appid", "area", "evid"]],
            *[_int(obj.get(f)) for f in ["pgid", "npgid", "itemid"]],
            r["received_ms"],
            _utc_date(r["received_ms"]),
        )
    got = events.parse_event_logs(spark, folder).collect()
    assert len(got) == len(expected)
    for row in got:
        assert tuple(row)[1:] == expected[row.line_id]


@pytest.mark.parametrize("capture", [orders.order_capture, jobs.order_capture])
@pytest.mark.parametrize("folder_name", FOLDERS)
def test_order_capture_one_message_per_inserted_image(spark, folder_name, capture):
    folder = os.path.join(data_dir(), folder_name)
    expected = {}
    for e in _table(folder, "change_entries"):
        if (e["entry_type"], e["db_name"], e["table_name"], e["event_type"]) != (
            "ROWDATA", "shop", "order_info", "INSERT"
        ):
            continue
        for i, image in enumerate(e["rows"] or []):
            cols = {}
            for c in image["after"] or []:
                cols[c["name"]] = c["value"]
            value = {k: v for k, v in cols.items() if v is not None}
            expected[(e["seq"], i)] = (cols.get("id"), value)
    got = capture(spark, folder).collect()
    assert len(got) == len(expected)
    for row in got:
        order_id, value = expected[(row.seq, row.row_index)]
        assert row.order_id == order_id
        assert json.loads(row.value) == value
