"""Exact k-th smallest and the parquet sinks on small made-up rows."""

from __future__ import annotations

import datetime
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from shoplens.operators.selection import kth_smallest, lower_median
from shoplens.sources.appended import AppendedTable
from shoplens.sources.sinks import sink_projection


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=60), st.data())
def test_kth_smallest_matches_sorting(spark, values, data):
    k = data.draw(st.integers(min_value=1, max_value=len(values)))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert kth_smallest(df, "v", k, buckets=8) == sorted(values)[k - 1]


def test_lower_median_with_repeats_and_nulls(spark):
    df = spark.createDataFrame([(5,), (1,), (None,), (9,), (5,)], "v long")
    assert lower_median(df, "v") == 5
    df2 = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v long")
    assert lower_median(df2, "v") == 2


def test_a_set_of_devices_is_the_same_after_repeats(spark, scratch):
    rows = spark.createDataFrame([("2024-03-08", "a"), ("2024-03-08", "b"), ("2024-03-09", "a")],
                                 "d string, mid string").selectExpr("cast(d as date) as log_date", "mid")
    table = AppendedTable(os.path.join(scratch, "seen"), rows.schema, ["log_date", "mid"], [], day="log_date")
    for batch, part in enumerate([rows, rows, rows.limit(1)]):
        table.append(part, batch)
    assert table.read(spark).count() == 3
    assert [r.mid for r in table.rows(spark, ["2024-03-09"]).distinct().collect()] == ["a"]


MOVES = [
    [("x", 1, "2024-03-01", 10), ("y", 2, "2024-03-02", 20)],
    [("x", 4, "2024-03-02", 11), ("x", 0, "2024-03-03", 99)],
    [("y", 1, "2024-03-01", 21), ("z", 5, "2024-03-01", 5)],
    [("x", 6, "2024-03-01", 12)],
]


def test_keys_move_between_days(spark, scratch):
    schema = StructType.fromDDL("id string, seq long, day date, amount int")
    table = AppendedTable(os.path.join(scratch, "orders"), schema, ["id"], ["seq"], day="day")
    for batch, rows in enumerate(MOVES):
        for _ in range(2):  # each batch is replayed
            dated = [(i, seq, datetime.date.fromisoformat(d), amount) for i, seq, d, amount in rows]
            table.append(spark.createDataFrame(dated, schema), batch)
    assert sorted((r.id, r.day.day, r.amount) for r in table.read(spark).collect()) == [("x", 1, 12), ("y", 2, 20), ("z", 1, 5)]
    assert [r.id for r in table.read(spark).where("day = '2024-03-02'").collect()] == ["y"]
    assert sorted(map(tuple, table.read(spark, ["amount"]).collect())) == [(5,), (12,), (20,)]
    assert sorted(r.seq for r in table.rows(spark, ["2024-03-01"], before=3).collect()) == [1, 1, 5]


def test_a_table_nothing_was_added_to_is_empty(spark, scratch):
    schema = StructType.fromDDL("id string, seq long")
    table = AppendedTable(os.path.join(scratch, "t"), schema, ["id"], ["seq"])
    assert table.read(spark).count() == 0
    table.append(spark.createDataFrame([], schema), 0)
    assert table.read(spark).count() == 0


def test_upper_case_columns(spark):
    rows = spark.createDataFrame([("m", 1)], "mid string, ts long")
    assert sink_projection(rows, ["ts", "mid"]).columns == ["TS", "MID"]
    assert sink_projection(rows, ["ts"], upper=False).columns == ["ts"]
