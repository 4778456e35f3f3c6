"""Physical plans: no Python in any query, filters and column pruning at the scan."""

from __future__ import annotations

import contextlib
import inspect
import io
import os

import pytest

from shoplens.plans import activity, dashboard, documents, events, intake, orders, sales, search

from .conftest import data_dir

PLAN_MODULES = [activity, dashboard, documents, events, intake, orders, sales, search]
# Queries that read back collection statistics before planning still plan without Python.
QUERIES = sorted(
    (m.__name__.rsplit(".", 1)[1], name)
    for m in PLAN_MODULES
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    and all(p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:])
)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", QUERIES)
def test_no_python_in_plan(spark, module, name):
    fn = getattr(dict((m.__name__.rsplit(".", 1)[1], m) for m in PLAN_MODULES)[module], name)
    text = plan_text(fn(spark, os.path.join(data_dir(), "sf0.01")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_day_report_pushes_a_time_range_and_prunes_columns(spark):
    text = plan_text(dashboard.dau_by_hour(spark, os.path.join(data_dir(), "sf0.01")))
    assert "GreaterThanOrEqual(ts," in text and "LessThan(ts," in text
    assert "ReadSchema: struct<mid:string,ts:bigint>" in text


def test_order_reports_read_only_needed_columns(spark):
    text = plan_text(dashboard.gmv_by_hour(spark, os.path.join(data_dir(), "sf0.01")))
    assert "delivery_address" not in text and "consignee" not in text


def test_daily_kpis_reuse_one_launch_shuffle(spark):
    df = dashboard.daily_kpis(spark, os.path.join(data_dir(), "sf0.01"))
    df.collect()
    text = plan_text(df)
    assert "isFinalPlan=true" in text
    assert "ReusedExchange" in text


def test_first_launch_pick_aggregates_before_the_shuffle(spark):
    text = plan_text(activity.dau_rows(spark, os.path.join(data_dir(), "sf0.01")))
    # The partial pick runs map-side, so a hot device reaches the shuffle as one row per task.
    assert text.index("partial_min(") < text.index("hashpartitioning(mid")


def test_sales_breakdowns_prune_unused_columns(spark):
    text = plan_text(sales.top_skus_by_day(spark, os.path.join(data_dir(), "sf0.01")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert all("delivery_address" not in s for s in schemas)
    assert any("sku_num" in s and "order_price" not in s for s in schemas), schemas
