"""Reports over the maintained tables equal the reports over raw tables."""

from __future__ import annotations

import os

import pytest

from shoplens.plans import dashboard, serving
from shoplens.streaming import dau, devices, orders

from .compare import assert_same
from .conftest import data_dir


@pytest.fixture(scope="module")
def stores(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(data_dir(), "sf0.01")
    d = dau.run_dau_stream(spark, folder, dau.DauStore(os.path.join(root, "dau")))
    n = devices.run_new_devices(spark, folder, devices.DeviceStore(os.path.join(root, "dev")))
    o = orders.run_gmv_stream(spark, folder, orders.OrderStore(os.path.join(root, "gmv")))
    return folder, d, n, o


@pytest.mark.parametrize("d", ["2024-03-08", "2024-03-01"])
def test_serving_reports_equal_raw_reports(spark, stores, d):
    folder, dau_store, dev_store, order_store = stores
    pairs = [
        (serving.dau_total(spark, dau_store, d), dashboard.dau_total(spark, folder, d)),
        (serving.dau_by_hour(spark, dau_store, d), dashboard.dau_by_hour(spark, folder, d)),
        (serving.gmv_total(spark, order_store, d), dashboard.gmv_total(spark, folder, d)),
        (serving.gmv_by_hour(spark, order_store, d), dashboard.gmv_by_hour(spark, folder, d)),
        (serving.dau_hourly_comparison(spark, dau_store, d), dashboard.dau_hourly_comparison(spark, folder, d)),
        (serving.gmv_hourly_comparison(spark, order_store, d), dashboard.gmv_hourly_comparison(spark, folder, d)),
        (serving.realtime_totals(spark, dau_store, dev_store, order_store, d), dashboard.realtime_totals(spark, folder, d)),
    ]
    for got, want in pairs:
        assert got.columns == want.columns
        assert_same(got.collect(), want.collect())


def test_one_day_report_prunes_partitions(spark, stores):
    import contextlib
    import io

    _, dau_store, _, _ = stores
    for df in (serving.dau_total(spark, dau_store), serving.dau_by_hour(spark, dau_store)):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain(mode="formatted")
        text = buf.getvalue()
        assert "PartitionFilters: [isnotnull(" in text and "2024-03-08" in text
