"""Each query with reference SQL returns the same rows as the SQL at small scale."""

from __future__ import annotations

import pytest

import shoplens.plans.activity as activity
import shoplens.plans.dashboard as dashboard
import shoplens.plans.documents as documents
import shoplens.plans.events as events
import shoplens.plans.orders as orders
import shoplens.plans.sales as sales
import shoplens.plans.search as search
from shoplens.plans.reference_sql import QUERIES

from .compare import assert_same
from .conftest import duck

MODULES = [activity, dashboard, documents, events, orders, sales, search]


def query_fn(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


# Queries that exist only as table-writing jobs; test_jobs.py compares those.
JOB_ONLY = {
    "dau_stream", "dau_backfill", "upsert_dau", "stream_hourly_dau", "gmv_stream", "stream_hourly_gmv",
    "change_feed_to_orders", "stream_new_devices", "stream_event_counts", "tap_messages", "coupon_alerts",
    "order_mirror", "late_dau_repair", "seen_devices_audit", "stream_sale_detail", "table_history", "rolling_active_devices",
    "device_turnover",
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in QUERIES if n not in JOB_ONLY))
def test_matches_reference_sql(spark, name, folder_name):
    import os

    from .conftest import data_dir

    folder = os.path.join(data_dir(), folder_name)
    df = query_fn(name)(spark, folder)
    con = duck(folder)
    ref = con.execute(QUERIES[name])
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    assert df.columns == ref_cols
    assert_same(df.collect(), ref_rows)
