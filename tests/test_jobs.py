"""Table-writing and streaming jobs leave the tables their reference SQL describes."""

from __future__ import annotations

import os

import pytest

from shoplens.plans import jobs
from shoplens.plans.reference_sql import QUERIES

from .compare import assert_same
from .conftest import data_dir, duck

JOB_NAMES = [
    "dau_stream", "dau_backfill", "upsert_dau", "stream_hourly_dau", "gmv_stream", "stream_hourly_gmv",
    "change_feed_to_orders", "stream_new_devices", "stream_event_counts", "tap_messages",
    "device_first_seen", "merge_seen_devices", "parse_orders", "parse_startup_logs", "sale_detail",
    "upsert_documents", "coupon_alerts", "order_mirror",
    "late_dau_repair", "seen_devices_audit", "stream_sale_detail", "table_history", "rolling_active_devices", "device_turnover",
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql(spark, name, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    df = getattr(jobs, name)(spark, folder)
    ref = duck(folder).execute(QUERIES[name])
    assert df.columns == [d[0] for d in ref.description]
    assert_same(df.collect(), ref.fetchall())
