"""Queries with non-default parameters against the reference SQL with the same literals."""

from __future__ import annotations

import os

import pytest

from shoplens.plans import activity, dashboard, sales, search
from shoplens.plans.reference_sql import QUERIES

from .compare import assert_same
from .conftest import data_dir, duck


def _check(spark, df, sql, folder):
    ref = duck(folder).execute(sql)
    assert df.columns == [d[0] for d in ref.description]
    assert_same(df.collect(), ref.fetchall())


@pytest.mark.parametrize("cls,q", [("0801", "chess 唱歌 Football"), ("0621", "BASKETBALL、足球"), ("0701", "zzz")])
def test_search_with_other_requests(spark, cls, q):
    folder = os.path.join(data_dir(), "sf0.01")
    for name in ["search_hit_count", "search_min_age", "search_gender_terms", "search_ranked_page"]:
        sql = QUERIES[name].replace("'0621'", f"'{cls}'").replace("'球'", f"'{q}'")
        _check(spark, getattr(search, name)(spark, folder, cls=cls, q=q), sql, folder)


def test_search_later_page(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    sql = QUERIES["search_ranked_page"].replace("BETWEEN 1 AND 10", "BETWEEN 6 AND 8")
    _check(spark, search.search_ranked_page(spark, folder, start=5, size=3), sql, folder)


@pytest.mark.parametrize("keyword,offset,size", [("", 5, 7), ("SILVER 新款", 0, 20), ("phone", 40, 20)])
def test_sale_search_parameters(spark, keyword, offset, size):
    folder = os.path.join(data_dir(), "sf0.01")
    sql = QUERIES["sale_detail_search"].replace("'red phone'", f"'{keyword}'").replace(
        "BETWEEN 1 AND 20", f"BETWEEN {offset + 1} AND {offset + size}"
    )
    if keyword == "":
        sql = sql.replace("AND len(list_intersect(", "AND (true OR len(list_intersect(", 1).replace(
            ")) > 0\n)", ")) > 0)\n)", 1
        )
    df = sales.sale_detail_search(spark, folder, keyword=keyword, offset=offset, size=size)
    _check(spark, df, sql, folder)


@pytest.mark.parametrize("d", ["2024-03-01", "2024-03-14", "2024-02-20"])
def test_day_reports_on_other_days(spark, d):
    import datetime

    folder = os.path.join(data_dir(), "sf0.01")
    prev = (datetime.date.fromisoformat(d) - datetime.timedelta(days=1)).isoformat()
    for name, mod in [("dau_total", dashboard), ("dau_by_hour", dashboard), ("gmv_total", dashboard),
                      ("gmv_by_hour", dashboard), ("realtime_totals", dashboard), ("cumulative_dau", activity),
                      ("dau_hourly_comparison", dashboard), ("gmv_hourly_comparison", dashboard)]:
        sql = QUERIES[name].replace("2024-03-07", prev).replace("2024-03-08", d)
        _check(spark, getattr(mod, name)(spark, folder, d=d), sql, folder)
