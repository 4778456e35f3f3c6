"""Queries without exact reference SQL: bounds, brute force and consistency checks."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shoplens.plans import activity, dashboard, documents, search

from .conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _folder(name):
    return os.path.join(data_dir(), name)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_daily_devices_within_bound(spark, folder_name):
    folder = _folder(folder_name)
    exact = {r.log_date: r.devices for r in activity.daily_active_users(spark, folder).collect()}
    est = {r.log_date: r.dau_estimate for r in activity.approx_dau_by_day(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        if n <= 100:
            assert est[day] == n
        assert abs(est[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_hourly_devices_within_bound(spark, folder_name):
    folder = _folder(folder_name)
    exact = {(r.log_date, r.log_hour): r.devices for r in activity.hourly_active(spark, folder).collect()}
    est = {(r.log_date, r.log_hour): r.devices_estimate for r in activity.approx_hourly_active(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 100:
            assert est[key] == n
        assert abs(est[key] - n) <= 0.05 * n


def _valid_launches(folder):
    rows = pq.read_table(os.path.join(folder, "startup_logs.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["mid"] is None or r["ts"] is None or r["msg_offset"] in seen:
            continue
        seen.add(r["msg_offset"])
        out.append(r)
    return out


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_first_batch_rule_by_brute_force(spark, folder_name):
    import datetime

    folder = _folder(folder_name)
    arrivals = pq.read_table(os.path.join(folder, "launch_arrivals.parquet")).to_pylist()
    batch_of = {a["msg_offset"]: a["batch_id"] for a in arrivals}
    batches = {}
    for r in _valid_launches(folder):
        batches.setdefault(batch_of[r["msg_offset"]], []).append(r)
    kept = {}
    for b in sorted(batches):
        best = {}
        for r in batches[b]:
            day = datetime.datetime.fromtimestamp(r["ts"] / 1000, tz=datetime.timezone.utc).date()
            key = (r["mid"], day)
            if key in kept:
                continue
            if key not in best or (r["ts"], r["msg_offset"]) < (best[key]["ts"], best[key]["msg_offset"]):
                best[key] = r
        kept.update(best)
    got = activity.dau_first_batch_rule(spark, folder).collect()
    assert len(got) == len(kept)
    for row in got:
        assert kept[(row.mid, row.log_date)]["ts"] == row.ts


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_first_arrival_keeps_one_row_per_device_day(spark, folder_name):
    folder = _folder(folder_name)
    a = {(r.mid, r.log_date) for r in activity.first_arrival_dau(spark, folder).collect()}
    b = {(r.mid, r.log_date) for r in activity.dau_rows(spark, folder).collect()}
    assert a == b


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_documents_get_fresh_ids(spark, folder_name):
    folder = _folder(folder_name)
    writes = pq.read_table(os.path.join(folder, "movie_writes.parquet")).to_pylist()
    given = {w["doc_id"] for w in writes if w["doc_id"] is not None}
    idless = {w["write_seq"]: w["movie_name"] for w in writes if w["doc_id"] is None}
    first = documents.append_documents(spark, folder).collect()
    second = documents.append_documents(spark, folder).collect()
    assert {r.write_seq: r.movie_name for r in first} == idless
    ids1, ids2 = {r.doc_id for r in first}, {r.doc_id for r in second}
    assert len(ids1) == len(first) and None not in ids1
    assert not ids1 & given and not ids1 & ids2
    coll = documents.index_movie_writes(spark, folder).collect()
    assert len(coll) == len(given) + len(idless)
    assert {r.doc_id for r in coll if r.source == "upsert"} == given


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_search_response_agrees_with_its_parts(spark, folder_name):
    folder = _folder(folder_name)
    resp = search.search_response(spark, folder).collect()
    assert len(resp) == 1
    r = resp[0]
    assert r.total == search.search_hit_count(spark, folder).first().total
    assert r.min_age == search.search_min_age(spark, folder).first().min_age
    page = search.search_ranked_page(spark, folder).collect()
    assert [h.doc_id for h in r.hits] == [p.doc_id for p in sorted(page, key=lambda p: p.rank)]
    terms = search.search_gender_terms(spark, folder).collect()
    assert [(b.gender, b.doc_count) for b in r.gender_buckets] == [
        (t.gender, t.doc_count) for t in sorted(terms, key=lambda t: t.rank)
    ]


def test_search_pages_tile_the_ranking(spark):
    folder = _folder("sf0.01")
    whole = search.search_ranked_page(spark, folder, size=1000).collect()
    pages = []
    for start in range(0, len(whole), 7):
        pages += search.search_ranked_page(spark, folder, start=start, size=7).collect()
    assert [p.doc_id for p in pages] == [w.doc_id for w in sorted(whole, key=lambda w: w.rank)]
    assert [p.rank for p in pages] == list(range(1, len(whole) + 1))


@pytest.mark.parametrize("metric,by_hour", [("dau", "dau_by_hour"), ("order_amount", "gmv_by_hour")])
def test_hour_maps_match_hourly_reports(spark, metric, by_hour):
    folder = _folder("sf0.01")
    resp = dashboard.realtime_hours_response(spark, folder, id=metric).first()
    rows = getattr(dashboard, by_hour)(spark, folder).collect()
    assert resp.today == {r[0]: float(r[1]) for r in rows}
    prev = getattr(dashboard, by_hour)(spark, folder, d="2024-03-07").collect()
    assert resp.yesterday == {r[0]: float(r[1]) for r in prev}


def test_new_mid_hours_sum_to_new_devices(spark):
    folder = _folder("sf0.01")
    resp = dashboard.realtime_hours_response(spark, folder, id="new_mid").first()
    cards = {r.id: r.value for r in dashboard.realtime_totals(spark, folder).collect()}
    assert sum(resp.today.values()) == cards["new_mid"]


def test_unknown_metric_is_an_error(spark):
    with pytest.raises(ValueError):
        dashboard.realtime_hours_response(spark, _folder("sf0.01"), id="visits")


def test_hourly_comparison_sums_to_daily_totals(spark):
    folder = _folder("sf0.01")
    rows = dashboard.dau_hourly_comparison(spark, folder).collect()
    assert sum(r.today for r in rows) == dashboard.dau_total(spark, folder).first().dau
    assert sum(r.yesterday for r in rows) == dashboard.dau_total(spark, folder, d="2024-03-07").first().dau


def test_empty_day_gives_zero_and_null(spark):
    folder = _folder("sf0.01")
    assert dashboard.dau_total(spark, folder, d="1999-01-01").first().dau == 0
    assert dashboard.gmv_total(spark, folder, d="1999-01-01").first().gmv is None
    cum = activity.cumulative_dau(spark, folder, d="1999-01-01").collect()
    assert len(cum) == 24 and all(r.dau_so_far == 0 for r in cum)


def test_running_high_mark_by_brute_force(spark):
    import random

    from shoplens.plans.activity import running_high_mark

    rng = random.Random(7)
    # made-up offsets and times, with gaps and repeated offsets (copies)
    rows, t = [], 1_000_000
    for off in sorted(rng.sample(range(0, 5000), 600)):
        t += rng.randint(-5_000_000, 3_000_000)
        rows.append((off, f"m{off % 7}", t))
        if rng.random() < 0.05:
            rows.append((off, f"m{off % 7}", t))
    df = spark.createDataFrame(rows, "msg_offset long, mid string, ts long").dropDuplicates(["msg_offset"])
    want, high = [], None
    for off, mid, ts in sorted(set(rows)):
        if high is not None and high - ts > 3_600_000:
            want.append((off, mid, ts, high - ts))
        high = ts if high is None else max(high, ts)
    got = sorted(tuple(r) for r in running_high_mark(df, 3_600_000).collect())
    assert got == want


def test_stored_sketches_estimate_actives_over_a_range(spark, scratch):
    from pyspark.sql import functions as F

    from shoplens.operators import launches as L
    from shoplens.sources.tables import read_table

    folder = _folder("sf0.01")
    path = os.path.join(scratch, "sketches")
    activity.write_hour_sketches(spark, folder, path, days=["2024-03-01", "2024-03-02"])
    activity.write_hour_sketches(spark, folder, path)
    activity.write_hour_sketches(spark, folder, path, days=["2024-03-03"])
    est = activity.approx_active_over_range(spark, path, "2024-03-01", "2024-03-07").first()[0]
    valid = L.valid_launches(read_table(spark, folder, "startup_logs"), dedupe=False)
    exact = valid.where(F.col("log_date").between("2024-03-01", "2024-03-07")).select("mid").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_sale_detail_response_agrees_with_its_parts(spark):
    from shoplens.plans import sales

    folder = _folder("sf0.01")
    r = sales.sale_detail_response(spark, folder, offset=3, size=5).collect()
    assert len(r) == 1
    r = r[0]
    page = sales.sale_detail_search(spark, folder, offset=3, size=5).collect()
    assert r.total == page[0].total
    assert [x.order_detail_id for x in r.detail] == [p.order_detail_id for p in sorted(page, key=lambda p: p.position)]
    assert [b.band for b in r.age_bands] == ["<20", "20-29", ">=30"]
    bands = {b.band: b.lines for b in sales.age_band_share(spark, folder).collect()}
    assert {b.band: b.lines for b in r.age_bands} == bands
    assert {g.user_gender: g.lines for g in r.genders} == {
        g.user_gender: g.lines for g in sales.gender_share(spark, folder).collect()
    }


def test_sale_detail_response_for_a_day_without_sales(spark):
    from shoplens.plans import sales

    r = sales.sale_detail_response(spark, _folder("sf0.01"), d="1999-01-01").first()
    assert r.total == 0 and r.detail == [] and r.genders == []
    assert [(b.band, b.lines, b.share_pct) for b in r.age_bands] == [("<20", 0, None), ("20-29", 0, None), (">=30", 0, None)]
