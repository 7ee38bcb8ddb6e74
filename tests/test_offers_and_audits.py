"""Offers, visits, audits and index sync on small hand-made rows with known answers."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta

import pytest

from dealsmith.operators.affinity import recommendation_backtest
from dealsmith.operators.offers import nearest_merchants, personal_offers
from dealsmith.operators.versions import discount_reality
from dealsmith.schemas import FLAT_DEAL
from dealsmith.sources.pages import crawl_audit, unreadable_pages
from dealsmith.streaming import merged_trends, sessions
from tests.compare import as_bag, spark_rows

NOON = datetime(2016, 2, 16, 12)
EVENTS = "event_id bigint, user_name string, category string, action string, ts timestamp, ingested_at timestamp"


def deals(spark, *rows):
    """Flat deal records with the given fields and nulls elsewhere."""
    names = FLAT_DEAL.fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], FLAT_DEAL)


def events(spark, *rows):
    """Interactions from (event_id, user, category, action, minutes after noon)."""
    full = [(*r[:4], NOON + timedelta(minutes=r[4]), NOON + timedelta(minutes=r[4])) for r in rows]
    return spark.createDataFrame(full, EVENTS)


def test_discounts_are_held_against_the_highest_price_ever(spark):
    flat = deals(
        spark,
        {"id": 1, "price": 40.0, "updated_at": "2016-01-01T00:00:00Z", "discount_percentage": 0.1},
        {"id": 1, "price": 10.0, "updated_at": "2016-01-02T00:00:00Z", "discount_percentage": 0.5},
        {"id": 2, "price": 10.0, "discount_percentage": 0.9},
        {"id": 3, "price": 0.0, "discount_percentage": 0.9},
        {"id": 4, "price": 10.0},
    )
    got = {r["id"]: (r["highest_price"], r["claimed_discount"], r["real_discount"]) for r in discount_reality(flat).collect()}
    assert got == {1: (40.0, 0.5, 0.75), 2: (10.0, 0.9, 0.0)}


def test_offers_follow_affinity_then_discount(spark):
    flat = deals(
        spark,
        {"id": 1, "sub_category": "spa", "discount_percentage": 0.2, "price": 5.0},
        {"id": 2, "sub_category": "spa", "discount_percentage": 0.9, "price": 5.0},
        {"id": 3, "sub_category": "gym", "discount_percentage": 0.1},
        {"id": 4, "sub_category": None, "discount_percentage": 1.0},
    )
    seen = events(spark, (1, "ann", "gym", "favourite", 0), (2, "ann", "spa", "view", 1), (3, "bob", "zoo", "view", 0))
    got = personal_offers(seen, flat, n=2).orderBy("user_name", "rank").collect()
    assert [tuple(r) for r in got] == [("ann", 1, 3, "gym", 0.5, 0.1, 0.0), ("ann", 2, 2, "spa", 0.1, 0.9, 5.0)]


def test_nearest_merchants_cross_the_date_line_and_the_pole(spark):
    places = {1: (0.0, -179.9), 2: (0.0, 170.0), 3: (89.9, 10.0), 4: (-45.0, 0.0)}
    rows = [{"id": m, "merchant_id": m, "merchant_latitude": str(a), "merchant_longitude": str(b)} for m, (a, b) in places.items()]
    rows += [
        {"id": 5, "merchant_id": 1, "merchant_latitude": "10", "merchant_longitude": "0"},
        {"id": 6, "merchant_id": 6, "merchant_latitude": "n/a", "merchant_longitude": "0"},
        {"id": 7, "merchant_id": 0, "merchant_latitude": "0", "merchant_longitude": "179.9"},
    ]
    users = spark.createDataFrame(
        [("a", 0.0, 179.9), ("b", 89.9, -170.0), ("c", None, 0.0), ("d", 91.0, 0.0)],
        "time_of_creation string, latitude double, longitude double",
    )
    got = nearest_merchants(users, deals(spark, *rows), n=2).orderBy("time_of_creation", "rank").collect()
    assert [(r[0], r[2], round(r[3], 1), r[4]) for r in got] == [
        ("a", 1, 22.2, 2), ("a", 2, 1100.8, 1), ("b", 3, 22.2, 1), ("b", 1, 8906.5, 2),
    ]


def test_backtest_recommends_popular_categories_absent_from_history(spark):
    before = [(i, f"u{i}", c, "view", -60) for i, c in enumerate(["spa", "spa", "spa", "gym", "gym", "zoo"])]
    later = [(10, "u5", "spa", "view", 0), (11, "u0", "zoo", "view", 5), (12, "u1", "spa", "view", 5), (13, "new", "spa", "view", 5)]
    got = recommendation_backtest(events(spark, *before, *later), NOON, k=1).collect()
    rows = {r["model"]: r for r in got}
    # u5 is offered spa and takes it; u0 is offered gym and takes zoo.
    assert tuple(rows["popular"])[1:] == (2, 1, 0.5)
    assert rows["collaborative"]["users"] == 2 and 0 <= rows["collaborative"]["hits"] <= 2
    empty = recommendation_backtest(events(spark, *before), NOON).collect()
    assert {tuple(r) for r in empty} == {("popular", 0, 0, None), ("collaborative", 0, 0, None)}


def test_visits_join_over_late_events_and_restarts(spark):
    landing, work = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="work-")
    first = events(
        spark, (1, "ann", "spa", "view", 0), (2, "ann", "gym", "favourite", 10), (3, "ann", None, "purchase", 21),
        (3, "ann", None, "purchase", 21), (4, "bob", "spa", "View", 0),
    )
    first.coalesce(1).write.mode("append").parquet(landing)
    run = lambda: sorted(((r[0], r[3], r[4], r[5], r[6]) for r in sessions.session_stream_job(spark, landing, work=work).collect()))
    apart = [("ann", 1, 0, 1, 0), ("ann", 2, 1, 0, 2), ("bob", 1, 0, 0, 1)]
    assert run() == apart
    assert run() == apart
    late = events(spark, (5, "ann", "spa", "view", 15))
    late.coalesce(1).write.mode("append").parquet(landing)
    assert run() == [("ann", 4, 1, 1, 2), ("bob", 1, 0, 0, 1)]


@pytest.mark.parametrize("hour", [0, 10, 23])
def test_merged_totals_do_not_depend_on_the_cut(spark, base_dir, hour):
    path = f"{base_dir}/subscription_msgs.parquet"
    totals = lambda cut: as_bag(spark_rows(merged_trends.trend_merge_job(spark, path, cut).select("hour_start", "category", "total")))
    assert totals(NOON.replace(hour=hour)) == totals(NOON)


def test_crawl_audit_counts_repeats_expiry_and_missing_deals(spark):
    entry = lambda i, expires=None: {"deal": {"id": i, "expires_at": expires}}
    body = lambda total, *entries: json.dumps({"query": {"total": total}, "deals": list(entries)})
    rows = [
        (1, "spa", 1, NOON, body(5, entry(1), entry(2, "2016-02-16T12:00:00Z"), {}, {"deal": {}})),
        (2, "spa", 2, NOON, body(4, entry(2, "2016-02-16T12:00:01Z"), entry(None))),
        (3, "spa", 3, NOON, body(9) + " trailing"),
        (4, "gym", 1, NOON, None),
        (5, "zoo", 1, NOON, json.dumps({"deals": []})),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, category_slug string, page_num int, fetched_at timestamp, body string")
    got = {r[0]: tuple(r)[1:] for r in crawl_audit(pages).collect()}
    assert got == {
        "spa": (3, 1, 4, 2, 1, 1, 4, 5, 3),
        "gym": (1, 1, 0, 0, 0, 0, None, None, None),
        "zoo": (1, 0, 0, 0, 0, 0, None, None, None),
    }
    assert sorted(r["page_id"] for r in unreadable_pages(pages).collect()) == [3, 4]


def test_a_later_cut_adds_only_what_came_since(spark, base_dir, tmp_path):
    path, work = f"{base_dir}/subscription_msgs.parquet", str(tmp_path)
    cuts = [datetime(2016, 2, 16, hour) for hour in (10, 12, 11)]
    for cut in cuts:
        got = merged_trends.trend_merge_job(spark, path, cut, work=work)
    # The cut of 11:00 came too late to count.
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(merged_trends.trend_merge_job(spark, path, cuts[1])))
    steps = [spark.read.parquet(f"{work}/batch-view/messages/step={n}") for n in (0, 1)]
    assert steps[1].agg({"arrived_at": "min"}).first()[0] >= cuts[0]
    assert steps[0].join(steps[1], "key").count() == 0


def test_many_merchants_at_one_spot_do_not_hide_a_nearer_branch(spark):
    # Made-up merchants: twenty share a spot, and the last of them has a branch next to the user too.
    spot = [{"id": i, "merchant_id": i, "merchant_latitude": "10.0", "merchant_longitude": "10.0", "updated_at": "2016-01-01T00:00:00Z"} for i in range(1, 21)]
    flat = deals(spark, *spot, {**spot[-1], "id": 99, "merchant_latitude": "10.5"})
    users = spark.createDataFrame([("u", 10.6, 10.0)], "time_of_creation string, latitude double, longitude double")
    got = nearest_merchants(users, flat, n=3).orderBy("rank").collect()
    assert [(r.merchant_id, r.deals) for r in got] == [(20, 2), (1, 1), (2, 1)]
