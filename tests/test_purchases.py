"""Traced and mapped purchases, and competing providers, on small made-up rows with known answers."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from dealsmith.operators.purchases import purchase_attribution, purchase_map
from dealsmith.operators.timeline import catalogue_timeline, provider_comparison
from tests.test_offers_and_audits import deals

NOON = datetime(2016, 2, 16, 12)


def messages(spark, *values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id bigint, value string")


def test_a_purchase_is_traced_to_the_last_touch_before_it(spark):
    one = '{"name": "ann", "subscribed_to": ["spa", "zoo", "spa", null], "timestamp": 20160216120000}'
    later = '{"name": "ann", "subscribed_to": ["spa"], "timestamp": 20160216130000}'
    seconds = lambda s: NOON + timedelta(seconds=s)
    touches = [
        (1, "ann", "spa", "view", seconds(-90)), (2, "ann", "spa", "favourite", seconds(0)), (3, "ann", "spa", "view", seconds(0)),
        (4, "ann", "spa", "purchase", seconds(0)), (5, "ann", "spa", "view", seconds(1.5)), (6, "bob", "zoo", "view", seconds(-5)),
    ]
    interactions = spark.createDataFrame([*touches, touches[2]], "event_id bigint, user_name string, category string, action string, ts timestamp")
    got = purchase_attribution(messages(spark, one, one, later, "{}"), interactions).collect()
    assert {(r.purchase_time.hour, r.category): (r.event_id, r.action, r.seconds_before) for r in got} == {
        (12, "spa"): (3, "view", 0), (12, "zoo"): (None, None, None), (13, "spa"): (5, "view", 3598),
    }
    assert len(got) == 3


def test_purchases_are_shared_among_profiles_with_the_name(spark):
    bought = '{"name": "Ann Lee", "subscribed_to": ["spa", "spa"], "timestamp": 20160216120000}'
    unknown = '{"name": "nobody", "subscribed_to": ["spa"], "timestamp": 20160216120000}'
    users = [("ANN LEE", -0.5, 10.9), (" ann lee ", -0.1, 10.0), ("Ann Lee", 95.0, 1.0), ("Ann Lee", None, 1.0), ("Bob", 1.0, 1.0)]
    profiles = spark.createDataFrame(users, "full_name string, latitude double, longitude double")
    got = {(r.lat_cell, r.lon_cell): r.purchases for r in purchase_map(messages(spark, bought, bought, unknown), profiles).collect()}
    assert got.keys() == {(-1, 10), (None, None)} and math.isclose(got[-1, 10], 1) and math.isclose(got[None, None], 2)


def test_only_competing_providers_are_compared(spark):
    row = lambda i, provider, price, merchant=7: {"id": i, "merchant_id": merchant, "sub_category": "spa", "provider_name": provider, "price": price}
    flat = deals(spark, row(1, "b", 20.0), row(2, "b", 12.0), row(3, "a", 12.0), row(4, "c", 0.0), row(5, "a", 5.0, 8), row(6, "a", 5.0, 0), row(7, "b", 5.0, 0))
    got = [tuple(r) for r in provider_comparison(flat).orderBy("rank").collect()]
    assert got == [(7, "spa", 1, "a", 3, 12.0, 1, 0.0), (7, "spa", 2, "b", 2, 12.0, 2, 0.0)]


def test_the_timeline_follows_every_version(spark):
    row = lambda day, price, **more: {"id": 1, "sub_category": "spa", "price": price, "updated_at": f"2016-01-{day}", **more}
    flat = deals(
        spark,
        row("05T10:00:00Z", 10.0), row("05T23:00:00Z", 20.0), row("07T00:00:00Z", 30.0, expires_at="2016-01-09T00:00:00Z"),
        row("07T00:00:00Z", 30.0, expires_at="2016-01-09T00:00:00Z"), {"id": 2, "sub_category": "spa", "price": 1.0, "updated_at": "soon"},
    )
    nodes = spark.createDataFrame([("spa", "health")], "slug string, parent_slug string")
    got = {r.day.day: (r.live_deals, r.new_deals, r.avg_price, r.avg_discount) for r in catalogue_timeline(flat, nodes).collect()}
    assert got == {5: (1, 1, 20.0, None), 6: (1, 0, 20.0, None), 7: (1, 0, 30.0, None), 8: (1, 0, 30.0, None)}
