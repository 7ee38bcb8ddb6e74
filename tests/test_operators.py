"""Operators on small hand-made rows: defaults, versions, taxonomy, searches, affinity, trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dealsmith.operators import affinity, catalogue, search, subscriptions, taxonomy
from dealsmith.operators.versions import current_deals
from dealsmith.schemas import FLAT_DEAL

BLANK = {c: None for c in FLAT_DEAL.fieldNames()}


def flat(spark, rows):
    return spark.createDataFrame([tuple({**BLANK, **r}[c] for c in FLAT_DEAL.fieldNames()) for r in rows], FLAT_DEAL)


def nodes(spark):
    return spark.createDataFrame(
        [("eat-drink", None), ("cafes", "eat-drink"), ("cafes", "eat-drink"), ("bistros", "eat-drink"),
         ("seasonal", None), ("pop-up", "markets"), ("gadget_audio", "shop-goods"), ("shop-goods", None)],
        "slug string, parent_slug string",
    )


def labels(spark):
    return spark.createDataFrame(
        [("fitness", "Fitness"), ("fitness_product", "Fitness"), ("cafes", "Cafés"), ("gadget_audio", "Gadgets & Audio")],
        "slug string, label string",
    )


def test_distinct_keeps_versions_and_latest_keeps_one(spark):
    a = {"id": 1, "title": "A", "updated_at": "2016-01-05T00:00:00Z", "price": 5.0}
    later = {**a, "updated_at": "2016-01-06T00:00:00Z", "price": 6.0}
    df = flat(spark, [a, a, later])
    assert catalogue.distinct_deals(df).count() == 2
    cur = current_deals(df, ["id", "price"]).collect()
    assert [(r["id"], r["price"]) for r in cur] == [(1, 6.0)]


def test_version_rule_tie_breaks(spark):
    t = "2016-01-05T00:00:00Z"
    rows = [
        {"id": 1, "updated_at": None, "price": 1.0},
        {"id": 1, "updated_at": t, "price": 9.0, "number_sold": 5},
        {"id": 1, "updated_at": t, "price": 8.0, "number_sold": 1},
        {"id": 2, "updated_at": t, "price": 3.0, "number_sold": None},
        {"id": 2, "updated_at": t, "price": 3.0, "number_sold": 4},
        {"id": 3, "updated_at": t, "price": 3.0, "number_sold": 4, "title": None},
        {"id": 3, "updated_at": t, "price": 3.0, "number_sold": 4, "title": "b"},
        {"id": 3, "updated_at": "", "price": 0.5},
    ]
    cur = {r["id"]: r for r in current_deals(flat(spark, rows), ["id", "price", "number_sold", "title"]).collect()}
    assert cur[1]["price"] == 8.0
    assert cur[2]["number_sold"] == 4
    assert cur[3]["title"] == "b"


def test_taxonomy(spark):
    tax = {r["parent"]: r["children"] for r in taxonomy.build_taxonomy(nodes(spark)).collect()}
    assert tax == {"eat-drink": ["bistros", "cafes"], "seasonal": [], "markets": ["pop-up"], "shop-goods": ["gadget_audio"]}
    deals = flat(spark, [{"id": 1, "sub_category": "cafes"}, {"id": 2, "sub_category": "eat-drink"},
                         {"id": 3, "sub_category": None}, {"id": 4, "sub_category": "Cafes"}])
    got = taxonomy.assign_parent_category(deals.select("id", "sub_category"), nodes(spark)).collect()
    assert [(r["id"], r["parent"]) for r in got] == [(1, "eat-drink")]


def test_filter_by_label_matches_every_slug(spark):
    deals = flat(spark, [{"id": 1, "sub_category": "fitness"}, {"id": 2, "sub_category": "fitness_product"},
                         {"id": 3, "sub_category": "cafes"}])
    got = sorted(r["id"] for r in taxonomy.filter_by_label(deals, labels(spark), "Fitness").collect())
    assert got == [1, 2]
    assert taxonomy.filter_by_label(deals, labels(spark), "fitness").count() == 0


def test_search_by_discount_order(spark):
    rows = [{"id": i, "sub_category": "gadget_audio", "discount_percentage": d, "price": 5.0,
             "updated_at": "2016-01-05T00:00:00Z", "description": "<b>x</b>"} for i, d in [(1, 0.69), (2, 0.7), (3, 1.0)]]
    got = search.search_by_discount(flat(spark, rows), labels(spark)).orderBy("rank").collect()
    assert [(r["id"], r["discount_text"], r["description"], r["label"]) for r in got] == [
        (3, "100.00%", "x", "Gadgets & Audio"), (2, "70.00%", "x", "Gadgets & Audio")]


def test_search_by_price_cap(spark):
    rows = [{"id": i, "sub_category": "cafes", "price": p, "updated_at": "2016-01-05T00:00:00Z"} for i, p in [(1, 4.0), (2, 10.0), (3, 100.0)]]
    got = search.search_by_price(flat(spark, rows), nodes(spark), labels(spark), "eat-drink", 10).orderBy("rank").collect()
    assert [(r["id"], r["price_text"]) for r in got] == [(1, "$4.00"), (2, "$10.00")]


def test_rows_are_numbered_across_partitions(spark):
    from dealsmith.operators.versions import number_rows

    rows = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("v"))
    got = number_rows(rows.repartitionByRange(7, "v"), ["v"]).collect()
    assert len(got) == 1000 and all(r["rank"] == r["v"] + 1 for r in got)
    assert number_rows(rows.where("v < 0"), ["v"]).count() == 0


def test_providers_best_seller_first(spark):
    rows = [{"id": 1, "sub_category": "gadget_audio", "provider_name": "A", "number_sold": 9},
            {"id": 2, "sub_category": "gadget_audio", "provider_name": "B", "number_sold": 100},
            {"id": 3, "sub_category": "gadget_audio", "provider_name": None, "number_sold": None}]
    got = search.providers_by_category(flat(spark, rows)).orderBy("rank").collect()
    assert [(r["provider_name"], r["number_sold"]) for r in got] == [("B", 100), ("A", 9), (None, 0)]


def interactions(spark, rows):
    base = dt.datetime(2016, 2, 16, 8, 0, 0)
    data = [(i, u, c, a, base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=s + 1)) for i, (u, c, a, s) in enumerate(rows)]
    return spark.createDataFrame(data, "event_id long, user_name string, category string, action string, ts timestamp, ingested_at timestamp")


def test_affinity_walk(spark):
    df = interactions(spark, [
        ("p", "a", "purchase", 0),
        ("vf", "a", "view", 0), ("vf", "a", "favourite", 1),
        ("fp", "a", "favourite", 0), ("fp", "a", "purchase", 1),
        ("pf", "a", "purchase", 0), ("pf", "a", "favourite", 1),
        ("odd", "a", "View", 0), ("odd", None, "purchase", 1), ("odd", "b", "share", 2),
    ])
    got = {r["user_name"]: r["score"] for r in affinity.affinity_scores(df).collect()}
    assert got == {"p": 0.1, "vf": 0.5, "fp": 1.0, "pf": 0.5}


def test_affinity_tally_counts_history(spark):
    df = interactions(spark, [("u", "a", "favourite", 0), ("u", "a", "purchase", 70), ("w", "a", "view", 70)])
    rows = {(r["window_start"].minute, r["grain"]): (r["interactions"], r["affinity"]) for r in affinity.affinity_tally(df).collect()}
    assert rows[(0, "minute")] == (1, 0.5)
    assert rows[(1, "minute")] == (2, 1.1)
    assert rows[(0, "hour")] == (3, 1.1)


def msgs(spark, values):
    t = dt.datetime(2016, 2, 16, 12, 0, 0)
    return spark.createDataFrame([(i, 0, t, None, v) for i, v in enumerate(values)],
                                 "msg_id long, topic_partition int, arrived_at timestamp, msg_key string, value string")


def test_empty_subscription_gives_purchase_but_no_trend(spark):
    m = msgs(spark, ['{"name": "a", "subscribed_to": [], "timestamp": 20160216120000}'])
    assert subscriptions.subscription_events(m).count() == 0
    log = subscriptions.purchase_log(subscriptions.messages(m)).collect()
    assert [(r["purchased"], r["purchase_time"]) for r in log] == [("", 20160216120000)]


def test_equal_counts_in_one_window_both_survive(spark):
    m = msgs(spark, ['{"name": "a", "subscribed_to": ["x", "y"], "timestamp": 20160216120001}',
                     '{"name": "b", "subscribed_to": ["x", "y", "x"], "timestamp": "20160216120002"}',
                     '{"name": "b", "subscribed_to": ["z"], "timestamp": 20161316120002}', "not json {"])
    got = {(r["category"], r["count"]) for r in subscriptions.trending_counts(subscriptions.subscription_events(m)).collect()}
    assert got == {("x", 3), ("y", 2)}


def test_ttl_boundary_is_expired(spark):
    as_of = dt.datetime(2016, 2, 16, 12, 0, 0)
    df = spark.createDataFrame([(as_of - dt.timedelta(seconds=120), "old"), (as_of - dt.timedelta(seconds=117), "new"),
                                (as_of, "now"), (as_of + dt.timedelta(seconds=1), "future")], "ts timestamp, category string")
    got = {r["category"] for r in subscriptions.retain_recent(df, as_of, 120).collect()}
    assert got == {"new", "now"}


def test_describe_purchases_labels_in_order(spark):
    lab = spark.createDataFrame([("spa", "Spa"), ("yoga", "Yoga"), ("golf", "Golf")], "slug string, label string")
    m = msgs(spark, ['{"subscribed_to": ["spa"]}', '{"subscribed_to": ["spa", "yoga"]}',
                     '{"subscribed_to": ["spa", "yoga", "golf", "new-slug"]}', '{"name": "x"}', "[1]"])
    got = {r["msg_id"]: r["categories_text"] for r in subscriptions.describe_purchases(m, lab).collect()}
    assert got == {0: "Spa", 1: "Spa, and Yoga", 2: "Spa, Yoga, Golf, and new-slug", 3: ""}


def test_co_subscription_pairs(spark):
    m = msgs(spark, ['{"subscribed_to": ["b", "a", "a", "c"]}', '{"subscribed_to": ["b", "a", "a", "c"]}',
                     '{"subscribed_to": ["a", "b"]}', '{"subscribed_to": []}'])
    got = {(r["category_a"], r["category_b"]): r["messages"] for r in subscriptions.category_co_subscription(m).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def test_quality_check_flags(spark):
    report = spark.createDataFrame([("missing_price", 6), ("bad_expiry", 1)], "rule string, rows long")
    assert catalogue.check_quality(report, 10, 0.5, fail=False) == ["missing_price"]
    try:
        catalogue.check_quality(report, 10, {"bad_expiry": 0.05}, fail=True)
        raise AssertionError("expected a failure")
    except catalogue.DataQualityError:
        pass


def test_deal_id_sets_uncapped(spark):
    rows = [{"id": i % 7, "sub_category": "s", "price": 1.0, "discount_percentage": None} for i in range(50)]
    got = catalogue.deal_id_sets(flat(spark, rows)).collect()
    assert [r["deal_ids"] for r in got] == [list(range(7))]


def test_heavy_hitters(spark):
    rows = [("u", "hot", "view", i) for i in range(95)] + [("u", f"c{i}", "view", i) for i in range(5)]
    got = {r["category"]: r["est_count"] for r in affinity.heavy_hitter_categories(interactions(spark, rows)).collect()}
    assert got == {"hot": 95}


def test_zero_missing_keeps_types(spark):
    df = flat(spark, [{"id": 1}])
    row = search.zero_missing(df, "price", "number_sold").select("price", "number_sold").collect()[0]
    assert row["price"] == 0.0 and row["number_sold"] == 0
    assert F is not None


def test_dense_ids_are_a_permutation(spark):
    df = spark.createDataFrame([(f"u{i % 37}",) for i in range(500)], "user_name string").repartition(7)
    ids = affinity.dense_ids(df, "user_name", "u").collect()
    assert sorted(r["u"] for r in ids) == list(range(37))
    assert len({r["user_name"] for r in ids}) == 37
