"""Jobs without reference SQL, checked by round trips, laws and brute-force versions."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F
from dealsmith.plans import catalogue, events, jobs
from dealsmith.schemas import FLAT_DEAL, FLAT_DEAL_COLUMNS
from tests.compare import as_bag, spark_rows


def test_publish_json_round_trip(spark, base_dir):
    out = tempfile.mkdtemp(prefix="messages-") + "/m"
    messages = catalogue.publish_json(spark, base_dir, out_dir=out)
    parsed = messages.select(F.from_json("message", FLAT_DEAL).alias("r")).select("r.*")
    flat = spark.read.parquet(f"{base_dir}/flat_deals.parquet")
    assert as_bag(spark_rows(parsed)) == as_bag(spark_rows(flat))
    sample = json.loads(messages.first()["message"])
    assert sorted(sample) == sorted(FLAT_DEAL_COLUMNS)
    assert spark.read.text(out).count() == flat.count()


def test_profile_dataset_is_repeatable(spark, base_dir):
    a = catalogue.profile_dataset(spark, base_dir).collect()[0]
    b = catalogue.profile_dataset(spark, base_dir).collect()[0]
    flat = spark.read.parquet(f"{base_dir}/flat_deals.parquet")
    assert a["row_count"] == flat.count()
    assert a["distinct_ids"] == flat.select("id").distinct().count()
    assert a["sample_ids"] == b["sample_ids"] and len(a["sample_ids"]) == 5
    ids = {r["id"] for r in flat.select("id").collect()}
    assert set(a["sample_ids"]) <= ids


def test_price_quantiles_rank_error(spark, base_dir):
    from dealsmith.operators.versions import current_deals

    current = current_deals(spark.read.parquet(f"{base_dir}/flat_deals.parquet"), ["id", "sub_category", "price"])
    prices = {}
    for r in current.where("sub_category is not null and price is not null").collect():
        prices.setdefault(r["sub_category"], []).append(r["price"])
    got = {r["sub_category"]: r for r in catalogue.approx_price_quantiles(spark, base_dir).collect()}
    assert got.keys() == prices.keys()
    for sub, values in prices.items():
        values.sort()
        n = len(values)
        assert got[sub]["n"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[sub][col]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= slack + 1, (sub, col, v)


def _pages_brute_force(pages):
    out = []
    for page in pages:
        body = page["body"]
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("deals"), list):
            continue
        for pos, entry in enumerate(doc["deals"]):
            deal = entry.get("deal") if isinstance(entry, dict) else None
            if not isinstance(deal, dict) or not deal:
                continue
            merchant = deal.get("merchant") or {}
            out.append((page["page_id"], pos, deal.get("id"), deal.get("short_title"), merchant.get("id"),
                        merchant.get("name") or ""))
    return out


def test_page_ingest_matches_brute_force(spark, base_dir):
    from dealsmith.sources import pages as page_ops

    landed = spark.read.parquet(f"{base_dir}/api_pages.parquet")
    entries = page_ops.unwrap_api_pages(landed)
    flat = entries.select("page_id", "pos", *[c.alias(n) for c, n in zip(
        [F.col("deal.id"), F.col("deal.short_title"), F.col("deal.merchant.id")], ["id", "title", "merchant_id"])],
        F.when(F.col("deal.merchant.name").isNull() | (F.col("deal.merchant.name") == ""), "").otherwise(F.col("deal.merchant.name")).alias("name"))
    assert as_bag(spark_rows(flat)) == as_bag(_pages_brute_force(landed.collect()))
    out = jobs.page_ingest_job(spark, base_dir, out_dir=tempfile.mkdtemp(prefix="ingest-"))
    assert out.count() == len(_pages_brute_force(landed.collect()))
    assert out.where("merchant_name is null or merchant_latitude is null").count() == 0


def test_prototype_load_counts(spark, base_dir):
    got = {r["parent_category"]: r["unique_deals"] for r in jobs.prototype_load_job(spark, base_dir, out_dir=tempfile.mkdtemp(prefix="proto-")).collect()}
    assert set(got) == {"shop-goods", "eat-drink", "outings"}
    flat = spark.read.parquet(f"{base_dir}/flat_deals.parquet")
    edges = spark.read.parquet(f"{base_dir}/category_nodes.parquet").where("parent_slug in ('shop-goods', 'eat-drink', 'outings')").select("slug", "parent_slug").distinct()
    narrow = flat.join(edges, flat["sub_category"] == edges["slug"]).withColumn("category", F.col("parent_slug")).select(*FLAT_DEAL_COLUMNS[:16])
    expected = narrow.dropna().distinct().groupBy("category").count()
    assert got == {**{p: 0 for p in got}, **{r["category"]: r["count"] for r in expected.collect()}}


def test_serving_refresh_reports_views(spark, base_dir):
    got = {r["view_name"]: r["row_count"] for r in jobs.serving_refresh_job(spark, base_dir, out_dir=tempfile.mkdtemp(prefix="serving-")).collect()}
    assert set(got) == {"deals_by_id", "deals_by_discount", "deals_by_price", "merchants", "providers_by_category"}
    assert got["deals_by_id"] == got["deals_by_discount"] == got["deals_by_price"]


def test_purchase_feed_shape(spark, base_dir):
    feed = events.purchase_feed(spark, base_dir).orderBy("rank").collect()
    assert len(feed) <= 15
    for r in feed:
        assert r["message"].endswith(r["categories_text"])
    again = [r["message"] for r in events.purchase_feed(spark, base_dir).orderBy("rank").collect()]
    assert again == [r["message"] for r in feed]


def test_deal_alerts_digest(spark, base_dir):
    alerts = events.deal_alerts(spark, base_dir)
    rows = alerts.collect()
    assert rows
    for r in rows:
        assert 1 <= len(r["deal_ids"]) <= 5 and r["new_deals"] >= len(r["deal_ids"])
    assert alerts.select("name", "category").distinct().count() == len(rows)


def test_recommendations_beat_random_on_held_out_pairs(spark, base_dir):
    from dealsmith.operators.affinity import affinity_scores, category_recommendations

    interactions = spark.read.parquet(f"{base_dir}/interactions.parquet")
    pairs = affinity_scores(interactions).select("user_name", "category")
    held = pairs.sample(fraction=0.2, seed=11)
    train = interactions.join(held, ["user_name", "category"], "left_anti")
    recs = category_recommendations(train, k=5)
    rows = recs.collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r["user_name"], []).append(r)
    assert all(len(v) <= 5 for v in per_user.values())
    engaged = {(r["user_name"], r["category"]) for r in affinity_scores(train).select("user_name", "category").collect()}
    assert not any((r["user_name"], r["category"]) in engaged for r in rows)
    held_pairs = {(r["user_name"], r["category"]) for r in held.collect()}
    hits = sum((r["user_name"], r["category"]) in held_pairs for r in rows)
    n_categories = interactions.where("category is not null").select("category").distinct().count()
    random_hits = 0.0
    for user, recs_for_user in per_user.items():
        unseen = n_categories - sum(1 for u, _ in engaged if u == user)
        held_for_user = sum(1 for u, _ in held_pairs if u == user)
        if unseen > 0:
            random_hits += len(recs_for_user) * held_for_user / unseen
    assert hits > random_hits


def test_page_skips_match_brute_force(spark, base_dir):
    from dealsmith.sources.pages import page_skips

    landed = spark.read.parquet(f"{base_dir}/api_pages.parquet")
    expected = {"unreadable": 0, "empty": 0}
    for page in landed.collect():
        try:
            doc = json.loads(page["body"]) if page["body"] is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("deals"), list):
            expected["unreadable"] += 1
        elif not doc["deals"]:
            expected["empty"] += 1
    got = {r["cause"]: r["count"] for r in page_skips(landed).collect()}
    assert {k: got.get(k, 0) for k in expected} == expected


def test_compact_times_give_back_the_number(spark, base_dir):
    rows = events.compact_times(spark, base_dir).where("event_time is not null").collect()
    msgs = {r["msg_id"]: r["value"] for r in spark.read.parquet(f"{base_dir}/subscription_msgs.parquet").collect()}
    assert rows
    for r in rows:
        assert r["compact"] == int(json.loads(msgs[r["msg_id"]])["timestamp"])


def test_stated_laws(spark, base_dir):
    from collections import Counter

    from dealsmith.operators import catalogue as cat_ops
    from dealsmith.operators import subscriptions as subs

    flat = spark.read.parquet(f"{base_dir}/flat_deals.parquet")
    default = Counter(spark_rows(catalogue.drop_incomplete(spark, base_dir)))
    subset = Counter(spark_rows(catalogue.drop_incomplete(spark, base_dir, ["expires_at", "number_sold"])))
    assert not default - subset
    once = cat_ops.distinct_deals(flat)
    assert as_bag(spark_rows(cat_ops.distinct_deals(once))) == as_bag(spark_rows(once))
    assert catalogue.assign_parent_category(spark, base_dir).count() <= flat.count()
    msgs = spark.read.parquet(f"{base_dir}/subscription_msgs.parquet")
    lengths = subs.messages(msgs).select(F.coalesce(F.size("subscribed_to"), F.lit(0)).alias("n"))
    expected = sum(max(r["n"], 0) for r in lengths.collect())
    assert events.explode_subscriptions(spark, base_dir).count() == expected
