"""Malformed input, interrupted writes and reruns.  All records and messages are made up for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dealsmith.functions.json_text import is_json_object
from dealsmith.operators.subscriptions import parse_subscriptions
from dealsmith.plans.jobs import upsert_catalogue
from dealsmith.sources.pages import flatten_deals, unwrap_api_pages
from dealsmith.streaming import jobs as live
from dealsmith.streaming.runner import compact_batches, read_resolved


def test_only_whole_json_objects_count(spark):
    cases = {'{"a": 1}': True, ' {} ': True, '{"a": 1} oops }': False, '{"a":1}{"b":2}': False, "[1]": False, '{"a": 1': False, None: False, "": False,
             "{'a': 'x'}": False, '{"a": NaN}': False, '{"a": Infinity}': False, '{"a": "x"},"end"] junk': False, '{"a": 1},2] ': False}
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "text string, valid boolean")
    assert rows.where(is_json_object(F.col("text")) != F.col("valid")).count() == 0


def test_small_coordinates_have_no_exponent(spark):
    body = '{"deals": [{"deal": {"id": 1, "merchant": {"id": 2, "latitude": -0.0005, "longitude": 12.5}}}]}'
    pages = spark.createDataFrame([(1, "s", 1, body), (2, "s", 2, body + " and more }")], "page_id bigint, category_slug string, page_num int, body string")
    (deal,) = flatten_deals(unwrap_api_pages(pages)).collect()
    assert (deal.merchant_latitude, deal.merchant_longitude) == ("-0.0005", "12.5")


def test_an_incomplete_catalogue_version_is_passed_over(spark, tmp_path):
    columns = "id bigint, updated_at string, price double, discount_percentage double, number_sold bigint, title string"
    batch = lambda i: spark.createDataFrame([(i, "2016-02-01T00:00:00Z", 1.0, 0.5, 3, "t")], columns)
    root = str(tmp_path / "catalogue")
    upsert_catalogue(spark, root, batch(1), existing=batch(0))
    os.makedirs(f"{root}/version=1/_temporary")
    assert {r.id for r in upsert_catalogue(spark, root, batch(2)).collect()} == {0, 1, 2}
    assert {r.id for r in upsert_catalogue(spark, root, batch(3)).collect()} == {0, 1, 2, 3}


def test_compaction_leaves_a_half_written_batch_alone(spark, tmp_path):
    path, schema = str(tmp_path / "counts"), spark.createDataFrame([], "k string, n int").schema
    write = lambda batch, rows: spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/batch_id={batch}")
    write(0, [("a", 1), ("b", 1)])
    write(1, [("a", 2)])
    os.rename(f"{path}/batch_id=1/_SUCCESS", tmp_path / "aside")
    assert compact_batches(spark, path, schema, ["k"]) == 0
    write(1, [("a", 2), ("b", 2)])
    assert {(r.k, r.n) for r in read_resolved(spark, path, schema, ["k"]).collect()} == {("a", 2), ("b", 2)}


def test_a_rerun_without_new_data_repeats_no_window(spark, base_dir, tmp_path):
    path, work = f"{base_dir}/subscription_msgs.parquet", str(tmp_path / "sliding")
    first = {tuple(r) for r in live.sliding_top_categories_job(spark, path, work=work).collect()}
    again = live.sliding_top_categories_job(spark, path, work=work).collect()
    assert len(again) == len(first) and {tuple(r) for r in again} == first


def test_a_wrong_clock_makes_no_later_message_late(spark, tmp_path):
    landing = str(tmp_path / "topic")

    def land(msg_id, stamp, arrived):
        value = f'{{"name": "n{msg_id}", "subscribed_to": ["cafes"], "timestamp": {stamp}}}'
        rows = spark.createDataFrame([(msg_id, 0, arrived, None, value)], "msg_id bigint, topic_partition int, arrived_at string, msg_key string, value string")
        rows.withColumn("arrived_at", F.to_timestamp("arrived_at")).coalesce(1).write.mode("append").parquet(landing)

    def counts(job, name):
        rows = job(spark, landing, work=str(tmp_path / name)).collect()
        return sorted((r[0].year, r["count"]) for r in rows)

    land(1, 20160216120000, "2016-02-16 12:00:01")
    land(2, 20990101000000, "2016-02-16 12:00:02")
    for job, name in ((live.trending_counts_job, "trend"), (live.sliding_top_categories_job, "sliding")):
        assert {y for y, _ in counts(job, name)} == {2016, 2098, 2099} - ({2098} if name == "trend" else set())
    land(3, 20160216120001, "2016-02-16 12:00:03")
    assert counts(live.trending_counts_job, "trend") == [(2016, 2), (2099, 1)]
    sliding = counts(live.sliding_top_categories_job, "sliding")
    assert sum(n for y, n in sliding if y == 2016) == 20 and sum(n for y, n in sliding if y > 2016) == 10


def test_a_wrong_clock_makes_no_later_interaction_late(spark, tmp_path):
    landing = str(tmp_path / "events")

    def land(event_id, ts, ingested):
        rows = spark.createDataFrame([(event_id, "u", "cafes", "view", ts, ingested)], "event_id bigint, user_name string, category string, action string, ts string, ingested_at string")
        rows.withColumns({c: F.to_timestamp(c) for c in ("ts", "ingested_at")}).coalesce(1).write.mode("append").parquet(landing)

    land(1, "2016-02-16 12:00:00", "2016-02-16 12:00:01")
    land(2, "2099-01-01 00:00:00", "2016-02-16 12:00:02")
    live.interaction_trend_stream_job(spark, landing, work=str(tmp_path / "work")).count()
    land(3, "2016-02-16 12:00:02", "2016-02-16 12:00:03")
    rows = live.interaction_trend_stream_job(spark, landing, work=str(tmp_path / "work")).collect()
    assert sorted((r.window_start.year, r["views"]) for r in rows) == [(2016, 2), (2099, 1)]
