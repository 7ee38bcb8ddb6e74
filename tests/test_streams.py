"""Streams: equal to the batch rule, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealsmith.operators import affinity, subscriptions as subs
from dealsmith.streaming import jobs as live
from tests.compare import as_bag, spark_rows


def split_table(spark, src: str, parts: int, order_col: str) -> list[str]:
    """Land a table as ``parts`` files in arrival order; returns the file paths."""
    folder = tempfile.mkdtemp(prefix="landed-")
    df = spark.read.parquet(src).withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        out = os.path.join(folder, f"stage-{p}")
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def land(spark, staged: list[str], folder: str) -> None:
    """Copy staged files into a landing folder one part at a time (as new files arriving)."""
    os.makedirs(folder, exist_ok=True)
    for path in staged:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                shutil.copyfile(os.path.join(path, name), os.path.join(folder, f"{os.path.basename(path)}-{name}"))


@pytest.fixture(scope="module")
def msg_parts(spark, base_dir):
    return split_table(spark, f"{base_dir}/subscription_msgs.parquet", 3, "msg_id")


@pytest.fixture(scope="module")
def interaction_parts(spark, base_dir):
    return split_table(spark, f"{base_dir}/interactions.parquet", 3, "ingested_at")


def test_trending_counts_restart_equals_batch(spark, base_dir, msg_parts):
    landing = tempfile.mkdtemp(prefix="topic-")
    work = tempfile.mkdtemp(prefix="work-")
    land(spark, msg_parts[:1], landing)
    live.trending_counts_job(spark, landing, work=work).count()
    land(spark, msg_parts[1:], landing)
    streamed = live.trending_counts_job(spark, landing, work=work)
    batch = subs.trending_counts(subs.subscription_events(spark.read.parquet(f"{base_dir}/subscription_msgs.parquet")))
    assert as_bag(spark_rows(streamed)) == as_bag(spark_rows(batch.select("ts", "category", "count")))
    events = subs.subscription_events(spark.read.parquet(f"{base_dir}/subscription_msgs.parquet")).count()
    assert streamed.agg(F.sum("count")).collect()[0][0] == events


def test_read_event_stream_restarts_exactly_once(spark, base_dir, msg_parts):
    landing = tempfile.mkdtemp(prefix="topic-")
    work = tempfile.mkdtemp(prefix="work-")
    land(spark, msg_parts[:2], landing)
    live.read_event_stream_job(spark, landing, work=work).count()
    live.read_event_stream_job(spark, landing, work=work).count()
    land(spark, msg_parts[2:], landing)
    final = live.read_event_stream_job(spark, landing, work=work)
    ids = [r["msg_id"] for r in final.select("msg_id").collect()]
    table = [r["msg_id"] for r in spark.read.parquet(f"{base_dir}/subscription_msgs.parquet").select("msg_id").collect()]
    assert sorted(ids) == sorted(table)


def test_upsert_replay_changes_nothing(spark, base_dir, msg_parts):
    landing = tempfile.mkdtemp(prefix="topic-")
    work = tempfile.mkdtemp(prefix="work-")
    land(spark, msg_parts, landing)
    first = spark_rows(live.upsert_table_job(spark, landing, work=work))
    again = spark_rows(live.upsert_table_job(spark, landing, work=work))
    assert as_bag(first) == as_bag(again)
    msgs = spark.read.parquet(f"{base_dir}/subscription_msgs.parquet")
    batch = subs.upsert_purchases(
        subs.purchase_log(subs.messages(msgs)).join(msgs.select("msg_id", "arrived_at"), "msg_id")
    ).select("name", "purchase_time", "purchased")
    assert as_bag(first) == as_bag(spark_rows(batch))


def test_dedupe_and_affinity_streams_equal_batch(spark, base_dir, interaction_parts):
    landing = tempfile.mkdtemp(prefix="events-")
    work_d = tempfile.mkdtemp(prefix="work-")
    work_a = tempfile.mkdtemp(prefix="work-")
    land(spark, interaction_parts[:1], landing)
    live.dedupe_event_stream_job(spark, landing, work=work_d).count()
    live.affinity_stream_job(spark, landing, work=work_a).count()
    land(spark, interaction_parts[1:], landing)
    table = spark.read.parquet(f"{base_dir}/interactions.parquet")
    deduped = live.dedupe_event_stream_job(spark, landing, work=work_d)
    assert as_bag(spark_rows(deduped)) == as_bag(spark_rows(table.distinct()))
    scores = live.affinity_stream_job(spark, landing, work=work_a)
    assert as_bag(spark_rows(scores)) == as_bag(spark_rows(affinity.affinity_scores(table)))


def test_archive_keeps_every_message_verbatim(spark, base_dir, msg_parts):
    landing = tempfile.mkdtemp(prefix="topic-")
    work = tempfile.mkdtemp(prefix="work-")
    land(spark, msg_parts[:1], landing)
    live.archive_stream_job(spark, landing, work=work).count()
    land(spark, msg_parts[1:], landing)
    out = live.archive_stream_job(spark, landing, work=work)
    msgs = spark.read.parquet(f"{base_dir}/subscription_msgs.parquet")
    for area in ("history", "cached"):
        got = out.where(F.col("area") == area).select("msg_id", "value")
        assert as_bag(spark_rows(got)) == as_bag(spark_rows(msgs.select("msg_id", "value")))


def test_live_job_keeps_up_and_equals_batch(spark, base_dir, msg_parts):
    import time

    from dealsmith.streaming.runner import read_batches, resolve_latest

    landing = tempfile.mkdtemp(prefix="topic-")
    work = tempfile.mkdtemp(prefix="live-")
    land(spark, msg_parts[:1], landing)
    queries = live.start_subscription_stream(spark, landing, work, interval="1 second")
    try:
        def settle():
            deadline = time.time() + 120
            while time.time() < deadline:
                time.sleep(3)
                if all(not q.status["isDataAvailable"] and not q.status["isTriggerActive"] for q in queries):
                    for q in queries:
                        q.processAllAvailable()
                    return
            raise AssertionError("live job did not settle")

        settle()
        land(spark, msg_parts[1:], landing)
        settle()
        durations = [p["batchDuration"] for q in queries for p in q.recentProgress if p["numInputRows"] > 0]
        assert durations and max(durations) < 30000
    finally:
        for q in queries:
            q.stop()
    schema = "window_start timestamp, category string, count bigint"
    from pyspark.sql.types import _parse_datatype_string

    counts = resolve_latest(read_batches(spark, f"{work}/trends/counts", _parse_datatype_string(schema)), ["window_start", "category"])
    batch = subs.trending_counts(subs.subscription_events(spark.read.parquet(f"{base_dir}/subscription_msgs.parquet")))
    assert as_bag(spark_rows(counts)) == as_bag(spark_rows(batch.select("ts", "category", "count")))


def test_dedupe_state_stays_bounded(spark, base_dir, interaction_parts):
    from dealsmith.streaming.runner import run_stream

    landing = tempfile.mkdtemp(prefix="events-")
    work = tempfile.mkdtemp(prefix="work-")
    sizes = []
    for part in interaction_parts:
        land(spark, [part], landing)
        stream = live.dedupe_interactions_stream(live.interaction_source(spark, landing), "10 minutes")
        query = run_stream(stream, f"{work}/checkpoint", sink=f"{work}/out")
        sizes.append(sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"]))
    total = spark.read.parquet(f"{base_dir}/interactions.parquet").count()
    assert max(sizes) < total / 2 and sizes[-1] < total / 3, (sizes, total)


def test_compaction_keeps_results_and_new_batches(spark, base_dir, msg_parts):
    landing = tempfile.mkdtemp(prefix="topic-")
    work = tempfile.mkdtemp(prefix="work-")
    land(spark, msg_parts[:2], landing)
    before = spark_rows(live.trending_counts_job(spark, landing, work=work))
    from dealsmith.streaming.runner import compact_batches

    schema = live.TREND_COUNT_SCHEMA
    assert compact_batches(spark, f"{work}/counts", schema, ["window_start", "category"]) is not None
    after = spark_rows(live.trending_counts_job(spark, landing, work=work))
    assert as_bag(after) == as_bag(before)
    land(spark, msg_parts[2:], landing)
    final = live.trending_counts_job(spark, landing, work=work)
    batch = subs.trending_counts(subs.subscription_events(spark.read.parquet(f"{base_dir}/subscription_msgs.parquet")))
    assert as_bag(spark_rows(final)) == as_bag(spark_rows(batch.select("ts", "category", "count")))


def send(spark, folder, messages):
    """Lands messages ``(id, arrival, named time)`` made up for the test; equal times make equal values."""
    rows = [(i, 0, f"2016-02-16 {arrived}", f'{{"name": "n", "subscribed_to": ["a"], "timestamp": {at}}}') for i, arrived, at in messages]
    made = spark.createDataFrame(rows, "msg_id bigint, topic_partition int, at string, value string")
    made.select("msg_id", "topic_partition", F.to_timestamp("at").alias("arrived_at"), "value").coalesce(1).write.mode("append").parquet(folder)


def test_a_copy_counts_once_whether_it_comes_ahead_of_its_time_or_on_time(spark, tmp_path):
    landing, work = str(tmp_path / "topic"), str(tmp_path / "work")
    send(spark, landing, [(1, "12:00:00", 20160216150000), (2, "12:00:01", 20160216120001), (3, "12:00:02", 20160216120001)])
    assert live.trending_counts_job(spark, landing, work=work).agg(F.sum("count")).first()[0] == 2
    # The message dated 15:00 comes again on time, after a restart, and once more.
    send(spark, landing, [(4, "15:00:00", 20160216150000), (5, "15:00:01", 20160216150000), (6, "15:00:02", 20160216145959)])
    counts = live.trending_counts_job(spark, landing, work=work)
    assert sorted(f"{r.ts:%H:%M:%S} {r['count']}" for r in counts.collect()) == ["12:00:00 1", "14:59:57 1", "15:00:00 1"]


def test_sliding_windows_add_up_their_slides(spark, base_dir):
    msgs = subs.timed_messages(spark.read.parquet(f"{base_dir}/subscription_msgs.parquet"))
    added = live.category_counts(msgs, "30 seconds", "3 seconds")
    events = msgs.select("event_time", F.explode("subscribed_to").alias("category"))
    plain = events.groupBy(F.window("event_time", "30 seconds", "3 seconds").alias("w"), "category").count()
    assert as_bag(spark_rows(added)) == as_bag(spark_rows(plain.select("w.start", "category", "count")))
