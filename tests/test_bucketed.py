"""Tables in buckets: no shuffle for their own rows, and upserts that equal resolving everything."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dealsmith.operators.versions import current_deals, latest_per_key
from dealsmith.plans import jobs
from dealsmith.plans.jobs import merge_catalogue, upsert_catalogue
from dealsmith.sources.bucketed import read_bucketed, write_bucketed
from dealsmith.streaming import jobs as live
from dealsmith.streaming.runner import batch_writer, compact_batches, read_resolved
from dealsmith.tables import read_table
from tests.compare import as_bag, spark_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_of_wide_rows_meet_without_a_shuffle(spark, tmp_path):
    deals = spark.range(3000).select((F.col("id") % 700).alias("id"), F.col("id").alias("v"), F.repeat(F.lit("x"), 500).alias("description"))
    write_bucketed(deals, str(tmp_path / "deals"), ["id"])
    latest = latest_per_key(read_bucketed(spark, str(tmp_path / "deals"), ["id"]), ["id"], [("v", "desc")])
    assert "Exchange" not in plan(latest) and latest.count() == 700
    deals.limit(5).write.parquet(str(tmp_path / "plain"))
    assert read_bucketed(spark, str(tmp_path / "plain"), ["id"]).count() == 5


def test_a_merge_shuffles_the_batch_only(spark, tmp_path):
    columns = "id bigint, updated_at string, price double, discount_percentage double, number_sold bigint, title string"
    # Deals made up for the test, one without an id.
    row = lambda i, day: (i, f"2016-02-{day:02}T00:00:00Z", 1.0, 0.5, day, "t")
    old = spark.createDataFrame([row(i, 1) for i in range(200)] + [row(None, 1)], columns)
    first = upsert_catalogue(spark, str(tmp_path), old, existing=old.limit(0))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch = spark.createDataFrame([row(5, 2), row(6, 0), row(900, 3), row(None, 4)], columns)
        untouched = plan(merge_catalogue(first, batch)).split("Union")[1].split("Window")[0]
        assert "Bucketed: true" in untouched and untouched.index("Bucketed: true") < untouched.index("Exchange")
        merged = {r.id: r.number_sold for r in upsert_catalogue(spark, str(tmp_path), batch).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert merged == {i: 1 for i in range(200)} | {5: 2, 900: 3, None: 4}


def test_compacted_upserts_equal_resolving_all_versions(spark, tmp_path):
    path, schema, keys, order = str(tmp_path / "log"), spark.createDataFrame([], "k string, at int, v int").schema, ["k"], [("at", "desc")]
    batches = [[("a", 1, 1), ("a", 2, 2), ("b", 1, 3), (None, 1, 4)], [("b", 0, 5), ("c", 1, 6)], [(None, 0, 7), ("a", 0, 8), ("d", 1, 9)]]
    want = {}
    for number, rows in enumerate(batches):
        batch_writer(path)(spark.createDataFrame(rows, schema), number)
        want |= {k: v for k, _, v in sorted(rows, key=lambda r: r[1])}
        read = lambda: {r.k: r.v for r in read_resolved(spark, path, schema, keys, order=order).collect()}
        assert read() == want
        assert compact_batches(spark, path, schema, keys, order) == number and read() == want
    assert compact_batches(spark, path, schema, keys, order) == 2 and os.listdir(f"{path}__compacted")


def test_upserted_purchases_are_compacted_between_runs(spark, base_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "COMPACT_AFTER", 1)
    source, work = f"{base_dir}/subscription_msgs.parquet", str(tmp_path / "work")
    first = sorted(live.upsert_table_job(spark, source, work=work).collect())
    assert sorted(live.upsert_table_job(spark, source, work=work).collect()) == first
    assert os.listdir(f"{work}/versions__compacted")


def test_current_deals_of_a_kept_history_need_no_shuffle(spark, base_dir, tmp_path):
    history = str(tmp_path / "history")
    for _ in range(2):
        kept = jobs.keep_deal_history(spark, base_dir, history)
    flat = read_table(spark, base_dir, "flat_deals")
    assert kept.count() == 2 * flat.count()
    current = current_deals(kept)
    assert "description" in current.columns and "Exchange" not in plan(current)
    assert as_bag(spark_rows(current)) == as_bag(spark_rows(current_deals(flat)))
    sizes = [sorted(jobs.serving_refresh_job(spark, base_dir, str(tmp_path / ("kept" if h else "landed")), history=h).collect()) for h in (None, history)]
    assert sizes[0] == sizes[1]
