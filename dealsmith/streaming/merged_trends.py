"""Hourly purchase totals from a batch view of archived messages and a live view of later ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsmith.config import tune_streaming as tune, work_dir
from dealsmith.operators.subscriptions import timed_messages
from dealsmith.sources.folders import numbered_folders
from dealsmith.streaming.jobs import subscription_source
from dealsmith.streaming.runner import read_sink, run_stream
from dealsmith.tables import with_utc_timestamps

CUT = datetime(2016, 2, 16, 12, 0, 0)


def keyed_messages(msgs: DataFrame) -> DataFrame:
    """Validly timed messages, each with ``key``, a digest that only redeliveries share."""
    key = F.unhex(F.sha2("value", 256)).alias("key")
    return timed_messages(msgs, distinct_values=False).select(key, "arrived_at", "event_time", "subscribed_to")


def hourly_purchases(messages: DataFrame, name: str) -> DataFrame:
    """Purchases per hour of event time and category, as the column ``name``."""
    purchases = messages.select(
        F.date_trunc("hour", "event_time").alias("hour_start"), F.explode("subscribed_to").alias("category")
    )
    known = purchases.where(F.col("category").isNotNull())
    return known.groupBy("hour_start", "category").agg(F.count(F.lit(1)).alias(name))


STEPS = "step"


def batch_steps(spark: SparkSession, root: str) -> tuple[list[int], datetime | None]:
    """The finished steps of the batch view, and the cut that they reach."""
    steps = numbered_folders(spark, f"{root}/cuts", STEPS)
    return steps, spark.read.parquet(f"{root}/cuts/{STEPS}={steps[-1]}").first()["cut"] if steps else None


def archived_keys(spark: SparkSession, root: str, steps: list[int]) -> DataFrame:
    return spark.read.parquet(*(f"{root}/messages/{STEPS}={n}" for n in steps)).select("key")


def extend_batch_view(landed: DataFrame, root: str, cut: datetime) -> None:
    """Add the messages that arrived between the last cut and this one to the batch view.

    A step holds its new messages, so later copies are known, and their hourly counts.  It counts once
    its cut is written; what a failed run left behind is passed over.
    """
    spark = landed.sparkSession
    steps, last = batch_steps(spark, root)
    if last is not None and last >= cut:
        return
    fresh = landed.where(F.col("arrived_at") < F.lit(cut))
    if last is not None:
        fresh = fresh.where(F.col("arrived_at") >= F.lit(last))
    new = keyed_messages(fresh).dropDuplicates(["key"])
    if steps:
        new = new.join(archived_keys(spark, root, steps), "key", "left_anti")
    number = max(numbered_folders(spark, f"{root}/messages", STEPS, complete=False), default=-1) + 1
    new.write.parquet(f"{root}/messages/{STEPS}={number}")
    written = spark.read.parquet(f"{root}/messages/{STEPS}={number}")
    hourly_purchases(written, "batch_count").write.parquet(f"{root}/hours/{STEPS}={number}")
    spark.createDataFrame([(cut,)], "cut timestamp").write.parquet(f"{root}/cuts/{STEPS}={number}")


def merge_views(spark: SparkSession, batch_view: str, live: DataFrame) -> DataFrame:
    """Both views as one table of totals; live copies of messages in the batch view don't count."""
    steps, _ = batch_steps(spark, batch_view)
    later = live.dropDuplicates(["key"]).join(archived_keys(spark, batch_view, steps), "key", "left_anti")
    views = spark.read.parquet(*(f"{batch_view}/hours/{STEPS}={n}" for n in steps)).unionByName(
        hourly_purchases(later, "live_count"), allowMissingColumns=True
    )
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("batch_count", "live_count")]
    merged = views.groupBy("hour_start", "category").agg(*counts)
    return merged.withColumn("total", F.col("batch_count") + F.col("live_count"))


def trend_merge_job(spark: SparkSession, path: str, cut: datetime = CUT, work: str | None = None) -> DataFrame:
    """Hourly category totals: messages that arrived before ``cut`` in batch, all others as a stream.

    The live view keeps the messages themselves, since the stretch after the cut is short.  It needs
    no watermark, so no message is ever too late for it.  With the same ``work`` folder the stream goes
    on where it stopped, and a later cut adds only what arrived since the last one to the batch view; a
    cut never moves back.
    """
    tune(spark)
    root = work or work_dir(spark, "merged-trends")
    landed = with_utc_timestamps(spark.read.parquet(path))
    batch_view = f"{root}/batch-view"
    extend_batch_view(landed, batch_view, cut)

    since_cut = F.col("arrived_at") >= F.lit(cut)
    stream = keyed_messages(subscription_source(spark, path).where(since_cut))
    run_stream(stream, f"{root}/checkpoint", sink=f"{root}/live")
    return merge_views(spark, batch_view, read_sink(spark, f"{root}/live", stream.schema).where(since_cut))
