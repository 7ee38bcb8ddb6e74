"""User visits from the interaction stream.

Events of one user in the same stretch of time, no longer than the gap that ends a visit, always
belong to one visit.  Each micro-batch is therefore reduced to one row per user and stretch, however
busy the user, and those rows are joined into visits when they are read.  Late events find their
place by time, and no visit is ever closed too early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealsmith.config import tune_streaming as tune, work_dir
from dealsmith.streaming.jobs import ALLOWED_LATENESS, dedupe_interactions_stream, interaction_source
from dealsmith.streaming.runner import batch_writer, read_batches, run_stream

GAP_SECONDS = 600

STRETCHES = (
    "user_name string, session_start timestamp, session_end timestamp, events bigint, favourites bigint, "
    "purchases bigint, categories array<string>"
)


def stretches(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Distinct events summed up per user and epoch-aligned stretch of one gap."""
    stretch = F.floor(F.unix_micros("ts") / F.lit(gap_seconds * 1_000_000))
    return (
        events.groupBy("user_name", stretch.alias("_stretch"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("action") == "favourite").alias("favourites"),
            F.count_if(F.col("action") == "purchase").alias("purchases"),
            F.collect_set("category").alias("categories"),
        )
        .drop("_stretch")
    )


def sessions(parts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Stretches joined into visits: one starts where all before it ended over a gap ago."""
    by_time = Window.partitionBy("user_name").orderBy("session_start", "session_end")
    ended = F.max("session_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.unix_micros("session_start") - F.unix_micros(ended) > gap_seconds * 1_000_000
    numbered = parts.withColumn("_starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn(
        "_session", F.sum("_starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy("user_name", "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(c).alias(c) for c in ("events", "favourites", "purchases")],
            F.size(F.array_distinct(F.flatten(F.collect_list("categories")))).cast("bigint").alias("categories"),
        )
        .drop("_session")
    )


def session_stream_job(
    spark: SparkSession, path: str, gap_seconds: int = GAP_SECONDS, work: str | None = None
) -> DataFrame:
    """Run the visits to the end of the available input.

    Repeated writes are dropped in the stream's state.  Each batch is committed under its own
    number, so a restart neither loses nor repeats events.  A job keeps its gap in its ``work`` folder.
    """
    tune(spark)
    root = work or work_dir(spark, "sessions")
    write = batch_writer(f"{root}/stretches")
    distinct = dedupe_interactions_stream(interaction_source(spark, path), ALLOWED_LATENESS)
    run_stream(
        distinct, f"{root}/checkpoint", handler=lambda batch, number: write(stretches(batch, gap_seconds), number)
    )
    schema = spark.createDataFrame([], STRETCHES).schema
    return sessions(read_batches(spark, f"{root}/stretches", schema).drop("batch_id"), gap_seconds)
