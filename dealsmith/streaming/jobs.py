"""The live jobs as Structured Streaming queries.

Each ``*_stream`` function turns a streaming DataFrame into another; each job function runs the
query from a landed folder (or file) to completion with ``availableNow`` and returns its final
result.  ``work`` names the job's folder (checkpoints and outputs); reusing it resumes the job
where it stopped, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from dealsmith.config import tune_streaming as tune, work_dir
from dealsmith.operators.affinity import ACTIONS, event_key, score_from_marks
from dealsmith.operators.subscriptions import parse_subscriptions, purchased_text
from dealsmith.operators.versions import latest_per_key, top_n_per_partition
from dealsmith.functions.times import to_compact
from dealsmith.sources.folders import ensure_dir
from dealsmith.sources.streams import read_event_stream, read_file_stream
from dealsmith.streaming.runner import (
    batch_writer,
    compact_batches,
    read_batches,
    read_resolved,
    read_sink,
    run_stream,
)

# How late an event may arrive and still count in its own window.
ALLOWED_LATENESS = "4 hours"
# How long de-duplication of repeated interaction writes remembers an ingestion time.  Files may land
# out of order by as much without a loss.
DEDUPE_HORIZON = "4 hours"
# Within what time of its first arrival a message may arrive again without counting twice.
COPY_HORIZON = "1 day"
# How far an event's own time may run ahead of its arrival before its clock counts as wrong.
CLOCK_TOLERANCE = "1 hour"


def ahead_of_arrival(time: str, arrival: str) -> Column:
    """Whether an event is dated implausibly far after its arrival, or its arrival is unknown.

    Such a time must not move a watermark: one wrong clock would make all later events late.  These
    events are kept aside in the distinct table and counted in batch when results are read.
    """
    return F.coalesce(F.col(time) > F.col(arrival) + F.expr(f"INTERVAL {CLOCK_TOLERANCE}"), F.lit(True))


def add_up(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """The sums per key of tables that hold counts of different events."""
    counts = [c for c in parts[0].columns if c not in keys]
    return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return work or work_dir(spark, name)


def _stored_schema(spark: SparkSession, path: str) -> StructType:
    return spark.read.parquet(path).schema


# --- subscription topic -------------------------------------------------------------------


# Where stream jobs read from: landed files by default, or a topic (``fmt="kafka"``, with the
# bootstrap servers as the source and connector options in ``SOURCE_OPTIONS``).
SOURCE_FORMAT = {"format": "parquet"}
SOURCE_OPTIONS: dict = {}


def use_topic_source(fmt: str = "kafka", **options) -> None:
    """Read every stream job's input from a topic instead of landed files."""
    SOURCE_FORMAT["format"] = fmt
    SOURCE_OPTIONS.clear()
    SOURCE_OPTIONS.update(options)


def subscription_source(spark: SparkSession, path: str) -> DataFrame:
    """The subscription topic from its start, as text messages (landed files or a topic)."""
    fmt = SOURCE_FORMAT["format"]
    if fmt == "kafka":
        return read_event_stream(spark, path, fmt="kafka", options=SOURCE_OPTIONS)
    return read_event_stream(spark, path, fmt=fmt)


def read_event_stream_job(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Consume the topic from the earliest offsets into a message table; returns its rows."""
    tune(spark)
    root = _work(spark, "event-stream", work)
    stream = subscription_source(spark, path)
    run_stream(stream, f"{root}/checkpoint", sink=f"{root}/messages")
    return read_sink(spark, f"{root}/messages", stream.schema)


def parsed_stream(stream: DataFrame) -> DataFrame:
    """Messages with their parsed fields (``is_object`` says whether the value was an object)."""
    return parse_subscriptions(stream)


PARSED_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("name", StringType()),
        StructField("subscribed_to", ArrayType(StringType())),
        StructField("event_time", TimestampType()),
    ]
)


def parse_subscriptions_job(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Parse every message; objects go to ``parsed``, and per-batch drop counts to ``rejects``."""
    tune(spark)
    root = _work(spark, "parse-subscriptions", work)
    parsed = parsed_stream(subscription_source(spark, path))
    write_parsed = batch_writer(f"{root}/parsed")
    write_rejects = batch_writer(f"{root}/rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_parsed(batch.where("is_object").select("msg_id", "name", "subscribed_to", "event_time"), batch_id)
        rejects = batch.where(~F.col("is_object")).agg(F.count(F.lit(1)).alias("dropped"))
        write_rejects(rejects, batch_id)
        batch.unpersist()

    run_stream(parsed, f"{root}/checkpoint", handler=handle)
    return read_batches(spark, f"{root}/parsed", PARSED_SCHEMA).drop("batch_id")


def explode_subscriptions_stream(stream: DataFrame) -> DataFrame:
    """One row per listed slug of each parsed message: msg_id, pos, category, event_time."""
    parsed = parsed_stream(stream).where("is_object")
    return parsed.select("msg_id", F.posexplode("subscribed_to").alias("pos", "category"), "event_time")


def explode_subscriptions_job(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Run the category explosion to the end of the available input."""
    tune(spark)
    root = _work(spark, "explode-subscriptions", work)
    stream = explode_subscriptions_stream(subscription_source(spark, path))
    run_stream(stream, f"{root}/checkpoint", sink=f"{root}/events")
    return read_sink(spark, f"{root}/events", stream.schema)


def purchase_log_stream(stream: DataFrame) -> DataFrame:
    """Every message with a name and a valid time as a purchase row (redeliveries included)."""
    parsed = parsed_stream(stream).where("is_object")
    return parsed.where(F.col("name").isNotNull() & F.col("event_time").isNotNull()).select(
        "msg_id",
        "arrived_at",
        "name",
        to_compact("event_time").alias("purchase_time"),
        purchased_text().alias("purchased"),
    )


def purchase_log_job(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Append each micro-batch to the purchase log, one table version per batch."""
    tune(spark)
    root = _work(spark, "purchase-log", work)
    stream = purchase_log_stream(subscription_source(spark, path))
    run_stream(stream, f"{root}/checkpoint", handler=batch_writer(f"{root}/purchases"))
    rows = read_batches(spark, f"{root}/purchases", stream.schema)
    return rows.select("msg_id", "name", "purchase_time", "purchased")


PURCHASE_KEY = ["name", "purchase_time"]
LAST_WRITE = [("arrived_at", "desc"), ("msg_id", "desc")]
# How many batches a reader of the upserted purchases resolves at most before they are compacted.
COMPACT_AFTER = 20


def upsert_table_job(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """The purchase log keyed by (name, purchase_time): a later write replaces the earlier.

    Each batch is written as a new version; keys resolve on read to the last write in arrival
    order (batch, then arrival time, then message id), so a replayed batch changes nothing.  What
    earlier runs wrote is compacted now and then, so a read never resolves all versions ever written.
    """
    tune(spark)
    root = _work(spark, "purchase-upsert", work)
    stream = purchase_log_stream(subscription_source(spark, path))
    compact_batches(spark, f"{root}/versions", stream.schema, PURCHASE_KEY, LAST_WRITE, after=COMPACT_AFTER)
    run_stream(stream, f"{root}/checkpoint", handler=batch_writer(f"{root}/versions"))
    latest = read_resolved(spark, f"{root}/versions", stream.schema, PURCHASE_KEY, order=LAST_WRITE)
    return latest.select("name", "purchase_time", "purchased")


DISTINCT_MESSAGES = "msg_id bigint, name string, subscribed_to array<string>, event_time timestamp, ahead boolean"


def distinct_timed_messages_stream(stream: DataFrame, horizon: str = COPY_HORIZON) -> DataFrame:
    """Validly timed messages, identical values once; the state holds one digest for each of them.

    Copies are told by their arrival, not by the time they give, so one that came ahead of its time
    still rules out the next (``ahead`` marks it).  A digest leaves the state ``horizon`` after it came.
    """
    timed = parsed_stream(stream).where("is_object").where(F.col("event_time").isNotNull())
    return (
        timed.withColumn("digest", F.unhex(F.sha2("value", 256)))
        .withWatermark("arrived_at", horizon)
        .dropDuplicatesWithinWatermark(["digest"])
        .select("msg_id", "name", "subscribed_to", "event_time", ahead_of_arrival("event_time", "arrived_at").alias("ahead"))
    )


def write_distinct(stream: DataFrame, root: str, **trigger):
    """Keep the distinct messages as a table; those dated ahead lie apart, to be found without a search."""
    return run_stream(stream, f"{root}/checkpoint-distinct", sink=f"{root}/distinct", partition_by=["ahead"], **trigger)


def _distinct_messages(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Stage one: de-duplicate the topic into a message table, then read that as a stream."""
    stream = distinct_timed_messages_stream(subscription_source(spark, path))
    write_distinct(stream, root)
    return read_file_stream(spark, f"{root}/distinct", stream.schema)


def category_counts(messages: DataFrame, length: str, slide: str | None = None) -> DataFrame:
    """Events (one per listed slug) per event-time window and category.

    With a ``slide``, which has to go into ``length`` evenly, events are counted once per slide, and
    overlapping windows add these counts up.
    """
    events = messages.select("event_time", F.explode("subscribed_to").alias("category"))
    counts = events.groupBy(F.window("event_time", slide or length).alias("w"), "category").agg(F.count(F.lit(1)).alias("count"))
    if slide:
        counts = counts.groupBy(F.window("w", length, slide).alias("w"), "category").agg(F.sum("count").alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), "category", "count")


def windowed_counts_stream(
    distinct: DataFrame, length: str, slide: str | None = None, lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """The category counts of distinct messages as they arrive, without those dated ahead."""
    on_time = distinct.where(~F.col("ahead")).withWatermark("event_time", lateness)
    return category_counts(on_time, length, slide)


def _trend_counts(spark: SparkSession, root: str, window: str) -> DataFrame:
    """The current counts under ``root``: those of the stream and of the messages dated ahead."""
    keys = ["window_start", "category"]
    ahead = read_sink(spark, f"{root}/distinct", DISTINCT_MESSAGES).where("ahead")
    return add_up([read_resolved(spark, f"{root}/counts", TREND_COUNT_SCHEMA, keys), category_counts(ahead, window)], keys)


def trending_counts_job(
    spark: SparkSession, path: str, window: str = "3 seconds", work: str | None = None
) -> DataFrame:
    """Subscriptions per category in tumbling event-time windows; late events still count.

    Counts are written in update mode, one batch folder per micro-batch; the final count of a
    window is its row in the latest batch that touched it.
    """
    tune(spark)
    root = _work(spark, "trending-counts", work)
    counts = windowed_counts_stream(_distinct_messages(spark, path, root), window)
    run_stream(
        counts, f"{root}/checkpoint-counts", handler=batch_writer(f"{root}/counts"), output_mode="update"
    )
    return _trend_counts(spark, root, window).select(F.col("window_start").alias("ts"), "category", "count")


def sliding_top_categories_job(
    spark: SparkSession,
    path: str,
    length: str = "30 seconds",
    slide: str = "3 seconds",
    k: int = 20,
    work: str | None = None,
) -> DataFrame:
    """Purchases per category over trailing 30-second windows every 3 seconds, top ``k`` each.

    The stream runs in append mode: a window's counts are emitted once, when the watermark closes
    it.  A bounded run ends before its last windows close.  Those all start after the last closed
    one, so only the messages since then are counted in batch, as are messages dated ahead of
    their arrival.  Each window is ranked over all its events, however often the job restarts.
    """
    tune(spark)
    root = _work(spark, "sliding-top", work)
    counts = windowed_counts_stream(_distinct_messages(spark, path, root), length, slide)
    run_stream(counts, f"{root}/checkpoint-counts", handler=batch_writer(f"{root}/closed"), output_mode="append")

    closed = read_batches(spark, f"{root}/closed", counts.schema).drop("batch_id")
    messages = read_sink(spark, f"{root}/distinct", DISTINCT_MESSAGES)
    last_closed = closed.agg(F.max(F.unix_micros("window_start"))).first()[0]
    since = F.timestamp_micros(F.lit(last_closed if last_closed is not None else -(2**62)))
    recent = messages.where(~F.col("ahead") & (F.col("event_time") > since))
    still_open = category_counts(recent, length, slide).where(F.col("window_start") > since)
    ahead = category_counts(messages.where("ahead"), length, slide)
    totals = add_up([closed, still_open, ahead], ["window_start", "category"])
    ranked = top_n_per_partition(totals, ["window_start"], [("count", "desc"), ("category", "asc")], k)
    return ranked.select("window_start", "rank", "category", "count")


def log_and_rejects(stream: DataFrame) -> DataFrame:
    """Parsed messages carrying both outputs of the live job's stateless half."""
    return parsed_stream(stream).select(
        "msg_id",
        "arrived_at",
        "value",
        "is_object",
        "name",
        F.when(F.col("is_object"), to_compact("event_time")).alias("purchase_time"),
        F.when(F.col("is_object"), purchased_text()).alias("purchased"),
        "event_time",
    )


def _log_and_reject_writer(root: str):
    write_log = batch_writer(f"{root}/purchase_log")
    write_rejects = batch_writer(f"{root}/rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_log(
            batch.where(F.col("is_object") & F.col("name").isNotNull() & F.col("event_time").isNotNull()).select(
                "msg_id", "arrived_at", "name", "purchase_time", "purchased"
            ),
            batch_id,
        )
        write_rejects(batch.where(~F.col("is_object")).select("msg_id", "value"), batch_id)
        batch.unpersist()

    return handle


def start_subscription_stream(
    spark: SparkSession, path: str, work: str, interval: str = "3 seconds", lateness: str = ALLOWED_LATENESS
) -> list:
    """Start the live job on a processing-time trigger; returns its running queries.

    Three queries share ``work``: the purchase log with parse failures (one stateless pass), the
    distinct message table, and the 3-second trend counts that read it as a stream.  Each has its own checkpoint, so a
    restart resumes every one of them where it stopped.
    """
    tune(spark)
    common = {"available_now": False, "processing_time": interval}
    distinct = distinct_timed_messages_stream(subscription_source(spark, path))
    queries = [
        run_stream(log_and_rejects(subscription_source(spark, path)), f"{work}/checkpoint-log",
                   handler=_log_and_reject_writer(work), **common),
        write_distinct(distinct, f"{work}/trends", **common),
    ]
    staged = ensure_dir(spark, f"{work}/trends/distinct")
    counts = windowed_counts_stream(read_file_stream(spark, staged, distinct.schema), "3 seconds", lateness=lateness)
    queries.append(
        run_stream(
            counts, f"{work}/trends/checkpoint-counts", handler=batch_writer(f"{work}/trends/counts"),
            output_mode="update", **common,
        )
    )
    return queries


TREND_COUNT_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("category", StringType()),
        StructField("count", LongType()),
    ]
)


def compact_subscription_stream(spark: SparkSession, work: str) -> int | None:
    """Compact the live job's trend counts into a new version; safe while the job runs."""
    return compact_batches(spark, f"{work}/trends/counts", TREND_COUNT_SCHEMA, ["window_start", "category"])


def live_trend_counts(spark: SparkSession, work: str) -> DataFrame:
    """The live job's current trend counts: the latest compacted version plus newer batches, and
    the messages dated ahead of their arrival."""
    return _trend_counts(spark, f"{work}/trends", "3 seconds")


def subscription_stream_job(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """The live job, bounded: the purchase log and parse failures from one pass over the topic,
    and the 3-second trend counts; each query has its own checkpoint.  Returns the counts."""
    tune(spark)
    root = _work(spark, "subscription-live", work)
    run_stream(log_and_rejects(subscription_source(spark, path)), f"{root}/checkpoint-log",
               handler=_log_and_reject_writer(root))
    return trending_counts_job(spark, path, "3 seconds", work=f"{root}/trends").withColumnRenamed("ts", "window_start")


def archive_stream_job(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Archive the topic verbatim into ``history`` and ``cached``, one folder per micro-batch."""
    tune(spark)
    root = _work(spark, "archive", work)
    stream = subscription_source(spark, path).select(
        "msg_id", F.to_date("arrived_at").alias("arrival_date"), "value"
    )
    history = batch_writer(f"{root}/history")
    cached = batch_writer(f"{root}/cached")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        history(batch, batch_id)
        cached(batch, batch_id)
        batch.unpersist()

    run_stream(stream, f"{root}/checkpoint", handler=handle)
    parts = [
        read_batches(spark, f"{root}/{area}", stream.schema).select(
            F.lit(area).alias("area"), "msg_id", "arrival_date", "value"
        )
        for area in ("history", "cached")
    ]
    return parts[0].unionByName(parts[1])


# --- interaction stream -------------------------------------------------------------------


INTERACTION_SCHEMA = (
    "event_id bigint, user_name string, category string, action string, ts timestamp, ingested_at timestamp"
)


def interaction_source(spark: SparkSession, path: str) -> DataFrame:
    """The interaction stream: landed files, or JSON messages of a topic (``use_topic_source``)."""
    if SOURCE_FORMAT["format"] == "kafka":
        raw = read_event_stream(
            spark, path, fmt="kafka", topic=SOURCE_OPTIONS.get("interactions_topic", "interactions"),
            options={k: v for k, v in SOURCE_OPTIONS.items() if k != "interactions_topic"}, partitions=None,
        )
        return raw.select(F.from_json("value", INTERACTION_SCHEMA).alias("e")).select("e.*")
    return read_file_stream(spark, path, _stored_schema(spark, path))


def dedupe_interactions_stream(stream: DataFrame, horizon: str = DEDUPE_HORIZON) -> DataFrame:
    """Drop repeated writes of an interaction.  Copies are identical, ingestion time included,
    so keying on (event_id, ingested_at) with a watermark on ingestion time keeps the state to
    the last ``horizon`` of ingestion; events late in event time are kept."""
    return stream.withWatermark("ingested_at", horizon).dropDuplicates(["event_id", "ingested_at"])


def dedupe_event_stream_job(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Run the interaction de-duplication to the end of the available input."""
    tune(spark)
    root = _work(spark, "dedupe-interactions", work)
    stream = dedupe_interactions_stream(interaction_source(spark, path))
    run_stream(stream, f"{root}/checkpoint", sink=f"{root}/interactions")
    return read_sink(spark, f"{root}/interactions", stream.schema)


def _distinct_interactions(spark: SparkSession, path: str, root: str) -> DataFrame:
    stream = dedupe_interactions_stream(interaction_source(spark, path))
    stream = stream.withColumn("ahead", ahead_of_arrival("ts", "ingested_at"))
    write_distinct(stream, root)
    return read_file_stream(spark, f"{root}/distinct", stream.schema)


def interaction_counts(interactions: DataFrame, length: str = "1 minute") -> DataFrame:
    """Views, favourites and purchases per category in event-time windows."""
    used = interactions.where(F.col("category").isNotNull() & F.col("action").isin(*ACTIONS))
    counts = {a: F.sum(F.when(F.col("action") == a, 1).otherwise(0)).cast("bigint") for a in ACTIONS}
    return (
        used.groupBy(F.window("ts", length).alias("w"), "category")
        .agg(
            counts["view"].alias("views"),
            counts["favourite"].alias("favourites"),
            counts["purchase"].alias("purchases"),
        )
        .select(F.col("w.start").alias("window_start"), "category", "views", "favourites", "purchases")
    )


def interaction_trend_stream(
    distinct: DataFrame, length: str = "1 minute", lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """The interaction counts as events arrive, without those dated ahead of their arrival."""
    return interaction_counts(distinct.where(~F.col("ahead")).withWatermark("ts", lateness), length)


def interaction_trend_stream_job(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Run the minute trend counts to the end of the available input."""
    tune(spark)
    root = _work(spark, "interaction-trends", work)
    distinct = _distinct_interactions(spark, path, root)
    counts = interaction_trend_stream(distinct)
    run_stream(
        counts, f"{root}/checkpoint-counts", handler=batch_writer(f"{root}/counts"), output_mode="update"
    )
    keys = ["window_start", "category"]
    ahead = interaction_counts(read_sink(spark, f"{root}/distinct", distinct.schema).where("ahead"))
    return add_up([read_resolved(spark, f"{root}/counts", counts.schema, keys), ahead], keys)


def affinity_stream(stream: DataFrame) -> DataFrame:
    """Per-pair affinity marks kept as streaming state: first favourite and last purchase.

    Both marks are order-free aggregates, so late events land by their time, not their arrival,
    and a repeated event changes nothing.
    """
    used = stream.where(F.col("category").isNotNull() & F.col("action").isin(*ACTIONS))
    return used.groupBy("user_name", "category").agg(
        F.min(F.when(F.col("action") == "favourite", event_key())).alias("first_favourite"),
        F.max(F.when(F.col("action") == "purchase", event_key())).alias("last_purchase"),
    )


def affinity_stream_job(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Run the live affinity marks to the end of the available input; scores on read."""
    tune(spark)
    root = _work(spark, "affinity-live", work)
    marks = affinity_stream(interaction_source(spark, path))
    run_stream(
        marks, f"{root}/checkpoint", handler=batch_writer(f"{root}/marks"), output_mode="update"
    )
    latest = read_resolved(spark, f"{root}/marks", marks.schema, ["user_name", "category"])
    return latest.select(
        "user_name",
        "category",
        (score_from_marks(F.col("first_favourite"), F.col("last_purchase")) / F.lit(10.0)).alias("score"),
    )

