"""Subscription events: parsing, explosion into purchases, trends, the purchase feed.

Each subscription message is also a purchase of the listed category slugs.  Every operator here
works on a batch DataFrame and, where Structured Streaming allows it, on a streaming one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsmith.functions.json_text import json_object_fields
from dealsmith.functions.text import join_names
from dealsmith.functions.times import display_time, parse_compact, to_compact
from dealsmith.operators.taxonomy import with_labels
from dealsmith.operators.versions import latest_per_key, top_k

TREND_WINDOW = "3 seconds"
TREND_TTL_SECONDS = 120
PURCHASE_TTL_SECONDS = 30
RECOMMEND_SPAN_SECONDS = 30
DEFAULT_AS_OF = datetime(2016, 2, 16, 12, 0, 0)


def parse_subscriptions(msgs: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``is_object``, ``name``, ``subscribed_to`` and ``event_time`` parsed from the message.

    A value counts as a message when it is a JSON object; ``event_time`` is its compact
    ``yyyyMMddHHmmss`` timestamp (number or digit string, UTC) or null when invalid.  The JSON is
    parsed once into a column that every field reads.
    """
    # As the row of a generator the parsed value is computed once; filters on it would repeat it.
    parsed = F.explode(F.array(json_object_fields(F.col(value_col).cast("string"))))
    fields = F.col("_fields")
    return msgs.select("*", parsed.alias("_fields")).select(
        *[F.col(c) for c in msgs.columns],
        fields.isNotNull().alias("is_object"),
        fields["name"].alias("name"),
        F.from_json(fields["subscribed_to"], "array<string>").alias("subscribed_to"),
        parse_compact(fields["timestamp"]).alias("event_time"),
    )


def messages(msgs: DataFrame) -> DataFrame:
    """The parsed messages that are JSON objects."""
    return parse_subscriptions(msgs).where("is_object")


def timed_messages(
    msgs: DataFrame,
    distinct_values: bool = True,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Messages with a valid event time; identical values (redeliveries) once when asked.

    ``since`` < event time < ``until`` narrows the messages first.  Identical values share their
    event time, so narrowing before de-duplication changes nothing but the work.
    """
    parsed = messages(msgs).where(F.col("event_time").isNotNull())
    if since is not None:
        parsed = parsed.where(F.col("event_time") > F.lit(since).cast("timestamp"))
    if until is not None:
        parsed = parsed.where(F.col("event_time") < F.lit(until).cast("timestamp"))
    return parsed.dropDuplicates(["value"]) if distinct_values else parsed


def explode_subscriptions(parsed: DataFrame) -> DataFrame:
    """One row per listed slug, in list order with repeats: ``pos`` and ``category``."""
    return parsed.select(
        *[c for c in parsed.columns if c not in ("subscribed_to",)],
        F.posexplode("subscribed_to").alias("pos", "category"),
    )


def subscription_events(msgs: DataFrame, since: datetime | None = None, until: datetime | None = None) -> DataFrame:
    """Purchase events: one row per slug of each distinct, validly timed message."""
    return explode_subscriptions(timed_messages(msgs, True, since, until)).select(
        "msg_id", "pos", "category", "event_time"
    )


def recent_span(as_of: datetime, seconds: int, window_seconds: int = 0) -> tuple[datetime, datetime]:
    """Event-time bounds (exclusive) that hold every event of ``(as_of - seconds, as_of]``,
    widened by one window length when whole windows starting in that span are counted."""
    from datetime import timedelta

    return as_of - timedelta(seconds=seconds), as_of + timedelta(seconds=window_seconds, microseconds=1)


def trending_counts(events: DataFrame, window: str = TREND_WINDOW, time_col: str = "event_time") -> DataFrame:
    """Events per category in tumbling, epoch-aligned windows: ``ts`` (window start), ``count``."""
    return (
        events.groupBy(F.window(time_col, window).alias("_w"), "category")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("_w.start").alias("ts"), "category", "count")
    )


def purchased_text(c: str = "subscribed_to") -> Column:
    """The slugs joined by single spaces in list order; an empty or missing list gives ''."""
    return F.coalesce(F.array_join(F.col(c), " "), F.lit(""))


def purchase_log(parsed: DataFrame) -> DataFrame:
    """Every message with a name and a valid time, as a purchase: name, compact time, slugs."""
    return parsed.where(F.col("name").isNotNull() & F.col("event_time").isNotNull()).select(
        "msg_id",
        "name",
        to_compact("event_time").alias("purchase_time"),
        purchased_text().alias("purchased"),
    )


def upsert_purchases(log_rows: DataFrame, order: tuple = (("arrived_at", "desc"), ("msg_id", "desc"))) -> DataFrame:
    """Resolve the purchase log by its key (name, purchase_time): the last write wins."""
    return latest_per_key(log_rows, ["name", "purchase_time"], order)


def retain_recent(
    df: DataFrame, as_of: datetime = DEFAULT_AS_OF, ttl_seconds: int = TREND_TTL_SECONDS, time_col: str = "ts"
) -> DataFrame:
    """Rows with ``as_of - ttl < time <= as_of``; a row exactly one ttl old has expired."""
    t = F.col(time_col)
    upper = F.lit(as_of).cast("timestamp")
    return df.where((t > upper - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")) & (t <= upper))


def trending_now(
    trends: DataFrame,
    labels: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    ttl_seconds: int = TREND_TTL_SECONDS,
    k: int = 10,
) -> DataFrame:
    """The ``k`` most recent unexpired trend counts as display time, label and true count."""
    recent = retain_recent(trends, as_of, ttl_seconds)
    ranked = top_k(recent, [("ts", "desc"), ("count", "desc"), ("category", "asc")], k)
    return with_labels(ranked, labels, "category").select(
        "rank", display_time("ts").alias("time_text"), "label", "count"
    )


def most_purchased(
    events: DataFrame,
    labels: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    span_seconds: int = RECOMMEND_SPAN_SECONDS,
    k: int = 20,
) -> DataFrame:
    """The categories purchased most in ``(as_of - span, as_of]``, up to ``k``."""
    recent = retain_recent(events, as_of, span_seconds, time_col="event_time")
    counts = recent.groupBy(F.col("category").alias("slug")).agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k(counts, [("count", "desc"), ("slug", "asc")], k)
    return with_labels(ranked, labels, "slug").select("rank", "slug", "label", "count")


def with_categories_text(parsed: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``categories_text``: the labels of each message's slugs in order, joined for display.

    The label table is small and fixed in size, so it enters as one map value and the messages are
    labelled where they are, without a shuffle.
    """
    named = labels.where(F.col("slug").isNotNull() & F.col("label").isNotNull())
    unique = named.groupBy("slug").agg(F.min("label").alias("label"))
    lookup = unique.agg(F.map_from_entries(F.collect_list(F.struct("slug", "label"))).alias("lookup"))
    slugs = F.filter("subscribed_to", lambda slug: slug.isNotNull())
    names = F.transform(slugs, lambda slug: F.coalesce(F.col("_labels")[slug], slug))
    return (
        parsed.withColumn("_labels", lookup.scalar())
        .withColumn("_names", names)
        .withColumn("categories_text", join_names("_names"))
        .drop("_labels", "_names")
    )


def describe_purchases(msgs: DataFrame, labels: DataFrame) -> DataFrame:
    """Readable text of each message's categories: 'A', 'A, and B', 'A, B, and C'."""
    return with_categories_text(messages(msgs), labels).select("msg_id", "categories_text")


# Our stock phrases that open a purchase message in the feed.
FEED_PHRASES = (
    "just bought",
    "picked up a deal on",
    "snapped up",
    "grabbed an offer for",
    "is now enjoying",
    "treated themselves to",
    "found a bargain on",
    "went for",
    "checked out",
    "scored a deal on",
    "booked",
    "signed up for",
    "is trying",
)


def feed_phrase(*cols: str) -> Column:
    """A stock phrase chosen repeatably from a hash of the row."""
    phrases = F.array(*[F.lit(p) for p in FEED_PHRASES])
    idx = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(len(FEED_PHRASES))).cast("int") + 1
    return F.element_at(phrases, idx)


def purchase_feed(
    msgs: DataFrame,
    labels: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    ttl_seconds: int = PURCHASE_TTL_SECONDS,
    n: int = 15,
) -> DataFrame:
    """The latest unexpired purchases: name, display time and a message naming the categories."""
    since, until = recent_span(as_of, ttl_seconds)
    parsed = timed_messages(msgs, False, since, until).where(F.col("name").isNotNull())
    latest = latest_per_key(
        parsed.select("msg_id", "arrived_at", "name", "event_time", "subscribed_to"),
        ["name", "event_time"],
        [("arrived_at", "desc"), ("msg_id", "desc")],
    )
    recent = retain_recent(latest, as_of, ttl_seconds, time_col="event_time")
    ranked = top_k(recent, [("event_time", "desc"), ("name", "asc")], n)
    return with_categories_text(ranked, labels).select(
        "rank",
        "name",
        display_time("event_time").alias("time_text"),
        "categories_text",
        F.concat_ws(" ", feed_phrase("name", "event_time"), F.col("categories_text")).alias("message"),
    )


def compact_times(msgs: DataFrame) -> DataFrame:
    """Each message's event time, its display text and the compact number written back."""
    parsed = parse_subscriptions(msgs)
    return parsed.select(
        "msg_id",
        "event_time",
        display_time("event_time").alias("time_text"),
        to_compact("event_time").alias("compact"),
    )


def category_co_subscription(msgs: DataFrame) -> DataFrame:
    """Messages listing both categories of each unordered pair (distinct values, slug once each).

    Pairs are formed inside one message's own slug list, so their number is bounded by the list
    length; counts are combined map-side before the shuffle.
    """
    lists = (
        messages(msgs)
        .dropDuplicates(["value"])
        .where(F.col("subscribed_to").isNotNull())
        .select(F.array_sort(F.array_distinct(F.filter("subscribed_to", lambda s: s.isNotNull()))).alias("s"))
    )
    pairs = lists.select(
        F.explode(
            F.flatten(
                F.transform(
                    "s",
                    lambda a, i: F.transform(
                        F.slice("s", i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy("p.category_a", "p.category_b").agg(F.count(F.lit(1)).alias("messages"))


def approx_distinct_subscribers(msgs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct subscriber names per (UTC hour, slug), HyperLogLog++ at ``rsd``."""
    parsed = messages(msgs).where(F.col("name").isNotNull() & F.col("event_time").isNotNull())
    slugs = parsed.select("name", "event_time", F.explode("subscribed_to").alias("category"))
    return (
        slugs.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "category")
        .agg(F.approx_count_distinct("name", rsd).cast("double").alias("subscribers"))
    )


def subscribers(msgs: DataFrame, until: datetime | None = None) -> DataFrame:
    """Distinct (name, category) subscriptions with their first subscription time."""
    parsed = messages(msgs).where(F.col("name").isNotNull() & F.col("event_time").isNotNull())
    if until is not None:
        parsed = parsed.where(F.col("event_time") < F.lit(until).cast("timestamp"))
    slugs = parsed.select("name", "event_time", F.explode("subscribed_to").alias("category"))
    return slugs.where(F.col("category").isNotNull()).groupBy("name", "category").agg(
        F.min("event_time").alias("subscribed_at")
    )
