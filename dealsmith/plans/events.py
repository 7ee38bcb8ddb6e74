"""Jobs over the subscription topic, the interaction stream and the user profiles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealsmith.config import work_dir
from dealsmith.operators import affinity, offers, purchases, subscriptions as subs, users
from dealsmith.operators.alerts import deal_alerts as alerts_for
from dealsmith.operators.alerts import new_deals as deals_of_period
from dealsmith.streaming import jobs as live
from dealsmith.streaming import merged_trends, sessions
from dealsmith.tables import read_table, table_path

AS_OF = subs.DEFAULT_AS_OF


def _msgs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscription_msgs")


def _labels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "category_labels")


def _interactions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "interactions")


# --- subscriptions, batch ------------------------------------------------------------------


TREND_WINDOW_SECONDS = 3


def trend_rows(
    spark: SparkSession, base: str, as_of: datetime | None = None, ttl_seconds: int = subs.TREND_TTL_SECONDS
) -> DataFrame:
    """Trend counts per 3-second window start and slug; with ``as_of``, only the windows that
    can start in ``(as_of - ttl, as_of]`` are computed."""
    since = until = None
    if as_of is not None:
        since, until = subs.recent_span(as_of, ttl_seconds, TREND_WINDOW_SECONDS)
    events = subs.subscription_events(_msgs(spark, base), since, until)
    return subs.trending_counts(events, f"{TREND_WINDOW_SECONDS} seconds")


def retain_recent(
    spark: SparkSession, base: str, as_of: datetime = AS_OF, ttl_seconds: int = subs.TREND_TTL_SECONDS
) -> DataFrame:
    """Trend rows of the last two minutes before ``as_of`` (event time)."""
    trends = trend_rows(spark, base, as_of, ttl_seconds)
    return subs.retain_recent(trends, as_of, ttl_seconds).select("ts", "category", "count")


def trending_now(
    spark: SparkSession, base: str, as_of: datetime = AS_OF, ttl_seconds: int = subs.TREND_TTL_SECONDS
) -> DataFrame:
    """The ten most recent unexpired trend counts, for display."""
    return subs.trending_now(trend_rows(spark, base, as_of, ttl_seconds), _labels(spark, base), as_of, ttl_seconds)


def most_purchased(
    spark: SparkSession, base: str, as_of: datetime = AS_OF, span_seconds: int = subs.RECOMMEND_SPAN_SECONDS
) -> DataFrame:
    """The categories purchased most in the last thirty seconds."""
    since, until = subs.recent_span(as_of, span_seconds)
    events = subs.subscription_events(_msgs(spark, base), since, until)
    return subs.most_purchased(events, _labels(spark, base), as_of, span_seconds)


def purchase_feed(
    spark: SparkSession,
    base: str,
    as_of: datetime = AS_OF,
    ttl_seconds: int = subs.PURCHASE_TTL_SECONDS,
    n: int = 15,
) -> DataFrame:
    """The latest unexpired purchases as name, time and a readable message."""
    return subs.purchase_feed(_msgs(spark, base), _labels(spark, base), as_of, ttl_seconds, n)


def describe_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Each message's categories as readable text."""
    return subs.describe_purchases(_msgs(spark, base), _labels(spark, base))


def compact_times(spark: SparkSession, base: str) -> DataFrame:
    """Each message's event time, its display text and compact number."""
    return subs.compact_times(_msgs(spark, base))


def category_co_subscription(spark: SparkSession, base: str) -> DataFrame:
    """How many messages list both categories of each pair."""
    return subs.category_co_subscription(_msgs(spark, base))


def approx_distinct_subscribers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct subscribers per hour and category."""
    return subs.approx_distinct_subscribers(_msgs(spark, base))


def deal_alerts(spark: SparkSession, base: str) -> DataFrame:
    """A digest of new or updated deals for every subscription."""
    return alerts_for(read_table(spark, base, "flat_deals"), _msgs(spark, base))


def new_deals(spark: SparkSession, base: str) -> DataFrame:
    """Every deal of the alert period by category, which the digests only sum up."""
    return deals_of_period(read_table(spark, base, "flat_deals"))


# --- subscriptions, streaming ---------------------------------------------------------------


def read_event_stream(spark: SparkSession, base: str) -> DataFrame:
    """The subscription topic consumed from its start into a message table."""
    return live.read_event_stream_job(spark, table_path(base, "subscription_msgs"))


def parse_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    """Every message parsed; unparsable ones are counted apart."""
    return live.parse_subscriptions_job(spark, table_path(base, "subscription_msgs"))


def explode_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed category of every message."""
    return live.explode_subscriptions_job(spark, table_path(base, "subscription_msgs"))


def purchase_log(spark: SparkSession, base: str) -> DataFrame:
    """Every message with a name and time, logged as a purchase per micro-batch."""
    return live.purchase_log_job(spark, table_path(base, "subscription_msgs"))


def upsert_table(spark: SparkSession, base: str) -> DataFrame:
    """The purchase log keyed by name and time, the last write winning."""
    return live.upsert_table_job(spark, table_path(base, "subscription_msgs"))


def trending_counts(spark: SparkSession, base: str, window: str = "3 seconds") -> DataFrame:
    """Subscriptions per category in tumbling event-time windows, as a stream."""
    return live.trending_counts_job(spark, table_path(base, "subscription_msgs"), window)


def sliding_top_categories(spark: SparkSession, base: str) -> DataFrame:
    """The top categories of every trailing thirty-second window, as a stream."""
    return live.sliding_top_categories_job(spark, table_path(base, "subscription_msgs"))


def subscription_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """The live job, bounded: purchase log, parse failures and trend counts."""
    return live.subscription_stream_job(spark, table_path(base, "subscription_msgs"))


def archive_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """The topic archived verbatim into the history and cached areas."""
    return live.archive_stream_job(spark, table_path(base, "subscription_msgs"))


def trend_merge_job(spark: SparkSession, base: str, cut: datetime = merged_trends.CUT) -> DataFrame:
    """Hourly category totals from a batch view and a live view of later messages."""
    return merged_trends.trend_merge_job(spark, table_path(base, "subscription_msgs"), cut)


# --- interactions ---------------------------------------------------------------------------


def affinity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every user's affinity level per category."""
    return affinity.affinity_scores(_interactions(spark, base))


def affinity_tally(spark: SparkSession, base: str) -> DataFrame:
    """Interactions and total affinity per category, by minute and by hour."""
    return affinity.affinity_tally(_interactions(spark, base))


def user_category_index(spark: SparkSession, base: str, reverse_dir: str | None = None) -> DataFrame:
    """Per user, the sorted categories; also writes the reverse index clustered by category."""
    interactions = _interactions(spark, base)
    reverse = affinity.category_user_index(interactions)
    # Range partitions on (category, user) give sorted, disjoint files: a hot category spans
    # several of them and small categories share one, instead of one file per category per task.
    (
        reverse.repartitionByRange("category", "user_name")
        .sortWithinPartitions("category", "user_name")
        .write.mode("errorifexists")
        .partitionBy("category")
        .parquet(reverse_dir or work_dir(spark, "users-by-category"))
    )
    return affinity.user_category_index(interactions)


def heavy_hitter_categories(spark: SparkSession, base: str, share: float = 0.05) -> DataFrame:
    """The categories holding a large share of all interactions."""
    return affinity.heavy_hitter_categories(_interactions(spark, base), share)


def late_event_audit(spark: SparkSession, base: str, delay_seconds: int = 30) -> DataFrame:
    """Per hour, how many interactions arrived later than a watermark delay."""
    return affinity.late_event_audit(_interactions(spark, base), delay_seconds)


def category_recommendations(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Categories each user has not engaged with yet, from ALS."""
    return affinity.category_recommendations(_interactions(spark, base), k)


def recommendation_backtest(spark: SparkSession, base: str, cut: datetime = AS_OF, k: int = 5) -> DataFrame:
    """The recommender against the most popular categories, on later behaviour."""
    return affinity.recommendation_backtest(_interactions(spark, base), cut, k)


def personal_offers_job(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Every user's feed of the current deals that fit their categories best."""
    return offers.personal_offers(_interactions(spark, base), read_table(spark, base, "flat_deals"), n)


def purchase_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    """Every purchase with the buyer's last view or favourite of its category before it."""
    return purchases.purchase_attribution(_msgs(spark, base), _interactions(spark, base))


def purchase_map_job(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per category and one-degree cell of the buyers' locations."""
    return purchases.purchase_map(_msgs(spark, base), read_table(spark, base, "user_profiles"))


def session_stream_job(spark: SparkSession, base: str, gap_seconds: int = sessions.GAP_SECONDS) -> DataFrame:
    """User visits and what each led to, as a stream."""
    return sessions.session_stream_job(spark, table_path(base, "interactions"), gap_seconds)


def dedupe_event_stream(spark: SparkSession, base: str) -> DataFrame:
    """The interaction stream without repeated writes."""
    return live.dedupe_event_stream_job(spark, table_path(base, "interactions"))


def interaction_trend_stream(spark: SparkSession, base: str) -> DataFrame:
    """Views, favourites and purchases per category and minute, as a stream."""
    return live.interaction_trend_stream_job(spark, table_path(base, "interactions"))


def affinity_stream(spark: SparkSession, base: str) -> DataFrame:
    """Affinity levels kept up to date as interactions stream in."""
    return live.affinity_stream_job(spark, table_path(base, "interactions"))


# --- users ----------------------------------------------------------------------------------


def user_join_times(spark: SparkSession, base: str) -> DataFrame:
    """Every user's account creation time from the UUID."""
    return users.user_join_times(read_table(spark, base, "user_profiles"))


def user_locations(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The first users by name with join time and coordinates."""
    return users.user_locations(read_table(spark, base, "user_profiles"), n)


def nearest_merchants(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The merchants with current deals nearest to each user."""
    return offers.nearest_merchants(read_table(spark, base, "user_profiles"), read_table(spark, base, "flat_deals"), n)
