"""Deal alerts: tell subscribers about new or updated deals in their categories.

An alert is a digest per (user, category): how many deals of the category were new or updated in
the alert period, and the ids of the best of them.  Digests are built once per category and then
joined to the subscriptions, so the output grows with the number of subscriptions, never with
users times deals.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsmith.functions.times import parse_iso
from dealsmith.operators.subscriptions import subscribers
from dealsmith.operators.versions import current_deals, top_n_per_partition

ALERT_SINCE = datetime(2016, 2, 16)
ALERT_UNTIL = datetime(2016, 2, 23)
DIGEST_SIZE = 5


def new_deals(flat: DataFrame, since: datetime = ALERT_SINCE, until: datetime = ALERT_UNTIL) -> DataFrame:
    """All current deals new or updated in ``[since, until)``: what a digest's reader can open next."""
    current = current_deals(flat, ["id", "sub_category", "price", "discount_percentage", "updated_at"])
    return current.withColumn("updated", parse_iso("updated_at")).drop("updated_at").where(
        (F.col("updated") >= F.lit(since).cast("timestamp"))
        & (F.col("updated") < F.lit(until).cast("timestamp"))
        & F.col("sub_category").isNotNull()
    )


def category_digests(
    flat: DataFrame, since: datetime = ALERT_SINCE, until: datetime = ALERT_UNTIL, k: int = DIGEST_SIZE
) -> DataFrame:
    """Per category: deals new or updated in ``[since, until)`` and the ids of the best ``k``."""
    fresh = new_deals(flat, since, until)
    counts = fresh.groupBy(F.col("sub_category").alias("category")).agg(F.count(F.lit(1)).alias("new_deals"))
    best = top_n_per_partition(
        fresh, ["sub_category"], [("discount_percentage", "desc"), ("price", "asc"), ("id", "asc")], k
    )
    picks = best.groupBy(F.col("sub_category").alias("category")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "id"))).alias("_picks")
    )
    return counts.join(picks, "category").select("category", "new_deals", F.col("_picks.id").alias("deal_ids"))


def deal_alerts(
    flat: DataFrame,
    msgs: DataFrame,
    since: datetime = ALERT_SINCE,
    until: datetime = ALERT_UNTIL,
    k: int = DIGEST_SIZE,
) -> DataFrame:
    """One alert per subscription (user, category) with new deals in the period."""
    digests = category_digests(flat, since, until, k)
    subs = subscribers(msgs, until)
    return subs.join(digests, "category").select(
        "name", "category", "subscribed_at", "new_deals", "deal_ids"
    )
