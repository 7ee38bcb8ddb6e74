"""Incremental crawls: keep only the deals that are new or updated since a category's last visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsmith.functions.times import parse_iso


def category_marks(state: DataFrame, group: str = "sub_category") -> DataFrame:
    """The latest update time of each category in the previous state (null is its own group)."""
    return state.groupBy(group).agg(F.max(parse_iso("updated_at")).alias("_mark"))


def incremental_deals(state: DataFrame, crawl: DataFrame, group: str = "sub_category") -> DataFrame:
    """Crawl rows whose id was never seen, or that are newer than their category's mark.

    Each category has its own mark; a category without one keeps all its rows.  A null or
    unparsable time is older than any mark.  Only state ids that occur in the crawl are
    de-duplicated, with the crawl's ids broadcast when they are few.
    """
    marks = category_marks(state, group).withColumnRenamed(group, "_mark_group")
    crawl_ids = crawl.select(F.col("id").alias("_crawl_id")).distinct()
    seen = (
        state.select(F.col("id").alias("_seen_id"))
        .join(crawl_ids, F.col("_seen_id") == F.col("_crawl_id"), "left_semi")
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    staged = crawl.withColumn("_updated", parse_iso("updated_at"))
    staged = staged.join(marks, staged[group].eqNullSafe(F.col("_mark_group")), "left")
    staged = staged.join(seen, staged["id"] == F.col("_seen_id"), "left")
    keep = F.col("_seen").isNull() | F.col("_mark").isNull() | (F.col("_updated") > F.col("_mark"))
    return staged.where(F.coalesce(keep, F.lit(False))).drop("_mark_group", "_mark", "_seen_id", "_seen", "_updated")
