"""Catalogue views: de-duplication, counts, profiles, quality checks and per-group summaries."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsmith.functions.times import parse_iso
from dealsmith.operators.cleaning import drop_incomplete, to_double
from dealsmith.operators.taxonomy import assign_parent_category, child_slugs
from dealsmith.schemas import MERCHANT_TEXT_COLUMNS

log = logging.getLogger(__name__)


def distinct_deals(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows equal in every column (nulls equal) are duplicates."""
    return df.distinct()


def unique_counts(flat: DataFrame) -> DataFrame:
    """Complete, distinct records per category (text as given, '' included).

    Rows are told apart by 128-bit fingerprints, so only the category and 16 bytes per row are
    shuffled instead of whole records.
    """
    clean = drop_incomplete(flat)
    prints = clean.select("category", row_fingerprint(flat.columns).alias("_fp")).distinct()
    return prints.groupBy("category").agg(F.count(F.lit(1)).alias("unique_rows"))


def unique_merchant_rows(flat: DataFrame) -> DataFrame:
    """The distinct merchant rows of the complete records."""
    return drop_incomplete(flat).select("merchant_id", *MERCHANT_TEXT_COLUMNS).distinct()


def row_fingerprint(columns: Sequence[str]) -> Column:
    """A 128-bit fingerprint of a row: two independently salted 64-bit hashes.

    Null markers are hashed too, so a null never lets neighbouring values shift into each
    other's place.  Two different rows share a fingerprint with odds of about 1e-19 at 10^10 rows.
    """
    parts = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.struct(
        F.xxhash64(F.lit("row-a"), *parts).alias("h1"), F.xxhash64(F.lit("row-b"), *parts).alias("h2")
    )


def profile_dataset(df: DataFrame, key: str = "id", sample_size: int = 5) -> DataFrame:
    """Row count, distinct keys and a repeatable sample of keys (smallest key hashes)."""
    keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    stats = keys.agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
    ).withColumn("sample_ids", F.lit(None).cast("array<bigint>"))
    sample = (
        keys.orderBy(F.xxhash64(key), key)
        .limit(sample_size)
        .agg(F.array_sort(F.collect_list(key)).cast("array<bigint>").alias("sample_ids"))
        .select(
            F.lit(None).cast("bigint").alias("row_count"),
            F.lit(None).cast("bigint").alias("distinct_ids"),
            "sample_ids",
        )
    )
    return stats.unionByName(sample).agg(
        F.max("row_count").alias("row_count"),
        F.max("distinct_ids").alias("distinct_ids"),
        F.max("sample_ids").alias("sample_ids"),
    )


def deal_id_sets(
    df: DataFrame, keys: Sequence[str] = ("sub_category", "price", "discount_percentage")
) -> DataFrame:
    """The sorted distinct ids of the records sharing each serving key (null is a key value).

    Ids are de-duplicated by a shuffle on (key, id) before they are collected, so repeated
    versions never reach the collecting task.
    """
    pairs = df.select(*keys, "id").distinct()
    return pairs.groupBy(*keys).agg(F.array_sort(F.collect_list("id")).alias("deal_ids"))


QUALITY_RULES = (
    "missing_price",
    "missing_discount",
    "missing_sold",
    "missing_merchant",
    "bad_coordinates",
    "bad_expiry",
    "bad_created",
    "bad_updated",
    "invalid_category",
    "unknown_slug",
    "duplicate_rows",
)


TOTAL_RULE = "_total_rows"


def deal_quality_report(flat: DataFrame, nodes: DataFrame, with_total: bool = False) -> DataFrame:
    """Rows hit by each cleaning rule, over all records (duplicates included).

    ``with_total`` adds a row with the total row count under ``TOTAL_RULE``.

    One pass computes the per-row rules; ``duplicate_rows`` is rows minus distinct rows, counted
    on 128-bit row fingerprints so that only 16 bytes per row are shuffled.
    """
    known = child_slugs(nodes).withColumnRenamed("slug", "_known_slug").withColumn("_known", F.lit(True))
    tagged = flat.join(known, flat["sub_category"] == F.col("_known_slug"), "left")

    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == 0)

    def bad_coord(c: str) -> Column:
        return to_double(F.col(c)).isNull()

    sub = F.col("sub_category")
    rules = {
        "missing_price": missing("price"),
        "missing_discount": missing("discount_percentage"),
        "missing_sold": missing("number_sold"),
        "missing_merchant": missing("merchant_id"),
        "bad_coordinates": bad_coord("merchant_latitude") | bad_coord("merchant_longitude"),
        "bad_expiry": parse_iso("expires_at").isNull(),
        "bad_created": parse_iso("created_at").isNull(),
        "bad_updated": parse_iso("updated_at").isNull(),
        "invalid_category": F.col("category").isNull() | (F.col("category") == ""),
        "unknown_slug": sub.isNotNull() & (sub != "") & F.col("_known").isNull(),
    }
    hits = tagged.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in rules.items()],
    )
    distinct_rows = (
        flat.select(row_fingerprint(flat.columns).alias("_fp")).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    )
    totals = hits.unionByName(distinct_rows, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["_rows", "_distinct", *rules]]
    )
    totals = totals.withColumn("duplicate_rows", F.col("_rows") - F.col("_distinct"))
    totals = totals.withColumn(TOTAL_RULE, F.col("_rows"))
    rules_out = [*QUALITY_RULES, TOTAL_RULE] if with_total else list(QUALITY_RULES)
    stack = ", ".join(f"'{r}', cast(`{r}` as bigint)" for r in rules_out)
    return totals.selectExpr(f"stack({len(rules_out)}, {stack}) as (rule, rows)").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0).cast("bigint"))
    )


class DataQualityError(RuntimeError):
    """Raised when a cleaning rule hits more than its allowed share of the rows."""


def check_quality(
    report: DataFrame,
    total_rows: int,
    max_share: Mapping[str, float] | float = 0.5,
    fail: bool = True,
) -> list[str]:
    """Compare each rule's hits with its allowed share of ``total_rows``.

    Returns the rules over their limit; raises ``DataQualityError`` for them when ``fail``.  The
    report has one row per rule, so collecting it is bounded.
    """
    over = []
    for row in report.collect():
        limit = max_share.get(row["rule"], 1.0) if isinstance(max_share, Mapping) else max_share
        if total_rows and row["rows"] / total_rows > limit:
            over.append(row["rule"])
    if over:
        msg = f"deal quality rules over their limit: {', '.join(over)}"
        if fail:
            raise DataQualityError(msg)
        log.warning(msg)
    return over


def merchant_deal_stats(current: DataFrame) -> DataFrame:
    """Per merchant (id neither null nor 0): deal count, total sold, mean discount, price range."""
    return (
        current.where(F.col("merchant_id").isNotNull() & (F.col("merchant_id") != 0))
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.sum(F.coalesce("number_sold", F.lit(0))).cast("bigint").alias("total_sold"),
            F.avg("discount_percentage").alias("avg_discount"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def category_price_summary(current: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per parent category: deals, priced deals, mean price and discount, highest discount."""
    return (
        assign_parent_category(current, nodes)
        .groupBy("parent")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.count("price").alias("priced"),
            F.avg("price").alias("avg_price"),
            F.avg("discount_percentage").alias("avg_discount"),
            F.max("discount_percentage").alias("max_discount"),
        )
    )


def approx_price_quantiles(
    current: DataFrame, group: str = "sub_category", accuracy: int = 10000
) -> DataFrame:
    """Median and 90th percentile price per group, with rank error at most ``1/accuracy`` of n.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the partial
    aggregation is bounded however large a group is.
    """
    return (
        current.where(F.col(group).isNotNull() & F.col("price").isNotNull())
        .groupBy(group)
        .agg(
            F.count("price").alias("n"),
            F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(group, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def content_keys(df: DataFrame, column: str = "title") -> DataFrame:
    """SHA-256 hex digest of each distinct non-null value, mapped to the value."""
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    return values.select(F.sha2(F.col("value"), 256).alias("hash_key"), "value")


def provider_leaderboard(current: DataFrame, nodes: DataFrame, k: int = 10) -> DataFrame:
    """Per parent category, the ``k`` providers with the most sales over current deals.

    Sales are summed map-side per (parent, provider) before the ranking, which caps each parent's
    rows per task before its shuffle.
    """
    from dealsmith.operators.versions import top_n_per_partition

    totals = (
        assign_parent_category(current, nodes)
        .groupBy("parent", "provider_name")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.sum(F.coalesce("number_sold", F.lit(0))).cast("bigint").alias("total_sold"),
        )
    )
    ranked = top_n_per_partition(totals, ["parent"], [("total_sold", "desc"), ("provider_name", "asc")], k)
    return ranked.select("parent", "rank", "provider_name", "deals", "total_sold")
