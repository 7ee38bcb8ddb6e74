"""Jobs over the landed deal records and the category tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsmith.config import work_dir
from dealsmith.operators import catalogue as cat
from dealsmith.operators import cleaning, search, site_search, taxonomy, timeline
from dealsmith.operators.versions import current_deals, discount_reality
from dealsmith.sources import files, pages
from dealsmith.tables import read_table

log = logging.getLogger(__name__)

HOT_MERCHANT = 77


def _flat(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flat_deals")


def _nodes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "category_nodes")


def _labels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "category_labels")


# --- cleaning and projections -------------------------------------------------------------


def apply_deal_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Typed deal fields with the catalogue's defaults for null, '' or zero values."""
    cols = [
        "id", "category", "sub_category", "price", "discount_percentage", "number_sold",
        "merchant_id", "merchant_latitude", "merchant_longitude", "expires_at", "created_at", "updated_at",
    ]
    return cleaning.apply_deal_defaults(_flat(spark, base).select(*cols))


def conform_deals(spark: SparkSession, base: str, view_name: str = "deals") -> DataFrame:
    """Every record on the typed 24-column clean schema, registered as a SQL view."""
    return cleaning.conform_deals(_flat(spark, base), view_name)


def provider_view(spark: SparkSession, base: str) -> DataFrame:
    """Category, provider, nine merchant columns and sales of every record."""
    return cleaning.provider_view(_flat(spark, base))


def drop_incomplete(spark: SparkSession, base: str, subset: list[str] | None = None) -> DataFrame:
    """Records without a null in the chosen columns (all by default)."""
    kept = cleaning.drop_incomplete(_flat(spark, base), subset)
    return kept.select("id", "updated_at", "expires_at", "number_sold")


def strip_html(spark: SparkSession, base: str) -> DataFrame:
    """The plain text of every record's description and fine print."""
    stripped = cleaning.strip_deal_html(_flat(spark, base).select("id", "description", "fine_print"), "_text")
    return stripped.select("id", "description_text", "fine_print_text")


def format_offers(spark: SparkSession, base: str) -> DataFrame:
    """Display text of every record's price and discount."""
    return cleaning.format_offers(_flat(spark, base)).select("id", "price_text", "discount_text")


def split_deals_merchants(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the narrow deal table; return the merchant side linked by deal id."""
    narrow, merchants = cleaning.split_deals_merchants(_flat(spark, base))
    narrow.write.mode("errorifexists").parquet(out_dir or work_dir(spark, "narrow-deals"))
    return merchants


def distinct_deals(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct record once; changed versions of a deal all stay."""
    return cat.distinct_deals(_flat(spark, base))


def unique_counts(spark: SparkSession, base: str, report_merchants: bool = True) -> DataFrame:
    """Complete distinct records per category; also logs the distinct complete merchant rows."""
    flat = _flat(spark, base)
    if report_merchants:
        log.info("distinct complete merchant rows: %d", cat.unique_merchant_rows(flat).count())
    return cat.unique_counts(flat)


def profile_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Row count, distinct deal ids and a repeatable sample of ids."""
    return cat.profile_dataset(_flat(spark, base))


def deal_id_sets(spark: SparkSession, base: str) -> DataFrame:
    """The sorted ids of the records sharing each (sub-category, price, discount)."""
    return cat.deal_id_sets(_flat(spark, base))


def deal_quality_report(spark: SparkSession, base: str, max_share: float | None = 0.5, fail: bool = False) -> DataFrame:
    """Rows hit by each cleaning rule; rules over ``max_share`` are flagged (or fail the run).

    With a threshold the report is computed once (one job): its few rule counts are checked and
    returned as they are.
    """
    flat = _flat(spark, base)
    report = cat.deal_quality_report(flat, _nodes(spark, base), with_total=max_share is not None)
    if max_share is None:
        return report
    rows = report.collect()
    total = next(r["rows"] for r in rows if r["rule"] == cat.TOTAL_RULE)
    counts = [r for r in rows if r["rule"] != cat.TOTAL_RULE]
    checked = spark.createDataFrame(counts, report.schema)
    cat.check_quality(checked, total, max_share, fail=fail)
    return checked


def content_keys(spark: SparkSession, base: str) -> DataFrame:
    """SHA-256 digest of every distinct title, mapped to the title."""
    return cat.content_keys(_flat(spark, base))


def latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The current version of every deal id."""
    return current_deals(_flat(spark, base), ["id", "updated_at", "price", "number_sold", "title"])


def publish_json(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Serialise every record as a JSON message, write them to a text sink, return them."""
    return files.publish_json(_flat(spark, base), out_dir or work_dir(spark, "deal-messages"))


def write_by_category(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write JSON lines partitioned by category; read the folder back, rows per category."""
    path = files.write_by_category(_flat(spark, base), out_dir or work_dir(spark, "deals-by-category"))
    written = files.read_by_category(spark, path)
    return written.groupBy("category").agg(F.count(F.lit(1)).alias("row_count"))


# --- current catalogue summaries ----------------------------------------------------------


def merchant_deal_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per merchant: current deals, total sold, mean discount, price range."""
    current = current_deals(
        _flat(spark, base), ["id", "merchant_id", "number_sold", "discount_percentage", "price"]
    )
    return cat.merchant_deal_stats(current)


def category_price_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per parent category: current deal counts, mean price and discount, best discount."""
    current = current_deals(_flat(spark, base), ["id", "sub_category", "price", "discount_percentage"])
    return cat.category_price_summary(current, _nodes(spark, base))


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th percentile price of current deals per sub-category."""
    current = current_deals(_flat(spark, base), ["id", "sub_category", "price"])
    return cat.approx_price_quantiles(current)


# --- taxonomy -----------------------------------------------------------------------------


def build_taxonomy(spark: SparkSession, base: str) -> DataFrame:
    """Every parent category with the sorted list of its child slugs."""
    return taxonomy.build_taxonomy(_nodes(spark, base))


def list_subcategories(spark: SparkSession, base: str) -> DataFrame:
    """Every child slug with its parent."""
    return taxonomy.list_subcategories(_nodes(spark, base))


def restrict_taxonomy(spark: SparkSession, base: str, focus: tuple = taxonomy.FOCUS_PARENTS) -> DataFrame:
    """The taxonomy edges under the focus parent categories."""
    return taxonomy.restrict_taxonomy(_nodes(spark, base), focus)


def assign_parent_category(spark: SparkSession, base: str) -> DataFrame:
    """Each record's parent category; records without a child slug are dropped."""
    deals = _flat(spark, base).select("id", "sub_category")
    return taxonomy.assign_parent_category(deals, _nodes(spark, base)).select("id", "sub_category", "parent")


def label_categories(spark: SparkSession, base: str) -> DataFrame:
    """Each slug used by deals with its display label (or itself)."""
    return taxonomy.label_categories(_flat(spark, base), _labels(spark, base))


def filter_by_label(spark: SparkSession, base: str, label: str = "Fitness") -> DataFrame:
    """Records of every slug that carries a display label."""
    deals = _flat(spark, base).select("id", "sub_category")
    return taxonomy.filter_by_label(deals, _labels(spark, base), label)


def category_typeahead(spark: SparkSession, base: str) -> DataFrame:
    """Every display label once, for the search box."""
    return taxonomy.category_typeahead(_labels(spark, base))


# --- serving searches ---------------------------------------------------------------------


# The searches take ``served``, the folder of a ``serving_refresh_job``, to be answered from its tables.


def search_by_discount(
    spark: SparkSession, base: str, slug: str = "gadget_audio", min_discount: float = 0.7, served: str | None = None
) -> DataFrame:
    """The ten best discounts of a sub-category, formatted for display."""
    if served:
        return site_search.search_served(spark, served, _labels(spark, base), [slug], "discount", min_discount=min_discount)
    return search.search_by_discount(_flat(spark, base), _labels(spark, base), slug, min_discount)


def search_by_price(
    spark: SparkSession, base: str, parent: str = "eat-drink", cap: float = 10.0, served: str | None = None
) -> DataFrame:
    """The ten cheapest deals of a parent category under a price cap, for display."""
    if served:
        slugs = taxonomy.restrict_taxonomy(_nodes(spark, base), [parent])
        return site_search.search_served(spark, served, _labels(spark, base), site_search.names(slugs), "price", cap=cap)
    return search.search_by_price(_flat(spark, base), _nodes(spark, base), _labels(spark, base), parent, cap)


def search_deals_by_label(
    spark: SparkSession,
    base: str,
    label: str = "Fitness",
    priority: str = "discount",
    cap: float = 10.0,
    min_discount: float = 0.7,
    served: str | None = None,
) -> DataFrame:
    """A search by display name and priority (discount or price)."""
    if served:
        slugs = site_search.names(taxonomy.slugs_with_label(_labels(spark, base), label))
        found = site_search.search_served(spark, served, _labels(spark, base), slugs, priority, min_discount, cap)
        return found.drop("description", "fine_print")
    return search.search_deals_by_label(_flat(spark, base), _labels(spark, base), label, priority, cap, min_discount)


def providers_by_category(spark: SparkSession, base: str, slug: str = "gadget_audio") -> DataFrame:
    """Providers of a sub-category with details from each one's best seller."""
    return search.providers_by_category(_flat(spark, base), slug)


def cheapest_per_category(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The cheapest current deals of every sub-category."""
    return search.cheapest_per_category(_flat(spark, base), n)


def best_sellers_in_range(
    spark: SparkSession, base: str, min_price: float = 10.0, max_price: float = 50.0,
    min_discount: float = 0.5, k: int = 20, per_sub_category: bool = False,
) -> DataFrame:
    """Best-selling current deals in a price range with a minimum discount."""
    return search.best_sellers_in_range(_flat(spark, base), min_price, max_price, min_discount, k, per_sub_category)


def best_discount_per_price(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """At every price, the current deals with the highest discounts."""
    return search.best_discount_per_price(_flat(spark, base), n)


def best_price_per_discount(spark: SparkSession, base: str, n: int = 3, per_sub_category: bool = True) -> DataFrame:
    """At every discount (per sub-category), the cheapest current deals."""
    return search.best_price_per_discount(_flat(spark, base), n, per_sub_category)


def top_n_per_partition(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Each provider's best-selling current deals."""
    return search.top_n_by_provider(_flat(spark, base), n)


def lookup_by_key(spark: SparkSession, base: str, merchant_id: int = HOT_MERCHANT) -> DataFrame:
    """Current deals of every id a merchant ever offered."""
    return search.merchant_deals(_flat(spark, base), merchant_id)


# --- landed pages, archives and search exports ---------------------------------------------


def unwrap_api_pages(spark: SparkSession, base: str) -> DataFrame:
    """One row per present deal entry of the landed API pages."""
    entries = pages.unwrap_api_pages(read_table(spark, base, "api_pages"))
    return entries.select(
        "page_id",
        "pos",
        F.col("deal.id").alias("id"),
        F.col("deal.category_slug").alias("category_slug"),
        F.col("deal.short_title").alias("short_title"),
        F.col("deal.price").alias("price"),
        F.col("deal.discount_percentage").alias("discount_percentage"),
        F.col("deal.updated_at").alias("updated_at"),
        F.col("deal.merchant.id").alias("merchant_id"),
    )


def merchant_directory(spark: SparkSession, base: str) -> DataFrame:
    """One row per merchant id from its latest deal entry in the landed pages."""
    return pages.merchant_directory(read_table(spark, base, "api_pages"))


def read_deal_lines(spark: SparkSession, base: str) -> DataFrame:
    """The landed archive table, one row per line exactly as stored."""
    return read_table(spark, base, "archive_lines").select("line_id", "landed_on", "area", "line")


def read_search_export(spark: SparkSession, base: str) -> DataFrame:
    """The landed export of both search indexes, one row per hit exactly as stored."""
    return read_table(spark, base, "search_hits").select("hit_id", "index_name", "message")


def decode_mixed_records(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Decode archive lines once into a table whose ``decoded=false`` folder is the quarantine
    (each line with its reason); returns one row per line."""
    from dealsmith.functions.records import decode_to_table

    lines = read_table(spark, base, "archive_lines")
    decoded = decode_to_table(lines, "line", out_dir or work_dir(spark, "archive-decoded"))
    return decoded.select(
        "line_id",
        "decoded",
        F.col("record.id").alias("id"),
        F.col("record.title").alias("title"),
        F.col("record.price").alias("price"),
        F.col("record.updated_at").alias("updated_at"),
        F.col("record.merchant_latitude").alias("merchant_latitude"),
    )


def merge_deal_sources(spark: SparkSession, base: str) -> DataFrame:
    """The landed records, the decoded archive and both search indexes as one bag."""
    from dealsmith.functions.records import decode_records
    from dealsmith.operators.merge import merge_deal_sources as merge

    flat = _flat(spark, base).withColumn("source", F.lit("flat"))
    archive = decode_records(read_table(spark, base, "archive_lines"), "line").where("decoded")
    archive = archive.select(F.lit("archive").alias("source"), "record.*")
    hits = decode_records(read_table(spark, base, "search_hits"), "message").where("decoded")
    hits = hits.select(F.col("index_name").alias("source"), "record.*")
    return merge([flat, archive, hits]).select("source", "id", "title", "price", "updated_at")


def price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Price moves between consecutive versions of every deal."""
    from dealsmith.operators.versions import price_changes as changes

    return changes(_flat(spark, base))


def provider_leaderboard(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The top providers of each parent category by current sales."""
    current = current_deals(_flat(spark, base), ["id", "sub_category", "provider_name", "number_sold"])
    return cat.provider_leaderboard(current, _nodes(spark, base), k)


def expiring_soon(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Current deals expiring within ``days`` of the catalogue's reference time, for display."""
    return search.expiring_soon(_flat(spark, base), None, days)


def discount_reality_check(spark: SparkSession, base: str) -> DataFrame:
    """Claimed discounts of current deals beside the price drops that their history shows."""
    return discount_reality(_flat(spark, base))


def catalogue_timeline_job(
    spark: SparkSession, base: str, first_day: date = timeline.FIRST_DAY, last_day: date = timeline.LAST_DAY
) -> DataFrame:
    """Live and new deals, average price and discount per day and parent category."""
    return timeline.catalogue_timeline(_flat(spark, base), _nodes(spark, base), first_day, last_day)


def provider_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    """What different providers charge for the same merchant's deals in a category."""
    return timeline.provider_comparison(_flat(spark, base))
