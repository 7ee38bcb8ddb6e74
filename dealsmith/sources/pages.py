"""Landed API result pages: unwrap to deal entries, flatten to flat records, merchants.

A page body is ``{"query": {"total": n}, "deals": [{"deal": {..., "merchant": {...}}}]}``.
Entries are first read as raw JSON text so that ``{}`` entries, entries without a deal and
empty deal objects can be skipped while every entry keeps its position in the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsmith.functions.json_text import is_json_object
from dealsmith.functions.times import parse_iso
from dealsmith.operators.versions import latest_per_key
from dealsmith.operators.cleaning import blank_merchant_fields
from dealsmith.schemas import API_DEAL, API_ENTRY, API_PAGE, FLAT_DEAL_COLUMNS, MERCHANT_TEXT_COLUMNS


def page_deals(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``deals_raw``: the raw deal entries of a readable body; null for unreadable pages."""
    parsed = F.from_json(F.col(body_col), API_PAGE)
    return pages.withColumn("deals_raw", F.when(is_json_object(F.col(body_col)), parsed.getField("deals")))


def deal_text(entry: str) -> Column:
    """The JSON text of an entry's deal; null if the deal is absent or has no keys."""
    raw = F.from_json(F.col(entry), API_ENTRY).getField("deal")
    present = F.btrim(raw, F.lit(" \t\n\r")).startswith("{") & (F.regexp_replace(raw, r"\s", "") != "{}")
    return F.when(present, raw)


def unwrap_api_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per present, non-empty deal entry: ``pos`` (0-based, skips keep positions), ``deal``."""
    staged = page_deals(pages, body_col)
    entries = staged.select(
        *[c for c in pages.columns if c != body_col],
        F.posexplode("deals_raw").alias("pos", "_entry"),
    )
    return (
        entries.withColumn("_deal_text", deal_text("_entry"))
        .where(F.col("_deal_text").isNotNull())
        .withColumn("deal", F.from_json(F.col("_deal_text"), API_DEAL))
        .drop("_entry", "_deal_text")
    )


def crawl_audit(pages: DataFrame) -> DataFrame:
    """Per requested category: pages, unreadable ones, repeated and expired entries, missing deals.

    Pages shift while they are crawled, so a deal can come twice and another never.  The highest
    reported total less the distinct deals says how many are missing.  Each page is parsed once;
    sums per category and deal id are taken first, so a large category is no burden on one task.
    """
    total = F.from_json("body", API_PAGE).getField("query").getField("total")
    readable = F.col("deals_raw").isNotNull()
    entries = page_deals(pages).select(
        "category_slug", "fetched_at", F.when(readable, total).alias("total"), readable.alias("readable"),
        F.posexplode_outer("deals_raw").alias("pos", "_entry"),
    )
    deal = F.from_json(deal_text("_entry"), "id bigint, expires_at string")
    # A page's own facts count on its first row only.
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    per_deal = (
        entries.withColumn("deal", deal)
        .groupBy("category_slug", F.col("deal.id").alias("id"))
        .agg(
            F.count_if(first).alias("pages"),
            F.count_if(first & ~F.col("readable")).alias("unreadable_pages"),
            F.count("deal").alias("entries"),
            F.count_if(parse_iso("deal.expires_at") <= F.col("fetched_at")).alias("expired_entries"),
            F.min("total").alias("lowest_total"),
            F.max("total").alias("highest_total"),
        )
    )
    sums = {c: F.sum(c).alias(c) for c in ("pages", "unreadable_pages", "entries", "expired_entries")}
    with_id = F.coalesce(F.sum(F.when(F.col("id").isNotNull(), F.col("entries"))), F.lit(0))
    return (
        per_deal.groupBy("category_slug")
        .agg(
            sums["pages"], sums["unreadable_pages"], sums["entries"],
            F.count("id").alias("distinct_deals"),
            (with_id - F.count("id")).alias("repeated_entries"),
            sums["expired_entries"],
            F.min("lowest_total").alias("lowest_total"),
            F.max("highest_total").alias("highest_total"),
        )
        .withColumn(
            "missing_deals",
            F.when(
                F.col("highest_total").isNotNull(),
                F.greatest(F.col("highest_total") - F.col("distinct_deals"), F.lit(0)),
            ),
        )
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """The pages to fetch again, as their body has no list of deals."""
    return page_deals(pages).where(F.col("deals_raw").isNull()).select("page_id", "category_slug", "page_num", "fetched_at")


def page_skips(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Pages that yield no deals, counted by cause: ``unreadable`` or ``empty``."""
    staged = page_deals(pages, body_col)
    cause = F.when(F.col("deals_raw").isNull(), "unreadable").when(F.size("deals_raw") == 0, "empty")
    return staged.select(cause.alias("cause")).where(F.col("cause").isNotNull()).groupBy("cause").count()


def _coordinate_text(field: str) -> Column:
    v = F.col(f"deal.merchant.{field}")
    # Small and large numbers turn into text with an exponent; as decimals they don't.
    plain = F.regexp_replace(v.cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    text = F.when(v.cast("string").contains("E"), plain).otherwise(v.cast("string"))
    return F.when(v.isNull() | (v == 0), F.lit("")).otherwise(text)


def flatten_deals(entries: DataFrame) -> DataFrame:
    """Nested deal entries to the 25 flat columns; missing merchant text becomes ''.

    ``short_title`` becomes ``title`` and ``untracked_url`` ``url``; the requested slug goes to
    both category columns (the parent is assigned later).
    """
    d = "deal"
    cols = {
        "id": F.col(f"{d}.id"),
        "category": F.col(f"{d}.category_slug"),
        "sub_category": F.col(f"{d}.category_slug"),
        "title": F.col(f"{d}.short_title"),
        "description": F.col(f"{d}.description"),
        "fine_print": F.col(f"{d}.fine_print"),
        "number_sold": F.col(f"{d}.number_sold"),
        "url": F.col(f"{d}.untracked_url"),
        "price": F.col(f"{d}.price"),
        "discount_percentage": F.col(f"{d}.discount_percentage"),
        "provider_name": F.col(f"{d}.provider_name"),
        "online": F.col(f"{d}.online"),
        "expires_at": F.col(f"{d}.expires_at"),
        "created_at": F.col(f"{d}.created_at"),
        "updated_at": F.col(f"{d}.updated_at"),
        "merchant_id": F.col(f"{d}.merchant.id"),
        "merchant_name": F.col(f"{d}.merchant.name"),
        "merchant_address": F.col(f"{d}.merchant.address"),
        "merchant_locality": F.col(f"{d}.merchant.locality"),
        "merchant_region": F.col(f"{d}.merchant.region"),
        "merchant_postal_code": F.col(f"{d}.merchant.postal_code"),
        "merchant_country": F.col(f"{d}.merchant.country"),
        "merchant_latitude": _coordinate_text("latitude"),
        "merchant_longitude": _coordinate_text("longitude"),
        "merchant_phone_number": F.col(f"{d}.merchant.phone_number"),
    }
    flat = entries.select(*[cols[c].alias(c) for c in FLAT_DEAL_COLUMNS])
    text_fields = [c for c in MERCHANT_TEXT_COLUMNS if c not in ("merchant_latitude", "merchant_longitude")]
    return blank_merchant_fields(flat, text_fields)


MERCHANT_DIRECTORY_FIELDS = [
    "name",
    "address",
    "region",
    "postal_code",
    "country",
    "latitude",
    "longitude",
    "phone_number",
    "url",
]


def merchant_directory(pages: DataFrame) -> DataFrame:
    """One row per merchant id (not null or 0) from its latest deal entry, ten columns."""
    entries = unwrap_api_pages(pages).where(
        F.col("deal.merchant.id").isNotNull() & (F.col("deal.merchant.id") != 0)
    )
    staged = entries.select(
        F.col("deal.merchant.id").alias("merchant_id"),
        parse_iso(F.col("deal.updated_at")).alias("_updated"),
        "fetched_at",
        "page_id",
        "pos",
        *[F.col(f"deal.merchant.{f}").alias(f) for f in MERCHANT_DIRECTORY_FIELDS],
    )
    latest = latest_per_key(
        staged,
        ["merchant_id"],
        [("_updated", "desc"), ("fetched_at", "desc"), ("page_id", "desc"), ("pos", "desc")],
    )
    return latest.select("merchant_id", *MERCHANT_DIRECTORY_FIELDS)
