"""Serving searches over the current catalogue: top-k lists and per-partition rankings.

Every sort is numeric, comes before the limit and ends in a unique tie-breaker (the deal id).
Searches first rank narrow rows; the wide HTML columns are fetched only for the winning deals.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsmith.functions.text import discount_text, price_text, strip_html
from dealsmith.functions.times import parse_iso
from dealsmith.operators.taxonomy import (
    assign_parent_category,
    filter_by_label,
    with_labels,
)
from dealsmith.operators.versions import (
    current_deals,
    latest_per_key,
    number_rows,
    top_k,
    top_n_per_partition,
)

MIN_DISCOUNT = 0.7
EXPIRY_AS_OF = datetime(2016, 2, 16, 12, 0, 0)
PRICE_CAP = 10.0
RESULT_SIZE = 10

# Narrow columns every search ranks on.
SEARCH_COLUMNS = ["id", "sub_category", "title", "price", "discount_percentage", "number_sold", "updated_at"]


def zero_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Treat a null price, discount or sales count as 0."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in columns})


def offers(flat: DataFrame) -> DataFrame:
    """Current deals with null price and discount counted as 0.0."""
    return zero_missing(current_deals(flat, SEARCH_COLUMNS), "price", "discount_percentage")


def attach_text(winners: DataFrame, flat: DataFrame) -> DataFrame:
    """Fetch the HTML columns of the winning versions and reduce them to text.

    The winners are few (a top-k), so they are fetched first and their ids go into the scan of the
    text columns as a filter, which skips the files and row groups without them.  The version is
    matched on its identity and resolved once more among exact ties.
    """
    keys = ["id", "updated_at", "title"]
    rows = winners.collect()
    winners = winners.sparkSession.createDataFrame(rows, winners.schema)
    text = flat.where(F.col("id").isin([r["id"] for r in rows])).select(
        *keys, "price", "number_sold", "sub_category", "discount_percentage", "description", "fine_print"
    )
    picked = winners.select(*keys).distinct()
    matched = text.join(picked, [text[k].eqNullSafe(picked[k]) for k in keys], "left_semi")
    # The same order as the version rule, then the text itself among exact ties.
    order = [
        ("price", "asc"), ("number_sold", "desc"), ("sub_category", "asc"), ("discount_percentage", "asc"),
        ("description", "asc"), ("fine_print", "asc"),
    ]
    best = latest_per_key(matched, ["id"], order).select("id", "description", "fine_print")
    return winners.join(best, "id", "left").withColumns(
        {"description": strip_html("description"), "fine_print": strip_html("fine_print")}
    )


def _display(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"price_text": price_text("price"), "discount_text": discount_text("discount_percentage")}
    )


def search_by_discount(
    flat: DataFrame,
    labels: DataFrame,
    slug: str = "gadget_audio",
    min_discount: float = MIN_DISCOUNT,
    max_price: float | None = None,
    k: int = RESULT_SIZE,
) -> DataFrame:
    """The ``k`` best discounts of at least ``min_discount`` in a sub-category, for display."""
    hits = offers(flat).where(
        (F.col("sub_category") == F.lit(slug)) & (F.col("discount_percentage") >= F.lit(min_discount))
    )
    if max_price is not None:
        hits = hits.where(F.col("price") <= F.lit(max_price))
    ranked = top_k(hits, [("discount_percentage", "desc"), ("price", "asc"), ("id", "asc")], k)
    out = _display(with_labels(attach_text(ranked, flat), labels, "sub_category"))
    return out.select(
        "rank", "id", "title", "label", "price_text", "discount_text", "description", "fine_print"
    )


def search_by_price(
    flat: DataFrame,
    nodes: DataFrame,
    labels: DataFrame,
    parent: str = "eat-drink",
    cap: float = PRICE_CAP,
    min_discount: float | None = None,
    k: int = RESULT_SIZE,
) -> DataFrame:
    """The ``k`` cheapest deals at or under ``cap`` in a parent category, for display."""
    hits = assign_parent_category(offers(flat), nodes).where(
        (F.col("parent") == F.lit(parent)) & (F.col("price") <= F.lit(cap))
    )
    if min_discount is not None:
        hits = hits.where(F.col("discount_percentage") >= F.lit(min_discount))
    ranked = top_k(hits, [("price", "asc"), ("discount_percentage", "desc"), ("id", "asc")], k)
    out = _display(with_labels(attach_text(ranked, flat), labels, "sub_category"))
    return out.select(
        "rank", "id", "title", "label", "price_text", "discount_text", "description", "fine_print"
    )


PRIORITIES = ("discount", "price")


def search_deals_by_label(
    flat: DataFrame,
    labels: DataFrame,
    label: str = "Fitness",
    priority: str = "discount",
    cap: float = PRICE_CAP,
    min_discount: float = MIN_DISCOUNT,
    k: int = RESULT_SIZE,
) -> DataFrame:
    """A search by display name: every slug with that label, by discount or by price."""
    if priority not in PRIORITIES:
        raise ValueError(f"priority must be one of {PRIORITIES}, not {priority!r}")
    hits = filter_by_label(offers(flat), labels, label)
    if priority == "discount":
        hits = hits.where(F.col("discount_percentage") >= F.lit(min_discount))
        order = [("discount_percentage", "desc"), ("price", "asc"), ("id", "asc")]
    else:
        hits = hits.where(F.col("price") <= F.lit(cap))
        order = [("price", "asc"), ("discount_percentage", "desc"), ("id", "asc")]
    ranked = _display(with_labels(top_k(hits, order, k), labels, "sub_category"))
    return ranked.select("rank", "id", "title", "label", "price_text", "discount_text")


PROVIDER_DETAIL_COLUMNS = [
    "merchant_name",
    "merchant_address",
    "merchant_locality",
    "merchant_region",
    "merchant_country",
    "merchant_latitude",
    "merchant_longitude",
    "merchant_phone_number",
]


def providers_by_category(flat: DataFrame, slug: str = "gadget_audio") -> DataFrame:
    """Each provider in a sub-category with merchant details from its best-selling deal.

    Ranked by sales (null as 0), then provider name (null last); no limit.
    """
    current = current_deals(
        flat, ["id", "sub_category", "provider_name", "number_sold", *PROVIDER_DETAIL_COLUMNS]
    )
    in_slug = zero_missing(current.where(F.col("sub_category") == F.lit(slug)), "number_sold")
    best = latest_per_key(in_slug, ["provider_name"], [("number_sold", "desc"), ("id", "asc")])
    order = [F.col("number_sold").desc(), F.col("provider_name").asc_nulls_last(), F.col("id").asc()]
    ranked = number_rows(best.repartitionByRange(*order), order)
    return ranked.select("rank", "provider_name", "number_sold", *PROVIDER_DETAIL_COLUMNS)


def cheapest_per_category(flat: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cheapest current deals of each sub-category, best discount first among equals.

    The rank filter is planned as a partial ``WindowGroupLimit`` before the shuffle, so a hot
    sub-category sends at most ``n`` rows per task across the network.
    """
    hits = offers(flat).where(F.col("sub_category").isNotNull())
    ranked = top_n_per_partition(
        hits, ["sub_category"], [("price", "asc"), ("discount_percentage", "desc"), ("id", "asc")], n
    )
    return ranked.select("sub_category", "rank", "id", "price", "discount_percentage")


def best_sellers_in_range(
    flat: DataFrame,
    min_price: float = 10.0,
    max_price: float = 50.0,
    min_discount: float = 0.5,
    k: int = 20,
    per_sub_category: bool = False,
) -> DataFrame:
    """Best-selling current deals in a price range with a minimum discount."""
    hits = zero_missing(offers(flat), "number_sold").where(
        F.col("price").between(min_price, max_price) & (F.col("discount_percentage") >= F.lit(min_discount))
    )
    order = [("number_sold", "desc"), ("id", "asc")]
    ranked = (
        top_n_per_partition(hits, ["sub_category"], order, k) if per_sub_category else top_k(hits, order, k)
    )
    return ranked.select("rank", "id", "sub_category", "price", "discount_percentage", "number_sold")


def best_discount_per_price(flat: DataFrame, n: int = 3) -> DataFrame:
    """At each price, the ``n`` current deals with the highest discounts."""
    ranked = top_n_per_partition(offers(flat), ["price"], [("discount_percentage", "desc"), ("id", "asc")], n)
    return ranked.select("price", "rank", "id", "discount_percentage")


def best_price_per_discount(flat: DataFrame, n: int = 3, per_sub_category: bool = True) -> DataFrame:
    """At each discount (within each sub-category), the ``n`` cheapest current deals."""
    deals = offers(flat)
    if not per_sub_category:
        deals = deals.withColumn("sub_category", F.lit(None).cast("string"))
    ranked = top_n_per_partition(
        deals, ["sub_category", "discount_percentage"], [("price", "asc"), ("id", "asc")], n
    )
    return ranked.select("sub_category", "discount_percentage", "rank", "id", "price")


def lookup_by_key(current: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """The current rows of a set of keys at once (a semi join; repeated keys give one row)."""
    return current.join(keys.select(key).distinct(), key, "left_semi")


def top_n_by_provider(flat: DataFrame, n: int = 5) -> DataFrame:
    """Each provider's best-selling current deals (null provider is a partition of its own)."""
    deals = zero_missing(current_deals(flat, ["id", "provider_name", "number_sold"]), "number_sold")
    ranked = top_n_per_partition(deals, ["provider_name"], [("number_sold", "desc"), ("id", "asc")], n)
    return ranked.select("provider_name", "rank", "id", "number_sold")


def merchant_deals(flat: DataFrame, merchant_id: int) -> DataFrame:
    """Current deals of every id that a merchant ever offered, in any version."""
    current = current_deals(flat, ["id", "merchant_id", "title", "price", "updated_at"])
    keys = flat.where(F.col("merchant_id") == F.lit(merchant_id)).select("id")
    return lookup_by_key(current, keys).select("id", "merchant_id", "title", "price", "updated_at")


def expiring_soon(flat: DataFrame, as_of: datetime | None = None, days: int = 7) -> DataFrame:
    """All current deals expiring in ``(as_of, as_of + days]``, soonest first, for display."""
    start = as_of or EXPIRY_AS_OF
    end = start + timedelta(days=days)
    deals = zero_missing(
        current_deals(flat, ["id", "sub_category", "title", "price", "discount_percentage", "expires_at"]),
        "price",
        "discount_percentage",
    ).withColumn("expires", parse_iso("expires_at"))
    soon = deals.where(
        (F.col("expires") > F.lit(start).cast("timestamp")) & (F.col("expires") <= F.lit(end).cast("timestamp"))
    )
    return _display(soon.orderBy("expires", F.desc("discount_percentage"), "id")).select(
        "id", "sub_category", "title", F.col("expires").alias("expires_at"), "price_text", "discount_text"
    )
