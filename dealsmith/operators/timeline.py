"""How the catalogue develops, and what its providers charge for the same thing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealsmith.functions.times import parse_iso
from dealsmith.operators.taxonomy import assign_parent_category
from dealsmith.operators.versions import DEAL_VERSION_ORDER, current_deals

FIRST_DAY, LAST_DAY = date(2016, 1, 4), date(2016, 4, 30)
# Sums of differences stay exact in decimals, whatever has been added and taken off again.
EXACT = "decimal(38,15)"


def version_stretches(flat: DataFrame) -> DataFrame:
    """The days at whose ends each version of a deal is the current one and the deal has not expired.

    ``from_day`` and ``to_day`` are both included, and ``appeared`` is the day of the deal's first version.
    Versions without a valid ``updated_at`` are left out.
    """
    timed = flat.select("id", "sub_category", "price", "discount_percentage", "number_sold", "title", "expires_at", parse_iso("updated_at").alias("updated_ts"))
    # Ascending, so that of versions with one time the preferred one comes last.
    backwards = [F.col(c).desc_nulls_first() if way == "asc" else F.col(c).asc_nulls_first() for c, way in DEAL_VERSION_ORDER]
    rest = [F.col(c).desc_nulls_first() for c in ("sub_category", "discount_percentage", "expires_at")]
    versions = Window.partitionBy("id").orderBy(*backwards, *rest)
    staged = timed.where("updated_ts is not null").select(
        "*", F.lead("updated_ts").over(versions).alias("next_ts"), F.first("updated_ts").over(versions).alias("first_ts")
    )
    until = F.least(F.to_date("next_ts"), F.to_date(parse_iso("expires_at")))
    return staged.where("next_ts is null or next_ts > updated_ts").select(
        "sub_category", "price", "discount_percentage",
        F.to_date("updated_ts").alias("from_day"),
        F.date_sub(until, 1).alias("to_day"),
        F.to_date("first_ts").alias("appeared"),
    )


def catalogue_timeline(flat: DataFrame, nodes: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY) -> DataFrame:
    """Live and new deals and their mean price and discount, per day and parent category.

    A version adds to the totals on its first day and takes off the same after its last.  The totals of
    a day are the sum of all changes up to it, so the work doesn't grow with the number of days.
    """
    held = assign_parent_category(version_stretches(flat), nodes).withColumns(
        {"from": F.greatest("from_day", F.lit(first_day)), "to": F.least(F.coalesce("to_day", F.lit(last_day)), F.lit(last_day))}
    ).where(F.col("from") <= F.col("to"))
    sums = {"live": F.lit(1), "prices": F.col("price"), "priced": F.col("price").isNotNull().cast("int"),
            "discounts": F.col("discount_percentage"), "discounted": F.col("discount_percentage").isNotNull().cast("int")}
    measures = [F.coalesce(c.cast(EXACT), F.lit(0).cast(EXACT)).alias(n) for n, c in sums.items()]
    new = (F.col("appeared") == F.col("from")) & (F.col("from_day") == F.col("from"))
    change = F.explode(F.array(
        F.struct(F.col("from").alias("day"), F.lit(1).alias("sign"), new.cast("int").alias("new")),
        F.struct(F.date_add("to", 1).alias("day"), F.lit(-1).alias("sign"), F.lit(0).alias("new")),
    ))
    changes = held.select("parent", *measures, change.alias("c")).groupBy("parent", "c.day").agg(
        F.sum("c.new").alias("new_deals"), *[F.sum(F.when(F.col("c.sign") > 0, F.col(n)).otherwise(-F.col(n))).alias(n) for n in sums]
    )
    days = changes.select("parent").distinct().select("parent", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    so_far = Window.partitionBy("parent").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.join(changes, ["parent", "day"], "left").select("parent", "day", "new_deals", *[F.sum(n).over(so_far).alias(n) for n in sums])
    mean = lambda total, count: F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count).cast("double"))
    return totals.where("live > 0").select(
        "day", "parent", F.col("live").cast("bigint").alias("live_deals"), F.coalesce("new_deals", F.lit(0)).cast("bigint").alias("new_deals"),
        mean("prices", "priced").alias("avg_price"), mean("discounts", "discounted").alias("avg_discount"),
    )


def provider_comparison(flat: DataFrame) -> DataFrame:
    """What different providers charge for deals of one merchant in one category, cheapest first.

    A provider's offer is its cheapest deal there.  Only places where two or more providers compete
    are listed; ``extra_cost`` is the difference to the cheapest of them.
    """
    deals = current_deals(flat, ["id", "merchant_id", "sub_category", "provider_name", "price"])
    place = ["merchant_id", "sub_category"]
    sold = deals.where("merchant_id <> 0 and sub_category is not null and provider_name is not null and price > 0")
    offers = sold.groupBy(*place, "provider_name").agg(F.min(F.struct("price", "id")).alias("offer"), F.count(F.lit(1)).alias("deals"))
    cheapest = Window.partitionBy(*place).orderBy("offer.price", "provider_name")
    everyone = Window.partitionBy(*place)
    compared = offers.select(
        "*", F.row_number().over(cheapest).alias("rank"), F.min("offer.price").over(everyone).alias("least"), F.count(F.lit(1)).over(everyone).alias("providers")
    )
    return compared.where("providers > 1").select(
        "merchant_id", F.col("sub_category").alias("category"), "rank", "provider_name", "offer.id", "offer.price", "deals",
        (F.col("offer.price") - F.col("least")).alias("extra_cost"),
    )
