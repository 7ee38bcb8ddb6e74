"""Where purchases come from: the touch that led to each, and the places of their buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealsmith.operators.offers import valid_place
from dealsmith.operators.subscriptions import timed_messages

TOUCHES = ("view", "favourite")


def bought_categories(msgs: DataFrame) -> DataFrame:
    """One row for every non-null slug that a distinct logged message lists: ``name``, ``event_time``, ``category``."""
    logged = timed_messages(msgs).where(F.col("name").isNotNull())
    return logged.select("name", "event_time", F.explode("subscribed_to").alias("category")).where("category is not null")


def purchase_attribution(msgs: DataFrame, interactions: DataFrame) -> DataFrame:
    """Every purchase with the buyer's last view or favourite of its category at or before it.

    Purchases and touches are sorted together per buyer and category, and each purchase takes the last
    touch above it.  So no purchase meets all touches of its buyer, and one shuffle serves both.
    """
    purchases = bought_categories(msgs).distinct().select(
        F.col("name").alias("user_name"), "category", F.col("event_time").alias("at"), F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("string").alias("action")
    )
    used = interactions.where(F.col("category").isNotNull() & F.col("action").isin(*TOUCHES))
    touches = used.select("user_name", "category", F.col("ts").alias("at"), "event_id", "action")
    # At one moment touches come first, the largest id last.
    order = Window.partitionBy("user_name", "category").orderBy("at", F.col("event_id").asc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    touch = F.last(F.when(F.col("event_id").isNotNull(), F.struct("event_id", "action", "at")), ignorenulls=True).over(so_far)
    traced = purchases.unionByName(touches).withColumn("touch", touch).where("event_id is null")
    seconds = F.floor((F.unix_micros("at") - F.unix_micros("touch.at")) / 1_000_000).cast("bigint")
    return traced.select(
        "user_name", F.col("at").alias("purchase_time"), "category", "touch.event_id", "touch.action", seconds.alias("seconds_before")
    )


def person(name: str) -> Column:
    """A name without outer white space and letter case."""
    return F.lower(F.btrim(F.col(name), F.lit(" \t\n\r\x0b\x0c")))


def purchase_map(msgs: DataFrame, users: DataFrame) -> DataFrame:
    """Purchases per category and one-degree cell of the buyers' locations.

    A message names no single profile, so a purchase is shared equally among all profiles with its
    name.  Purchases are added up per name, and profiles per name and cell, before the two meet.
    """
    located = valid_place(F.col("latitude"), F.col("longitude"))
    cells = [F.when(located, F.floor(c)).cast("int").alias(f"{c[:3]}_cell") for c in ("latitude", "longitude")]
    per_cell = users.select(person("full_name").alias("person"), *cells).groupBy("person", "lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("profiles"))
    of_name = F.sum("profiles").over(Window.partitionBy("person"))
    shares = per_cell.withColumn("share", F.col("profiles") / of_name).drop("profiles")
    bought = bought_categories(msgs).groupBy(person("name").alias("person"), "category").agg(F.count(F.lit(1)).alias("purchases"))
    placed = bought.join(shares, "person", "left")
    share = F.col("purchases") * F.coalesce("share", F.lit(1.0))
    return placed.groupBy("lat_cell", "lon_cell", "category").agg(F.sum(share).alias("purchases"))
