"""Keeping the search index in step with the current deals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsmith.operators.catalogue import row_fingerprint
from dealsmith.operators.versions import current_deals
from dealsmith.schemas import FLAT_DEAL_COLUMNS

VERSION_COLUMNS = ["id", "updated_at", "price", "number_sold", "title"]


def fingerprinted(flat: DataFrame) -> DataFrame:
    """Deal records with ``print``, a fingerprint of all 25 fields."""
    return flat.withColumn("print", row_fingerprint(FLAT_DEAL_COLUMNS))


def index_actions(flat: DataFrame, hits: DataFrame) -> DataFrame:
    """What to add, replace or remove so that the index holds exactly the current deals.

    ``hits`` are decoded index entries (``hit_id``, ``record``).  The smallest hit of a deal id is its
    entry; all its other hits go, as do hits of unknown ids and those without one.  Records are
    compared by fingerprint, so no text is shuffled.  Output: action, hit_id, id and ``print``, the
    fingerprint of the deal to write.
    """
    current = current_deals(fingerprinted(flat).select(*VERSION_COLUMNS, "print"), ["id", "print"])
    indexed = fingerprinted(hits.select("hit_id", "record.*")).select("hit_id", "id", F.col("print").alias("indexed"))
    entries = (
        indexed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct("hit_id", "indexed")).alias("entry"))
        .select("id", "entry.*")
    )
    action = (
        F.when(F.col("hit_id").isNull(), "add")
        .when(F.col("print").isNull(), "remove")
        .when(F.col("print") != F.col("indexed"), "replace")
    )
    per_deal = current.join(entries, "id", "full").select(action.alias("action"), "hit_id", "id", "print")
    surplus = indexed.join(entries.select("hit_id"), "hit_id", "left_anti").select(
        F.lit("remove").alias("action"), "hit_id", "id"
    )
    return per_deal.where(F.col("action").isNotNull()).unionByName(surplus, allowMissingColumns=True)


def deals_to_write(flat: DataFrame, actions: DataFrame) -> DataFrame:
    """The whole records of the deals that are added or replace an entry."""
    changed = actions.where(F.col("action") != "remove").select("id", "print")
    return fingerprinted(flat).join(changed, ["id", "print"], "left_semi").dropDuplicates(["id"]).select(*FLAT_DEAL_COLUMNS)
