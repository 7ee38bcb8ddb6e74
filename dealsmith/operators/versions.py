"""Versions and clustering orders: last write wins per key, and the first n rows per partition.

A key-value store keeps one row per primary key (the last write) and returns a partition's rows in
clustering order.  Both become window operators here: ``row_number`` over a partition, which Spark
plans as a ``WindowGroupLimit`` so that only the first rows per key survive the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealsmith.config import checkpoint_root
from dealsmith.functions.times import parse_iso

# Version order of deal records: latest update first, then the lower price, the higher sales
# count and the smaller title; a null loses every tie-break.
DEAL_VERSION_ORDER = (
    ("updated_ts", "desc"),
    ("price", "asc"),
    ("number_sold", "desc"),
    ("title", "asc"),
)


def sort_key(column: str | Column, direction: str = "asc") -> Column:
    """An ordering with nulls always last, whatever the direction."""
    c = F.col(column) if isinstance(column, str) else column
    return c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last()


def _order(order: Sequence) -> list[Column]:
    out = []
    for item in order:
        if isinstance(item, Column):
            out.append(item)
        elif isinstance(item, str):
            out.append(sort_key(item))
        else:
            out.append(sort_key(*item))
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key value (null keys included): the first row in ``order``.

    Every column not named in ``keys`` or ``order`` is appended as a final ascending tie-break, so
    the winner never depends on row order.  Select the needed columns first: the window then
    shuffles only those.
    """
    ordering = _order(order)
    named = set(keys) | {o if isinstance(o, str) else o[0] for o in order if not isinstance(o, Column)}
    ordering += [sort_key(c) for c in df.columns if c not in named]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def top_n_per_partition(
    df: DataFrame, partition: Sequence[str], order: Sequence, n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each partition in ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*partition).orderBy(*_order(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    The limit is taken first (a ``TakeOrderedAndProject``: each task keeps its own top k), so the
    numbering window only ever sees ``k`` rows.
    """
    ordering = _order(order)
    head = df.orderBy(*ordering).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*ordering)))


def number_rows(df: DataFrame, order: Sequence, number_col: str = "rank") -> DataFrame:
    """All rows numbered 1..n, partition after partition and in ``order`` within each.

    Range-partition the rows by the same order first for a rank over the whole table.  They are
    checkpointed with their partition id, so that both passes see one layout; only one row per
    partition goes through a single task, to find where each partition's numbers start.
    """
    checkpoint_root(df.sparkSession)
    staged = df.withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*_order(order)))
    numbered = staged.withColumn("_place", place).join(F.broadcast(starts), "_part")
    return numbered.withColumn(number_col, (F.col("_start") + F.col("_place")).cast("int")).drop("_part", "_start", "_place")


def current_deals(flat: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of every deal id.

    Per id, the row with the latest ``updated_at`` (ISO text as UTC; null, '' or unparsable is
    oldest); ties go to the lower price, then the higher ``number_sold``, then the smaller title.
    ``columns`` limits the carried columns (``id`` and the order columns are always used).
    """
    wanted = list(dict.fromkeys(["id", *(columns or flat.columns)]))
    needed = list(dict.fromkeys(wanted + ["updated_at", "price", "number_sold", "title"]))
    staged = flat.select(*needed).withColumn("updated_ts", parse_iso("updated_at"))
    latest = latest_per_key(staged, ["id"], DEAL_VERSION_ORDER)
    return latest.select(*wanted)


def price_changes(flat: DataFrame) -> DataFrame:
    """Every change of a deal's price between consecutive versions.

    Versions with a parsable ``updated_at`` and a price are taken in time order; of several
    versions with the same time the one the version rule prefers (the lower price) stands for it.
    Output: id, changed_at, old_price, new_price and change, the relative move (null from 0).
    """
    timed = flat.select("id", parse_iso("updated_at").alias("changed_at"), "price").where(
        F.col("changed_at").isNotNull() & F.col("price").isNotNull()
    )
    per_time = timed.groupBy("id", "changed_at").agg(F.min("price").alias("new_price"))
    w = Window.partitionBy("id").orderBy("changed_at")
    moves = per_time.withColumn("old_price", F.lag("new_price").over(w)).where(
        F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price"))
    )
    return moves.select(
        "id",
        "changed_at",
        "old_price",
        "new_price",
        F.when(F.col("old_price") != 0, (F.col("new_price") - F.col("old_price")) / F.col("old_price")).alias("change"),
    )


def discount_reality(flat: DataFrame) -> DataFrame:
    """Each current deal's claimed discount beside the fall from its own highest price ever.

    Deals without a price above 0 or a claimed discount are left out.  ``real_discount`` is 0 for a
    price that never was higher, so a large claim next to it is made up.
    """
    highest = flat.groupBy("id").agg(F.max("price").alias("highest_price"))
    current = current_deals(flat, ["id", "provider_name", "price", "discount_percentage"])
    claimed = current.where((F.col("price") > 0) & F.col("discount_percentage").isNotNull())
    return claimed.join(highest, "id").select(
        "id",
        "provider_name",
        "price",
        "highest_price",
        F.col("discount_percentage").alias("claimed_discount"),
        (1 - F.col("price") / F.col("highest_price")).alias("real_discount"),
    )
