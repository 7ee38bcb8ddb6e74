"""Placement of documents on shards through a lookup table filled by preference order.

Every shard has its own order of preference over the slots of a prime-sized table.  The shards take
turns, each claiming its next preferred slot that is still free, until the table is full.  Slots are
thus shared out evenly (or by weight), and adding or losing a shard moves few slots of the others.
The table has a fixed number of rows, so it is broadcast, and a document finds its shard with one
hash and one lookup.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def preferences(shard: str, size: int) -> tuple[int, int]:
    """The first slot and the step of a shard's order; a prime size makes every step visit all slots."""
    digest = hashlib.blake2b(shard.encode(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:], "big") % (size - 1) + 1


def fill_table(shards: Sequence[str] | Mapping[str, int], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot.

    ``shards`` are distinct names, or names with whole weights: a shard of weight 2 takes two turns
    where another takes one.  ``size`` must be a prime well above the number of shards.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not weights or len(weights) != len(shards) or min(weights.values()) < 1:
        raise ValueError("shards need distinct names and weights of 1 or more")
    if not is_prime(size) or sum(weights.values()) > size:
        raise ValueError("the table size must be a prime no smaller than the number of turns")
    orders = [(*preferences(name, size), weight) for name, weight in weights.items()]
    slots, claimed = [-1] * size, 0
    at = [first for first, _, _ in orders]
    while True:
        for shard, (_, step, turns) in enumerate(orders):
            for _ in range(turns):
                while slots[at[shard]] >= 0:
                    at[shard] = (at[shard] + step) % size
                slots[at[shard]] = shard
                claimed += 1
                if claimed == size:
                    return slots


def slot_of(key: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")


def slot_table(spark: SparkSession, slots: list[int]) -> DataFrame:
    """The filled table as rows of ``slot`` and ``shard``."""
    filled = F.from_json(F.lit(json.dumps(slots)), "array<int>")
    return spark.range(1, numPartitions=1).select(F.posexplode(filled).alias("slot", "shard"))


def assign_shards(rows: DataFrame, key: Column, shards: Sequence[str] | Mapping[str, int], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with their ``shard``: an index into ``shards``, the same for equal keys.

    Every row stays.  Rows with a null key share one shard, so use a key that is rarely null.  A
    column named ``shard`` is replaced.
    """
    kept = [c for c in rows.columns if c.lower() != "shard"]
    table = slot_table(rows.sparkSession, fill_table(shards, size)).toDF("__slot", "shard")
    placed = rows.select(*kept, slot_of(key, size).alias("__slot")).join(F.broadcast(table), "__slot")
    return placed.select(*kept, "shard")


def shard_documents(documents: DataFrame, shards: Sequence[str] | Mapping[str, int], size: int = TABLE_SIZE) -> DataFrame:
    """``doc_id`` and ``shard`` of every document; copies of a row meet in one shard."""
    return assign_shards(documents.select("doc_id"), F.col("doc_id"), shards, size)
