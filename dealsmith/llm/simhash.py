"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint bit is set where more than half of a document's shingle hashes have it set, so similar
documents differ in few bits.  Equal fingerprints are merged first, however many documents share
them.  Two of the distinct ones within ``radius`` bits agree on all but ``radius`` of
``radius + 2`` blocks of bits, and hence on one pair of blocks; every pair of blocks makes a shard
key.  Each shard gets a BK-tree, in which a child hangs at its Hamming distance to the parent, and a
search within the radius follows only edges whose distance lies within the radius of its own.

A shard sends one link per fingerprint, to the smallest one connected to it there, never all pairs.
Shards beyond ``tree_size`` fingerprints skip the tree for an exact route whose cost is linear:
fingerprints up to two bits apart have a common neighbour at one bit's distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealsmith.llm.common import saved, whole_text
from dealsmith.llm.components import connected_components

SEED = 42
TREE_SIZE = 4_096
HASHES_AT_ONCE = 1 << 16


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """XXH64 of every ``size``-word shingle, repeats included; of all words if there are fewer.

    Letters A-Z are lower-cased, and words are what ASCII white space separates.
    """
    words = text.encode().lower().split()
    if len(words) <= size:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    return np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are those set in more than half of the hashes; 0 for none."""
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, size: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        bits = [majority_bits(shingle_hashes(t.as_py(), size)) for t in texts]
        return pa.array(np.array(bits, np.uint64).view(np.int64))

    return simhash(text)


class BKTree:
    """Distinct numbers, each hung below its parent under their Hamming distance."""

    def __init__(self) -> None:
        self.children: dict[int, dict[int, int]] = {}
        self.root: int | None = None

    def add(self, value: int) -> None:
        self.children[value] = {}
        if self.root is None:
            self.root = value
            return
        at = self.root
        while (below := self.children[at].get(d := (at ^ value).bit_count())) is not None:
            at = below
        self.children[at][d] = value

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Members at most ``radius`` bits away."""
        stack = [] if self.root is None else [self.root]
        while stack:
            at = stack.pop()
            d = (at ^ value).bit_count()
            if d <= radius:
                yield at
            stack.extend(c for edge, c in self.children[at].items() if -radius <= edge - d <= radius)


def shard_links(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Each member with the smallest one it is connected to inside the shard, if that is another."""
    tree, parent = BKTree(), {}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in members:
        parent[value] = value
        for near in tree.within(value, radius):
            a, b = sorted((find(value), find(near)))
            parent[b] = a
        tree.add(value)
    return ((m, root) for m in members if (root := find(m)) != m)


def link_shards(batches: Iterator[pa.RecordBatch], radius: int, tree_size: int) -> Iterator[pa.RecordBatch]:
    """Links of all shards in a partition sorted by shard; members of outsized shards come out alone."""
    shard, members, crowded = None, [], False

    def close() -> list[tuple[int, int | None]]:
        return list(shard_links(members, radius)) if len(members) > 1 else []

    for batch in batches:
        out: list[tuple[int, int | None]] = []
        for key, value in zip(batch["shard"].to_pylist(), batch["value"].to_pylist()):
            if key != shard:
                out += close()
                shard, members, crowded = key, [], False
            members.append(value & (1 << 64) - 1)
            if crowded or len(members) > tree_size:
                out += [(m, None) for m in members]
                members, crowded = [], True
        yield link_batch(out)
    yield link_batch(close())


def link_batch(links: list[tuple[int, int | None]]) -> pa.RecordBatch:
    signed = [[None if v is None else v - (v >> 63 << 64) for v in side] for side in zip(*links)] or [[], []]
    return pa.RecordBatch.from_arrays([pa.array(s, pa.int64()) for s in signed], ["a", "b"])


def shard_keys(value: Column, radius: int) -> Column:
    """For each pair among ``radius + 2`` blocks of bits: the pair's number and the bits in it."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = [m - (m >> 63 << 64) for m in (x | y for x, y in combinations(masks, 2))]
    return F.array(*(F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))


def near_links(values: DataFrame, radius: int = 2, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``value`` numbers within ``radius`` bits (at most 2)."""
    if radius not in (1, 2):
        raise ValueError("the radius must be 1 or 2")
    shards = values.select(F.explode(shard_keys(F.col("value"), radius)).alias("shard"), "value")
    links = saved(
        shards.repartition("shard")
        .sortWithinPartitions("shard", "value")
        .mapInArrow(lambda batches: link_shards(batches, radius, tree_size), "a bigint, b bigint")
    )
    crowded = links.where("b is null").select(F.col("a").alias("value")).distinct()
    flips = [1 << b for b in range(63)] + [-(1 << 63)]
    reach = F.array(F.col("value"), *(F.col("value").bitwiseXOR(F.lit(f)) for f in flips))
    # At most 65 numbers lie within one bit of another, so these lists are short.
    near = crowded.select(F.explode(reach).alias("meeting"), "value").groupBy("meeting").agg(F.collect_set("value").alias("near"))
    if radius == 1:
        near = near.where(F.array_contains("near", F.col("meeting")))
    hub = F.array_min("near") if radius == 2 else F.col("meeting")
    meetings = near.where(F.size("near") > 1).select(F.explode("near").alias("a"), hub.alias("b"))
    return links.where("b is not null").unionByName(meetings.where("a <> b"))


def fingerprint_groups(documents: DataFrame, size: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``same`` (a hash of the text), ``value`` and ``component`` of every document.

    ``value`` is the fingerprint, and ``component`` the smallest one that links lead to.
    """
    prints = saved(
        documents.select("doc_id", F.xxhash64(whole_text()).alias("same"), fingerprint(whole_text(), size).alias("value"))
    )
    groups = connected_components(near_links(prints.select("value").distinct(), radius))
    joined = prints.join(groups.withColumnRenamed("node", "value"), "value", "left")
    return joined.withColumn("component", F.coalesce("component", "value"))


def near_duplicates(documents: DataFrame, size: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and the component is
    the smallest ``doc_id`` that links lead to, the document's own included.  Texts without words
    (null ones too) have fingerprint zero and are linked like others.  Repeated rows come back as
    often as they are given; a component without any ``doc_id`` has a null ``component_id``.
    """
    groups = saved(fingerprint_groups(documents, size, radius))
    ids = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return groups.join(ids, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(documents: DataFrame, size: int = 3, radius: int = 2) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, that of the smallest ``doc_id``.

    Rows without a ``doc_id`` stay only where no other of their group has one.
    """
    groups = fingerprint_groups(documents, size, radius)
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "same")
    chosen = groups.groupBy("component").agg(F.min(first).alias("first")).select("first.doc_id", "first.same")
    chosen = chosen.toDF("__id", "__same")
    marked = documents.withColumn("__text", F.xxhash64(whole_text()))
    left = marked.join(chosen, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__same")))
    # Of rows repeated in full, one.
    order = Window.partitionBy("doc_id", "__text").orderBy(F.lit(0))
    return left.withColumn("__row", F.row_number().over(order)).where("__row = 1").select(documents.columns)
