"""Exact top-k search by inner product over a bit-sliced index.

The index keeps vectors of whole numbers in blocks of rows.  For every dimension of a block it holds
one bitmap for each binary digit: bit i of the bitmap is that digit of row i.  A query's scores for
all rows of a block come from adding shifted slices with bitmap arithmetic (one full adder handles
64 rows at once), which leaves the scores themselves bit-sliced.  The top rows are then chosen from
the most significant slice downward: rows with a 1 go ahead of those with a 0 until k are certain.
Rows still tied at the boundary have equal scores, and the smallest ids among them fill the rest.

Query blocks meet index blocks by an equi-join on the block number, every block sends k rows for each
query, and the k best of those are the result.  Nothing is estimated or left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 32_768
# Queries come in 64 blocks, but no block is smaller or larger than this.
QUERY_BLOCKS, QUERY_ROWS, MOST_QUERY_ROWS = 64, 256, 8192
BLOCK = "dims int, block int, n int, ids binary, lows binary, slices binary"


def quantised(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component, or null if the vector is empty or has a null or non-finite one."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & (F.size(vector) > 0), F.transform(numbers, lambda x: F.floor(x * scale).cast("bigint")))


def slice_block(ids: np.ndarray, values: np.ndarray) -> dict:
    """One index block: rows by ascending id, and per dimension its lowest value and bit slices of
    what each row lies above it."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    lows = values.min(axis=0)
    above = (values - lows).T
    width = int(above.max(initial=0)).bit_length()
    words = ceil(len(ids) / 64)
    slices = np.zeros((values.shape[1], width, words * 8), np.uint8)
    for b in range(width):
        packed = np.packbits((above >> b & 1).astype(np.uint8), axis=1, bitorder="little")
        slices[:, b, : packed.shape[1]] = packed
    return {"n": len(ids), "ids": ids.tobytes(), "lows": lows.tobytes(), "slices": slices.tobytes()}


def add_slices(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of bitmaps, each counted 2**weight, as one bitmap per binary digit from the lowest."""
    total, weight = [], 0
    while columns:
        rows = np.concatenate(columns.pop(weight)) if weight in columns else None
        carried = []
        while rows is not None and len(rows) > 1:
            third = max(1, len(rows) // 3)
            a, b = rows[:third], rows[third : 2 * third]
            either = a ^ b
            if len(rows) == 2:
                carried.append(a & b)
                rows = either
            else:
                c = rows[2 * third : 3 * third]
                carried.append(a & b | c & either)
                rows = np.concatenate([either ^ c, rows[3 * third :]])
        if carried:
            columns.setdefault(weight + 1, []).extend(carried)
        total.append(None if rows is None else rows[0])
        weight += 1
    return total


def set_rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def count_rows(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


class Block:
    """An index block opened for searching."""

    def __init__(self, dims: int, n: int, ids: bytes, lows: bytes, slices: bytes) -> None:
        self.ids = np.frombuffer(ids, np.int64)
        self.lows = np.frombuffer(lows, np.int64)
        words = ceil(n / 64)
        plain = np.frombuffer(slices, np.uint64)
        width = plain.size // (dims * words) if dims else 0
        plain = plain.reshape(dims, width, words)
        self.slices = np.stack([plain, ~plain])
        self.highest = (1 << width) - 1
        self.rows = np.zeros(words * 64, np.uint8)
        self.rows[:n] = 1
        self.rows = np.packbits(self.rows, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bit-sliced scores of all rows, and the constant to add to them.

        A negative factor q of a value u counts as ``|q| * (highest - u)``, whose slices are the
        complements, less ``|q| * highest``.
        """
        size, negative = np.abs(query), (query < 0).astype(int)
        columns: dict[int, list[np.ndarray]] = {}
        for digit in range(int(size.max(initial=0)).bit_length()):
            dims = np.flatnonzero(size >> digit & 1)
            if len(dims):
                taken = self.slices[negative[dims], dims]
                for b in range(taken.shape[1]):
                    columns.setdefault(digit + b, []).append(taken[:, b])
        constant = int(query @ self.lows) - int(size[query < 0].sum()) * self.highest
        return add_slices(columns), constant

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than the query's own, ties to the smaller id."""
        slices, constant = self.scores(query)
        certain, open_ = np.zeros_like(self.rows), self.rows.copy()
        for row in range(*np.searchsorted(self.ids, [own_id, own_id + 1])):
            open_[row // 64] &= ~np.uint64(1 << row % 64)
        for digit in reversed(slices):
            if digit is None:
                continue
            ahead = open_ & digit
            found = count_rows(certain) + count_rows(ahead)
            if found > k:
                open_ = ahead
            else:
                certain |= ahead
                open_ &= ~digit
                if found == k:
                    open_[:] = 0
                    break
        rows = set_rows(certain)
        rows = np.concatenate([rows, set_rows(open_)[: k - len(rows)]])
        scores = np.full(len(rows), constant, np.int64)
        for weight, digit in enumerate(slices):
            if digit is not None:
                scores += (digit[rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << weight
        return self.ids[rows], scores


def build_index(vectors: DataFrame, blocks: int) -> DataFrame:
    """Bit-sliced blocks of ``vectors`` (``vec_id``, ``numbers``), with rows dealt out by hash."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        dims, block = key
        values = np.stack(rows["numbers"].to_numpy()).astype(np.int64).reshape(len(rows), dims)
        made = slice_block(rows["vec_id"].to_numpy(np.int64), values)
        return pd.DataFrame([{"dims": dims, "block": block, **made}])

    block = F.pmod(F.xxhash64("vec_id", "numbers"), F.lit(blocks)).cast("int")
    dealt = vectors.select("vec_id", "numbers", F.size("numbers").alias("dims"), block.alias("block"))
    return dealt.groupBy("dims", "block").applyInPandas(build, BLOCK)


def search_pairs(pairs: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best rows of an index block for every query of a query block."""
    for batch in pairs:
        for row in batch.to_pylist():
            block = Block(row["dims"], row["n"], row["ids"], row["lows"], row["slices"])
            queries = np.array(row["queries"], np.int64).reshape(-1, row["dims"])
            found = [block.top(q, own, k) for own, q in zip(row["query_ids"], queries)]
            sizes = [len(ids) for ids, _ in found]
            yield pa.RecordBatch.from_pydict(
                {
                    "query_id": np.repeat(np.array(row["query_ids"], np.int64), sizes),
                    "query_row": np.repeat(np.arange(len(sizes)) + (row["query_block"] << 20), sizes),
                    "vec_id": np.concatenate([ids for ids, _ in found]),
                    "score": np.concatenate([scores for _, scores in found]),
                }
            )


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    block_rows: int = BLOCK_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best rows.

    ``vectors`` has ``vec_id`` and ``embedding``; the rows where ``is_query`` holds are the queries,
    all rows but those with the query's own id are candidates.  The score is the inner product of
    the components ``floor(scale * x)``, ties go to the smaller id, and a query with fewer than k
    candidates gets them all.  Rows without an id, without components, or with null or non-finite
    ones take no part, and vectors of different lengths are never compared.  Repeated rows
    are separate candidates; a repeated query is asked once.
    """
    sound = vectors.select("vec_id", quantised(F.col("embedding"), scale).alias("numbers"), is_query.alias("asked"))
    sound = sound.where("vec_id is not null and numbers is not null")
    total, asked = sound.agg(F.count("*"), F.count_if("asked")).first()
    query_rows = min(max(query_rows, ceil(asked / QUERY_BLOCKS)), MOST_QUERY_ROWS)
    blocks, query_blocks = ceil(total / block_rows) or 1, ceil(asked / query_rows) or 1
    # Pairs of blocks share tasks when there are far more of them than the session has partitions.
    tasks = min(query_blocks * blocks, 8 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    index = build_index(sound, blocks)
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
    queries = (
        sound.where("asked")
        .select("vec_id", "numbers")
        .distinct()
        .groupBy(F.size("numbers").alias("dims"), spread.alias("query_block"))
        .agg(F.collect_list(F.struct("vec_id", "numbers")).alias("rows"))
        .select("dims", "query_block", F.col("rows.vec_id").alias("query_ids"), F.flatten("rows.numbers").alias("queries"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    pairs = index.join(queries, ["dims", "block"]).repartition(tasks, "query_block", "block")
    found = pairs.mapInArrow(
        lambda batches: search_pairs(batches, k), "query_id bigint, query_row bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
