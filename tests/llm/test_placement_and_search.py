"""Shard placement and exact top-k search against their definitions."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealsmith.llm import sharding, top_k


def test_turns_share_the_table_evenly():
    slots = sharding.fill_table([f"s{i}" for i in range(7)], 997)
    counts = Counter(slots)
    assert len(slots) == 997 and set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    weighted = Counter(sharding.fill_table({"a": 1, "b": 3}, 997))
    assert abs(weighted[1] - 3 * weighted[0]) <= 4


def test_a_new_shard_moves_few_slots():
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.fill_table(names, 9973), sharding.fill_table([*names, "new"], 9973)
    moved = sum(a != b for a, b in zip(before, after))
    assert moved < 3 * 9973 / 21


@pytest.mark.parametrize("shards,size", [([], 7), (["a", "a"], 7), (["a"], 8), ({"a": 0}, 7), (["a", "b", "c"], 2)])
def test_tables_that_cannot_be_filled(shards, size):
    with pytest.raises(ValueError):
        sharding.fill_table(shards, size)


def test_every_row_is_placed_without_python(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 50 > 0, F.col("id")).alias("doc_id"), F.lit("old").alias("SHARD"))
    placed = sharding.assign_shards(rows, F.col("doc_id"), ["a", "b", "c"])
    counts = {r.shard: r["count"] for r in placed.where("doc_id is not null").groupBy("shard").count().collect()}
    assert placed.columns == ["doc_id", "shard"] and placed.count() == 5000
    assert set(counts) == {0, 1, 2} and min(counts.values()) > 1400
    assert placed.where("doc_id is null").select("shard").distinct().count() == 1
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan
    assert sharding.shard_documents(rows.limit(0), ["a"]).count() == 0


def brute_force(rows, k):
    """Every query's best rows by sorting all scores."""
    sound = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, tuple(math.floor(64 * float(np.float32(x))) for x in v)) for i, v in sound]
    for query, q in sorted({(i, v) for i, v in whole if i % 20 == 0}):
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in whole if i != query and len(v) == len(q))
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


@pytest.mark.parametrize("block_rows", [32_768, 70])
def test_top_k_equals_brute_force(spark, block_rows):
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    rows += [(301, None), (320, []), (340, [None] * 6), (360, [float("nan")] * 6), (380, [math.inf] * 6), (None, [1.0] * 6)]
    # Repeated rows, ties, a row of zeros, and two vectors of another length.
    rows += [rows[20], rows[21], (500, rows[0][1]), (400, [0.0] * 6), (420, [1.0, -2.0]), (421, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("rank", F.lit("extra"))
    found = top_k.exact_top_k(table, F.col("vec_id") % 20 == 0, k=7, block_rows=block_rows, query_rows=4)
    assert sorted(tuple(r) for r in found.collect()) == sorted(brute_force(rows, 7))
    assert top_k.exact_top_k(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
