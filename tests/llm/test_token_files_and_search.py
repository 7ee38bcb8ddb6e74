"""Wavelet token files and ranked search against plain lists and brute force."""

from __future__ import annotations

import math
import os
import re
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealsmith.llm import lexical, queries
from dealsmith.llm.bytebpe import byte_bpe
from dealsmith.llm.common import tokenizer_file
from dealsmith.llm.token_files import WaveletMatrix, find_tokens, read_token_files, token_frequencies, write_token_files

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("most", [2, 40, 50257])
def test_matrix_answers_like_the_plain_list(size, most):
    values = np.random.default_rng(size).integers(0, most, size)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(values, 17).to_bytes())
    assert matrix.values().tolist() == values.tolist() == matrix.at(np.arange(size)).tolist()
    for value in {*values[:10].tolist(), 1, 1 << 20}:
        assert matrix.places(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value, size // 2) == (values[: size // 2] == value).sum()


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    texts = [None, "", "One two three.", "Été 日本 😀", "long words " * 9000, "One two three.", "<|endoftext|>"]
    # Documents made up for the test, the last one twice.
    rows = [(i * 7 % 11, t) for i, t in enumerate(texts)] + [(6 * 7 % 11, texts[6])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").select("*", F.lit(1).alias("tie"), F.lit(2).alias("start"))
    path, tokenizer = str(tmp_path / "tokens"), tokenizer_file("byte_bpe_50k.json")
    write_token_files(table, path, tokenizer, shard_tokens=10)
    library = byte_bpe(tokenizer).library
    start, want, where = 0, [], []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        where += [(ids[0], doc_id, i) for i, x in enumerate(ids) if x == ids[0] and text == texts[2]]
        start += len(ids)
    assert [(r.doc_id, r.start, bytes(r.ids)) for r in read_token_files(spark, path).orderBy("start").collect()] == want
    token = where[0][0]
    found = [tuple(r) for r in find_tokens(spark, path, [token]).collect()]
    assert set(where) <= set(found) and token_frequencies(spark, path, [token]).first()["count"] == len(found)
    write_token_files(table.limit(0), str(tmp_path / "none"), tokenizer)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def brute_force(documents, items, k):
    """Every document scored for every item by the definition of the score."""
    held = {i: Counter(TERM.findall(t.translate(LOWER))) for i, t in documents if t is not None and i is not None}
    held = {i: c for i, c in held.items() if c}
    count, length = len(held), sum(c.total() for c in held.values())
    having = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        terms = set(TERM.findall((text or "").translate(LOWER)))
        weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * having[t] + 1))) for t in terms}
        scores = {}
        for i, c in held.items():
            m = 50 + 50 * c.total() * count // length
            scores[i] = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BATCH_DOCS", 100)
    monkeypatch.setattr(lexical, "QUERY_ROWS", 7)
    chance = random.Random(1)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "Ab1", "日本"]
    draw = lambda n: " ".join(words[int(len(words) * chance.random() ** 3)] for _ in range(n))
    documents = [(i, draw(chance.randint(1, 60))) for i in range(700)]
    documents += [(1000 + i, documents[i % 5][1]) for i in range(200)] + [(2000, None), (2001, ""), (2002, "-- !!"), (None, "w1"), (2003, "w7 " * 50_000)]
    items = [(i, draw(12)) for i in range(15)] + [(90, None), (91, "nothing-known"), (92, documents[3][1])]
    tables = [spark.createDataFrame(r, f"{c} bigint, text string").withColumn("score", F.lit(1)) for r, c in ((documents, "doc_id"), (items, "item_id"))]
    got = lexical.ranked_search(tables[0].repartition(3), tables[1].union(tables[1]), 20)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(documents, items, 20)
    assert lexical.ranked_search(tables[0].limit(0), tables[1]).count() == lexical.ranked_search(tables[0], tables[1].limit(0)).count() == 0


def test_registered_jobs_over_the_corpus_tables(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    assert sorted(tuple(r) for r in queries.benchmark_matches(spark, base).collect()) == brute_force(documents, items, 50)
    encode, start, want = byte_bpe(tokenizer_file("byte_bpe_50k.json")).library.encode, 0, []
    for doc_id, text in sorted(documents):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in queries.stored_tokens(spark, base).orderBy("doc_id").collect()] == want
