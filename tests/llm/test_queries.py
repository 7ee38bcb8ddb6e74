"""The corpus jobs with their production settings, against the libraries and plain Python."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from dealsmith.llm import queries
from dealsmith.llm.bytebpe import byte_bpe
from dealsmith.llm.common import tokenizer_file


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, base):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}


def test_piece_digests(spark, base, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for doc_id, text in texts.items():
        ids = library.encode(text)
        want.add((doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    assert {tuple(r) for r in queries.piece_encoding(spark, base).collect()} == want


def test_packed_pieces_hold_every_id_once(spark, base, texts):
    encode = byte_bpe(tokenizer_file("byte_bpe_50k.json")).library.encode
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, base).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids, at = np.array([*encode(text, add_special_tokens=False).ids, 0], "<u4"), 0
        for piece in sorted(pieces.pop(doc_id), key=lambda p: p.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_near_duplicates_equal_comparing_all_fingerprints(spark, base, texts):
    def fingerprint(text):
        words = [w for w in text.translate({i: i + 32 for i in range(65, 91)}).translate(dict.fromkeys([*range(9, 14)], " ")).split(" ") if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    component = {doc_id: doc_id for doc_id in prints}
    moved = True
    while moved:
        moved = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 2 and component[a] > component[b]:
                    component[a], moved = component[b], True
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, base).collect()}
    assert got == {(i, f"{prints[i]:016x}", component[i]) for i in prints}


def test_held_out_labels_never_reach_the_toxicity_model(spark, base, texts, tmp_path):
    scored = {r.doc_id: r for r in queries.toxicity_scores(spark, base).collect()}
    assert scored.keys() == texts.keys()
    for doc_id, r in scored.items():
        assert r.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    labels = spark.read.parquet(f"{base}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels.withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{base}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    again = {r.doc_id: r.score for r in queries.toxicity_scores(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({i: r.score for i, r in scored.items()})


def test_pipeline_stages_keep_columns_and_clean_documents(spark, base):
    documents = spark.read.parquet(f"{base}/documents.parquet")
    names = documents.columns
    # Rows made up for the test: a repeated one, one without a text and one without an id.
    odd = documents.limit(1).union(documents.limit(1).withColumns({"doc_id": F.lit(10**6).cast("bigint"), "text": F.lit(None).cast("string")}))
    odd = odd.union(documents.limit(1).withColumn("doc_id", F.lit(None).cast("bigint")))
    rows = documents.union(odd).withColumns({"score": F.lit(1), "component": F.lit("x"), "key": F.lit(None).cast("string")}).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, base)
        assert kept.columns == [*names, "score", "component", "key"]
        assert 0.5 * documents.count() < kept.count() <= rows.count()
        assert stage(spark, rows.limit(0), base).count() == 0
