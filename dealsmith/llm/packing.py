"""Packing documents into training sequences along a space-filling curve.

Every token id has a random direction in a few dimensions, and a document's vector is the mean of its
tokens' directions: its hashed bag of tokens projected at once.  The cell of that vector on a
Hilbert curve is its sort key, so documents with similar words lie near each other along the curve.
The documents are sorted by ranges of the key and packed in that order.

A document's full stretches of ``length`` tokens fill sequences of their own.  What remains of each
document is laid end to end with its neighbours' remains and cut at every ``length`` tokens, so only
the last sequence of a range is padded.  Token ids are made once and kept in the shared folder; only
the remains, less than ``length`` ids a document, move through the sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsmith.llm.bytebpe import byte_bpe, id_array
from dealsmith.llm.common import saved, whole_text

DIMENSIONS = 4
LEVELS = 12
RANGE_SEQUENCES = 256
STRETCHES = "doc_id bigint, doc_tokens bigint, start bigint, length bigint, ids_crc32 bigint, ids binary, point array<float>"
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


@cache
def directions(vocabulary: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A fixed random direction for every token id."""
    return np.random.default_rng(17).standard_normal((vocabulary, dimensions), np.float32)


def hilbert_key(cells: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """The position along the Hilbert curve of each row of whole-number coordinates below 2**levels.

    From the highest binary digit down, each axis either flips the lower digits of the first one or
    swaps them with its own, which turns the sub-cube the way the curve runs through it; the Gray
    code of the digits is then the order.
    """
    x = cells.T.astype(np.int64).copy()
    axes = len(x)
    for level in range(levels - 1, 0, -1):
        lower = (1 << level) - 1
        for i in range(axes):
            ahead = x[i] >> level & 1 == 1
            swap = np.where(ahead, 0, (x[0] ^ x[i]) & lower)
            x[0] ^= np.where(ahead, lower, swap)
            x[i] ^= swap if i else 0
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(levels - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(levels - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | x[i] >> level & 1
    return key


def crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def stretches(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    """Per document its full stretches, without ids, and what remains, with its ids."""
    encoder = byte_bpe(tokenizer)
    towards = directions(encoder.library.get_vocab_size())
    types = [pa.int64()] * 5 + [pa.binary(), pa.list_(pa.float32())]
    names = ["doc_id", "doc_tokens", "start", "length", "ids_crc32", "ids", "point"]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = np.append(id_array(encoder, text.as_py()), np.uint32(end_id))
            # Counting first keeps the memory for long texts at one number per token of the vocabulary.
            point = np.bincount(ids, minlength=len(towards)).astype(np.float32) @ towards if len(ids) > len(towards) else towards[ids].sum(axis=0)
            point = (point / np.float32(len(ids)) ** 0.5).tolist()
            for start in range(0, len(ids), length):
                part = ids[start : start + length]
                left = part.astype("<u4").tobytes() if len(part) < length else None
                rows.append((doc_id.as_py(), len(ids), start, len(part), crc(part), left, point))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names)


def pack(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Lays one sorted range into sequences.

    Sequences are numbered within the range; the range's own number makes them unique.
    """
    number = TaskContext.get().partitionId() << 33
    open_, filled = number, 0
    names = [c.split()[0] for c in PIECES.split(", ")]
    for batch in batches:
        rows = []
        for doc_id, total, start, size, check, ids in zip(*(batch[c].to_pylist() for c in ("doc_id", "doc_tokens", "start", "length", "ids_crc32", "ids"))):
            if ids is None:
                number += 1
                rows.append((doc_id, start, size, check, total, number, 0))
                continue
            ids, at = np.frombuffer(ids, "<u4"), 0
            while at < size:
                if filled == length or filled == 0:
                    number += 1
                    open_, filled = number, 0
                part = ids[at : at + length - filled]
                rows.append((doc_id, start + at, len(part), crc(part), total, open_, filled))
                at += len(part)
                filled += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 7)], names)


def hilbert_order(point, low: list[float], high: list[float]):
    """The Hilbert key of a point column, with the box from ``low`` to ``high`` cut into cells."""

    @F.arrow_udf("bigint")
    def key(points: pa.Array) -> pa.Array:
        at = np.array(points.flatten(), np.float64).reshape(len(points), -1)
        span = np.maximum(np.subtract(high, low), 1e-9)
        cells = np.clip((at - low) / span * (1 << LEVELS), 0, (1 << LEVELS) - 1)
        return pa.array(hilbert_key(cells.astype(np.int64)))

    return key(point)


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """The pieces of all documents in sequences of at most ``length`` tokens.

    Each row is a piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  A document's ids are those of its whole text, then ``end_id``; a null
    or empty text has that id alone.  Repeated rows are packed each.  Documents on the same point of
    the curve follow each other by ``doc_id``.
    """
    texts = documents.select("doc_id", whole_text().alias("text"))
    made = saved(texts.mapInArrow(lambda b: stretches(b, tokenizer, end_id, length), STRETCHES))
    remains = F.when(F.col("ids").isNotNull(), F.col("length"))
    spread = [F.percentile_approx(F.col("point")[i], [0.001, 0.999]) for i in range(DIMENSIONS)]
    total, *box = made.agg(F.sum(remains), *spread).first()
    if None in box:
        box = [[0.0, 0.0]] * DIMENSIONS
    spark = documents.sparkSession
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(1, min(most, (total or 0) // (RANGE_SEQUENCES * length)))
    placed = made.withColumn("key", hilbert_order(F.col("point"), *map(list, zip(*box)))).drop("point")
    ordered = placed.repartitionByRange(ranges, "key", "doc_id", "start").sortWithinPartitions("key", "doc_id", "start")
    return ordered.mapInArrow(lambda b: pack(b, length), PIECES)
