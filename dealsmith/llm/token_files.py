"""Token ids on disk as wavelet matrices: compressed files that can be read at any place.

The documents are laid end to end by ascending ``doc_id`` and cut into shards, one file each.  A shard
holds its ids as one bit plane for each binary digit, the highest first; every plane is in the order
that the planes above it sort the ids into, zeros before ones.  With a count of the ones at every 512
bits, the same file answers which id stands at a place, how often an id occurs before a place, and
where it occurs, without being unpacked.

The files are Parquet with one row each, so Spark writes, commits and reads them on any storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealsmith.llm.bytebpe import byte_bpe, id_array
from dealsmith.llm.common import whole_text

SHARD_TOKENS = 1 << 23
BLOCK = 512
SELECT_ROWS = 4096
SHARD = "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, matrix binary"


class WaveletMatrix:
    """A sequence of whole numbers below ``2 ** levels``."""

    def __init__(self, size: int, planes: np.ndarray, ones: np.ndarray) -> None:
        self.size, self.planes, self.ones = size, planes, ones
        self.levels = len(planes)
        self.zeros = size - ones[:, -1].astype(np.int64)

    @classmethod
    def of(cls, values: np.ndarray, levels: int) -> WaveletMatrix:
        size, blocks = len(values), len(values) // BLOCK + 1
        values = values.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = np.zeros((levels, blocks * BLOCK // 8), np.uint8)
        for level in range(levels):
            ones = values & values.dtype.type(1 << (levels - 1 - level)) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            # Places are several times faster to take from than masks.
            values = np.concatenate([values[np.flatnonzero(~ones)], values[np.flatnonzero(ones)]])
        planes = planes.view(np.uint64).reshape(levels, blocks, BLOCK // 64)
        counts = np.bitwise_count(planes).sum(axis=2, dtype=np.uint32)
        before = np.zeros((levels, blocks + 1), np.uint32)
        np.cumsum(counts, axis=1, out=before[:, 1:])
        return cls(size, planes, before)

    def to_bytes(self) -> bytes:
        head = np.array([self.size, self.levels], "<u8")
        return b"".join([head.tobytes(), self.ones.astype("<u4").tobytes(), self.planes.astype("<u8").tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, levels = (int(x) for x in np.frombuffer(data, "<u8", 2))
        blocks = size // BLOCK + 1
        ones = np.frombuffer(data, "<u4", levels * (blocks + 1), 16).reshape(levels, -1)
        planes = np.frombuffer(data, "<u8", levels * blocks * BLOCK // 64, 16 + ones.nbytes)
        return cls(size, planes.reshape(levels, blocks, -1), ones)

    def ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        """How many ones of a plane stand before each place."""
        block, inside = at // BLOCK, at % BLOCK
        bits = np.clip(inside[:, None] - np.arange(0, BLOCK, 64), 0, 64).astype(np.uint64)
        # A shift by all 64 bits has no defined result.
        mask = np.where(bits == 64, ~np.uint64(0), (np.uint64(1) << bits % np.uint64(64)) - np.uint64(1))
        inner = np.bitwise_count(self.planes[level, block] & mask).sum(axis=1, dtype=np.int64)
        return self.ones[level, block].astype(np.int64) + inner

    def place_of(self, level: int, bit: int, number: np.ndarray) -> np.ndarray:
        """Where the zeros or ones of a plane with these numbers, from 0, stand."""
        before = self.ones[level].astype(np.int64)
        before = before if bit else np.arange(len(before)) * BLOCK - before
        found = []
        for start in range(0, len(number), SELECT_ROWS):
            wanted = number[start : start + SELECT_ROWS]
            block = np.searchsorted(before, wanted, side="right") - 1
            words = self.planes[level, block] if bit else ~self.planes[level, block]
            bits = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")
            passed = np.cumsum(bits, axis=1, dtype=np.uint16) > (wanted - before[block])[:, None]
            found.append(block * BLOCK + passed.argmax(axis=1))
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at these places."""
        at, values = np.asarray(places, np.int64), np.zeros(len(places), np.int64)
        for level in range(self.levels):
            ones = self.ones_before(level, at)
            bit = self.ones_before(level, at + 1) - ones
            at = np.where(bit == 1, self.zeros[level] + ones, at - ones)
            values = values << 1 | bit
        return values

    def span(self, value: int, start: int, end: int) -> tuple[int, int]:
        """The value's own stretch below the last plane, of its occurrences from ``start`` to ``end``."""
        if value >> self.levels:
            return 0, 0
        edges = np.array([start, end])
        for level in range(self.levels):
            ones = self.ones_before(level, edges)
            edges = self.zeros[level] + ones if value >> (self.levels - 1 - level) & 1 else edges - ones
        return int(edges[0]), int(edges[1])

    def count(self, value: int, end: int | None = None) -> int:
        """How often a value occurs before ``end``, or at all."""
        low, high = self.span(value, 0, self.size if end is None else end)
        return high - low

    def places(self, value: int) -> np.ndarray:
        """Every place where a value occurs, in order."""
        found = np.arange(*self.span(value, 0, self.size))
        for level in range(self.levels - 1, -1, -1):
            bit = value >> (self.levels - 1 - level) & 1
            found = self.place_of(level, bit, found - self.zeros[level] if bit else found)
        return found

    def values(self) -> np.ndarray:
        """The whole sequence, put back in order from the lowest plane up."""
        values = np.zeros(self.size, np.uint16 if self.levels <= 16 else np.uint32)
        for level in range(self.levels - 1, -1, -1):
            ones = np.unpackbits(self.planes[level].view(np.uint8).ravel(), count=self.size, bitorder="little").astype(bool)
            above, zeros = np.empty_like(values), self.zeros[level]
            above[np.flatnonzero(~ones)] = values[:zeros]
            above[np.flatnonzero(ones)] = values[zeros:] | values.dtype.type(1 << (self.levels - 1 - level))
            values = above
        return values


def shards(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    """Shards of about ``size`` ids; a document is never cut, so a longer one has a larger shard."""
    encoder = byte_bpe(tokenizer)
    levels = max(encoder.library.get_vocab_size() - 1, end_id, 1).bit_length()
    part, start, docs, held, total = TaskContext.get().partitionId(), 0, [], [], 0
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    names = [c.split()[0] for c in SHARD.split(", ")]

    def shard() -> pa.RecordBatch:
        matrix = WaveletMatrix.of(np.concatenate(held), levels).to_bytes()
        row = (part, start, total, docs, [len(ids) for ids in held], matrix)
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            held.append(np.append(id_array(encoder, text.as_py()), np.uint32(end_id)))
            docs.append(doc_id)
            total += len(held[-1])
            if total >= size:
                yield shard()
                start, docs, held, total = start + total, [], [], 0
    if held:
        yield shard()


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Writes the ids of all documents, each followed by ``end_id``, to a new folder ``path``.

    A null or empty text has the end id alone.  Rows come in ascending order of ``doc_id``, nulls
    first; those with the same one follow each other, in an order that depends on their texts alone.
    """
    texts = documents.select("doc_id", whole_text().alias("text")).withColumn("tie", F.xxhash64("text"))
    # By ranges, so that files and their order in the corpus need no further sorting.
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text")
    made = ordered.select("doc_id", "text").mapInArrow(lambda b: shards(b, tokenizer, end_id, shard_tokens), SHARD)
    made.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def placed_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``start`` counted over the whole corpus.

    A shard knows what comes before it in its range; the few ranges are added up here.
    """
    stored = spark.read.schema(SHARD).parquet(path)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return stored.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("offset")).drop("offset", "part")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            start, doc_ids, lengths, matrix = (batch[c][row].as_py() for c in ("start", "doc_ids", "lengths", "matrix"))
            ids = WaveletMatrix.from_bytes(matrix).values().astype("<u4")
            ends = np.cumsum(lengths)
            starts = ends - lengths
            cut = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
            columns = [pa.array(doc_ids, pa.int64()), pa.array(starts + start), pa.array(cut, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids``, 32-bit little-endian."""
    shard = placed_shards(spark, path).select("start", "doc_ids", "lengths", "matrix")
    return shard.mapInArrow(unpacked, "doc_id bigint, start bigint, ids binary")


def find_tokens(spark: SparkSession, path: str, ids: list[int]) -> DataFrame:
    """Every occurrence of the given ids: ``token``, ``doc_id`` and ``position`` in the document.

    Only these are looked up; the rest of a file stays packed.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_ids, lengths, data = (batch[c][row].as_py() for c in ("doc_ids", "lengths", "matrix"))
                matrix, ends = WaveletMatrix.from_bytes(data), np.cumsum(lengths)
                for token in ids:
                    places = matrix.places(token)
                    inside = np.searchsorted(ends, places, side="right")
                    columns = [
                        pa.array(np.full(len(places), token, np.int64)),
                        pa.array([doc_ids[i] for i in inside], pa.int64()),
                        pa.array(places - (ends - lengths)[inside]),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["token", "doc_id", "position"])

    stored = spark.read.schema(SHARD).parquet(path).select("doc_ids", "lengths", "matrix")
    return stored.mapInArrow(look_up, "token bigint, doc_id bigint, position bigint")


def token_frequencies(spark: SparkSession, path: str, ids: list[int]) -> DataFrame:
    """``token`` and ``count``, how often each of the given ids occurs in the corpus."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["matrix"]:
                matrix = WaveletMatrix.from_bytes(data.as_py())
                counts = pa.array([matrix.count(token) for token in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), counts], ["token", "count"])

    stored = spark.read.schema(SHARD).parquet(path).select("matrix")
    return stored.mapInArrow(tally, "token bigint, count bigint").groupBy("token").agg(F.sum("count").alias("count"))
