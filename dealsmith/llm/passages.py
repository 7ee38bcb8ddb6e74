"""Near-duplicate passages across documents, found with compact windows.

A changed, added or missing word costs a passage up to five shingles, so one that is similar enough
still has a run of shingles word for word: 21 in a row for 50 words at a similarity of 0.8.

Under a hash function, all stretches of a text whose smallest hash is the one at position c form a
compact window, whose bounds a Cartesian tree over the hashes gives.  Windows of several functions
are joined where they have runs of that length in common.  Such a joint window is known by its
smallest hashes and their distances, its signature.  A run that two documents share lies in joint
windows of one signature in both, whatever stands around it, so that no passage is left to chance.

1. Every document sends its joint windows, keyed by signature.
2. In every group of equal signatures each window is tied to one of the smallest document.
3. Ties between two documents that overlap at about the same offset are joined to candidate passages.
4. The shingles of both sides are fetched and compared.  A passage begins and ends with common
   shingles, and it counts if it is long enough and the Jaccard similarity is high enough.
5. Windows that reach out of the passages found then, since the smallest document has only a part of
   what others share, are tied to the smallest among themselves.
6. Whatever is left after that is looked up by a hash of all words of a passage, which ties it to the
   smallest document that has the same words.

Every step ties a window or stretch to one document at most, so the work grows with the texts, however
many of them share a phrase.  The last step leaves out no passage that a smaller document has word for
word.  One with a changed word can be missed where smaller documents that have just parts of it come
first in steps 2 and 5.  Shingles are five lower-cased words.  Of hashes alone no passage is made; they
only propose them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealsmith.config import work_dir
from dealsmith.llm.common import saved

SHINGLE = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
SHIFT = 16
# Odd numbers that turn one hash of a shingle into another, one for each hash function.
FUNCTIONS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SECTION = 1 << 20
# Bytes of short texts or stretches that are worked on at once, fewer than a section has words.
TOGETHER = 1 << 18
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"\S+")


class WordHashes:
    """64-bit hashes of words, computed anew each time: that is faster than to look them up in a large table."""

    __getitem__ = staticmethod(xxhash.xxh64_intdigest)


def shingles(text: str, words: WordHashes) -> np.ndarray:
    """A hash of every five words in a row; none for shorter texts."""
    return in_a_row(np.fromiter(map(words.__getitem__, text.lower().split()), np.uint64), SHINGLE)


def joined_shingles(texts: list[str], words: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The ``shingles`` of texts one after another, a place for every word, and where each text begins.

    ``begin`` also has the end of the last text.  Places with fewer than five words left hold zero,
    which is smaller than any other hash and so keeps the windows of one text apart from the next.
    """
    parted = [text.lower().split() for text in texts]
    begin = np.concatenate([[0], np.cumsum([len(p) for p in parted], dtype=np.int64)])
    hashes = np.fromiter(map(words.__getitem__, chain.from_iterable(parted)), np.uint64, begin[-1])
    joined = in_a_row(np.concatenate([hashes, np.zeros(SHINGLE - 1, np.uint64)]), SHINGLE)
    joined[words_left(begin) < SHINGLE] = 0
    return joined, begin


def words_left(begin: np.ndarray) -> np.ndarray:
    """How many words each text has from every place on."""
    return np.repeat(begin[1:], np.diff(begin)) - np.arange(begin[-1])


def in_parts(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a part has few bytes in ``columns``, or one long row alone."""
    for batch in batches:
        first = size = 0
        for i, added in enumerate(sum(pc.binary_length(batch[c]).to_numpy().astype(np.int64) for c in columns).tolist()):
            if i > first and size + added > TOGETHER:
                yield batch.slice(first, i - first)
                first, size = i, 0
            size += added
        if batch.num_rows:
            yield batch.slice(first)


def in_a_row(hashes: np.ndarray, count: int) -> np.ndarray:
    """A hash of every ``count`` values in a row."""
    n = max(len(hashes) - count + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(count):
        total = (total ^ total >> np.uint64(31)) * GOLDEN + hashes[i : i + n]
    return (total ^ total >> np.uint64(32)) * GOLDEN


def long_stretches(hashes: np.ndarray, count: int) -> np.ndarray:
    """Like ``in_a_row`` for many values: hashes of stretches are joined to those of twice the length."""
    size = 1
    while size < count:
        step = min(size, count - size)
        first, second = hashes[:-step], hashes[step:]
        hashes = (first ^ first >> np.uint64(31)) * GOLDEN + second
        hashes = (hashes ^ hashes >> np.uint64(32)) * GOLDEN
        size += step
    return hashes


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row: block by block from both sides."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def compact_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(at, start, end)`` of all compact windows of at least ``width`` values; ``end`` is exclusive.

    A centre is the smallest value of some ``width`` in a row.  The nearest smaller values around it
    have wider windows themselves, so the tree needs the centres only.  Of equal values the first
    counts as smaller.
    """
    if len(hashes) < width:
        return (np.empty(0, np.int64),) * 3
    bits = np.uint64(SECTION.bit_length())
    ranked = (hashes >> bits << bits) + np.arange(len(hashes), dtype=np.uint64)
    least = sliding_least(ranked, width)
    centres = least[np.concatenate([[True], least[1:] != least[:-1]])]
    at = (centres & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    start, end, stack = np.zeros(len(at), np.int64), np.full(len(at), len(hashes)), []
    places, values = at.tolist(), centres.tolist()
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            end[stack.pop()] = places[i]
        if stack:
            start[i] = places[stack[-1]] + 1
        stack.append(i)
    return at, start, end


def common_run(width: int, similarity: float) -> int:
    """How many shingles in a row two similar stretches of ``width`` have in common at least."""
    common = math.ceil(2 * width * similarity / (1 + similarity))
    changes = (width - common) // (SHINGLE - 1)
    return math.ceil(common / (changes + 1))


def joint_windows(hashes: np.ndarray, run: int) -> tuple[np.ndarray, ...]:
    """``(signature, at, start, end)`` of the windows that all hash functions have in common.

    Every ``run`` hashes in a row without a zero lie in one of them, between ``start`` and ``end``.
    ``at`` is the place of the smallest hash under the first function.
    """
    firsts, centres, values = [], [], []
    for factor in FUNCTIONS:
        mixed = (hashes ^ hashes >> np.uint64(29)) * np.uint64(factor)
        at, start, _ = compact_windows(mixed, run)
        # The first run in which the window's centre is the smallest; the next window has those after its last.
        firsts.append(np.maximum(start, at - run + 1))
        centres.append(at)
        values.append(mixed[at])
    if not len(centres[0]):
        return np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3
    start = np.unique(np.concatenate(firsts))
    end = np.append(start[1:] - 1, len(hashes) - run) + run
    inside = [np.searchsorted(f, start, side="right") - 1 for f in firsts]
    at = centres[0][inside[0]]
    signature = np.zeros(len(start), np.uint64)
    for i, centre, value in zip(inside, centres, values):
        signature = (signature ^ signature >> np.uint64(31)) * GOLDEN + value[i] + (centre[i] - at).astype(np.uint64)
    # Zero is the smallest under every function.
    kept = hashes[at] != 0
    return ((signature ^ signature >> np.uint64(32)) * GOLDEN)[kept], at[kept], start[kept], end[kept]


def document_windows(text: str, words: WordHashes, run: int) -> tuple[np.ndarray, ...]:
    """``joint_windows`` of a text's shingles."""
    signature, _, *bounds = text_windows([text], words, run)
    return signature, *bounds


def text_windows(texts: list[str], words: WordHashes, run: int) -> tuple[np.ndarray, ...]:
    """``joint_windows`` of several texts, section by section, with the number of the text after the signature."""
    hashes, begin = joined_shingles(texts, words)
    firsts = range(0, max(len(hashes) - run + 1, 1), SECTION - run + 1)
    parts = [(signature, at + i, start + i, end + i) for i in firsts for signature, at, start, end in [joint_windows(hashes[i : i + SECTION], run)]]
    signature, *bounds = parts[0] if len(parts) == 1 else map(np.concatenate, zip(*parts))
    # Of one word over and over only the first and the last window: any match reaches one of them.
    text = np.searchsorted(begin, bounds[0], side="right") - 1
    same = np.concatenate([[False], (signature[1:] == signature[:-1]) & (text[1:] == text[:-1]), [False]])
    kept = ~(same[:-1] & same[1:])[: len(signature)]
    return signature[kept].view(np.int64), text[kept], *((x - begin[text])[kept] for x in bounds)


def windows(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for batch in in_parts(batches, "text"):
        signature, text, *bounds = text_windows(batch["text"].to_pylist(), words, run)
        columns = [pa.array(signature), batch["doc"].take(pa.array(text)), *(pa.array(x.astype(np.int32)) for x in bounds)]
        yield pa.RecordBatch.from_arrays(columns, ["signature", "doc", "at", "start", "end"])


def shared_windows(texts: DataFrame, run: int) -> DataFrame:
    """The windows (``signature``, ``doc``, ``at``, ``start``, ``end``) of signatures that several documents have."""
    path = work_dir(texts.sparkSession, "passages")
    texts.mapInArrow(lambda b: windows(b, run), "signature bigint, doc bigint, at int, start int, end int").write.parquet(path)
    made = texts.sparkSession.read.parquet(path)
    groups = made.groupBy("signature").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    return saved(made.join(groups.select("signature"), "signature"))


def candidate_passages(tied: DataFrame, width: int) -> DataFrame:
    """``doc``, ``start``, ``end`` and the same of an ``other_`` smaller document, in shingles.

    ``tied`` has the places ``at`` and ``other_at`` of a common window.
    """
    start, end = F.greatest(F.col("at") - width, F.lit(0)), F.col("at") + 2 * width
    laid = tied.select("doc", "other_doc", start.alias("start"), end.alias("end"), (F.col("other_at") - F.col("at")).alias("offset"))
    # Joined where they overlap and the offset moves little.
    pair = Window.partitionBy("doc", "other_doc").orderBy("start", "end", "offset")
    reach = F.max("end").over(pair.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.col("start") >= reach) | (F.abs(F.col("offset") - F.lag("offset").over(pair)) > SHIFT)
    runs = laid.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("run", F.sum("apart").over(pair))
    joined = runs.groupBy("doc", "other_doc", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.greatest(F.min(F.col("start") + F.col("offset")), F.lit(0)).alias("other_start"),
        F.max(F.col("end") + F.col("offset")).alias("other_end"),
    )
    return joined.drop("run")


def block_range(start: str, end: str, block: int = 64) -> Column:
    """The range widened to whole blocks, so that many overlapping ranges need few slices."""
    low = F.floor(F.col(start) / block) * block
    return F.struct(low.cast("int").alias("low"), (F.ceil(F.col(end) / block) * block).cast("int").alias("high"))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle hashes in each range asked of a document."""
    words = WordHashes()
    for batch in in_parts(batches, "text"):
        joined, begin = joined_shingles(batch["text"].to_pylist(), words)
        hashes = (joined >> np.uint64(32)).astype("<u4")
        text, low, high = listed(batch["ranges"], "low", "high")
        last = np.maximum(begin[text + 1] - SHINGLE + 1, begin[text])
        bounds = (np.minimum(begin[text] + x, last).tolist() for x in (low, high))
        cut = [hashes[start:end].tobytes() for start, end in zip(*bounds)]
        arrays = [batch["doc"].take(pa.array(text)), pa.array(low), pa.array(high), pa.array(cut, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc", "low", "high", "hashes"])


def listed(lists: pa.ListArray, *names: str) -> tuple[np.ndarray, ...]:
    """The fields ``names`` of all structs in ``lists``, after the number of the list each is in."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    rows = lists.flatten()
    return np.repeat(np.arange(len(lists)), sizes), *(rows.field(name).to_numpy() for name in names)


def places(mine: np.ndarray, other: np.ndarray, begin: np.ndarray, other_begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``mine`` are in ``other``, and where those are: of several places the one nearest to the usual offset.

    Both hold the sides of many pairs one after another, from ``begin`` and ``other_begin`` on.
    """
    bits = np.uint64(32)
    known = np.sort((other.astype(np.uint64) << bits) + np.arange(len(other), dtype=np.uint64))
    pair = np.repeat(np.arange(len(begin) - 1), np.diff(begin))

    def nearest(index: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted, low, high = mine[index], other_begin[pair[index]], other_begin[pair[index] + 1]
        after = np.searchsorted(known, (wanted.astype(np.uint64) << bits) + np.clip(targets, low, high).astype(np.uint64))
        sides = [known[np.clip(after - i, 0, len(known) - 1)] for i in (0, 1)]
        at = [(x & np.uint64(0xFFFFFFFF)).astype(np.int64) for x in sides]
        far = [np.where((x >> bits == wanted) & (y >= low) & (y < high), np.abs(y - targets), 1 << 40) for x, y in zip(sides, at)]
        return np.minimum(*far) < 1 << 40, np.where(far[0] < far[1], *at)

    shared, where = nearest(np.arange(len(mine)), other_begin[pair])
    index = np.flatnonzero(shared)
    pair_of, first = pair[index], where[index]
    # Shingles that occur once there tell the offset for those after them.
    sure = np.flatnonzero(first == nearest(index, other_begin[pair_of + 1])[1])
    before = np.searchsorted(sure, np.arange(len(index)), side="right") - 1
    before = np.maximum(before, np.searchsorted(pair_of[sure], pair_of))
    before = np.append(sure, -1)[before]
    told = (before >= 0) & (pair_of[before] == pair_of)
    offset = np.where(told, first[before] - index[before], other_begin[pair_of] - begin[pair_of])
    where[index] = nearest(index, index + offset)[1]
    return shared, where


def common_stretches(
    mine: np.ndarray, other: np.ndarray, width: int, similarity: float, begin: np.ndarray | None = None, other_begin: np.ndarray | None = None
) -> Iterator[tuple[int, int, float]]:
    """``(start, end, likeness)`` of the stretches of ``mine`` that ``other`` has nearly alike.

    Every ``width`` shingles in a row that begin and end with shared ones and are similar enough make
    a passage, wherever the change in them is.  Overlapping ones are joined as long as the whole
    stays similar enough; what goes beyond that is in a further stretch, which may overlap.  Many
    pairs can stand in ``mine`` and ``other`` one after another, as for ``places``.
    """
    if len(mine) < width or not len(other):
        return
    begin, other_begin = (np.array([0, len(x)]) if b is None else b for x, b in ((mine, begin), (other, other_begin)))
    shared, where = places(mine, other, begin, other_begin)
    total = np.concatenate([[0], np.cumsum(shared)])

    def alike(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Jaccard similarity to the part of ``other`` between the same ends, repeated shingles counted."""
        theirs = np.abs(where[end - 1] - where[start]) + 1
        common = np.minimum(total[end] - total[start], theirs)
        return common / (end - start + theirs - common)

    last = np.repeat(begin[1:], np.diff(begin)) - width
    starts = np.flatnonzero(shared[: len(mine) - width + 1] & shared[width - 1 :])
    starts = starts[starts <= last[starts]]
    starts = starts[alike(starts, starts + width) >= similarity]
    # Word for word the same text around both ends belongs to the passage too.
    turned = np.concatenate([[True], ~(shared[1:] & shared[:-1] & (np.diff(where) == 1)), [True]])
    turned[begin] = True
    turns = np.flatnonzero(turned)
    apart = (np.diff(starts) > width) | (np.diff(last[starts]) != 0)
    for group in np.split(starts, np.flatnonzero(apart) + 1):
        while len(group):
            start = turns[np.searchsorted(turns, group[0], side="right") - 1]
            ends = turns[np.searchsorted(turns, group + width)]
            likeness = alike(start, ends)
            best = max(np.flatnonzero(likeness >= similarity), default=0)
            yield int(start), int(ends[best]), float(likeness[best])
            group = group[group + width > ends[best]]


def verify(batches: Iterator[pa.RecordBatch], width: int, similarity: float) -> Iterator[pa.RecordBatch]:
    names = ["doc", "start_word", "end_word", "other_doc", "similarity", "opening"]
    for batch in in_parts(batches, "hashes", "other_hashes"):
        sides = [batch[k].to_pylist() for k in ("hashes", "other_hashes")]
        mine, other = (np.frombuffer(b"".join(side), "<u4") for side in sides)
        begin, other_begin = (np.concatenate([[0], np.cumsum([len(x) // 4 for x in side])]) for side in sides)
        found = list(common_stretches(mine, other, width, similarity, begin, other_begin))
        start, end, likeness = (np.array(x, t) for x, t in zip(zip(*found) if found else [[]] * 3, (np.int64, np.int64, np.float64)))
        pair = np.searchsorted(begin, start, side="right") - 1
        moved = batch["low"].to_numpy()[pair] - begin[pair]
        doc, other_doc = (batch[k].take(pa.array(pair)) for k in ("doc", "other_doc"))
        # Shingles reach four words beyond their last position.
        spans = (pa.array((x + moved).astype(np.int32)) for x in (start, end + SHINGLE - 1))
        yield pa.RecordBatch.from_arrays([doc, *spans, other_doc, pa.array(likeness), pa.array(mine[start].astype(np.int64))], names)


def compared(texts: DataFrame, tied: DataFrame, width: int, similarity: float) -> DataFrame:
    """The passages around common windows."""
    passages = saved(candidate_passages(tied, width))
    sides = [passages.select(F.col(f"{s}doc").alias("doc"), block_range(f"{s}start", f"{s}end").alias("range")) for s in ("", "other_")]
    # At most the pairs of blocks within one text.
    ranges = sides[0].unionByName(sides[1]).groupBy("doc").agg(F.collect_set("range").alias("ranges"))
    cut = saved(texts.join(ranges, "doc").select("doc", "text", "ranges").mapInArrow(slices, "doc bigint, low int, high int, hashes binary"))
    asked = passages.select("doc", block_range("start", "end").alias("mine"), "other_doc", block_range("other_start", "other_end").alias("theirs"))
    asked = asked.select("doc", "mine.*", "other_doc", F.col("theirs.low").alias("other_low"), F.col("theirs.high").alias("other_high")).distinct()
    both = asked.join(cut, ["doc", "low", "high"]).join(cut.toDF("other_doc", "other_low", "other_high", "other_hashes"), ["other_doc", "other_low", "other_high"])
    return both.select("doc", "low", "other_doc", "hashes", "other_hashes").mapInArrow(
        lambda b: verify(b, width, similarity), "doc bigint, start_word int, end_word int, other_doc bigint, similarity double, opening bigint"
    )


def tied_to_least(shared: DataFrame) -> DataFrame:
    """The windows of all but the smallest document of each signature, tied to one of that document."""
    least = F.min(F.struct(F.col("doc").alias("other_doc"), F.col("at").alias("other_at")))
    first = shared.groupBy("signature").agg(least.alias("least")).select("signature", "least.*")
    return shared.join(first, "signature").where("other_doc < doc")


def uncovered(tied: DataFrame, found: DataFrame) -> DataFrame:
    """The windows of ``tied`` that reach out of every passage found."""
    spans = found.select(F.col("doc").alias("in_doc"), "start_word", (F.col("end_word") - SHINGLE + 1).alias("until")).distinct()
    inside = F.expr("doc = in_doc and start >= start_word and end <= until")
    return tied.select("signature", "doc", "at", "start", "end").join(spans, inside, "left_anti")


def runs_inside(windows: pa.ListArray, begin: np.ndarray, run: int) -> np.ndarray:
    """How many runs before each place of the joined texts lie in ``windows``."""
    text, signature, start, end = listed(windows, "signature", "start", "end")
    # Of equal windows in a row only the first and the last are there.
    same = np.flatnonzero((signature[1:] == signature[:-1]) & (text[1:] == text[:-1])) + 1
    first = start.copy()
    first[same] = start[same - 1]
    edges = (np.minimum(begin[text] + x, begin[text + 1]) for x in (first, end - run + 1))
    opened, closed = (np.bincount(x, minlength=begin[-1] + 1) for x in edges)
    return np.concatenate([[0], np.cumsum(np.cumsum(opened - closed) > 0)])


def stretch_keys(batches: Iterator[pa.RecordBatch], width: int, run: int) -> Iterator[pa.RecordBatch]:
    """A hash of every ``width`` shingles in a row that another document may have word for word.

    All runs in such a stretch lie in ``shared`` windows.  It ``asks`` for a smaller document if one
    of them lies in a window that is still ``open``.
    """
    words, runs = WordHashes(), width - run + 1
    for batch in in_parts(batches, "text"):
        hashes, begin = joined_shingles(batch["text"].to_pylist(), words)
        stretches = long_stretches(hashes, width)
        before = (runs_inside(batch[name], begin, run) for name in ("shared", "open"))
        shared, asks = (x[runs:][: len(stretches)] - x[: len(stretches)] for x in before)
        whole = words_left(begin)[: len(stretches)] >= width + SHINGLE - 1
        at = np.flatnonzero(whole & (shared == runs))
        text = np.searchsorted(begin, at, side="right") - 1
        columns = [pa.array(stretches[at].view(np.int64)), batch["doc"].take(pa.array(text)), pa.array((at - begin[text]).astype(np.int32)), pa.array(asks[at] > 0)]
        yield pa.RecordBatch.from_arrays(columns, ["signature", "doc", "at", "asks"])


def tied_word_for_word(texts: DataFrame, shared: DataFrame, left: DataFrame, width: int, run: int) -> DataFrame:
    """The stretches in windows ``left``, tied to the smallest document that has them word for word.

    Documents whose windows are all in passages found take part too, since others may share
    stretches with them that lie across two of these passages.
    """
    bounds = F.sort_array(F.collect_set(F.struct("start", "end", "signature")))
    docs = shared.join(left.select("signature").distinct(), "signature", "left_semi").select("doc").distinct()
    windows = shared.join(docs, "doc", "left_semi").groupBy("doc").agg(bounds.alias("shared"))
    windows = windows.join(left.groupBy("doc").agg(bounds.alias("open")), "doc", "left")
    asked = texts.join(windows, "doc").select("doc", "text", "shared", "open")
    keys = saved(asked.mapInArrow(lambda b: stretch_keys(b, width, run), "signature bigint, doc bigint, at int, asks boolean"))
    return tied_to_least(keys).where("asks")


def repeated_passages(texts: DataFrame, words: int = PASSAGE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``words`` words or more that a document shares with one of a smaller number.

    ``texts`` has a whole number ``doc``, different for every text, and ``text`` without nulls.  The
    result has ``doc``, ``start_word``, ``end_word`` (exclusive), ``other_doc``, ``similarity`` and
    ``opening``, the hash of the passage's first words.
    Passages repeated within one document alone do not count.
    """
    width = words - SHINGLE + 1
    run = common_run(width, similarity)
    shared = shared_windows(texts, run)
    tied = saved(tied_to_least(shared))
    first = saved(compared(texts, tied, width, similarity))
    left = saved(uncovered(tied, first))
    second = saved(compared(texts, tied_to_least(left), width, similarity))
    left = saved(uncovered(left, second))
    third = compared(texts, tied_word_for_word(texts, shared, left, width, run), width, similarity)
    return first.unionByName(second).unionByName(third).distinct()


def document_passages(documents: DataFrame, words: int = PASSAGE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``repeated_passages`` of documents by ``doc_id``, as ``doc_id`` and ``other_doc_id``.

    Rows without a ``doc_id`` or a text take no part, and of rows with one ``doc_id`` repeated the
    passages of each are found.
    """
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").alias("doc"), "text")
    found = repeated_passages(texts, words, similarity)
    return found.select(F.col("doc").alias("doc_id"), "start_word", "end_word", F.col("other_doc").alias("other_doc_id"), "similarity", "opening")


def opening_hashes(text: str, words: WordHashes) -> np.ndarray:
    return shingles(text, words) >> np.uint64(32)


def cut_words(text: str, spans: list[dict]) -> str:
    """The text without the passages in ``spans`` (``start_word``, ``end_word``, ``opening``).

    A span whose opening the text does not have there belongs to another text of the same id.
    """
    places, openings = [m.span() for m in WORD.finditer(text)], opening_hashes(text, WordHashes())
    kept, at = [], 0
    for span in sorted(spans, key=lambda s: s["start_word"]):
        first, last = span["start_word"], span["end_word"] - 1
        if last >= len(places) or openings[first] != span["opening"]:
            continue
        start, end = places[first][0], places[last][1]
        if end > at:
            kept.append(text[at : max(start, at)])
            at = end
    return "".join([*kept, text[at:]])


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with every repeated passage cut from all texts but that of the smallest ``doc_id``.

    ``n_chars``, if there, counts what is left.  No row goes, even if nothing is left of its text;
    rows without a ``doc_id`` or a text stay as they are.
    """
    span = F.struct("start_word", "end_word", "opening")
    spans = document_passages(documents).groupBy("doc_id").agg(F.collect_set(span).alias("__spans"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([t if not s or t is None else cut_words(t, s) for t, s in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    joined = documents.join(spans, "doc_id", "left").withColumn("text", cut("text", "__spans"))
    if "n_chars" in documents.columns:
        changed = F.when(F.col("__spans").isNotNull(), F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
        joined = joined.withColumn("n_chars", changed)
    return joined.select(documents.columns)
