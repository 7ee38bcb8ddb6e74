"""Context-triggered piecewise hashing: fingerprints that keep likeness.

A rolling hash over the last seven bytes ends a chunk wherever it hits a value that depends on the
block size, so boundaries move with the text around them and an edit changes only the chunks it
touches.  Each chunk becomes one character of the signature.  A fingerprint
``block:signature:signature`` holds the signatures at its block size and at twice that size, so that
texts of different lengths still share one to compare.  Signatures are compared by edit distance.

Chunks at twice the block size are unions of the smaller ones, which lets one pass over the text
serve every candidate size.  Memory beyond the text is that of one section of ``SECTION`` bytes.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsmith.llm.common import whole_text

WINDOW = 7
SMALLEST = 3
LENGTH = 64
SECTION = 1 << 20
SIGNS = np.array(list(string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"))
# Odd multipliers near 2**64 and 2**32 divided by the golden ratio spread bits well.
MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = 0x9E3779B1


def rolling_hashes(data: np.ndarray, before: np.ndarray) -> np.ndarray:
    """At every byte of ``data`` a hash of it and the six bytes before it (``before`` comes first)."""
    padded = np.concatenate([before, data]).astype(np.uint64) + np.uint64(1)
    total = np.zeros(len(data), np.uint64)
    for i in range(WINDOW):
        total += padded[i : i + len(data)] * np.uint64(pow(STEP, WINDOW - i, 1 << 64))
    total ^= total >> np.uint64(29)
    total *= MIX
    return total ^ total >> np.uint64(32)


def first_block_size(length: int) -> int:
    """The smallest size at which a text is expected to have at most ``LENGTH`` chunks."""
    size = SMALLEST
    while size * LENGTH < length:
        size *= 2
    return size


def fuzzy_hash(data: bytes) -> str:
    """The fingerprint of a text's bytes.

    Repetitive texts get smaller blocks, down to an eighth, or larger ones, until the signature has
    about the usual length.
    """
    largest = first_block_size(len(data))
    finest = max(SMALLEST, largest // 8)
    view, ends, sums = np.frombuffer(data, np.uint8), [], []
    before, total = np.zeros(WINDOW - 1, np.uint8), np.uint64(0)
    for i in range(0, len(view), SECTION):
        section = view[i : i + SECTION]
        hashes = rolling_hashes(section, before)
        running = np.cumsum(hashes * MIX ^ hashes >> np.uint64(31), dtype=np.uint64) + total
        hits = np.flatnonzero(hashes % np.uint64(finest) == finest - 1)
        ends.append(hashes[hits])
        sums.append(running[hits])
        before, total = np.concatenate([before, section])[1 - WINDOW :], running[-1]
    hashes, running = (np.concatenate(x) if x else np.empty(0, np.uint64) for x in (ends, sums))

    def signature(size: int) -> str:
        stops = running[hashes % np.uint64(size) == size - 1]
        if not len(stops) or stops[-1] != total:
            stops = np.append(stops, total)
        chunks = np.diff(stops, prepend=np.uint64(0))
        return "".join(SIGNS[(chunks * MIX >> np.uint64(58)).astype(int)]) if data else ""

    size = largest
    while size > finest and len(signature(size)) < LENGTH // 2:
        size //= 2
    while len(signature(size)) > 2 * LENGTH:
        size *= 2
    return f"{size}:{signature(size)}:{signature(2 * size)}"


def fuzzy_fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; equal texts have equal ones, and null counts as empty."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fuzzy_hash((t.as_py() or "").encode()) for t in texts], pa.string())

    return fingerprints(text)


def shared_run(a: Column, b: Column, length: int = WINDOW) -> Column:
    """Whether two signatures share ``length`` characters in a row, or a quarter of a shorter one.

    Two characters are the least, or all of a single one.
    Chance alone gives unrelated signatures a small edit likeness but hardly ever such a run.
    """
    shorter = F.least(F.length(a), F.length(b))
    run = F.least(F.lit(length), shorter, F.greatest(F.lit(2), F.ceil(shorter / 4).cast("int")))
    starts = F.sequence(F.lit(1), F.length(a) - run + 1)
    return (run > 0) & F.exists(starts, lambda i: F.contains(b, F.substring(a, i, run)))


def signature_likeness(a: Column, b: Column) -> Column:
    """1 less the edit distance over the longer length, or 0 without a shared run."""
    longer = F.greatest(F.length(a), F.length(b))
    return F.when(shared_run(a, b), 1 - F.levenshtein(a, b) / longer).otherwise(0.0)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 0 if their block sizes are not compatible.

    Sizes are compatible if they are equal or one is twice the other.  Equal fingerprints give 1,
    the empty text's included.  Null gives null.
    """
    (size_a, one_a, two_a), (size_b, one_b, two_b) = (
        [F.split_part(x, F.lit(":"), F.lit(i)) for i in (1, 2, 3)] for x in (a, b)
    )
    size_a, size_b = size_a.cast("bigint"), size_b.cast("bigint")
    same = F.greatest(signature_likeness(one_a, one_b), signature_likeness(two_a, two_b))
    return (
        F.when(a == b, 1.0)
        .when(size_a == size_b, same)
        .when(size_a == 2 * size_b, signature_likeness(one_a, two_b))
        .when(size_b == 2 * size_a, signature_likeness(two_a, one_b))
        .when(a.isNotNull() & b.isNotNull(), 0.0)
    )


def fingerprint_documents(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint of a text column as column ``name`` (replaced if there)."""
    return documents.withColumn(name, fuzzy_fingerprint(whole_text(text)))
