"""Token counts of whole texts, for budgets and length limits.

An Arrow function encodes the texts and returns only their lengths.  Long texts are split where the
split cannot change the ids, and the parts are encoded in batches of about the same number of bytes,
so that one long document neither makes a batch of its own size nor holds its ids in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsmith.llm.bytebpe import byte_bpe, safe_parts
from dealsmith.llm.common import whole_text

PART_SIZE = 1 << 16
BATCH_BYTES = 1 << 18


def even_batches(texts: Iterable[str | None], part: int, size: int) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of the texts with the row each belongs to, in batches of about ``size`` characters."""
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        for piece in safe_parts(text or "", part):
            rows.append(row)
            parts.append(piece)
            held += len(piece)
            if held >= size:
                yield rows, parts
                rows, parts, held = [], [], 0
    if rows:
        yield rows, parts


def token_count(text: Column, tokenizer: str, part: int = PART_SIZE, size: int = BATCH_BYTES) -> Column:
    """The number of tokens of a text column (``bigint``) under a byte-level BPE file; 0 for null."""

    @F.arrow_udf("bigint")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = byte_bpe(tokenizer)
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for rows, parts in even_batches((t.as_py() for t in texts), part, size):
                np.add.at(counts, rows, [len(ids) for ids in encoder.encode_batch(parts)])
            yield pa.array(counts)

    return lengths(text)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    One row for each document, repeated rows included; a null text is empty and has no tokens.
    """
    counted = documents.select(
        "doc_id",
        F.octet_length(whole_text()).cast("bigint").alias("n_bytes"),
        token_count(whole_text(), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
