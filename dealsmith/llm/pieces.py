"""SentencePiece encoding and decoding through a table of distinct marked words.

A SentencePiece model turns every space into a marker and puts one in front of the text.  Where no
piece of the model holds a marker after another character, merges never cross from one marked word
into the next, so the ids of a text are the ids of its marked words in order.  Each task keeps a
table of the distinct marked words it has met, segments each of them once, and puts the ids back by
position.  The table starts anew when it is full; that costs time, never correctness.

Models without that property (another normaliser, pieces that span words) encode whole texts.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsmith.llm.common import whole_text

MARK = "▁"
WORDS = re.compile(r" +[^ ]+| +$")
TABLE_SIZE = 300_000


class PieceTable:
    """Encodes texts with one model, segmenting each distinct marked word once."""

    def __init__(self, path: str, size: int = TABLE_SIZE) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.by_word = separable(path)
        self.size = size
        self.table: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        if not self.by_word:
            return np.array(self.model.encode(text, num_threads=1), np.int32)
        words = WORDS.findall(" " + text.replace(MARK, " "))
        missing = list(set(words).difference(self.table))
        if missing:
            if len(self.table) + len(missing) > self.size:
                self.table.clear()
                missing = list(set(words))
            # The model adds the first marker itself; a lone space is that marker alone.
            ids = self.model.encode([w[1:] for w in missing], num_threads=1)
            self.table.update(zip(missing, (array("i", i).tobytes() for i in ids)))
            self.table[" "] = array("i", [self.model.piece_to_id(MARK)]).tobytes()
        return np.frombuffer(b"".join(map(self.table.__getitem__, words)), np.int32)


def separable(path: str) -> bool:
    """Whether the model's marked words can be encoded one by one."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    rule, special = model.normalizer_spec, model.SentencePiece.USER_DEFINED
    return (
        model.trainer_spec.model_type == model.trainer_spec.BPE
        and not rule.precompiled_charsmap
        and rule.add_dummy_prefix
        and rule.escape_whitespaces
        and not rule.remove_extra_whitespaces
        and not model.trainer_spec.treat_whitespace_as_suffix
        and not any(p.type == special or re.search(f"[^{MARK}]{MARK}", p.piece) for p in model.pieces)
    )


@cache
def piece_table(path: str) -> PieceTable:
    """One table for each Python worker, kept from task to task."""
    return PieceTable(path)


def piece_ids(text: Column, model: str) -> Column:
    """The ids (``array<int>``) of a text column without begin or end ids; null for a null text."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = piece_table(model)
        for texts in batches:
            yield pd.Series([None if t is None else table.encode(t) for t in texts], dtype=object)

    return encode(text)


def piece_text(ids: Column, model: str) -> Column:
    """The text that an ``array<int>`` column of ids stands for; null for null ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = piece_table(model).model
        for rows in batches:
            yield pd.Series([None if r is None else processor.decode(r.tolist()) for r in rows], dtype=object)

    return decode(ids)


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id``, the ``ids`` of each whole text and the text ``decoded`` from them.

    A null text counts as empty: no ids and an empty decoded text.  Repeated rows are encoded each.
    """
    encoded = documents.select("doc_id", piece_ids(whole_text(), model).alias("ids"))
    return encoded.withColumn("decoded", piece_text(F.col("ids"), model))
