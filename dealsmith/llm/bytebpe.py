"""A byte-level BPE tokenizer file, encoded with the fastest exact route for each text.

The file is one of the ``tokenizers`` library.  Its merges are in order of rank, so ``tiktoken``
gives the same ids several times faster.  Two kinds of text go through ``tokenizers`` itself:
characters whose Unicode class may differ between the two libraries' tables, and unbroken runs that
``tiktoken`` would merge in quadratic time.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np

# The split rule of byte-level BPE: contractions, letters, digits, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_RUN = 2_000
# Latin, Greek, Cyrillic and general punctuation have had the same classes for many versions.
UNSETTLED = re.compile("[^\x00-ԯ -⁤€]")
RUN = re.compile(rf"\S{{{LONG_RUN}}}|\s{{{LONG_RUN}}}")
# Before a single space between two letters or digits a text can be cut without changing its ids.
SAFE = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


def byte_signs() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself where it is printable,
    else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """``encode`` gives the ids of the ``tokenizers`` library for the same file, special strings
    inside a text included, without added special tokens."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        self.ranked = self._ranked(parts)

    @staticmethod
    def _ranked(parts: dict):
        """The same vocabulary for ``tiktoken``, or None where the file asks for more than plain BPE."""
        import tiktoken

        model, split = parts["model"], parts["pre_tokenizer"] or {}
        plain = (
            parts["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and not split["add_prefix_space"]
            and split.get("use_regex", True)
            and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])
        )
        if not plain:
            return None
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        signs = byte_signs()
        ranks = {bytes(signs[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        if self.ranked is None or UNSETTLED.search(text) or RUN.search(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.ranked.encode(text, allowed_special="all")

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        return [self.encode(t) for t in texts]


def safe_parts(text: str, size: int) -> list[str]:
    """The text in parts of about ``size`` characters whose ids, joined, are those of the whole."""
    parts, start = [], 0
    while len(text) - start > size and (cut := SAFE.search(text, start + size)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


def id_array(tokenizer: ByteBpe, text: str, size: int = 1 << 17) -> np.ndarray:
    """The ids of a whole text as 32-bit integers, encoded part by part."""
    parts = [np.array(tokenizer.encode(p), np.uint32) for p in safe_parts(text, size)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


@cache
def byte_bpe(path: str) -> ByteBpe:
    """One tokenizer for each Python worker."""
    return ByteBpe(path)
