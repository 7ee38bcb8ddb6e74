"""The legacy record decoder: the four encodings, quarantine, and never evaluating data."""

from __future__ import annotations

import ast
import json
import os
import tempfile
from dealsmith.plans.catalogue import decode_mixed_records


def _brute_force(line):
    """An independent decoder built on ``json`` and ``ast.literal_eval``."""
    s = line.strip(" \t\n\r\x0b\x0c")
    for _ in range(2):
        if s.startswith('"'):
            try:
                s = json.loads(s).strip(" \t\n\r\x0b\x0c")
            except ValueError:
                return None
        else:
            break
    if s.startswith("{"):
        try:
            v = json.loads(s)
            if isinstance(v, dict):
                return v
        except ValueError:
            pass
        try:
            v = ast.literal_eval(s)
            return v if isinstance(v, dict) else None
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    if s.startswith("OrderedDict(") and s.endswith(")"):
        try:
            items = ast.literal_eval(s[len("OrderedDict("):-1])
            return dict(items) if isinstance(items, list) else None
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    return None


def test_archive_matches_brute_force(spark, base_dir):
    lines = {r["line_id"]: r["line"] for r in spark.read.parquet(f"{base_dir}/archive_lines.parquet").collect()}
    got = {r["line_id"]: r for r in decode_mixed_records(spark, base_dir).collect()}
    assert got.keys() == lines.keys()
    for line_id, line in lines.items():
        expected = _brute_force(line)
        row = got[line_id]
        assert row["decoded"] == (expected is not None), (line_id, line[:80])
        if expected is not None:
            assert row["id"] == expected.get("id")
            assert row["title"] == expected.get("title")
            assert row["updated_at"] == expected.get("updated_at")
            price = expected.get("price")
            assert row["price"] == (float(price) if price is not None else None)
