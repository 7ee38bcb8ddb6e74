"""Bag union of deal records from several sources, aligned by column name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def merge_deal_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Union all sources by name (duplicates kept); a column missing from a source is null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
