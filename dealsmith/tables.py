"""Adapters from the landed Parquet tables to the engine's types.

Landed timestamps are stored without a zone but mean UTC; they are converted to Spark
``TIMESTAMP`` here so that windows, watermarks and formatting all work in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from dealsmith.config import tune


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast every zone-less timestamp column to a UTC ``TIMESTAMP``."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast(TimestampType()) for c in ntz})


def utc_schema(schema: StructType) -> StructType:
    """The schema after ``with_utc_timestamps``; used to declare stream sources."""
    return StructType(
        [
            f.__class__(f.name, TimestampType(), f.nullable)
            if isinstance(f.dataType, TimestampNTZType)
            else f
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``base_dir`` with UTC timestamps."""
    tune(spark)
    return with_utc_timestamps(spark.read.parquet(table_path(base_dir, name)))
