"""Tables in hash buckets of their key, so that rows of one key are never shuffled to meet again.

A bucketed table is a folder of Parquet files plus a marker that names the number of buckets.  Windows
and joins on the key read it bucket by bucket; only what it is joined with is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsmith.sources.folders import path_exists

MARKER = "_buckets-"


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str], buckets: int | None = None) -> None:
    """Write a new table in buckets of ``keys``, as many as the session has shuffle partitions by default.

    Rows that come from buckets of the same number are written where they are.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"written_{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").option("path", path).format("parquet")
    writer.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)
    # The files stay; only the session's name for them goes.
    spark.sql(f"DROP TABLE {name}")
    folder, fs = _folder(spark, path)
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{MARKER}{buckets}")).close()


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """The number of buckets of a table; None if it has none or its write never ended."""
    folder, fs = _folder(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return next((int(n.removeprefix(MARKER)) for n in names if n.startswith(MARKER)), None)


def _register(spark: SparkSession, path: str, keys: Sequence[str], buckets: int) -> str:
    """The session's name for a bucketed table, by which alone Spark knows its buckets."""
    name = f"bucketed_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    fields = spark.read.parquet(path).schema.fields
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    keyed = ", ".join(f"`{k}`" for k in keys)
    place = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY ({keyed}) SORTED BY ({keyed}) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    return name


def read_bucketed(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """A table that ``write_bucketed`` wrote with these keys, or any other Parquet table as it is."""
    buckets = bucket_count(spark, path)
    return spark.read.parquet(path) if buckets is None else spark.table(_register(spark, path, keys, buckets))


def append_bucketed(df: DataFrame, path: str, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add rows to a bucketed table, or begin it; returns the whole table."""
    spark = df.sparkSession
    if not path_exists(spark, path):
        write_bucketed(df, path, keys, buckets)
        return read_bucketed(spark, path, keys)
    found = bucket_count(spark, path)
    if found is None:
        raise ValueError(f"{path} is no complete bucketed table")
    name = _register(spark, path, keys, found)
    df.select(spark.table(name).columns).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def split_by_keys(table: DataFrame, changed: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The table's rows whose key does not occur in ``changed``, and those whose key may.

    Plain equality keeps a bucketed table in its buckets.  It never holds for null keys, so the few rows
    with one always count as changed.
    """
    ids = changed.select(*keys).distinct()
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    whole = table.where(~has_null)
    untouched = whole.join(ids, list(keys), "left_anti").select(table.columns)
    touched = whole.join(ids, list(keys), "left_semi").select(table.columns)
    return untouched, touched.unionByName(table.where(has_null))
