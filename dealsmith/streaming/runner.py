"""Running streams: bounded runs to completion, per-batch commits and resolution on read."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from dealsmith.operators.versions import latest_per_key
from dealsmith.sources.bucketed import read_bucketed, split_by_keys, write_bucketed
from dealsmith.sources.folders import newest_complete, numbered_folders, path_exists


BATCH_COLUMN = "batch_id"


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    sink: str | None = None,
    handler: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    partition_by: Sequence[str] = (),
):
    """Start a streaming write with a checkpoint; with ``available_now`` run it to completion.

    Either ``sink`` (a file sink, exactly once through its metadata log) or ``handler`` (a
    ``foreachBatch`` function) receives the rows.  Failures are raised, never swallowed.
    A stateful query keeps the shuffle partitions that the session has when it first runs.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.partitionBy(*partition_by).format(fmt).option("path", sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function committing each batch to ``path/batch_id=N`` (overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """All committed batches of a batch table, with their ``batch_id``.

    Batches are written one after the other, so only the newest can still be under way.
    """
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, IntegerType())])
    newest = newest_complete(spark, path, BATCH_COLUMN)
    if newest is None:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).format(fmt).load(path).where(F.col(BATCH_COLUMN) <= newest)


def resolve_latest(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch: the current value of an updated aggregate."""
    return latest_per_key(batches, list(keys), [(BATCH_COLUMN, "desc")]).drop(BATCH_COLUMN)


def read_sink(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Rows committed by a file sink; an empty result when nothing was committed yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


COMPACTED_SUFFIX = "__compacted"


def _compacted_versions(spark: SparkSession, path: str) -> list[int]:
    """The batch ids up to which ``path`` has been compacted (one folder ``upto=M`` each)."""
    return numbered_folders(spark, f"{path}{COMPACTED_SUFFIX}", "upto")


def compact_batches(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], order: Sequence = (), after: int = 1
) -> int | None:
    """Resolve a batch table up to its latest committed batch into a new compacted version.

    The compacted rows are written to ``path__compacted/upto=M`` next to the batches, in buckets of their
    keys; nothing is removed, and readers switch to the new version once it is complete.  Rows of the
    version before are copied bucket by bucket, without a shuffle.  Returns M, or None when there is
    nothing to compact.  Fewer than ``after`` new batches are left for later.
    """
    batches, versions = numbered_folders(spark, path, BATCH_COLUMN), _compacted_versions(spark, path)
    done = versions[-1] if versions else -1
    if len([b for b in batches if b > done]) < after:
        return versions[-1] if versions else None
    top = batches[-1]
    # A batch that is still being written has no part in it, nor in choosing the latest rows.
    resolved = read_resolved(spark, path, schema, keys, with_batch=True, upto=top, order=order)
    write_bucketed(resolved, f"{path}{COMPACTED_SUFFIX}/upto={top}", keys)
    return top


def read_resolved(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    with_batch: bool = False,
    upto: int | None = None,
    order: Sequence = (),
) -> DataFrame:
    """The latest row per key of a batch table; ``order`` decides between rows of one batch.

    Only batches later than the newest compacted version are resolved (older folders are pruned by
    their ``batch_id``).  Of that version, all rows without a later one pass as they are.
    """
    latest_first = [(BATCH_COLUMN, "desc"), *order]
    batches = read_batches(spark, path, schema)
    if upto is not None:
        batches = batches.where(F.col(BATCH_COLUMN) <= upto)
    versions = _compacted_versions(spark, path)
    if not versions:
        latest = latest_per_key(batches, list(keys), latest_first)
    else:
        compacted = read_bucketed(spark, f"{path}{COMPACTED_SUFFIX}/upto={versions[-1]}", keys)
        newer = batches.where(F.col(BATCH_COLUMN) > F.lit(versions[-1]))
        untouched, touched = split_by_keys(compacted, newer, keys)
        latest = untouched.unionByName(latest_per_key(newer.unionByName(touched), list(keys), latest_first))
    return latest if with_batch else latest.drop(BATCH_COLUMN)
