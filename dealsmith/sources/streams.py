"""Stream sources: a message topic, or a folder of landed files read as a stream."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealsmith.tables import with_utc_timestamps

TOPIC_PARTITIONS = 4


def stream_glob(path: str) -> str:
    """A glob that a file stream source accepts for ``path``.

    A folder is used as it is.  A single file is turned into a one-file glob, since a stream
    source lists a folder: the last character becomes a one-character class.
    """
    local = path[len("file:") :] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed files as a stream, with UTC timestamps; new files are picked up as they land.

    ``schema`` is the schema of the files as stored.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_utc_timestamps(reader.load(stream_glob(path)))


def earliest_offsets(topic: str, partitions: int = TOPIC_PARTITIONS) -> str:
    """Explicit earliest starting offsets for every partition of a topic."""
    return json.dumps({topic: {str(p): -2 for p in range(partitions)}})


def read_event_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    topic: str = "user_subscription",
    options: dict | None = None,
    partitions: int | None = TOPIC_PARTITIONS,
) -> DataFrame:
    """Subscribe to the subscription topic from its earliest offsets, as text messages.

    ``partitions`` names the topic's partitions one by one; None takes however many there are.

    With ``fmt='kafka'`` ``source`` is the bootstrap servers; otherwise it is a folder (or file)
    of landed messages.  Either way the result has ``msg_id``, ``topic_partition``,
    ``arrived_at`` and ``value``; message keys are not exposed.
    """
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", earliest_offsets(topic, partitions) if partitions else "earliest")
            .options(**(options or {}))
            .load()
        )
        return raw.select(
            (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
            F.col("partition").alias("topic_partition"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string").alias("value"),
        )
    if schema is None:
        schema = spark.read.format(fmt).load(source).schema
    stream = read_file_stream(spark, source, schema, fmt)
    return stream.select("msg_id", "topic_partition", "arrived_at", F.col("value").cast("string").alias("value"))
