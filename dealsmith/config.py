"""Session settings shared by every job.

All times in the landed data are UTC, so jobs run with the session time zone set to UTC.  Work
folders (stream checkpoints, sinks, new table versions) live under the shared checkpoint folder
that the cluster names in ``spark.checkpoint.dir``; a private folder is only created when the
session has none, as in local tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Interpret and display timestamps in UTC, the time zone of all landed data."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def tune(spark: SparkSession) -> SparkSession:
    """Runtime settings the jobs rely on: UTC, adaptive execution and skew-join splitting."""
    use_utc(spark)
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
    ):
        try:
            spark.conf.set(key, value)
        except Exception:
            pass
    return spark


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def tune_streaming(spark: SparkSession) -> SparkSession:
    """Batch settings plus RocksDB state, which keeps large streaming state off the JVM heap,
    with changelog checkpoints.

    The provider is recorded in each query's checkpoint when it first runs; a session that has
    already chosen a provider keeps its choice.
    """
    tune(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_STATE)
    # Commit a changelog per micro-batch instead of a full snapshot, keeping batches short.
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(changelog, None) in (None, "false"):
        spark.conf.set(changelog, "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a private folder of its own; on a cluster a missing
    setting is an error, since a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and job outputs")
        root = tempfile.mkdtemp(prefix="dealsmith-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
