"""Folders on whatever file system holds them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a folder (and its parents) if it is missing, on whatever file system holds it."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


def numbered_folders(spark: SparkSession, root: str, name: str, complete: bool = True) -> list[int]:
    """The numbers N of the folders ``root/name=N``, of those whose write completed by default."""
    if not path_exists(spark, root):
        return []
    hpath = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    numbers = [int(f.removeprefix(f"{name}=")) for f in folders if f.startswith(f"{name}=")]
    return sorted(n for n in numbers if not complete or path_exists(spark, f"{root}/{name}={n}/_SUCCESS"))


def newest_complete(spark: SparkSession, root: str, name: str) -> int | None:
    """The highest number N of the folders ``root/name=N`` whose write completed."""
    numbers = reversed(numbered_folders(spark, root, name, complete=False))
    return next((n for n in numbers if path_exists(spark, f"{root}/{name}={n}/_SUCCESS")), None)
