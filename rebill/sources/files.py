"""Cluster file-system helpers: existence checks and commit markers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one left by a retry)."""
    fs, p = fs_path(spark, path)
    fs.create(p, True).close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete one file.  Callers pass only files that they wrote themselves."""
    fs, p = fs_path(spark, path)
    fs.delete(p, False)


def _names(spark: SparkSession, path: str, folders: bool) -> list[str]:
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(p) if entry.isDirectory() == folders)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it does not exist."""
    return _names(spark, path, True)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files in ``path``, sorted; none if it does not exist."""
    return [name for name in _names(spark, path, False) if not name.startswith(".")]


def last_commit(spark: SparkSession, path: str) -> int:
    """The newest micro-batch with a marker in ``path``, -1 before the first.
    Batches run one after the other, so every earlier one is committed too."""
    return max((int(name) for name in file_names(spark, path)), default=-1)
