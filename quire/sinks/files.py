"""File-system helpers that work on any Hadoop-supported path (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The path as file listings show it, with its file system."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one atomic step; fails if it exists, so only one writer can succeed."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging output); never used on caller-given paths."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def count_files(spark: SparkSession, path: str) -> int:
    """Number of files in a folder; 0 when it does not exist."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getFileCount()) if fs.exists(p) else 0


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
