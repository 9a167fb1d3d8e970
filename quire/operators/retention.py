"""Retention of the raw layer: snapshot files older than the retention period are dropped whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.history import run_time


def raw_snapshot_retention(books: DataFrame, quotes: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per snapshot file of either source: run time from its name, records, and whether it is kept.

    A file is kept when its run time is at or after ``as_of`` minus ``days`` x 24 hours, or when
    its name does not parse.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))

    def one(raw: DataFrame, source: str) -> DataFrame:
        return (raw.groupBy("snapshot_file").agg(F.count(F.lit(1)).alias("records"))
                .select(F.lit(source).alias("source"), "snapshot_file", run_time("snapshot_file").alias("run_at"),
                        "records"))
    files = one(books, "books").unionByName(one(quotes, "quotes"))
    return files.withColumn("kept", F.col("run_at").isNull() | (F.col("run_at") >= cutoff))


def kept_records(raw: DataFrame, as_of, days: int = 30) -> DataFrame:
    """The raw records whose snapshot file retention keeps (all rows of a kept file)."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    run_at = run_time("snapshot_file")
    return raw.where(run_at.isNull() | (run_at >= cutoff))
