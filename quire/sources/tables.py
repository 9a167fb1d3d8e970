"""Reading the stored input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("book_snapshots", "quote_snapshots", "crawled_pages", "partner_rows", "geocoder_responses",
                "image_fetches", "privacy_requests")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``<root>/<name>.parquet`` if present, else ``<root>/<name>``."""
    direct = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(direct):
        return direct
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
