"""Partner rows from CSV files with a header line; postal codes stay text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.schemas import PARTNER


def read_partner_csv(spark: SparkSession, path: str) -> DataFrame:
    """One row per data record: source_file (name without '.csv'), row_no (header is 1) and the
    partner columns typed as in the workbooks. Empty fields read as NULL.

    Quoted fields may hold newlines, so each file is parsed whole by one task; partner files are
    workbook exports of bounded size.
    """
    rows = (spark.read.schema(PARTNER).option("header", "true").option("multiLine", "true")
            .option("escape", '"').option("dateFormat", "yyyy-MM-dd").option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true").csv(path)
            .withColumn("_file", F.col("_metadata.file_name"))
            .withColumn("_mid", F.monotonically_increasing_id()))
    w = Window.partitionBy("_file").orderBy("_mid")
    return rows.select(F.regexp_replace("_file", r"\.csv$", "").alias("source_file"),
                       (F.row_number().over(w) + 1).cast("int").alias("row_no"), *PARTNER.fieldNames())
