"""Export of the numbered reports as CSV folders, with a manifest of outcomes."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = T.StructType([
    T.StructField("report_no", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
])


# Quotes are doubled, as CSV readers expect, and surrounding spaces belong to the value.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays and structs become JSON text, since CSV holds only flat values."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_reports(spark: SparkSession, reports: Sequence[tuple[int, str, Callable[[], DataFrame]]],
                   folder: str, parallel: int = 3) -> DataFrame:
    """Write each report to ``folder/requete_<n>`` (CSV with header, rows in the report's order).

    Reports are independent, so up to ``parallel`` of them are submitted at once (Spark runs jobs
    from several threads side by side). A failing report is recorded with its message and does
    not stop the others. Row counts are read back from the written files; only the manifest
    reaches the driver.
    """
    from concurrent.futures import ThreadPoolExecutor

    def run(job):
        number, title, build = job
        path = os.path.join(folder, f"requete_{number}")
        try:
            csv_ready(build()).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
            count = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path).count()
            return (number, title, count, None)
        except Exception as exc:  # a failed report is reported, the rest still run
            return (number, title, None, f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(run, reports))
    return spark.createDataFrame(sorted(rows, key=lambda r: r[0]), MANIFEST)
