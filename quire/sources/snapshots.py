"""Raw snapshot files: a JSON array written one object per line, each line ending in a comma
(the last one too, in older files), a blank line and ']'.

Snapshots saved by :mod:`quire.sinks.raw` are folders of part files instead, one object per line. The
parts of such a folder are one snapshot: they share the folder's name and follow each other in the
order of their part numbers, which is the order the records were saved in.

Files are read as text so Spark can split large files across tasks. An object's position in its
snapshot is its rank among the object lines: ranked within each file block by scan order, plus the
object count of the blocks before it. No task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.schemas import RAW_BOOK

# Path of a part file of a saved snapshot: the snapshot's folder, its name, the part's number and its file's.
_PART = r"^(.*/([a-z]+_[0-9]{8}_[0-9]{6}))/part-([0-9]+)(?:.*-c([0-9]+))?[^/]*$"


def read_raw_snapshots(spark: SparkSession, path: str, schema: T.StructType = RAW_BOOK) -> DataFrame:
    """One row per object of every snapshot under ``path`` (a folder or glob):
    ``snapshot_file`` (file name), ``pos`` (0-based order in the snapshot) and the schema's fields.

    Both file forms (with or without a comma after the last object) read alike; an empty array
    adds nothing and no all-NULL row appears.
    """
    path_of = F.col("_metadata.file_path")
    folder, name, part, file = (F.nullif(F.regexp_extract(path_of, _PART, i), F.lit("")) for i in range(1, 5))
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select("value",
                     F.coalesce(folder, path_of).alias("_run"),
                     F.coalesce(F.concat(name, F.lit(".json")), F.col("_metadata.file_name")).alias("snapshot_file"),
                     F.struct(part.cast("long").alias("part"), file.cast("long").alias("file"),
                              F.col("_metadata.file_block_start").alias("start")).alias("_block"),
                     F.monotonically_increasing_id().alias("_mid")))
    objects = lines.where(F.ltrim("value").startswith("{"))
    in_block = Window.partitionBy("_run", "_block").orderBy("_mid")
    ranked = objects.withColumn("_r", F.row_number().over(in_block))
    blocks = ranked.groupBy("_run", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_run").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = ranked.join(offsets, (ranked["_run"] == offsets["_run"]) & ranked["_block"].eqNullSafe(offsets["_block"]))
    body = F.regexp_replace(F.col("value"), r",\s*$", "")
    parsed = F.from_json(body, schema)
    return joined.select("snapshot_file", (F.col("_offset") + F.col("_r") - 1).cast("int").alias("pos"),
                         parsed.alias("_o")).select("snapshot_file", "pos", "_o.*")


def union_snapshots(frames) -> DataFrame:
    """Concatenate snapshot frames in list order, duplicates kept; fields match by name and missing
    ones become NULL. A ``snapshot_index`` column records each row's frame."""
    out = None
    for i, df in enumerate(frames):
        df = df.withColumn("snapshot_index", F.lit(i))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
