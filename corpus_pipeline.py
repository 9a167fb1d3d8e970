"""Cleans a document corpus and turns it into tokens, stage by stage.

Each stage takes (spark, docs, data folder) and returns the documents it keeps, with their columns;
the last one returns their tokens. ``run`` stores every stage's result before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import bpe, decontamination, exact_copies, near_duplicates, toxicity
from quire.llm.tables import cut, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.fit_on_labels(docs, read_table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model, out="_toxicity").where(
        F.col("_toxicity.score") < toxicity.REJECT_AT).drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id.

    Rows are told apart by a number stored with them, so an id may occur on several rows.
    """
    rows = cut(docs.withColumn("_number", F.monotonically_increasing_id()), "numbered")
    marks = exact_copies.mark_copies(rows.select(F.struct("doc_id", "_number").alias("_id"), "text"), "_id")
    return rows.join(marks.where("not kept").select("_id._number"), "_number", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    An id may occur with several texts; each is a document of its own.
    """
    rows = docs.withColumn("_id", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    groups = near_duplicates.link_near_duplicates(rows.select("_id", "text"), "_id")
    return rows.join(groups.where("_id <> component_id").select("_id"), "_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    marked = decontamination.find_benchmark_passages(docs, read_table(spark, root, "benchmark"), out="_leaks")
    return marked.where(F.size("_leaks") == 0).drop("_leaks")


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document and whether they decode to its text: (doc_id, n_tokens, token_ids, intact)."""
    ranks = bpe.load_ranks(bpe.default_vocabulary())
    return bpe.round_trip(docs.select("doc_id", "text"), ranks).select(
        "doc_id", F.floor(F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "intact")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = cut(stage(spark, docs, root), name)
    return docs
