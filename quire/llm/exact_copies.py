"""Exact copies by content-defined chunk recipes, in DataFrame functions only.

A text is cut into chunks where its content says so, so equal passages give equal chunks wherever
they stand. Each chunk gets an identifier; one table of distinct chunks verifies that an identifier
stands for one content. A document is then its recipe, the ordered list of chunk identifiers, and
documents are equal when their recipes are. Chunk contents move once; after that only recipes move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import cut, read_table

# A chunk of 512 to 4,096 characters ends at the first sentence or line end, or at the upper limit.
CHUNK = r"(?s).{512,4096}?(?<=[.!?\n])|.{1,4096}"


def chunks(text: Column) -> Column:
    """Content-defined chunks of a text, in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def recipes(docs: DataFrame, ids: list[str], text: str = "text") -> DataFrame:
    """Per row: ``ids``, ``recipe`` (verified chunk identifiers) and ``text_sha256``, stored for reuse.

    A chunk's identifier is its 64-bit hash. Where two contents share a hash, the chunk's own text is
    appended to its identifier, so equal recipes always mean equal texts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    parts = docs.select(F.explode(chunks(body)).alias("chunk")).select(F.xxhash64("chunk").alias("id"), "chunk")
    shared = (parts.groupBy("id", "chunk").agg(F.count(F.lit(1)).alias("n")).groupBy("id")
              .agg(F.count(F.lit(1)).alias("contents")).where("contents > 1"))
    ambiguous = cut(shared.select("id"), "ambiguous-chunks")
    rows = docs.select(*ids, body.alias("_body"))
    plain = F.transform(chunks(F.col("_body")), lambda c: F.hex(F.xxhash64(c)))
    recipe = plain
    if not ambiguous.isEmpty():
        # Hash collisions are a matter of luck (1 in 2**64 per pair), so their list is short.
        rows = rows.crossJoin(F.broadcast(ambiguous.agg(F.collect_set(F.hex("id")).alias("_twice"))))
        recipe = F.transform(chunks(F.col("_body")), lambda c: F.when(
            F.array_contains("_twice", F.hex(F.xxhash64(c))), F.concat(F.hex(F.xxhash64(c)), c)).otherwise(
            F.hex(F.xxhash64(c))))
    return cut(rows.select(*ids, F.array_join(recipe, " ").alias("recipe"), F.sha2("_body", 256).alias("text_sha256"),
                           F.monotonically_increasing_id().alias("_row")), "recipes")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts (NULL counts as empty) the one with the largest ``key`` stays; among
    repeated rows of that key exactly one does. A NULL key is smaller than any other.
    """
    known = recipes(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), ["_key"], "_text")
    groups = cut(known.groupBy("recipe").agg(
        F.max(F.struct("_key", "_row")).alias("_best"), F.count(F.lit(1)).alias("_size")).where("_size > 1"),
        "copy-groups")
    best = F.coalesce("_best", F.struct("_key", "_row"))
    return known.join(groups, "recipe", "left").select(
        F.col("_key").alias(key), best["_key"].alias("keep_id"), F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (best["_row"] == F.col("_row")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents, one row per document."""
    return mark_copies(read_table(spark, root, "documents"))
