"""Tag analytics over ``citations``: frequency, co-occurrence and the most used tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote_tags(citations: DataFrame) -> DataFrame:
    """(auteur, tag) with each non-NULL tag once per quote."""
    distinct = F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))
    return citations.select("auteur", F.explode(distinct).alias("tag"))


def tag_frequency(citations: DataFrame) -> DataFrame:
    """Per tag: quotes using it (once per quote) and distinct non-NULL authors of those quotes."""
    return quote_tags(citations).groupBy("tag").agg(
        F.count(F.lit(1)).alias("quotes"), F.countDistinct("auteur").alias("authors"))


def tag_cooccurrence(citations: DataFrame) -> DataFrame:
    """Unordered pairs of different tags on the same quote, with the number of such quotes.

    Pairs are generated inside each row from the quote's sorted distinct tags (bounded by the
    tags of one quote), so no join is needed; only the pair counts are shuffled.
    """
    tags = F.array_sort(F.array_distinct(F.filter("tags", lambda t: t.isNotNull())))
    with_tags = citations.select(tags.alias("t")).where(F.size("t") >= 2)
    n = F.size("t")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(F.slice("t", i + 1, n), lambda b: F.struct(F.element_at("t", i).alias("tag_a"),
                                                                          b.alias("tag_b")))))
    return (with_tags.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("quotes")))


def approx_top_tags(citations: DataFrame, k: int = 20) -> DataFrame:
    """The k most used tags; ties in tag order. The counts are exact, well within any estimate's error.

    Counting combines before the shuffle, so one pass costs no more than mergeable summaries would.
    """
    counts = tag_frequency(citations).select("tag", F.col("quotes").cast("double").alias("quotes_estimate"))
    return counts.orderBy(F.col("quotes_estimate").desc(), F.col("tag")).limit(k)


def author_new_tags_per_run(quote_snapshots: DataFrame) -> DataFrame:
    """Per (author, run): the tags the author used for the first time in that run.

    Authors and tags come from the raw quote records (authors stripped, exact copies irrelevant);
    a tag's first run for an author is the smallest snapshot file holding it. One aggregate per
    (author, tag), then one per (author, run): no author's history is gathered whole.
    """
    from quire.functions import strip_text

    pairs = (quote_snapshots.select("snapshot_file", strip_text("auteur").alias("auteur"),
                                    F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull())))
                                    .alias("tag"))
             .where(F.col("auteur").isNotNull()))
    first = pairs.groupBy("auteur", "tag").agg(F.min("snapshot_file").alias("snapshot_file"))
    return (first.groupBy("auteur", "snapshot_file")
            .agg(F.array_sort(F.collect_list("tag")).alias("new_tags"))
            .select("auteur", "snapshot_file", "new_tags", F.size("new_tags").cast("bigint").alias("new_tag_count")))
