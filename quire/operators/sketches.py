"""Aggregates within a stated error: distinct titles and price quantiles per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_titles(raw: DataFrame) -> DataFrame:
    """Per category: record count and number of distinct titles, both exact.

    Records are first counted per (category, title), which combines before the shuffle, so a large
    category is spread over many tasks and any number of titles is counted the same way.
    """
    titles = raw.groupBy("categorie", "titre").agg(F.count(F.lit(1)).alias("n"))
    return titles.groupBy("categorie").agg(
        F.sum("n").alias("records"), F.count("titre").cast("double").alias("distinct_titles_estimate"))


def approx_price_quantiles(livres: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category with a price: exact priced count, approximate median and 90th percentile.

    ``percentile_approx`` returns a value whose rank is within priced / accuracy of the target
    rank ceil(q x priced); the summary is merged from partial aggregates.
    """
    q = F.percentile_approx(F.col("prix_eur").cast("double"), [0.5, 0.9], accuracy)
    return (livres.where(F.col("prix_eur").isNotNull()).groupBy("categorie")
            .agg(F.count(F.lit(1)).alias("priced"), q.alias("_q"))
            .select("categorie", "priced", F.col("_q")[0].alias("median_eur"), F.col("_q")[1].alias("p90_eur")))
