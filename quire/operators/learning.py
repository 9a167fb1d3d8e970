"""Naive Bayes models trained and applied with joins and aggregates.

Both models score a label ``k`` for an item with token set ``S`` (``|S| = n``) as

    log P(k) + sum over t in S of log((c(t, k) + a) / (D_k + a V))

where ``c(t, k)`` counts training items of label ``k`` holding token ``t`` and ``a`` is the
smoothing. This splits into a part that depends only on (k, n), ``log P(k) + n (log a -
log(D_k + a V))``, and a bonus ``sum (log(c(t, k) + a) - log a)`` that is non-zero only for labels
sharing a token with the item. So
only those labels are joined to each item, plus the best labels for its token count from a small
(label, n) table: no item is ever paired with every label.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import strip_text
from quire.operators.cleaning import distinct_books
from quire.operators.history import records

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def tokens(text_col) -> F.Column:
    """Distinct lower-case letter/digit words of a text."""
    c = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.array_distinct(F.filter(F.split(F.lower(c), TOKEN_SPLIT), lambda t: t != ""))


def train(items: DataFrame, label: str, alpha: float = 1.0) -> tuple[DataFrame, DataFrame, int]:
    """From (item id, tokens array, label) rows: token-label counts, label table (D_k, log prior)
    and the vocabulary size."""
    exploded = items.select("_item", label, F.explode("_tokens").alias("token"))
    pair_counts = exploded.groupBy("token", label).agg(F.count(F.lit(1)).alias("c"))
    total = items.count()
    vocab = exploded.select("token").distinct().count()
    labels = (items.groupBy(label).agg(F.count(F.lit(1)).alias("_items"))
              .join(exploded.groupBy(label).agg(F.count(F.lit(1)).alias("_tokens_in")), label, "left")
              .select(label, F.log(F.col("_items") / F.lit(total)).alias("log_prior"),
                      (F.coalesce(F.col("_tokens_in"), F.lit(0)) + F.lit(alpha * vocab)).alias("denom")))
    return pair_counts, labels, vocab


def score(targets: DataFrame, pair_counts: DataFrame, labels: DataFrame, label: str, top: int,
          alpha: float = 1.0) -> DataFrame:
    """Top ``top`` labels per target (``_item``, ``_tokens``) by score, ties by label."""
    targets = targets.withColumn("_n", F.size("_tokens"))
    bonus = (targets.select("_item", "_n", F.explode("_tokens").alias("token"))
             .join(pair_counts, "token")
             .groupBy("_item", "_n", label).agg(
                 F.sum(F.log(F.col("c") + F.lit(alpha)) - F.lit(math.log(alpha))).alias("_bonus")))
    base = F.col("log_prior") + F.col("_n") * (F.lit(math.log(alpha)) - F.log(F.col("denom")))
    with_bonus = bonus.join(labels, label).select("_item", label, (base + F.col("_bonus")).alias("score"))
    max_n = targets.agg(F.max("_n")).first()[0] or 0
    per_n = (labels.withColumn("_n", F.explode(F.sequence(F.lit(0), F.lit(max_n))))
             .select("_n", label, base.alias("score")))
    w_n = Window.partitionBy("_n").orderBy(F.col("score").desc(), F.col(label).asc())
    best_for_n = per_n.withColumn("_r", F.row_number().over(w_n)).where(F.col("_r") <= top).drop("_r")
    fallback = targets.select("_item", "_n").join(best_for_n, "_n").select("_item", label, "score")
    cand = with_bonus.unionByName(fallback).groupBy("_item", label).agg(F.max("score").alias("score"))
    w = Window.partitionBy("_item").orderBy(F.col("score").desc(), F.col(label).asc())
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


def predict_missing_category(livres: DataFrame, raw_books: DataFrame | None = None,
                             alpha: float = 10.0) -> DataFrame:
    """Books of ``livres`` with a NULL category, with a predicted category and how it was found.

    When other raw records of the same exact title carry a category, the most frequent one is
    used ('same_title'); otherwise a Naive Bayes model over title words, trained on the books
    whose category is known, decides ('title_words'). Strong smoothing (``alpha`` = 10) did best
    on held-out books: title words carry little category signal, so the prior should weigh most.
    """
    targets = livres.where(F.col("categorie").isNull()).select("id", "titre")
    known = livres.where(F.col("categorie").isNotNull())
    items = known.select(F.col("id").alias("_item"), tokens("titre").alias("_tokens"), "categorie")
    pair_counts, labels, _ = train(items, "categorie", alpha)
    to_score = targets.select(F.col("id").alias("_item"), tokens(F.coalesce("titre", F.lit(""))).alias("_tokens"))
    model = (score(to_score, pair_counts, labels, "categorie", 1, alpha)
             .select(F.col("_item").alias("id"), F.col("categorie").alias("_model")))
    out = targets.join(model, "id", "left")
    if raw_books is not None:
        votes = (raw_books.where(F.col("titre").isNotNull() & F.col("categorie").isNotNull())
                 .dropDuplicates(["snapshot_file", "pos"])
                 .groupBy("titre", "categorie").agg(F.count(F.lit(1)).alias("_v")))
        w = Window.partitionBy("titre").orderBy(F.col("_v").desc(), F.col("categorie").asc())
        votes = votes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
            "titre", F.col("categorie").alias("_vote"))
        out = out.join(votes, "titre", "left")
    else:
        out = out.withColumn("_vote", F.lit(None).cast("string"))
    return out.select("id", "titre", F.coalesce("_vote", "_model").alias("categorie_predite"),
                      F.when(F.col("_vote").isNotNull(), F.lit("same_title"))
                      .when(F.col("_model").isNotNull(), F.lit("title_words")).alias("method"))


def category_fill_accuracy(raw_books: DataFrame, alpha: float = 10.0) -> DataFrame:
    """How well each way to fill a missing category does on books whose category is known but hidden.

    About a quarter of the titles, picked by their hash, are held out. For them, 'title_vote' takes the
    commonest category of the title's other records, 'majority' that of the other books, and
    'title_model' asks a Naive Bayes model of title words trained on those. One row per method and
    category of a held-out book: how many there are, how often the method gave the category, how
    often rightly, and the shares of both (precision is NULL for a category never given).
    """
    label = strip_text("categorie").alias("label")
    books = distinct_books(raw_books, ("categorie",)).where("titre is not null and categorie is not null").select(
        "titre", label, F.sha2("titre", 256).rlike("^[0-3]").alias("held")).checkpoint()
    held, seen = books.where("held").select("titre", "label"), books.where("not held").select("titre", "label")

    counts = records(raw_books, "titre", "categorie").where("categorie is not null").select("titre", label).groupBy(
        "titre", F.col("label").alias("given")).agg(F.count(F.lit(1)).alias("n"))
    others = held.join(counts, "titre").withColumn("n", F.col("n") - (F.col("given") == F.col("label")).cast("int")).where("n > 0")
    vote = others.groupBy("titre").agg(F.min_by("given", F.struct(-F.col("n"), "given")).alias("given"))
    commonest = seen.groupBy("label").count().agg(F.min_by("label", F.struct(-F.col("count"), "label"))).first()[0]
    pair_counts, labels, _ = train(seen.select(F.col("titre").alias("_item"), tokens("titre").alias("_tokens"), "label"), "label", alpha)
    model = score(held.select(F.col("titre").alias("_item"), tokens("titre").alias("_tokens")), pair_counts, labels, "label", 1, alpha)

    def answers(method: str, given: DataFrame) -> DataFrame:
        return held.join(given, "titre", "left").select(F.lit(method).alias("method"), "label", "given")

    tried = answers("title_vote", vote).union(
        answers("title_model", model.select(F.col("_item").alias("titre"), F.col("label").alias("given")))).union(
        held.select(F.lit("majority"), "label", F.lit(commonest))).checkpoint()
    truth = tried.groupBy("method", "label").agg(
        F.count(F.lit(1)).alias("held_out"), F.count_if(F.col("given") == F.col("label")).alias("correct"))
    given = tried.groupBy("method", F.col("given").alias("label")).agg(F.count(F.lit(1)).alias("times"))
    return truth.join(given, ["method", "label"], "left").select(
        "method", F.col("label").alias("categorie"), "held_out", F.coalesce("times", F.lit(0)).cast("bigint").alias("predicted"),
        "correct", (F.col("correct") / F.col("held_out")).alias("accuracy"), (F.col("correct") / F.col("times")).alias("precision"))


def quote_features(citations: DataFrame) -> F.Column:
    """Words of the quote plus one token naming its author."""
    author = F.when(F.col("auteur").isNotNull(), F.array(F.concat(F.lit("@author:"), F.col("auteur"))))
    return F.array_distinct(F.concat(tokens(F.coalesce("texte", F.lit(""))),
                                     F.coalesce(author, F.array().cast("array<string>"))))


def suggest_quote_tags(citations: DataFrame, k: int = 3, alpha: float = 10.0) -> DataFrame:
    """For quotes without tags, the ``k`` tags a Naive Bayes model over their words and author
    ranks highest, trained on the tagged quotes (one training item per quote and tag)."""
    tagged = citations.where(F.size(F.coalesce("tags", F.array())) > 0)
    items = tagged.select(F.col("id").alias("_item"), quote_features(citations).alias("_tokens"),
                          F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag"))
    pair_counts, labels, _ = train(items, "tag", alpha)
    untagged = citations.where(F.size(F.coalesce("tags", F.array())) == 0)
    ranked = score(untagged.select(F.col("id").alias("_item"), quote_features(citations).alias("_tokens")),
                   pair_counts, labels, "tag", k, alpha)
    lists = ranked.groupBy("_item").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "tag"))), lambda s: s["tag"]).alias("suggested_tags"))
    return (untagged.select("id", "auteur", "texte")
            .join(lists.withColumnRenamed("_item", "id"), "id", "left")
            .select("id", "auteur", "texte", "suggested_tags"))
