"""Learned fills against a brute-force model; sketches within their stated error."""

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from quire.operators import learning, sketches, tags
from quire.plans import jobs


def test_category_model_matches_brute_force(spark):
    # Made-up titles and categories.
    train = [(1, "red fox tale", "Nature"), (2, "fox and hound", "Nature"), (3, "murder in paris", "Noir"),
             (4, "paris nights", "Noir"), (5, "quiet garden", "Nature"), (6, "red murder", "Noir")]
    test = [(7, "red fox", None), (8, "paris garden murder", None), (9, "unknown words", None)]
    livres = spark.createDataFrame(
        [(i, t, None, None, None, None, c, None) for i, t, c in train + test],
        "id long, titre string, prix_gbp decimal(10,2), prix_eur decimal(10,2), note int, disponibilite string, "
        "categorie string, date_collecte timestamp_ntz")
    got = {r.id: r.categorie_predite for r in learning.predict_missing_category(livres, alpha=1.0).collect()}
    docs = [(set(t.split()), c) for _, t, c in train]
    vocab = {w for d, _ in docs for w in d}
    cats = sorted({c for _, c in docs})

    def brute(title):
        words = set(title.split())
        best = None
        for c in cats:
            in_c = [d for d, k in docs if k == c]
            denom = sum(len(d) for d in in_c) + len(vocab)
            s = math.log(len(in_c) / len(docs)) + sum(
                math.log((sum(1 for d in in_c if w in d) + 1) / denom) for w in words)
            if best is None or s > best[0] + 1e-12:
                best = (s, c)
        return best[1]

    assert got == {i: brute(t) for i, t, _ in test}


def test_tag_suggestions_come_from_known_tags(spark, medium):
    citations = jobs.build_citations(spark, medium)
    known = {r.tag for r in citations.select(F.explode("tags").alias("tag")).distinct().collect()}
    got = learning.suggest_quote_tags(citations).collect()
    untagged = citations.where(F.size(F.coalesce("tags", F.array())) == 0).count()
    assert len(got) == untagged
    assert all(len(r.suggested_tags) == 3 and set(r.suggested_tags) <= known for r in got)


def test_approx_top_tags_bounds(spark, medium):
    citations = jobs.build_citations(spark, medium)
    true = Counter()
    for r in citations.collect():
        for t in set(x for x in (r.tags or []) if x is not None):
            true[t] += 1
    n = citations.count()
    got = {r.tag: r.quotes_estimate for r in tags.approx_top_tags(citations, 20).collect()}
    _check_top(got, true, n)


def _check_top(got, true, n):
    assert len(got) <= 20
    kth = sorted(true.values(), reverse=True)[19]
    for t, est in got.items():
        assert true[t] <= est <= true[t] + 0.01 * n
    for t, c in true.items():
        if c > kth + 0.01 * n:
            assert t in got


def test_approx_distinct_titles_within_error(spark, medium):
    raw = spark.read.parquet(os.path.join(medium, "book_snapshots.parquet"))
    exact = {r.categorie: r.n for r in raw.groupBy("categorie").agg(F.countDistinct("titre").alias("n")).collect()}
    for r in sketches.approx_distinct_titles(raw).collect():
        truth = exact[r.categorie]
        if truth < 100:
            assert r.distinct_titles_estimate == truth
        else:
            assert abs(r.distinct_titles_estimate - truth) <= 0.05 * truth


def test_approx_quantiles_rank_error(spark, medium):
    livres = jobs.build_livres(spark, medium)
    prices = {}
    for r in livres.where(F.col("prix_eur").isNotNull()).collect():
        prices.setdefault(r.categorie, []).append(float(r.prix_eur))
    for r in sketches.approx_price_quantiles(livres).collect():
        vals = sorted(prices[r.categorie])
        assert r.priced == len(vals)
        for q, got in ((0.5, r.median_eur), (0.9, r.p90_eur)):
            target = math.ceil(q * len(vals))
            slack = max(1, 0.01 * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= slack for k in ranks)
