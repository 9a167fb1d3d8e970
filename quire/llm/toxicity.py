"""Toxic passages by maximum-scoring segments over token log-odds.

Each word carries a log-odds score between toxic and clean documents, smoothed by a Dirichlet prior
taken from the pooled counts (Monroe, Colaresi and Quinn 2008). A linear-time scan (Ruzzo and Tompa
1999) finds all maximal-scoring word segments of a document. Extreme-value statistics (Karlin and
Altschul 1990) say how surprising a segment is in a clean text of that length; the excess of all
significant segments is calibrated to a probability by logistic regression.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.tables import labelled_sample, map_batches, read_table

WORD = re.compile(r"[^\W\d_]+")
STEMS = (6, 5, 4)  # lengths of word beginnings that stand in for a word without a score of its own
REJECT_AT = 0.3
RESULT = "score double, evidence double, passages array<struct<start:int,end:int,evidence:double>>"


def features(text: str) -> set[str]:
    """A text's distinct lower-case words, and their beginnings marked by ``^``."""
    words = set(WORD.findall(text.lower()))
    return words | {"^" + w[:n] for w in words for n in STEMS if len(w) >= n}


@dataclass
class ToxicityModel:
    """Word scores, the cost of an unscored word, extreme-value scale, and logistic calibration."""

    weights: dict[str, float]
    gap: float
    scale: float
    slope: float = 1.0
    offset: float = 0.0
    log_rate: float = -math.inf  # of chance segments per word of clean text, before their scores count

    def word_score(self, word: str) -> float:
        found = self.weights.get(word)
        for n in STEMS:
            if found is None and len(word) >= n:
                found = self.weights.get("^" + word[:n])
        return -self.gap if found is None else found - self.gap

    def probability(self, evidence: float) -> float:
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.offset))))


class _WordScores(dict):
    """Scores of the words met so far; emptied when it grows large."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > 200_000:
            self.clear()
        score = self[word] = self.model.word_score(word)
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of a score sequence, in order, in linear time.

    A stack holds candidate segments with the running sums before and after them. A new positive
    score merges with the nearest earlier candidate that starts lower, as long as it ends higher.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    stack: list[list] = []  # start, end, sum before, sum after, index of the nearest candidate starting lower
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, float(total[i]), float(total[i + 1])
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= low:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= high:
                stack.append([start, i + 1, low, high, j])
                break
            start, low = stack[j][0], stack[j][2]
            del stack[j:]
    return [(s[0], s[1], s[3] - s[2]) for s in stack]


def significant_passages(text: str, scores: _WordScores, model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """(summed evidence, passages (start, end, evidence) in code points) of a text.

    A segment of score S in n words is expected rate * n * exp(-scale * S) times by chance; it counts
    if that is below 1, with the negative logarithm as its evidence.
    """
    lowered = text.lower()
    words = WORD.findall(lowered)
    if not words:
        return 0.0, []
    values = np.fromiter(map(scores.__getitem__, words), np.float64, len(words))
    if not (values > 0).any():
        return 0.0, []
    chance = max(0.0, math.log(len(words)) + model.log_rate)
    found = [(a, b, model.scale * s - chance) for a, b, s in maximal_segments(values) if model.scale * s > chance]
    if not found:
        return 0.0, []
    # Lower-casing can lengthen a few characters; positions then come from the text itself.
    at = [m.span() for m in WORD.finditer(lowered if len(lowered) == len(text) else text)]
    spans = [(at[min(a, len(at) - 1)][0], at[min(b, len(at)) - 1][1], s) for a, b, s in found]
    return sum(s for *_, s in found), spans


def _count_features(batch: pa.RecordBatch):
    counts = (Counter(), Counter())
    rows = [0, 0]
    for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
        counts[label].update(features(text))
        rows[label] += 1
    names = [""] + list(counts[0].keys() | counts[1].keys())  # the empty name counts documents
    yield pa.RecordBatch.from_pydict({
        "feature": pa.array(names, pa.string()),
        "clean": pa.array([rows[0]] + [counts[0][n] for n in names[1:]], pa.int64()),
        "toxic": pa.array([rows[1]] + [counts[1][n] for n in names[1:]], pa.int64())})


def fit(sample: DataFrame, prior: float = 10.0, least_z: float = 3.0, max_features: int = 100_000,
        gap: float = 0.5, share: float | None = None) -> ToxicityModel:
    """Learn from rows (text, label), a sample of bounded size.

    ``share`` is the toxic share among all labelled rows, where the sample's own differs from it.
    Scores are probabilities at that share, so they do not depend on how many rows were sampled.

    Counts are documents that use a feature. Features whose log-odds exceed ``least_z`` standard
    errors towards toxic get a score; ``max_features`` bounds the model. Without rows of both
    classes no word has a score, and every document gets the share of toxic rows (0.5 / 1 smoothed).
    """
    counts = map_batches(sample, _count_features, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    top = counts.where("toxic >= 3 or feature = ''").orderBy(
        (F.col("feature") != "").asc(), (F.col("toxic") / (F.col("clean") + 1)).desc(), "feature").limit(max_features)
    table = top.toPandas()
    whole = table[table.feature == ""]
    clean, toxic = (int(whole.clean.sum()), int(whole.toxic.sum())) if len(whole) else (0, 0)
    weights: dict[str, float] = {}
    if clean and toxic:
        t = table[table.feature != ""]

        def log_odds(prior: float):
            share = prior * (t.clean + t.toxic) / (clean + toxic)
            ratio = [np.log((n + share) / (size + prior - n - share).clip(lower=0.5))
                     for n, size in ((t.toxic, toxic), (t.clean, clean))]
            return ratio[0] - ratio[1], np.sqrt(1 / (t.toxic + share) + 1 / (t.clean + share))

        # A prior worth a tenth of the rows decides which words count; a weak one leaves them their full score.
        firm, error = log_odds(0.1 * (clean + toxic))
        keep = firm / error >= least_z
        weights = dict(zip(t.feature[keep], log_odds(prior)[0][keep].astype(float)))
    model = ToxicityModel(weights, gap, 1.0)
    share = toxic / max(toxic + clean, 1) if share is None else share
    rate = (share * (toxic + clean) + 0.5) / (toxic + clean + 1)
    model.offset = math.log(rate / (1 - rate))
    if weights:
        # With a rate of zero all positive segments pass; those of clean rows give the true rate.
        by_chance = score_toxicity(sample.where("label = 0"), model).agg(
            F.sum(F.size("toxicity.passages")), F.sum(F.size(F.split("text", r"\s+")))).first()
        model.log_rate = math.log((by_chance[0] + 1) / (by_chance[1] + 1)) + max(min(weights.values()) - gap, 0.0)
        evidence = score_toxicity(sample, model).select(F.col("toxicity.evidence").alias("x"), "label").toPandas()
        model.slope, model.offset = _logistic(evidence.x.to_numpy(), evidence.label.to_numpy(float), share)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, share: float, ridge: float = 0.1) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression by Newton's method, lightly regularised.

    Rows are weighted so that class 1 has the given ``share``.
    """
    x = np.minimum(x, 50.0)
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    design, w = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        grad = design.T @ (weight * (p - y)) + ridge * w
        hess = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hess, grad)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 0.0), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add column ``out``: struct(score 0-1, evidence, passages). Every row of ``docs`` stays.

    NULL and empty texts have no passages and the score of no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(out) if out != text else docs
    passages = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.float64()), ("passages", passages)])

    def step(batch: pa.RecordBatch):
        model = shared.value
        if not hasattr(model, "known"):  # one table of word scores per worker and model
            model.known = _WordScores(model)
        rows = []
        for body in batch.column(text).to_pylist():
            evidence, spans = significant_passages(body or "", model.known, model)
            rows.append({"score": model.probability(min(evidence, 50.0)), "evidence": evidence,
                         "passages": [{"start": a, "end": b, "evidence": s} for a, b, s in spans]})
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, out])

    schema = T.StructType([*docs.schema, T.StructField(out, T.StructType.fromDDL(RESULT))])
    return map_batches(docs, step, schema)


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = 20_000) -> ToxicityModel:
    """Model from the training fold (crc32 of the id, modulo 4, is not 2) of a labelled corpus."""
    share = (labels.where(F.col("toxic").isin(0, 1) & ~_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .agg(F.avg("toxic")).first()[0])
    return fit(labelled_sample(docs, labels, "toxic", ~_held_out(), per_class), share=share)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: (doc_id, held_out, score, predicted, passages)."""
    docs = read_table(spark, root, "documents")
    model = fit_on_labels(docs, read_table(spark, root, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= REJECT_AT).cast("int").alias("predicted"),
        F.col("toxicity.passages").alias("passages"))
