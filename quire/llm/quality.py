"""Text quality from random-indexing word vectors and a small calibrated network.

Random indexing (Kanerva, Sahlgren) gives every word a sparse random index vector; a word's own vector
is the sum of its neighbours' index vectors over the whole corpus. Words share a fixed number of hash
buckets, so the table has a fixed size and its parts add up across tasks. A document is the mean and
spread of its words' vectors; a two-layer network scores it, and a temperature fitted on rows the
network has not seen makes the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import labelled_sample, map_batches, read_table, text_bytes
from quire.llm.words import blocks, token_hashes
from quire.session import ship_package

BUCKETS, WIDTH, NONZERO, REACH = 1 << 13, 32, 2, 2
ACCEPT_AT = 0.3
_random = np.random.default_rng(11)
_DIMS = _random.integers(0, WIDTH, (BUCKETS, NONZERO))
_SIGNS = _random.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def _buckets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    hashes, at = token_hashes(texts)
    return (hashes >> np.uint64(64 - 13)).astype(np.int64), at


def _neighbour_sums(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts, total = text_bytes(batch, "text"), np.zeros(BUCKETS * WIDTH)
    for a, b in blocks(texts):
        words, at = _buckets(texts[a:b])
        owner = np.repeat(np.arange(b - a), np.diff(at))
        for step in range(1, REACH + 1):
            same = np.flatnonzero(owner[step:] == owner[:-step])
            left, right = words[same], words[same + step]
            for i in range(NONZERO):
                total += np.bincount(left * WIDTH + _DIMS[right, i], _SIGNS[right, i], len(total))
                total += np.bincount(right * WIDTH + _DIMS[left, i], _SIGNS[left, i], len(total))
    table = total.reshape(BUCKETS, WIDTH).astype(np.int64)
    seen = np.flatnonzero(table.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *[pa.array(table[seen, i]) for i in range(WIDTH)]],
                                     ["bucket", *[f"v{i}" for i in range(WIDTH)]])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word buckets, from every text of ``docs``."""
    names = [f"v{i}" for i in range(WIDTH)]
    sums = map_batches(docs.select("text"), _neighbour_sums, "bucket long, " + ", ".join(f"{n} long" for n in names), rows=100_000)
    table = sums.groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    vectors[table.bucket.to_numpy(int)] = table[names].to_numpy(float)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """Per text: mean and standard deviation of its word vectors, and of neighbours' likeness; zeros if empty."""
    out = np.zeros((len(texts), 2 * WIDTH + 2), np.float32)
    for a, b in blocks(texts):
        words, at = _buckets(texts[a:b])
        full = np.flatnonzero(np.diff(at))
        if not len(full):
            continue
        rows, n = vectors[words], np.diff(at)[full][:, None]
        mean = np.add.reduceat(rows, at[full]) / n
        spread = np.sqrt(np.maximum(np.add.reduceat(rows * rows, at[full]) / n - mean * mean, 0))
        like = np.concatenate(((rows[1:] * rows[:-1]).sum(axis=1), [0.0]))[:, None]
        near = np.add.reduceat(like, at[full]) / n
        out[a + full] = np.hstack([mean, spread, near, np.log1p(n) / 10])
    return out


@dataclass
class QualityModel:
    """Word vectors, network weights and temperature."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    centre: np.ndarray
    scale: np.ndarray
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def train(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, share: float, hidden: int = 24, epochs: int = 60) -> QualityModel:
    """Fit network and temperature on pooled texts; ``share`` is class 1's share among all labelled rows.

    Every fifth row is kept back for the temperature. Without rows of both classes the score is ``share``.
    """
    rng = np.random.default_rng(5)
    size = x.shape[1]
    layers = [rng.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden), np.zeros(hidden),
              np.array(np.log(max(share, 1e-3) / max(1 - share, 1e-3)))]
    model = QualityModel(vectors, layers, np.zeros(size), np.ones(size))
    if len(set(y.tolist())) < 2:
        return model
    model.centre, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    order = rng.permutation(len(x))
    back, rows = order[::5], np.setdiff1d(order, order[::5])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(rows), max(1, len(rows) // 256)):
            step += 1
            z = (x[part] - model.centre) / model.scale
            h = np.tanh(z @ layers[0] + layers[1])
            slope = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -30, 30))) - y[part]) * weight[part] / len(part)
            inner = np.outer(slope, layers[2]) * (1 - h * h)
            for i, grad in enumerate((z.T @ inner, inner.sum(0), h.T @ slope, slope.sum())):
                m, v = moments[i]
                m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
                moments[i] = (m, v)
                layers[i] = layers[i] - 3e-3 * ((m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8) + 1e-3 * layers[i])
    logits = model.logits(x[back])
    temperatures = np.geomspace(0.25, 8, 60)
    losses = [(weight[back] * np.logaddexp(0, np.where(y[back] == 1, -1, 1) * logits / t)).mean() for t in temperatures]
    model.temperature = float(temperatures[int(np.argmin(losses))])
    return model


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = 10_000) -> QualityModel:
    """Word vectors from all documents; network from at most ``per_class`` training rows of each class."""
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    usable = labels.where(F.col("quality").isin(0, 1) & ~_held_out())
    share = usable.agg(F.avg("quality")).first()[0]

    def pooled(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = pool(text_bytes(batch, "text"), shared.value)
        yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float32())), batch.column("label")], ["x", "label"])

    sample = map_batches(labelled_sample(docs, labels, "quality", ~_held_out(), per_class), pooled,
                         "x array<float>, label int").toPandas()
    x = np.stack(sample.x.to_list()).astype(float) if len(sample) else np.zeros((0, 2 * WIDTH + 2))
    return train(vectors, x, sample.label.to_numpy(float), 0.5 if share is None else float(share))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "quality_score") -> DataFrame:
    """Add ``out``, the probability of good quality, 0 to 1. Every row stays; NULL counts as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        return pd.Series(model.probabilities(pool([t.encode() if t else None for t in texts], model.vectors)))

    return docs.withColumn(out, score(F.col(text)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: (doc_id, held_out, score, predicted)."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_on_labels(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
                         F.col("quality_score").alias("score"), (F.col("quality_score") >= ACCEPT_AT).cast("int").alias("predicted"))
