"""Whitening of embeddings by shifted CholeskyQR.

Centred vectors are the rows of a tall matrix. One pass over it sums up its Gram matrix, whose Cholesky
factor R turns the rows into nearly orthogonal ones; a small shift keeps the first factor well defined
however unequal the directions are. Further passes repeat this on the rows solved through the factors
so far. The product of the factors has the singular values of the whole matrix, so its singular value
decomposition, of vector length only, gives the components. Spark sums the Gram matrices; the driver
sees nothing that grows with the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import cut, map_stream, read_table
from quire.llm.vectors import matrix, whole_vector

LARGEST = 2.0 ** 40  # size up to which a scaled entry is exact in every later step
PASSES = 3
_INT64 = np.iinfo(np.int64).max


def _grid(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return matrix(batch.column("point"), width).astype(np.int64)


class Centre:
    """Number of fitted vectors and their exact sum per dimension."""

    def __init__(self, count: int, sums: list[int]):
        self.count, self.sums = count, sums

    def scaled(self, points: np.ndarray) -> np.ndarray:
        """count * point - sums, exact; as Python numbers where 64 bits do not hold them."""
        most = int(np.abs(points).max(initial=0)) * self.count + max(map(abs, self.sums), default=0)
        kind = np.int64 if most < _INT64 else object
        return points.astype(kind) * self.count - np.array(self.sums, kind)

    def rows(self, points: np.ndarray) -> np.ndarray:
        """Centred vectors: the exact difference is taken before it is rounded."""
        return self.scaled(points).astype(np.float64) / self.count

    def deviations(self, points: np.ndarray) -> list[int | None]:
        """Per vector the exact sum of squares of ``scaled``; None if it does not fit a 64-bit integer."""
        scaled = self.scaled(points)
        most = max(abs(int(scaled.max(initial=0))), abs(int(scaled.min(initial=0))))
        if most * most * max(points.shape[1], 1) > _INT64:
            scaled = scaled.astype(object)
        return [int(x) if x <= _INT64 else None for x in (scaled * scaled).sum(axis=1).tolist()]


def _gram(points: DataFrame, width: int, rows_of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all points of the outer products of ``rows_of`` them, a ``size`` by ``size`` matrix."""

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = rows_of(_grid(batch, width))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = map_stream(points, steps, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(size * size)
    for cell, value in cells.collect():
        out[cell] = value
    return out.reshape(size, size)


def _through(factors: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """The rows solved through each triangular factor in turn."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def fit_components(points: DataFrame, centre: Centre, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(components as columns, their variances, total variance), by falling variance.

    Directions in which the points do not vary have no component.
    """
    width, factors = len(centre.sums), []
    product = np.eye(width)
    for _ in range(PASSES):
        gram = _gram(points, width, lambda x: _through(factors, centre.rows(x)), width)
        shift = max(np.trace(gram), np.finfo(float).tiny) * np.finfo(float).eps
        factor = np.linalg.cholesky(gram + shift * np.eye(width)).T
        factors = [*factors, factor]
        product = factor @ product
    _, spread, axes = np.linalg.svd(product)
    varying = int((spread > spread.max(initial=0) * 1e-12).sum()) if centre.count > 1 else 0
    variances = spread ** 2 / centre.count
    kept = min(most, varying)
    return axes[:kept].T, variances[:kept], float(variances.sum())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: float = 64, offset: int = 1_000_000,
           components: int = 16) -> DataFrame:
    """Whitened coordinates of every vector on the leading principal components.

    Entries become floor(scale * entry) + offset. Mean and covariance are those of the distinct vectors,
    so copies do not weigh more. Returns one row per vector and component: ``key``, ``component`` (from
    1, by falling variance), ``n`` (distinct vectors), ``deviation`` (exact sum of squares of n * vector
    minus the sum of all; NULL if it does not fit a long), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the whitened covariance is from the identity).

    Rows whose vector is NULL, or has a NULL, NaN or infinite entry or one beyond 2**40 after scaling,
    are left out. Missing trailing entries count as zero. Rows with a NULL or repeated key stay. There
    are fewer components where the vectors vary in fewer directions, and none for a single vector.
    """
    grid = F.transform(vector, lambda x: F.floor(scale * x.cast("double")) + offset)
    points = vectors.where(whole_vector(vector)).where(
        ~F.exists(vector, lambda x: F.abs(scale * x.cast("double")) > LARGEST)).select(F.col(key), grid.alias("point"))
    width = points.agg(F.max(F.size("point"))).first()[0] or 0
    points = points.withColumn("point", F.concat("point", F.array_repeat(
        F.lit(offset).cast("long"), F.lit(width) - F.size("point"))))
    distinct = cut(points.select("point").distinct(), "distinct-vectors")
    sums = distinct.select(F.posexplode("point")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(20,0)")).alias("total"), F.count(F.lit(1)).alias("n")).collect()
    centre = Centre(max((r["n"] for r in sums), default=0), [int(r["total"]) for r in sorted(sums)])
    axes, variances, total = fit_components(distinct, centre, components)
    weights = axes / np.sqrt(variances)
    size = weights.shape[1]
    covariance = _gram(distinct, width, lambda x: centre.rows(x) @ weights, size) / max(centre.count, 1)
    error = float(np.abs(covariance - np.eye(size)).max(initial=0))

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _grid(batch, width)
            count = len(grid)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(count), size))),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), count)),
                pa.array(np.full(count * size, centre.count)),
                pa.array(centre.deviations(grid), pa.int64()).take(pa.array(np.repeat(np.arange(count), size))),
                pa.array((centre.rows(grid) @ weights).ravel()),
                pa.array(np.tile(variances / (total or 1), count)),
                pa.array(np.full(count * size, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = points.schema[key].dataType.simpleString()
    return map_stream(points, steps, f"`{key}` {kind}, component int, n long, deviation long, whitened double, "
                                     "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened coordinates of all embeddings."""
    return whiten(read_table(spark, root, "embeddings"))
