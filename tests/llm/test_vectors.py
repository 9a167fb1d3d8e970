"""Hard negatives and whitening against plain numpy versions, and odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm.hard_negatives import fields, inner_products, mine_hard_negatives
from quire.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, score string"  # the last column only clashes in name


def _table(spark, vectors, labels=None):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], None if labels is None else labels[i], "kept")
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def _expected_negatives(vectors, labels, every):
    """Score every pair and apply the definition row by row."""
    grid = [[int(np.floor(256 * float(np.float32(x)))) for x in v] for v in vectors]
    score = lambda a, b: sum(x * y for x, y in zip(grid[a], grid[b]))
    out = []
    for a in range(0, len(grid), every):
        order = sorted((b for b in range(len(grid)) if b != a), key=lambda b: (-score(a, b), b))
        for p in [b for b in order if labels[b] == labels[a]][:5]:
            top = score(a, p)
            fit = [b for b in order if labels[b] != labels[a] and 50 * top <= 100 * score(a, b) <= 95 * top]
            out += [(a, p, k + 1, b, top, score(a, b)) for k, b in enumerate(fit[:3])]
    return sorted(out)


@pytest.mark.parametrize("size", [1, 1000, 2 ** 20])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-size, size, (n, 33), endpoint=True) for n in (7, 50))
    assert (inner_products(a.astype(float), b.astype(float)) == a @ b.T).all()


def test_fields_stay_apart():
    assert fields(69_696) == 3 and fields(1 << 30) == 1 and fields(1 << 60) == 0


@pytest.mark.parametrize("scale", [0.2, 3000.0])
def test_hard_negatives_equal_all_pairs(spark, scale):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(3, 8))
    vectors = scale * (centres[rng.integers(0, 3, 240)] + rng.normal(size=(240, 8)) / 2)
    vectors[100:140] = vectors[0]  # ties and repeated vectors
    labels = rng.integers(0, 4, 240).tolist()
    got = mine_hard_negatives(_table(spark, vectors, labels), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _expected_negatives(vectors, labels, 10)


def test_hard_negatives_of_odd_vectors(spark):
    vectors = [[1, 0], [1, 0.1], [0.8, 0.1], None, [1, float("nan")], [float("inf"), 1], [1, None], [], [0.7], [1, 0]]
    labels = [1, 1, 2, 2, 2, 2, 2, 2, 2, None]
    got = mine_hard_negatives(_table(spark, vectors, labels), F.col("vec_id") == 0)
    assert [(r["positive_id"], r["rank"], r["negative_id"]) for r in got.orderBy("rank").collect()] == [(1, 1, 2), (1, 2, 8)]
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") == 0).count() == 0


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(300, 6)) @ np.diag([9, 5, 3, 1, 0.5, 0.1])
    vectors[50:90] = vectors[0]  # copies do not weigh more
    got = whiten(_table(spark, vectors), components=4).toPandas().sort_values(["vec_id", "component"])
    grid = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(grid, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = (n * fit - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = (n * grid - total) / n @ axes[:, :4] / np.sqrt(values[:4])
    whitened = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(whitened * np.sign((whitened * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got["explained"][:4], values[:4] / values.sum(), rtol=1e-9)
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    assert got["deviation"].to_numpy()[::4].tolist() == ((n * grid - total) ** 2).sum(axis=1).tolist()


def test_whitening_of_few_and_odd_vectors(spark):
    flat = whiten(_table(spark, [[1, 2, 3], [2, 4, 3], [3, 6, 3], [3, 6, 3], None, [1, None, 2], [float("nan"), 1, 1]]))
    rows = flat.orderBy("vec_id").collect()
    assert [r["vec_id"] for r in rows] == [0, 1, 2, 3]  # the points lie on one line: one component
    assert np.allclose(np.abs([r["whitened"] for r in rows]), [1.5 ** 0.5, 0, 1.5 ** 0.5, 1.5 ** 0.5], atol=1e-6)
    assert rows[0]["explained"] == pytest.approx(1) and rows[0]["identity_error"] < 1e-6
    for few in ([], [[1, 2]], [[], []], [None]):
        assert whiten(_table(spark, few) if few else spark.createDataFrame([], SCHEMA)).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = whiten(_table(spark, [[2.0 ** 33], [0], [1]])).orderBy("vec_id").collect()
    assert rows[0]["deviation"] is None and rows[0]["whitened"] != 0
