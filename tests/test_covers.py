"""Records compared with pages, and price alerts, against plain versions."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from quire.operators.ordering import running


def test_running_values_do_not_depend_on_partitions(spark):
    rows = [(i % 3 or None, i, (i * 37) % 101 if i % 5 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, i int, v int")
    for own in (True, False):
        got = {r.i: r.out for r in running(F.max, df.repartition(9), ["k"], ["i"], "v", "out", own).collect()}
        for k, i, _ in rows:
            so_far = [v for g, j, v in rows if g == k and (j < i or own and j == i) and v is not None]
            assert got[i] == max(so_far, default=None)
