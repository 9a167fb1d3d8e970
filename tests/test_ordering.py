"""Order-dependent operators give the same result however the input is partitioned."""

from pyspark.sql import functions as F

from quire.operators.ordering import keep_first, sequence_numbers


def _rows(n=500):
    # Made-up records: 'k' repeats (with NULLs); (f, p) is the arrival order.
    return [(f"f{i % 7}", i, None if i % 11 == 0 else f"k{i % 13}", i * 3 % 17) for i in range(n)]


def test_sequence_numbers_are_dense_and_ordered(spark):
    df = spark.createDataFrame(_rows(), "f string, p int, k string, v int")
    for parts in (1, 3, 16):
        got = sequence_numbers(df.repartition(parts), ["f", "p"], out="id").orderBy("f", "p").collect()
        assert [r.id for r in got] == list(range(1, len(got) + 1))


def test_sequence_numbers_within_groups(spark):
    df = spark.createDataFrame(_rows(), "f string, p int, k string, v int")
    got = sequence_numbers(df.repartition(5), [F.col("v").desc_nulls_first(), F.col("p").asc()], ["k"],
                           out="r").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.k, []).append(r)
    for k, rows in by_group.items():
        rows.sort(key=lambda r: r.r)
        assert [r.r for r in rows] == list(range(1, len(rows) + 1))
        keys = [(-r.v, r.p) for r in rows]
        assert keys == sorted(keys)


def test_keep_first_groups_nulls_together(spark):
    df = spark.createDataFrame(_rows(), "f string, p int, k string, v int")
    got = {r.k: (r.f, r.p) for r in keep_first(df.repartition(4), ["k"], ["f", "p"]).collect()}
    expected = {}
    for f, p, k, v in sorted(_rows(), key=lambda r: (r[0], r[1])):
        expected.setdefault(k, (f, p))
    assert got == expected


def test_previous_value_matches_lag(spark):
    from pyspark.sql import Window

    from quire.operators.ordering import previous_value

    # One hot key holds most rows, so its history spans several ranges.
    rows = [("hot" if i % 4 else f"k{i % 5}", f"f{i // 50}", i, i * 7 % 11) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, f string, p int, v int")
    got = {(r.f, r.p): r.prev for r in previous_value(df.repartition(6), ["k"], ["f", "p"], "v", "prev").collect()}
    w = Window.partitionBy("k").orderBy("f", "p")
    want = {(r.f, r.p): r.prev for r in df.withColumn("prev", F.lag("v").over(w)).collect()}
    assert got == want


def test_empty_inputs(spark):
    from quire.operators.cleaning import clean_books, clean_quotes
    from quire.operators.ordering import previous_value
    from quire.schemas import BOOK_SNAPSHOT, QUOTE_SNAPSHOT

    assert clean_books(spark.createDataFrame([], BOOK_SNAPSHOT)).count() == 0
    assert clean_quotes(spark.createDataFrame([], QUOTE_SNAPSHOT)).count() == 0
    empty = spark.createDataFrame([], "k string, f string, p int, v int")
    assert previous_value(empty, ["k"], ["f", "p"], "v", "prev").count() == 0
    assert sequence_numbers(empty, ["f", "p"], out="id").count() == 0
