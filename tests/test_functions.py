"""Edge vectors for the column functions."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from quire.functions import (convert_currency, geocode_query, join_tags, parse_iso_timestamp, parse_price,
                             pseudonym, rating_from_class, strip_currency, strip_text)
from quire.operators.cleaning import normalize_header
from quire.operators.geocode import parse_answer


def one(spark, col, rows, schema="v string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_strip_currency_and_text(spark):
    assert one(spark, strip_currency("v"), [(" £12.50 ",)]) == ["12.50"]
    assert one(spark, strip_text("v"), [("\n\t a ",), (" x　",), (None,)]) == ["a", "x", None]


def test_rating_from_class(spark):
    got = one(spark, rating_from_class("v"), [("star-rating Three",), ("star-rating three",), ("star-rating",),
                                              (None,)])
    assert got == [3, 0, 0, 0]


def test_price_parsing(spark):
    rows = [(" 51.77\n",), ("N/A",), ("12,50",), ("",), ("£",), (None,), ("7",)]
    assert one(spark, parse_price("v"), rows) == [Decimal("51.77"), None, None, None, None, None, Decimal("7.00")]


def test_euro_conversion_matches_pandas_rounding(spark):
    prices = ["10.50", "12.50", "19.50", "27.50"]
    got = one(spark, convert_currency("v"), [(p,) for p in prices])
    assert got == [Decimal("12.28"), Decimal("14.62"), Decimal("22.82"), Decimal("32.17")]
    # The same rule over a wide sweep of prices, against pandas' float rounding.
    sweep = [f"{c / 100:.2f}" for c in range(1, 100001, 7)]
    expected = (pd.Series([float(p) for p in sweep]) * 1.17).round(2)
    got = one(spark, convert_currency("v"), [(p,) for p in sweep])
    assert [float(g) for g in got] == [float(f"{e:.2f}") for e in expected]


def test_timestamps_with_and_without_fraction(spark):
    rows = [("2026-01-06T14:24:56",), ("2026-01-06T14:24:56.250000",), ("06/01/2026 14:24",), (None,),
            ("2026-02-30T10:00:00",)]
    assert one(spark, parse_iso_timestamp("v"), rows) == [
        dt.datetime(2026, 1, 6, 14, 24, 56), dt.datetime(2026, 1, 6, 14, 24, 56, 250000), None, None, None]


def test_join_tags(spark):
    assert one(spark, join_tags("v"), [(["a", "b"],), ([],), (None,)], "v array<string>") == ["a, b", "", ""]


def test_pseudonym(spark):
    assert one(spark, pseudonym("v"), [("abc",), (None,)]) == ["ba7816bf8f01cfea", None]


def test_geocode_query(spark):
    df = spark.createDataFrame([("1 rue A", "01000"), (None, "75001"), ("2 rue B", None)], "a string, c string")
    assert [r[0] for r in df.select(geocode_query("a", "c")).collect()] == ["1 rue A 01000", " 75001", "2 rue B "]


def test_geocoder_answers(spark):
    ok = '{"features": [{"geometry": {"coordinates": [2.35, 48.85]}, "properties": {"score": 0.9}}]}'
    no_score = '{"features": [{"geometry": {"coordinates": [2.35, 48.85]}, "properties": {}}]}'
    rows = [(ok,), (no_score,), ('{"features": []}',), ('{"features": [{"geom',), (None,)]
    p = parse_answer(F.col("v"))
    got = spark.createDataFrame(rows, "v string").select(p["outcome"], p["lon"], p["lat"], p["score"]).collect()
    assert got[0][0] == "ok" and float(got[0][1]) == 2.35 and float(got[0][2]) == 48.85 and float(got[0][3]) == 0.9
    assert [r[0] for r in got[1:]] == ["missing_field", "no_feature", "bad_json", "bad_json"]


def test_normalize_header():
    assert normalize_header(" Code Postal ") == "code_postal"
    assert normalize_header("A  B") == "a__b"
    assert normalize_header(" Spécialité ") == "spécialité"


def test_order_report_and_union(spark):
    from quire.plans.reports import order_report
    from quire.sources.snapshots import union_snapshots

    df = spark.createDataFrame([(1, "b"), (None, "a"), (2, None)], "n int, s string")
    assert [tuple(r) for r in order_report(df, [("n", "desc")]).collect()] == [(None, "a"), (2, None), (1, "b")]
    assert [tuple(r) for r in order_report(df, [("s", "asc")]).collect()] == [(None, "a"), (1, "b"), (2, None)]
    u = union_snapshots([spark.createDataFrame([("x",)], "a string"), spark.createDataFrame([(1,)], "b int")])
    assert [tuple(r) for r in u.select("a", "b", "snapshot_index").orderBy("snapshot_index").collect()] == [
        ("x", None, 0), (None, 1, 1)]


def test_strip_text_equals_python_strip(spark):
    from quire.functions.text import PYTHON_WHITESPACE

    # Made-up strings mixing every white-space character with inner spaces and other characters.
    samples = [ws + "a" + ws + "b" + ws for ws in PYTHON_WHITESPACE] + [PYTHON_WHITESPACE, "“x ”​", "", None]
    got = one(spark, strip_text("v"), [(s,) for s in samples])
    assert got == [None if s is None else s.strip() for s in samples]


def test_unreadable_workbook_cells_become_null():
    import datetime as dt

    from pyspark.sql import types as T

    from quire.sources.workbooks import _convert

    assert [_convert(v, T.LongType(), "ca_annuel") for v in ("n/a", "1e999", "12 ", " ", 7.0)] == [None, None, 12, None, 7]
    assert [_convert(v, T.DateType(), "d") for v in ("03/05/2024", "2024-05-03")] == [None, dt.date(2024, 5, 3)]
