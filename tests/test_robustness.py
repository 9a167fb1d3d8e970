"""Failures and odd input: replaced tables, exported CSV, malformed links and answers."""

import csv
import glob
import os
import tempfile

import pytest

from quire.functions import text
from quire.operators.geocode import parse_answer
from quire.operators.html import Node, resolve
from quire.sinks import reports


def test_exported_csv_reads_back_unchanged(spark):
    folder = tempfile.mkdtemp(prefix="quire-test-")
    rows = [(1, ' a "quoted", value ', ["a", 'b"c']), (2, "plain", [])]
    df = spark.createDataFrame(rows, "n int, t string, tags array<string>")
    manifest = reports.export_reports(spark, [(1, "first", lambda: df.coalesce(1))], folder).collect()
    assert manifest[0].row_count == 2
    [part] = glob.glob(os.path.join(folder, "requete_1", "part-*"))
    with open(part, newline="") as f:
        read = list(csv.reader(f))
    assert read[1] == ["1", ' a "quoted", value ', '["a","b\\"c"]']


def test_malformed_links_and_deep_pages():
    assert resolve("http://a.b/", "http://[x") is None
    top = node = Node("div", {}, None)
    for _ in range(5000):
        child = Node("div", {}, node)
        node.children.append(child)
        node = child
    assert sum(1 for _ in top.iter()) == 5000


def test_invalid_json_and_trailing_newlines(spark):
    good = '{"features":[{"geometry":{"coordinates":[1.0,2.0]},"properties":{"score":0.5}}]}'
    df = spark.createDataFrame([(good,), (good.replace('"', "'"),), (good + "<html>",)], "body string")
    assert [r[0] for r in df.select(parse_answer("body")["outcome"]).collect()] == ["ok", "bad_json", "bad_json"]
    df = spark.createDataFrame([("2025-01-06T10:00:00",), ("2025-01-06T10:00:00\n",)], "t string")
    assert [r[0] for r in df.select(text.is_iso_timestamp("t")).collect()] == [True, False]
