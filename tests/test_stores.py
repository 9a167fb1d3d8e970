"""Partner stores recognised across workbooks, against a comparison of all pairs."""

import os
from itertools import combinations

import pytest

from quire.functions.text import PYTHON_WHITESPACE, compared_form
from quire.operators.stores import IDENTIFYING, resolve_stores


def _plain_form(column, value):
    value = " ".join("".join(" " if c in PYTHON_WHITESPACE else c for c in value or "").split()).casefold()
    return (value.zfill(5) if column == "code_postal" and value else value) or None


def _stores(rows):
    forms = {(r.source_file, r.row_no): [_plain_form(c, r[c]) for c in IDENTIFYING] for r in rows}
    group = {k: k for k in forms}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, b in combinations(sorted(forms), 2):
        if sum(x is not None and x == y for x, y in zip(forms[a], forms[b])) >= 3:
            low, high = sorted((top(a), top(b)))
            group[high] = low
    tops = {k: top(k) for k in forms}
    return {(*k, *t, list(tops.values()).count(t)) for k, t in tops.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stores_equal_a_comparison_of_all_pairs(spark, data_root, folder):
    rows = spark.read.parquet(os.path.join(data_root, folder, "partner_rows.parquet"))
    got = {tuple(r) for r in resolve_stores(rows).collect()}
    assert got == _stores(rows.collect()) and any(r[-1] > 1 for r in got)


def test_made_up_rows_with_missing_and_padded_fields(spark):
    rows = [("a", 2, "Le  Livre ", "1 rue", "1234", "x@y"), ("a", 3, "le livre", "1 RUE ", "01234", None),
            ("a", 4, "LE LIVRE", None, "01234", "X@Y"), ("b", 2, "Autre", "1 rue", "01234", "x@y"),
            ("b", 3, None, None, "1", "z"), ("b", 4, None, None, "1", "z"), ("b", 5, " ", "", "1", "z"),
            ("c", 2, "Été", "2 rue", "5", None), ("c", 3, "Ete", "2 rue", "5", None), ("c", 4, None, None, None, None)]
    table = spark.createDataFrame(rows, "source_file string, row_no int, nom_librairie string, adresse string, "
                                        "code_postal string, contact_email string")
    got = {tuple(r) for r in resolve_stores(table).collect()}
    assert got == _stores(table.collect())
    assert sorted(r[-1] for r in got) == [1] * 6 + [4] * 4
    assert resolve_stores(table.limit(0)).count() == 0


def test_compared_form_folds_case_as_the_unicode_standard_does(spark):
    words = ["Straße", "STRASSE", "STRAẞE", "ΑΣ ΑΣ", "ας ας", "ı", "I", "i", "ﬁn", "FIN", " a \tb "]
    got = [r[0] for r in spark.createDataFrame([(w,) for w in words], "w string").select(compared_form("w")).collect()]
    for (a, x), (b, y) in combinations(zip(words, got), 2):
        assert (x == y) == (" ".join(a.split()).casefold() == " ".join(b.split()).casefold()), (a, b)
