"""Recognising the same partner store across workbooks, whatever one of its fields became."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import compared_form
from quire.operators.graphs import connected_components

IDENTIFYING = ("nom_librairie", "adresse", "code_postal", "contact_email")


def _compared(column: str) -> Column:
    """The form in which a field is compared; NULL when blank. Postal codes regain lost leading zeros."""
    value = F.nullif(compared_form(column), F.lit(""))
    if column == "code_postal":
        value = F.concat(F.repeat(F.lit("0"), 5 - F.length(value)), value)
    return value


def resolve_stores(partners: DataFrame) -> DataFrame:
    """Per partner row, the first row of its store and the store's number of rows.

    Rows belong together when at least three of name, address, postal code and e-mail agree, directly
    or through other rows. Two rows agree in three fields exactly if they share one of the four ways to
    leave a field out, so every row has at most four keys. A key links its forms with its first row only;
    no pairs are built, however many rows share it. Clear contact values are not returned.
    """
    row = F.struct("source_file", "row_no")
    rows = partners.select(row.alias("row"), *[_compared(c).alias(c) for c in IDENTIFYING])
    comparable = F.size(F.array_compact(F.array(*IDENTIFYING))) >= 3
    forms = rows.where(comparable).groupBy(*IDENTIFYING).agg(F.min("row").alias("form")).checkpoint()
    keys = F.array(*[F.when(F.concat(*[c for c in IDENTIFYING if c != left_out]).isNotNull(), F.struct(
        *[(F.lit(None).cast("string") if c == left_out else F.col(c)).alias(c) for c in IDENTIFYING]))
        for left_out in IDENTIFYING])
    keyed = forms.select("form", F.explode(F.array_compact(keys)).alias("key"))
    first = keyed.groupBy("key").agg(F.min("form").alias("first"), F.count(F.lit(1)).alias("forms")).where("forms > 1")
    links = keyed.join(first, "key").select(F.col("form").alias("a"), F.col("first").alias("b"))
    labels = connected_components(links)
    formed = rows.join(forms, [rows[c].eqNullSafe(forms[c]) for c in IDENTIFYING], "left").select("row", "form")
    named = formed.join(labels, F.col("form") == F.col("node"), "left").select(
        "row", F.coalesce("component", "form", "row").alias("store")).checkpoint()
    sizes = named.groupBy("store").agg(F.count(F.lit(1)).alias("store_rows"))
    return named.join(sizes, "store").select(
        "row.source_file", "row.row_no", F.col("store.source_file").alias("store_file"),
        F.col("store.row_no").alias("store_row"), "store_rows")
