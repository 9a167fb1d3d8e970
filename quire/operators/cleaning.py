"""Cleaning flows from raw snapshot records to the typed ``livres`` and ``citations`` tables,
and the header/column hygiene used on partner workbooks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from quire.functions import convert_currency, parse_iso_timestamp, parse_price, strip_text
from quire.operators.ordering import keep_first, sequence_numbers
from quire.schemas import CITATIONS_COLUMNS, LIVRES_COLUMNS

SNAPSHOT_ORDER = ("snapshot_file", "pos")
BOOK_VALUES = ("prix_gbp", "prix_eur", "note", "disponibilite", "categorie", "date_collecte")
QUOTE_VALUES = ("auteur", "tags", "date_collecte")

# Partner columns that must never reach a cleaned table: clear contacts (under both the names
# the workbooks use and the older names) and confidential annual revenue.
SENSITIVE_COLUMNS = ("nom_responsable", "email", "telephone", "contact_nom", "contact_email",
                     "contact_telephone", "ca_annuel")


def type_book_records(raw: DataFrame) -> DataFrame:
    """Typed book values from raw text: prices (GBP and EUR), stripped availability, timestamp."""
    return raw.withColumns({
        "prix_gbp": parse_price("prix"),
        "prix_eur": convert_currency("prix"),
        "disponibilite": strip_text("disponibilite"),
        "date_collecte": parse_iso_timestamp("date_collecte"),
    })


def distinct_books(raw: DataFrame, columns: Sequence[str] = BOOK_VALUES,
                   order_by: Sequence[str] = SNAPSHOT_ORDER) -> DataFrame:
    """The first record of each exact title (white space and case count, NULL titles one group).

    Only ``columns`` are carried along with the title and the order, so a report that needs two
    values reads no others. Exact copies share their (file, position), so they count once.
    """
    typed = type_book_records(raw).select(*dict.fromkeys((*order_by, "titre", *columns)))
    return keep_first(typed, ["titre"], order_by)


def clean_books(raw: DataFrame, order_by: Sequence[str] = SNAPSHOT_ORDER, start_id: int = 1) -> DataFrame:
    """Raw book snapshot records to ``livres``: the distinct books, with ids in arrival order."""
    numbered = sequence_numbers(distinct_books(raw, order_by=order_by), list(order_by), out="id", start=start_id)
    return numbered.select(*LIVRES_COLUMNS)


def distinct_quotes(raw: DataFrame, columns: Sequence[str] = QUOTE_VALUES,
                    order_by: Sequence[str] = SNAPSHOT_ORDER) -> DataFrame:
    """The first record of each stripped text, whoever its author, with ``columns`` only.

    Text and author lose surrounding white space; tags keep their order.
    """
    typed = raw.withColumns({
        "texte": strip_text("texte"),
        "auteur": strip_text("auteur"),
        "date_collecte": parse_iso_timestamp("date_collecte"),
    }).select(*dict.fromkeys((*order_by, "texte", *columns)))
    return keep_first(typed, ["texte"], order_by)


def clean_quotes(raw: DataFrame, order_by: Sequence[str] = SNAPSHOT_ORDER, start_id: int = 1) -> DataFrame:
    """Raw quote snapshot records to ``citations``: the distinct quotes, with ids in arrival order."""
    numbered = sequence_numbers(distinct_quotes(raw, order_by=order_by), list(order_by), out="id", start=start_id)
    return numbered.select(*CITATIONS_COLUMNS)


def normalize_header(name: str) -> str:
    """Strip, lower-case and replace each inner space with '_' (accents stay)."""
    return re.sub(" ", "_", name.strip().lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def drop_sensitive(df: DataFrame, columns: Iterable[str] = SENSITIVE_COLUMNS) -> DataFrame:
    """Drop the listed columns that are present."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present)


def clean_bookstores(df: DataFrame) -> DataFrame:
    """Strip store names and drop clear personal and confidential columns; no deduplication."""
    if "nom_librairie" in df.columns:
        df = df.withColumn("nom_librairie", strip_text("nom_librairie"))
    return drop_sensitive(df)
