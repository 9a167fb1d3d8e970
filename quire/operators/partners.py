"""Partner bookstore rows to the ``librairies`` table: geocode, pseudonymise, strip, number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import strip_text
from quire.operators.cleaning import clean_bookstores
from quire.operators.geocode import geocode_addresses
from quire.operators.ordering import keep_last, sequence_numbers
from quire.operators.privacy import pseudonymize
from quire.schemas import LIBRAIRIES_COLUMNS

FILE_ORDER = ("source_file", "row_no")


def shape_bookstores(partners: DataFrame, responses: DataFrame) -> DataFrame:
    """Geocoded, pseudonymised store rows with clear contacts and revenue removed (no ids yet).

    Hashing comes before cleaning, which drops the clear columns.
    """
    geo = geocode_addresses(partners, responses)
    hashed = pseudonymize(geo)
    cleaned = clean_bookstores(hashed)
    if "imported_at" in cleaned.columns:
        cleaned = cleaned.withColumnRenamed("imported_at", "date_import")
    elif "date_import" not in cleaned.columns:
        cleaned = cleaned.withColumn("date_import", F.lit(None).cast("timestamp_ntz"))
    return cleaned


def load_bookstores(partners: DataFrame, responses: DataFrame, order_by: Sequence[str] = FILE_ORDER,
                    start_id: int = 1) -> DataFrame:
    """``librairies`` rows: one per partner row, no dedup, ids in (file, row) order."""
    shaped = shape_bookstores(partners, responses)
    numbered = sequence_numbers(shaped, list(order_by), out="id", start=start_id)
    return numbered.select(*LIBRAIRIES_COLUMNS)


def store_key_columns():
    """The key of a store across workbooks: stripped name, address and postal code."""
    return [strip_text("nom_librairie").alias("_k_nom"), F.col("adresse").alias("_k_adresse"),
            F.col("code_postal").alias("_k_cp")]


MERGE_ORDER = ("imported_at", "source_file", "row_no")


def upsert_bookstores(partners: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge workbooks in (import time, file, row) order: one row per store key.

    Each key holds its last merged row's values; its id is the position of the key's first
    appearance in merge order. Both are aggregates over the key, so no key's history is gathered.
    """
    keyed = partners.select("*", *store_key_columns())
    keys = ["_k_nom", "_k_adresse", "_k_cp"]
    first_seen = keyed.groupBy(*keys).agg(F.min(F.struct(*MERGE_ORDER)).alias("_first"))
    numbered = sequence_numbers(
        first_seen.select(*keys, *[F.col("_first")[c].alias(c) for c in MERGE_ORDER]),
        list(MERGE_ORDER), out="id")
    latest = keep_last(keyed, keys, MERGE_ORDER)
    shaped = shape_bookstores(latest, responses)
    cond = [shaped[k].eqNullSafe(numbered[k]) for k in keys]
    return shaped.join(numbered.select(*keys, "id"), cond, "inner").select(*LIBRAIRIES_COLUMNS)


def replay_bookstores(partners: DataFrame, responses: DataFrame, requests: DataFrame) -> DataFrame:
    """The stores still held after all imports and erasure requests have run in time order.

    An import inserts its store or replaces the stored row; an erasure, after all imports of its moment,
    removes every store then held under the requested name or contact-name hash. A later import brings
    a store back under its old id, so only its last row matters: the store is held unless an erasure
    named that row at or after its import. One latest time per name and per hash answers that.
    """
    stores = upsert_bookstores(partners, responses)
    erasures = requests.where(F.col("kind") == "erasure")
    for column in ("nom_librairie", "contact_nom_hash"):
        last = (erasures.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_erased"))
                .agg(F.max("requested_at").alias("_erased_at")))
        stores = stores.join(last, (F.col(column) == F.col("_erased")) & (F.col("date_import") <= F.col("_erased_at")), "left_anti")
    return stores


TRACKED_COLUMNS = ("ville", "specialite", "date_partenariat", "contact_nom", "contact_email",
                   "contact_telephone", "ca_annuel")


def partner_record_changes(partners: DataFrame) -> DataFrame:
    """For each reappearance of a store key, the tracked columns that differ from its previous row.

    A window per key ordered by merge order: the history of one store is short, so a key never
    holds a large share of rows the way a city or category can.
    """
    from pyspark.sql import Window

    keyed = partners.select("*", *store_key_columns())
    keys = ["_k_nom", "_k_adresse", "_k_cp"]
    w = Window.partitionBy(*keys).orderBy(*MERGE_ORDER)
    prev = {c: F.lag(c).over(w) for c in TRACKED_COLUMNS}
    with_prev = keyed.select(
        "_k_nom", "_k_adresse", "_k_cp", "source_file", "row_no",
        F.lag("source_file").over(w).alias("previous_source_file"),
        *[F.col(c).alias(c) for c in TRACKED_COLUMNS],
        *[prev[c].alias(f"_prev_{c}") for c in TRACKED_COLUMNS])
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in TRACKED_COLUMNS]),
        lambda x: x.isNotNull())
    return (with_prev.where(F.col("previous_source_file").isNotNull())
            .select(F.col("_k_nom").alias("nom_librairie"), F.col("_k_adresse").alias("adresse"),
                    F.col("_k_cp").alias("code_postal"), "source_file", "row_no", "previous_source_file",
                    changed.alias("changed"))
            .where(F.size("changed") > 0))


def merge_bookstores(stored: DataFrame | None, workbook_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge new workbook rows into a stored ``librairies`` table.

    Rows are merged in (import time, file, row) order; each replaces the stored row of its key
    (stripped name, address, postal code; NULL parts equal) or inserts it. A known key keeps its
    id; new keys get ids after the largest stored id, in order of first appearance. A stored row
    from a later import stays, so merging any earlier workbook again changes nothing.
    """
    keys = ["_k_nom", "_k_adresse", "_k_cp"]
    keyed = workbook_rows.dropDuplicates(["source_file", "row_no"]).select("*", *store_key_columns())
    latest = keep_last(keyed, keys, MERGE_ORDER)
    shaped = shape_bookstores(latest, responses).select(*keys, *[c for c in LIBRAIRIES_COLUMNS if c != "id"])
    first_seen = keyed.groupBy(*keys).agg(F.min(F.struct(*MERGE_ORDER)).alias("_first"))
    if stored is None:
        start, known = 1, None
    else:
        start = (stored.agg(F.max("id")).first()[0] or 0) + 1
        known = stored.select(F.col("id").alias("_old_id"), F.col("nom_librairie").alias("_o_nom"),
                              F.col("adresse").alias("_o_adresse"), F.col("code_postal").alias("_o_cp"))
    if known is not None:
        cond = [first_seen[k].eqNullSafe(known[o]) for k, o in zip(keys, ["_o_nom", "_o_adresse", "_o_cp"])]
        first_seen = first_seen.join(known, cond, "left").drop("_o_nom", "_o_adresse", "_o_cp")
        fresh = first_seen.where(F.col("_old_id").isNull())
    else:
        first_seen = first_seen.withColumn("_old_id", F.lit(None).cast("bigint"))
        fresh = first_seen
    numbered = sequence_numbers(fresh.select(*keys, *[F.col("_first")[c].alias(c) for c in MERGE_ORDER]),
                                list(MERGE_ORDER), out="_new_id", start=start).select(*keys, "_new_id")
    ids = first_seen.select(*keys, "_old_id").join(
        numbered, [first_seen[k].eqNullSafe(numbered[k]) for k in keys], "left").select(
        *[first_seen[k] for k in keys], F.coalesce("_old_id", "_new_id").alias("id"))
    updated = shaped.join(ids, [shaped[k].eqNullSafe(ids[k]) for k in keys]).select(
        "id", *[shaped[c] for c in LIBRAIRIES_COLUMNS if c != "id"])
    if stored is None:
        return updated
    newer = stored.select("id", F.col("date_import").alias("_stored_import"))
    updated = (updated.join(newer, "id", "left")
               .where(F.coalesce(F.col("date_import") >= F.col("_stored_import"), F.lit(True))).drop("_stored_import"))
    untouched = stored.join(updated.select("id"), "id", "left_anti")
    return untouched.select(*LIBRAIRIES_COLUMNS).unionByName(updated.select(*LIBRAIRIES_COLUMNS))
