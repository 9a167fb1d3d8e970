"""End-to-end runs that write: page ingestion, partner loading, cleaned-table rebuilds,
report export, subject export, retention and the raw-folder archive.

Every function takes its input DataFrames or paths and its output locations as arguments.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import image_key, join_tags
from quire.operators import pages as pages_ops
from quire.operators import privacy, retention
from quire.operators.cleaning import clean_books, clean_quotes
from quire.operators.images import best_image
from quire.operators.ordering import sequence_numbers
from quire.operators.partners import load_bookstores, replay_bookstores
from quire.plans import reports
from quire.schemas import BOOK_LENGTH_LIMITS, QUOTE_LENGTH_LIMITS, RAW_BOOK
from quire.sinks import reports as report_sink
from quire.sinks.files import qualified
from quire.sinks.objects import upsert_objects
from quire.sinks.raw import snapshot_name, write_raw_json
from quire.sinks.tables import split_rejects
from quire.sinks.versions import append_table, current_folder, read_stored, release_tables, replace_table
from quire.sources.snapshots import read_raw_snapshots


def _iso(at: dt.datetime) -> str:
    return at.isoformat()


def _with_positions(records: DataFrame, file_name: str, order: list[str]) -> DataFrame:
    numbered = sequence_numbers(records, order, out="_seq", start=0)
    return numbered.withColumn("snapshot_file", F.lit(file_name)).withColumn("pos", F.col("_seq").cast("int")).drop(
        "_seq")


def _save_books(records: DataFrame, raw_root: str, collected_at: dt.datetime) -> str:
    """Save extracted book records as a raw snapshot, in page order; returns its folder."""
    ordered = records.orderBy("page_no", "url", "card_pos").select(*RAW_BOOK.fieldNames())
    return write_raw_json(ordered, raw_root, "books", collected_at)


def livres_from_crawl(pages: DataFrame, collected_at: dt.datetime, raw_root: str, livres_table: str) -> DataFrame:
    """Catalogue pages to ``livres`` by way of the saved raw snapshot, as a first full run does.

    The table is built from the snapshot as read back, so what was saved is what counts.
    """
    spark = pages.sparkSession
    saved = _save_books(pages_ops.catalogue_records(pages, _iso(collected_at)), raw_root, collected_at)
    replace_table(clean_books(read_raw_snapshots(spark, saved)), livres_table)
    return read_stored(spark, livres_table)


def ingest_catalogue(pages: DataFrame, fetches: DataFrame, collected_at: dt.datetime, raw_root: str,
                     books_table: str, rejects_table: str, images_table: str) -> DataFrame:
    """Catalogue pages to raw book records: raw snapshot, books table (rejects apart), cover images.

    Returns the extracted records with their snapshot file and position.
    """
    records = pages_ops.catalogue_records(pages, _iso(collected_at)).checkpoint()
    name = snapshot_name("books", collected_at)
    _save_books(records, raw_root, collected_at)
    rows = records.select("titre", "prix", F.col("note").cast("string").alias("note"), "disponibilite", "categorie")
    accepted, rejected = split_rejects(rows, BOOK_LENGTH_LIMITS)
    append_table(accepted, books_table)
    append_table(rejected, rejects_table)
    with_keys = records.where(F.size("image_urls") > 0).select(
        "page_no", "url", "card_pos", F.get("image_urls", 0).alias("image_url"), image_key("image_urls").alias("key"))
    images = best_image(fetches).withColumnRenamed("url", "image_url")
    winners = (with_keys.join(images.select("image_url"), "image_url", "left_semi")
               .groupBy("key").agg(F.max_by("image_url", F.struct("page_no", "url", "card_pos")).alias("image_url")))
    stored = winners.join(images, "image_url").select("key", F.col("image_url").alias("url"), "content")
    upsert_objects(stored, images_table)
    return _with_positions(records, name + ".json", ["page_no", "url", "card_pos"])


def ingest_quotes(pages: DataFrame, collected_at: dt.datetime, raw_root: str, quotes_table: str,
                  rejects_table: str) -> DataFrame:
    """Quotation pages to raw quote records: raw snapshot and quotes table (rejects apart)."""
    records = pages_ops.quote_records(pages, _iso(collected_at)).checkpoint()
    name = snapshot_name("quotes", collected_at)
    write_raw_json(records.orderBy("page_no", "url", "block_pos").select("texte", "auteur", "tags", "date_collecte"),
                   raw_root, "quotes", collected_at)
    rows = records.select("texte", "auteur", join_tags("tags").alias("tags"))
    accepted, rejected = split_rejects(rows, QUOTE_LENGTH_LIMITS)
    append_table(accepted, quotes_table)
    append_table(rejected, rejects_table)
    return _with_positions(records, name + ".json", ["page_no", "url", "block_pos"])


def load_partners(partners: DataFrame, responses: DataFrame, librairies_table: str) -> bool:
    """Replace ``librairies`` with the loaded partner rows; with no rows, write nothing.

    Returns whether the table was written. A failed write raises.
    """
    if partners.isEmpty():
        return False
    replace_table(load_bookstores(partners, responses), librairies_table)
    return True


def rebuild_cleaned(book_snapshots: DataFrame, quote_snapshots: DataFrame, warehouse: str) -> None:
    """Replace ``livres`` and ``citations`` from all raw snapshot records."""
    replace_table(clean_books(book_snapshots), os.path.join(warehouse, "livres"))
    replace_table(clean_quotes(quote_snapshots), os.path.join(warehouse, "citations"))


def run_reports(spark: SparkSession, livres: DataFrame, citations: DataFrame, librairies: DataFrame,
                folder: str) -> DataFrame:
    """Write the nine reports as CSV folders and return the manifest."""
    jobs = [(n, title, (lambda n=n: reports.build_report(n, livres, citations, librairies)))
            for n, _, title in reports.REPORTS]
    return report_sink.export_reports(spark, jobs, folder)


def export_subjects(stores: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Write the rows named by each access request (CSV) or portability request (JSON Lines),
    one folder per request; returns the exported rows."""
    # Rows of one request come together, so that its folder gets one file instead of one per task.
    rows = privacy.subject_rows(stores, requests).hint("rebalance", "request_id").checkpoint()
    access = report_sink.csv_ready(rows.where(F.col("kind") == "access"))
    access.write.mode("overwrite").partitionBy("request_id").options(**report_sink.CSV_OPTIONS).csv(
        os.path.join(folder, "access"))
    (rows.where(F.col("kind") == "portability").write.mode("overwrite").partitionBy("request_id")
     .option("ignoreNullFields", "false").json(os.path.join(folder, "portability")))
    return rows


def erase_and_replace(spark: SparkSession, librairies_table: str, requests: DataFrame) -> DataFrame:
    """Erase requested rows from the stored ``librairies`` table, replacing it with the rest."""
    kept = privacy.erase_subjects(read_stored(spark, librairies_table), requests)
    replace_table(kept, librairies_table)
    return read_stored(spark, librairies_table)


def purge_and_replace(spark: SparkSession, librairies_table: str, as_of, days: int = 730) -> DataFrame:
    """Drop expired rows from the stored ``librairies`` table, replacing it with the rest."""
    kept = privacy.purge_expired(read_stored(spark, librairies_table), "date_import", as_of, days)
    replace_table(kept, librairies_table)
    return read_stored(spark, librairies_table)


def purge_raw_store(spark: SparkSession, store: str, as_of, days: int = 30) -> DataFrame:
    """Keep only the records of snapshot files retention keeps in a stored raw table."""
    kept = retention.kept_records(read_stored(spark, store), as_of, days)
    replace_table(kept, store)
    return read_stored(spark, store)


def archive_files(spark: SparkSession, root: str, target: str, exclude_prefixes: tuple[str, ...] = ()) -> DataFrame:
    """Copy a folder tree into an object table (key = relative path, content), overwriting
    matching keys and deleting none. Returns the copied keys."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "content"))
    base = qualified(spark, root)
    objects = files.select(F.substring("path", len(base) + 2, 1 << 30).alias("key"), "content")
    for p in exclude_prefixes:
        objects = objects.where(~F.col("key").startswith(p))
    objects = objects.checkpoint()
    upsert_objects(objects, target)
    return objects.select("key", F.octet_length("content").alias("bytes"))


def full_refresh(spark: SparkSession, root: str, warehouse: str, collected_at: dt.datetime) -> DataFrame:
    """The whole flow: ingest both sites, load partners, rebuild cleaned tables, export reports,
    archive the raw folder. Returns the report manifest."""
    from quire.sources.tables import read_table

    raw_root = os.path.join(warehouse, "raw")
    pages = read_table(spark, root, "crawled_pages")
    books = ingest_catalogue(pages, read_table(spark, root, "image_fetches"), collected_at, raw_root,
                             os.path.join(warehouse, "books"), os.path.join(warehouse, "books_rejects"),
                             os.path.join(warehouse, "images"))
    quotes = ingest_quotes(pages, collected_at, raw_root, os.path.join(warehouse, "quotes"),
                           os.path.join(warehouse, "quotes_rejects"))
    librairies_table = os.path.join(warehouse, "librairies")
    load_partners(read_table(spark, root, "partner_rows"), read_table(spark, root, "geocoder_responses"),
                  librairies_table)
    stored_books = read_table(spark, root, "book_snapshots")
    stored_quotes = read_table(spark, root, "quote_snapshots")
    book_raw = stored_books.unionByName(books.select(*stored_books.columns))
    quote_raw = stored_quotes.unionByName(quotes.select(*stored_quotes.columns))
    rebuild_cleaned(book_raw, quote_raw, warehouse)
    livres = read_stored(spark, os.path.join(warehouse, "livres"))
    citations = read_stored(spark, os.path.join(warehouse, "citations"))
    librairies = read_stored(spark, librairies_table) if current_folder(spark, librairies_table) else None
    manifest = run_reports(spark, livres, citations, librairies, os.path.join(warehouse, "reports"))
    archive_files(spark, raw_root, os.path.join(warehouse, "archive"))
    return manifest


def store_images(raw_books: DataFrame, fetches: DataFrame, images_table: str) -> DataFrame:
    """Write each key's cover image to the object table, replacing content under the same key."""
    from quire.operators.images import book_images

    stored = book_images(raw_books, fetches).checkpoint()
    upsert_objects(stored, images_table)
    return stored


def quarantine_book_records(raw_books: DataFrame, rejects_table: str,
                            reasons: DataFrame | None = None) -> DataFrame:
    """Append failing raw book records with their reasons to a rejects table; return the others.

    ``reasons`` is what validation found, if that is known already.
    """
    from quire.operators.history import validate_book_records

    if reasons is None:
        reasons = validate_book_records(raw_books).checkpoint()
    failing = reasons.groupBy("snapshot_file", "pos").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    rejected = raw_books.join(failing, ["snapshot_file", "pos"], "inner")
    append_table(rejected, rejects_table)
    return raw_books.join(failing.select("snapshot_file", "pos"), ["snapshot_file", "pos"], "left_anti")


def quarantine_partner_rows(partners: DataFrame, rejects_table: str,
                            reasons: DataFrame | None = None) -> DataFrame:
    """Append failing partner rows (clear contacts removed) with their reasons; return the others.

    ``reasons`` is what validation found, if that is known already.
    """
    from quire.operators.history import validate_partner_rows

    if reasons is None:
        reasons = validate_partner_rows(partners).checkpoint()
    failing = reasons.groupBy("source_file", "row_no").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    rejected = privacy.pseudonymize(partners.join(failing, ["source_file", "row_no"], "inner")).drop("ca_annuel")
    append_table(rejected, rejects_table)
    return partners.join(failing.select("source_file", "row_no"), ["source_file", "row_no"], "left_anti")


def merge_workbooks(spark: SparkSession, workbook_rows: DataFrame, responses: DataFrame,
                    librairies_table: str) -> DataFrame:
    """Merge the rows of one or more workbooks into the stored ``librairies`` table (created if absent)."""
    from quire.operators.partners import merge_bookstores

    stored = read_stored(spark, librairies_table) if current_folder(spark, librairies_table) else None
    replace_table(merge_bookstores(stored, workbook_rows, responses), librairies_table)
    return read_stored(spark, librairies_table)


def replay_register(spark: SparkSession, partners: DataFrame, responses: DataFrame, requests: DataFrame,
                    librairies_table: str, as_of, days: int = 730) -> DataFrame:
    """Replace the stored ``librairies`` table by a replay of all imports and erasures, without expired rows."""
    held = replay_bookstores(partners, responses, requests)
    replace_table(privacy.purge_expired(held, "date_import", as_of, days), librairies_table)
    return read_stored(spark, librairies_table)


def release_clean_tables(book_snapshots: DataFrame, quote_snapshots: DataFrame, partners: DataFrame,
                         responses: DataFrame, warehouse: str) -> int:
    """Publish ``livres``, ``citations`` and ``librairies`` together, so that readers never mix runs.

    Each is read with ``read_stored(spark, warehouse, name)``. Returns the number of the release.
    """
    return release_tables({"livres": clean_books(book_snapshots), "citations": clean_quotes(quote_snapshots),
                           "librairies": load_bookstores(partners, responses)}, warehouse)
