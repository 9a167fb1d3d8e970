"""Jobs over a data folder: each takes (spark, root) and returns the job's result DataFrame.

``root`` holds one Parquet dataset per input table (see :mod:`quire.sources.tables`). These are
the entry points a scheduler calls; the functions they compose take DataFrames.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import mean_half_up
from quire.operators import covers, geocode, history, images, retention, sketches, stores, tags
from quire.operators import pages as pages_ops
from quire.operators import partners as partner_ops
from quire.operators import privacy
from quire.operators.cleaning import clean_books, clean_quotes, distinct_books, distinct_quotes
from quire.operators.geocode import geocode_addresses
from quire.plans import pipeline, reports
from quire.session import scratch_path
from quire.sinks.versions import read_stored, replace_table
from quire.sources.tables import read_table

# Fixed time of the retention jobs, so reruns agree.
DEFAULT_AS_OF = "2027-01-01 00:00:00"


def _livres(spark: SparkSession, root: str) -> DataFrame:
    return clean_books(read_table(spark, root, "book_snapshots"))


def _citations(spark: SparkSession, root: str) -> DataFrame:
    return clean_quotes(read_table(spark, root, "quote_snapshots"))


def _librairies(spark: SparkSession, root: str) -> DataFrame:
    return partner_ops.load_bookstores(read_table(spark, root, "partner_rows"),
                                       read_table(spark, root, "geocoder_responses"))


# Reports that show no ids read only the values they need and number nothing.

def _books(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return distinct_books(read_table(spark, root, "book_snapshots"), columns)


def _quotes(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return distinct_quotes(read_table(spark, root, "quote_snapshots"), columns)


def _stores(spark: SparkSession, root: str) -> DataFrame:
    return partner_ops.shape_bookstores(read_table(spark, root, "partner_rows"),
                                        read_table(spark, root, "geocoder_responses"))


def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as table ``name`` of a new run folder and read it back."""
    table = os.path.join(scratch_path(spark, "run"), name)
    replace_table(rows, table)
    return read_stored(spark, table)


def _stored_librairies(spark: SparkSession, root: str) -> str:
    """Path of a ``librairies`` table loaded into a new run folder."""
    table = os.path.join(scratch_path(spark, "run"), "librairies")
    replace_table(_librairies(spark, root), table)
    return table


# Cleaned tables -------------------------------------------------------------------------------

def build_livres(spark: SparkSession, root: str) -> DataFrame:
    """All raw book snapshots, cleaned and deduplicated into a stored ``livres``."""
    return _stored(spark, "livres", _livres(spark, root))


def build_citations(spark: SparkSession, root: str) -> DataFrame:
    """All raw quote snapshots, cleaned and deduplicated into ``citations``."""
    return _stored(spark, "citations", _citations(spark, root))


def load_partner_bookstores(spark: SparkSession, root: str) -> DataFrame:
    """Partner rows geocoded, pseudonymised and numbered into ``librairies``."""
    return _stored(spark, "librairies", _librairies(spark, root))


# Reports ---------------------------------------------------------------------------------------

def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_price_stats(_books(spark, root, "categorie", "prix_eur"))


def city_specialty_categories(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_specialty_categories(_stores(spark, root), _books(spark, root, "categorie"))


def price_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_rank_in_category(_livres(spark, root))


def top_priced_books(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_priced_books(_livres(spark, root))


def bookstore_cross_source(spark: SparkSession, root: str) -> DataFrame:
    return reports.bookstore_cross_source(_stores(spark, root), _quotes(spark, root, "auteur"),
                                          _books(spark, root, "categorie", "prix_eur"))


def author_quote_tags(spark: SparkSession, root: str) -> DataFrame:
    return reports.author_quote_tags(_quotes(spark, root, "auteur", "tags"))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.rating_distribution(_books(spark, root, "note"))


def city_geo_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_geo_summary(_stores(spark, root))


def stock_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.stock_by_category(_books(spark, root, "categorie", "disponibilite"))


# Partners, geocoding and privacy -------------------------------------------------------------------

def geocode_partner_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Every partner row with its lookup text, coordinates, score and lookup outcome."""
    geo = geocode_addresses(read_table(spark, root, "partner_rows"),
                            read_table(spark, root, "geocoder_responses"), with_outcome=True)
    return geo.select("source_file", "row_no", "query", "longitude", "latitude", "geocodage_score", "outcome")


def addresses_to_geocode(spark: SparkSession, root: str) -> DataFrame:
    """Addresses without a usable answer and the partner rows that wait for one."""
    return geocode.addresses_to_geocode(read_table(spark, root, "partner_rows"), read_table(spark, root, "geocoder_responses"))


def geocode_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Partner rows and mean match score per (city, lookup outcome)."""
    geo = geocode_addresses(read_table(spark, root, "partner_rows"),
                            read_table(spark, root, "geocoder_responses"), with_outcome=True)
    return geo.groupBy("ville", "outcome").agg(
        F.count(F.lit(1)).alias("rows"),
        mean_half_up("geocodage_score", 2, 5).alias("mean_score"))


def pseudonymize_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Partner rows with contact name, email and phone replaced by pseudonyms."""
    rows = privacy.pseudonymize(read_table(spark, root, "partner_rows"))
    return rows.select("source_file", "row_no", "contact_nom_hash", "contact_email_hash", "contact_telephone_hash")


def erase_subjects(spark: SparkSession, root: str) -> DataFrame:
    """``librairies`` without the rows named by erasure requests."""
    return pipeline.erase_and_replace(spark, _stored_librairies(spark, root), read_table(spark, root, "privacy_requests"))


def privacy_request_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each data-subject request with the number of store rows it names."""
    return privacy.request_matches(_librairies(spark, root), read_table(spark, root, "privacy_requests"))


def export_subject_data(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows named by each access or portability request."""
    return pipeline.export_subjects(_librairies(spark, root), read_table(spark, root, "privacy_requests"),
                                    scratch_path(spark, "subject-exports"))


def purge_expired_bookstores(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                             days: int = 730) -> DataFrame:
    """``librairies`` without rows imported more than ``days`` days before ``as_of``."""
    return pipeline.purge_and_replace(spark, _stored_librairies(spark, root), as_of, days)


def upsert_partner_bookstores(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks merged in import order into one row per store key."""
    return pipeline.merge_workbooks(spark, read_table(spark, root, "partner_rows"),
                                    read_table(spark, root, "geocoder_responses"),
                                    os.path.join(scratch_path(spark, "run"), "librairies"))


def replay_partner_register(spark: SparkSession, root: str, as_of: str = "2027-07-01 00:00:00",
                            days: int = 730) -> DataFrame:
    """``librairies`` rebuilt from all workbook imports and erasure requests, then purged of expired rows."""
    return pipeline.replay_register(spark, read_table(spark, root, "partner_rows"),
                                    read_table(spark, root, "geocoder_responses"),
                                    read_table(spark, root, "privacy_requests"), _stored_librairies(spark, root), as_of, days)


def resolve_partner_stores(spark: SparkSession, root: str) -> DataFrame:
    """Each partner row with the first row of its store, recognised across workbooks."""
    return stores.resolve_stores(read_table(spark, root, "partner_rows"))


def partner_record_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which tracked columns changed each time a store reappears in a later workbook."""
    return partner_ops.partner_record_changes(read_table(spark, root, "partner_rows"))


def partnership_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Store rows, distinct names and geocoded rows per (city, partnership start year)."""
    stores = _librairies(spark, root)
    geocoded = (F.col("latitude") != 0) & (F.col("longitude") != 0)
    return (stores.groupBy("ville", F.year("date_partenariat").alias("year"))
            .agg(F.count(F.lit(1)).alias("stores"),
                 F.countDistinct("nom_librairie").alias("names"),
                 F.count_if(F.coalesce(geocoded, F.lit(False))).alias("geocoded")))


# Snapshot analytics ----------------------------------------------------------------------------

def _books_raw(spark, root):
    return read_table(spark, root, "book_snapshots")


def _quotes_raw(spark, root):
    return read_table(spark, root, "quote_snapshots")


def book_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each title's first known price and every later change across runs."""
    return history.book_price_history(_books_raw(spark, root))


def latest_book_state(spark: SparkSession, root: str) -> DataFrame:
    """Each title's most recent record, cleaned, with first and last run and run count."""
    return history.latest_book_state(_books_raw(spark, root))


def new_titles_per_run(spark: SparkSession, root: str) -> DataFrame:
    return history.new_titles_per_run(_books_raw(spark, root))


def availability_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.availability_changes(_books_raw(spark, root))


def category_price_stats_by_run(spark: SparkSession, root: str) -> DataFrame:
    return history.category_price_stats_by_run(_books_raw(spark, root))


def stock_by_category_by_run(spark: SparkSession, root: str) -> DataFrame:
    return history.stock_by_category_by_run(_books_raw(spark, root))


def snapshot_run_health(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_run_health(_books_raw(spark, root), _quotes_raw(spark, root))


def retried_book_records(spark: SparkSession, root: str) -> DataFrame:
    return history.retried_book_records(_books_raw(spark, root))


def near_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return history.near_duplicate_titles(_books_raw(spark, root))


def books_by_cover(spark: SparkSession, root: str) -> DataFrame:
    """One history per book, followed by its cover image."""
    return covers.books_by_cover(_books_raw(spark, root))


def category_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index per category over the same books from month to month."""
    return covers.category_price_index(_books_raw(spark, root))


def price_change_summary(spark: SparkSession, root: str) -> DataFrame:
    return history.price_change_summary(_books_raw(spark, root))


def quotes_with_several_authors(spark: SparkSession, root: str) -> DataFrame:
    return history.quotes_with_several_authors(_quotes_raw(spark, root))


def validate_book_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw book records failing a length limit or value format, with the reason."""
    raw = _books_raw(spark, root)
    reasons = history.validate_book_records(raw).checkpoint()
    pipeline.quarantine_book_records(raw, os.path.join(scratch_path(spark, "run"), "book_rejects"), reasons)
    return reasons


def validate_partner_rows(spark: SparkSession, root: str) -> DataFrame:
    """Partner rows failing a length limit or the postal-code format, with the reason."""
    partners = read_table(spark, root, "partner_rows")
    reasons = history.validate_partner_rows(partners).checkpoint()
    pipeline.quarantine_partner_rows(partners, os.path.join(scratch_path(spark, "run"), "partner_rejects"), reasons)
    return reasons


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_frequency(_quotes(spark, root, "auteur", "tags"))


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_cooccurrence(_quotes(spark, root, "auteur", "tags"))


def approx_top_tags(spark: SparkSession, root: str) -> DataFrame:
    return tags.approx_top_tags(_quotes(spark, root, "auteur", "tags"))


def store_book_images(spark: SparkSession, root: str) -> DataFrame:
    """Per image key, the bytes of the last record's successfully downloaded cover."""
    return pipeline.store_images(_books_raw(spark, root), read_table(spark, root, "image_fetches"),
                                 os.path.join(scratch_path(spark, "run"), "images"))


def books_missing_images(spark: SparkSession, root: str) -> DataFrame:
    return images.books_missing_images(_books_raw(spark, root), read_table(spark, root, "image_fetches"))


def image_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return images.image_fetch_outcomes(read_table(spark, root, "image_fetches"))


def approx_distinct_titles_per_category(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_titles(_books_raw(spark, root))


def approx_price_quantiles_per_category(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_price_quantiles(_books(spark, root, "categorie", "prix_eur"))


def page_fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fetches, successes, failures and refetched URLs per site and day."""
    pages = read_table(spark, root, "crawled_pages")
    return (pages.groupBy("site", F.to_date("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_if(F.col("http_status") == 200).alias("ok"),
                 F.count_if(F.col("http_status") != 200).alias("failed"),
                 F.countDistinct("url").alias("urls"))
            .select("site", "day", "fetches", "ok", "failed", "urls",
                    (F.col("fetches") - F.col("urls")).alias("refetches")))


def purge_raw_snapshots(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per raw snapshot file: its run time, record count and whether retention keeps it."""
    books, quotes = _books_raw(spark, root), _quotes_raw(spark, root)
    run = scratch_path(spark, "run")
    for name, raw in (("book_snapshots", books), ("quote_snapshots", quotes)):
        replace_table(raw, os.path.join(run, name))
        pipeline.purge_raw_store(spark, os.path.join(run, name), as_of, days)
    return retention.raw_snapshot_retention(books, quotes, as_of, days)


# Stored pages ------------------------------------------------------------------------------------

# Collection time stamped on records extracted by the page jobs, so reruns agree.
DEFAULT_COLLECTED_AT = "2027-01-01T00:00:00"


def next_page_links(spark: SparkSession, root: str) -> DataFrame:
    return pages_ops.next_page_links(read_table(spark, root, "crawled_pages"))


def pages_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Pages for the next crawl: linked but never fetched, or failed at their latest fetch."""
    return pages_ops.pages_to_fetch(read_table(spark, root, "crawled_pages"))


def check_records_against_pages(spark: SparkSession, root: str) -> DataFrame:
    """Books on stored catalogue pages compared with the record last collected before the page."""
    return covers.check_records_against_pages(read_table(spark, root, "crawled_pages"), _books_raw(spark, root))


def pagination_chain(spark: SparkSession, root: str) -> DataFrame:
    return pages_ops.pagination_chain(read_table(spark, root, "crawled_pages"))


def orphan_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages_ops.orphan_pages(read_table(spark, root, "crawled_pages"))


def pagination_cycles(spark: SparkSession, root: str) -> DataFrame:
    return pages_ops.pagination_cycles(read_table(spark, root, "crawled_pages"))


def ingest_catalogue_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw book records extracted from the catalogue pages reached by pagination."""
    run = scratch_path(spark, "run")
    return pipeline.ingest_catalogue(
        read_table(spark, root, "crawled_pages"), read_table(spark, root, "image_fetches"),
        dt.datetime.fromisoformat(DEFAULT_COLLECTED_AT), os.path.join(run, "raw"), os.path.join(run, "books"),
        os.path.join(run, "books_rejects"), os.path.join(run, "images")).drop("snapshot_file", "pos")


def livres_from_crawl(spark: SparkSession, root: str) -> DataFrame:
    """``livres`` built from the stored catalogue pages through a saved raw snapshot."""
    run = scratch_path(spark, "run")
    return pipeline.livres_from_crawl(read_table(spark, root, "crawled_pages"), dt.datetime.fromisoformat(DEFAULT_COLLECTED_AT),
                                      os.path.join(run, "raw"), os.path.join(run, "livres"))


def ingest_quote_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw quote records extracted from the quotation pages reached by pagination."""
    run = scratch_path(spark, "run")
    return pipeline.ingest_quotes(
        read_table(spark, root, "crawled_pages"), dt.datetime.fromisoformat(DEFAULT_COLLECTED_AT),
        os.path.join(run, "raw"), os.path.join(run, "quotes"),
        os.path.join(run, "quotes_rejects")).drop("snapshot_file", "pos")


# Runs that write ------------------------------------------------------------------------------------

def run_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """Export the nine reports as CSV folders under a new run folder; returns the manifest."""
    folder = scratch_path(spark, "reports")
    # Each cleaned table feeds several reports; materialise each once.
    livres = _livres(spark, root).checkpoint()
    citations = _citations(spark, root).checkpoint()
    librairies = _librairies(spark, root).checkpoint()
    return pipeline.run_reports(spark, livres, citations, librairies, folder)


def full_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole flow into a new warehouse folder; returns the report manifest."""
    return pipeline.full_refresh(spark, root, scratch_path(spark, "warehouse"),
                                 dt.datetime.fromisoformat(DEFAULT_COLLECTED_AT))


# Spatial ---------------------------------------------------------------------------------------------

def nearest_partner_store(spark: SparkSession, root: str) -> DataFrame:
    """For each geocoded store, the nearest other geocoded store and the distance in km."""
    from quire.operators import spatial
    return spatial.nearest_partner_store(_librairies(spark, root))


def stores_within_radius(spark: SparkSession, root: str) -> DataFrame:
    """For each geocoded store, other geocoded store rows within 10 km and their distinct names."""
    from quire.operators import spatial
    return spatial.stores_within_radius(_librairies(spark, root), 10.0)


# Learned fills ---------------------------------------------------------------------------------------

def predict_missing_category(spark: SparkSession, root: str) -> DataFrame:
    """Books without a category, with one predicted from the same title's other records or its words."""
    from quire.operators import learning
    raw = _books_raw(spark, root)
    return learning.predict_missing_category(clean_books(raw), raw)


def category_fill_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each way to fill a missing category, on books whose category was hidden from it."""
    from quire.operators import learning
    return learning.category_fill_accuracy(_books_raw(spark, root))


def suggest_quote_tags(spark: SparkSession, root: str) -> DataFrame:
    """Quotes without tags, with three tags suggested from their words and author."""
    from quire.operators import learning
    return learning.suggest_quote_tags(_citations(spark, root))


def title_category_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose raw records disagree on the category, with each category's record count."""
    return history.title_category_conflicts(_books_raw(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Raw book records priced far outside their run and category's interquartile range."""
    return history.price_outliers(_books_raw(spark, root))


def author_new_tags_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per author and crawl run, the tags the author used for the first time."""
    return tags.author_new_tags_per_run(_quotes_raw(spark, root))


def quote_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Quote texts equal up to quotation marks, punctuation, spacing and case."""
    return history.quote_text_variants(_quotes_raw(spark, root))
