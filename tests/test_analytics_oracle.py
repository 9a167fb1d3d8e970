"""Snapshot, partner, privacy and image analytics against their independent SQL."""

import os

import pytest
from quire.plans import analytics_sql as A
from quire.plans import jobs
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    ("book_price_history", A.BOOK_PRICE_HISTORY_SQL),
    ("latest_book_state", A.LATEST_BOOK_STATE_SQL),
    ("new_titles_per_run", A.NEW_TITLES_PER_RUN_SQL),
    ("availability_changes", A.AVAILABILITY_CHANGES_SQL),
    ("category_price_stats_by_run", A.CATEGORY_PRICE_STATS_BY_RUN_SQL),
    ("stock_by_category_by_run", A.STOCK_BY_CATEGORY_BY_RUN_SQL),
    ("snapshot_run_health", A.SNAPSHOT_RUN_HEALTH_SQL),
    ("retried_book_records", A.RETRIED_BOOK_RECORDS_SQL),
    ("tag_frequency", A.TAG_FREQUENCY_SQL),
    ("tag_cooccurrence", A.TAG_COOCCURRENCE_SQL),
    ("quotes_with_several_authors", A.QUOTES_WITH_SEVERAL_AUTHORS_SQL),
    ("validate_book_records", A.VALIDATE_BOOK_RECORDS_SQL),
    ("validate_partner_rows", A.VALIDATE_PARTNER_ROWS_SQL),
    ("image_fetch_outcomes", A.IMAGE_FETCH_OUTCOMES_SQL),
    ("books_missing_images", A.BOOKS_MISSING_IMAGES_SQL),
    ("store_book_images", A.STORE_BOOK_IMAGES_SQL),
    ("page_fetch_summary", A.PAGE_FETCH_SUMMARY_SQL),
    ("purge_raw_snapshots", A.PURGE_RAW_SNAPSHOTS_SQL),
    ("privacy_request_matches", A.PRIVACY_REQUEST_MATCHES_SQL),
    ("erase_subjects", A.ERASE_SUBJECTS_SQL),
    ("export_subject_data", A.EXPORT_SUBJECT_DATA_SQL),
    ("purge_expired_bookstores", A.PURGE_EXPIRED_BOOKSTORES_SQL),
    ("partnership_cohorts", A.PARTNERSHIP_COHORTS_SQL),
    ("upsert_partner_bookstores", A.UPSERT_PARTNER_BOOKSTORES_SQL),
    ("pseudonymize_contacts", A.PSEUDONYMIZE_CONTACTS_SQL),
    ("geocode_outcome_summary", A.GEOCODE_OUTCOME_SUMMARY_SQL),
    ("books_by_cover", A.BOOKS_BY_COVER_SQL),
    ("category_price_index", A.CATEGORY_PRICE_INDEX_SQL),
    ("addresses_to_geocode", A.ADDRESSES_TO_GEOCODE_SQL),
    ("price_change_summary", A.PRICE_CHANGE_SUMMARY_SQL),
    ("partner_record_changes", A.PARTNER_RECORD_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_independent_sql(spark, data_root, scale, name, sql):
    root = os.path.join(data_root, scale)
    got = rows_of_spark(getattr(jobs, name)(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert_same(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_fills_against_independent_sql(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    got = rows_of_spark(jobs.category_fill_accuracy(spark, root))
    assert_same([r for r in got if r[0] != "title_model"], rows_of_duck(duck(root), A.CATEGORY_FILL_ACCURACY_SQL))
    model = [r for r in got if r[0] == "title_model"]
    assert sum(r[2] for r in model) == sum(r[3] for r in model) > 0  # it answers for every held-out book
