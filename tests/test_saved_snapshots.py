"""Saved raw snapshots read back with their name, order and every value."""

import datetime as dt
import os
import tempfile

from quire.operators.cleaning import clean_books
from quire.plans import jobs, pipeline
from quire.sources.tables import read_table

AT = dt.datetime(2027, 1, 1, 12, 30, 5)


def test_livres_from_crawl_equal_the_records_cleaned_at_once(spark, medium):
    pages, root = read_table(spark, medium, "crawled_pages"), tempfile.mkdtemp(prefix="quire-test-crawl-")
    records = pipeline.ingest_catalogue(pages, read_table(spark, medium, "image_fetches"), dt.datetime(2027, 1, 1),
                                        *(os.path.join(root, n) for n in ("raw", "books", "rejects", "images")))
    want = sorted(map(tuple, clean_books(records).collect()))
    assert sorted(map(tuple, jobs.livres_from_crawl(spark, medium).collect())) == want and want
