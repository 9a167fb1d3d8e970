"""The cleaned tables and the nine reports against their independent SQL at two scales."""

import os

import pytest

from quire.plans import jobs, reports_sql
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    ("build_livres", reports_sql.BUILD_LIVRES_SQL, False),
    ("build_citations", reports_sql.BUILD_CITATIONS_SQL, False),
    ("load_partner_bookstores", reports_sql.LOAD_PARTNER_BOOKSTORES_SQL, False),
    ("geocode_partner_addresses", reports_sql.GEOCODE_PARTNER_ADDRESSES_SQL, False),
    ("category_price_stats", reports_sql.CATEGORY_PRICE_STATS_SQL, True),
    ("city_specialty_categories", reports_sql.CITY_SPECIALTY_CATEGORIES_SQL, True),
    ("price_rank_in_category", reports_sql.PRICE_RANK_IN_CATEGORY_SQL, True),
    ("top_priced_books", reports_sql.TOP_PRICED_BOOKS_SQL, True),
    ("bookstore_cross_source", reports_sql.BOOKSTORE_CROSS_SOURCE_SQL, True),
    ("author_quote_tags", reports_sql.AUTHOR_QUOTE_TAGS_SQL, True),
    ("rating_distribution", reports_sql.RATING_DISTRIBUTION_SQL, True),
    ("city_geo_summary", reports_sql.CITY_GEO_SUMMARY_SQL, True),
    ("stock_by_category", reports_sql.STOCK_BY_CATEGORY_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_against_independent_sql(spark, data_root, scale, name, sql, ordered):
    root = os.path.join(data_root, scale)
    got = rows_of_spark(getattr(jobs, name)(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert_same(got, want, ordered=ordered)
