"""Physical plans of the reports: JVM-only operators, no product of whole tables, pruned scans."""

import os

from quire.plans import reports
from quire.sources.tables import read_table
from quire.operators.cleaning import clean_books, clean_quotes
from quire.operators.partners import load_bookstores

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_on_the_jvm_and_never_multiply_tables(spark, medium):
    livres = clean_books(read_table(spark, medium, "book_snapshots"))
    citations = clean_quotes(read_table(spark, medium, "quote_snapshots"))
    stores = load_bookstores(read_table(spark, medium, "partner_rows"),
                             read_table(spark, medium, "geocoder_responses"))
    for number, name, _ in reports.REPORTS:
        df = reports.build_report(number, livres, citations, stores)
        df.collect()
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), name
        assert "CartesianProduct" not in plan, name
        if "NestedLoopJoin" in plan:
            # Only aggregated sides may be combined without a key.
            assert plan.count("HashAggregate") >= 2, name
