"""Writers round-trip their data; privacy operators honour their boundaries."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from quire.operators import privacy
from quire.plans import pipeline
from quire.schemas import LIBRAIRIES
from quire.sources.snapshots import read_raw_snapshots


def _store(i, name, h, imported):
    return (i, name, "a", "01000", "V", "x", None, Decimal("1.000000"), Decimal("45.000000"), Decimal("0.50"),
            imported, h, None, None)


def test_purge_boundary(spark):
    as_of = dt.datetime(2026, 1, 1)
    cutoff = as_of - dt.timedelta(days=730)
    rows = [_store(1, "a", None, cutoff), _store(2, "b", None, cutoff - dt.timedelta(microseconds=1)),
            _store(3, "c", None, None)]
    df = spark.createDataFrame(rows, LIBRAIRIES)
    kept = sorted(r.id for r in privacy.purge_expired(df, "date_import", "2026-01-01 00:00:00", 730).collect())
    assert kept == [1, 3]


def test_erasure_and_matches(spark):
    stores = spark.createDataFrame([_store(1, "Store A", "h1", None), _store(2, "store a", "h2", None),
                                    _store(3, None, None, None)], LIBRAIRIES)
    # Made-up data-subject requests.
    req = spark.createDataFrame([(10, "erasure", "Store A", None), (11, "access", None, "h2"),
                                 (12, "erasure", None, None), (13, "portability", "Store A", "h1")],
                                "request_id long, kind string, nom_librairie string, contact_nom_hash string"
                                ).withColumn("requested_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    assert sorted(r.id for r in privacy.erase_subjects(stores, req).collect()) == [2, 3]
    matches = {r.request_id: r.matched_rows for r in privacy.request_matches(stores, req).collect()}
    assert matches == {10: 1, 11: 1, 12: 0, 13: 1}
    rows = sorted((r.request_id, r.id) for r in privacy.subject_rows(stores, req).collect())
    assert rows == [(11, 2), (13, 1)]


def test_snapshot_reader_forms(spark):
    folder = tempfile.mkdtemp(prefix="quire-test-snap-")
    with open(os.path.join(folder, "books_20260101_000000.json"), "w") as f:
        f.write('[\n{"titre": "a", "note": 1},\n{"titre": "b", "note": 2},\n\n]\n')
    with open(os.path.join(folder, "books_20260102_000000.json"), "w") as f:
        f.write('[\n{"titre": "c", "note": 1},\n{"titre": "d, e", "note": null}\n\n]\n')
    with open(os.path.join(folder, "books_20260103_000000.json"), "w") as f:
        f.write("[]\n")
    got = sorted((r.snapshot_file, r.pos, r.titre, r.note) for r in read_raw_snapshots(spark, folder).collect())
    assert got == [("books_20260101_000000.json", 0, "a", 1), ("books_20260101_000000.json", 1, "b", 2),
                   ("books_20260102_000000.json", 0, "c", 1), ("books_20260102_000000.json", 1, "d, e", None)]


def test_report_export_manifest(spark, small):
    from quire.plans import jobs
    from quire.sinks.reports import export_reports

    folder = tempfile.mkdtemp(prefix="quire-test-reports-")
    livres = jobs.build_livres(spark, small)
    citations = jobs.build_citations(spark, small)
    stores = jobs.load_partner_bookstores(spark, small)
    manifest = {r.report_no: r for r in pipeline.run_reports(spark, livres, citations, stores, folder).collect()}
    assert sorted(manifest) == list(range(1, 10))
    from quire.plans import reports
    for n in range(1, 10):
        assert manifest[n].error is None
        assert manifest[n].row_count == reports.build_report(n, livres, citations, stores).count()
        assert os.path.isdir(os.path.join(folder, f"requete_{n}"))
    header = open([os.path.join(folder, "requete_6", f) for f in sorted(os.listdir(os.path.join(folder, "requete_6")))
                   if f.endswith(".csv")][0]).readline().strip()
    assert header == "auteur,nombre_citations,tous_les_tags"

    def broken():
        raise ValueError("made-up failure")

    out = export_reports(spark, [(1, "ok", lambda: livres.limit(2)), (2, "bad", broken)], folder + "-b").collect()
    assert (out[0].row_count, out[0].error) == (2, None)
    assert out[1].row_count is None and "made-up failure" in out[1].error


def test_subject_export_folders(spark, medium):
    from quire.plans import jobs

    stores = jobs.load_partner_bookstores(spark, medium)
    requests = spark.read.parquet(os.path.join(medium, "privacy_requests.parquet"))
    folder = tempfile.mkdtemp(prefix="quire-test-subjects-")
    rows = pipeline.export_subjects(stores, requests, folder).collect()
    for kind, sub in (("access", "access"), ("portability", "portability")):
        ids = {r.request_id for r in rows if r.kind == kind}
        written = {int(d.split("=")[1]) for d in os.listdir(os.path.join(folder, sub)) if d.startswith("request_id=")}
        assert written == ids
    portability = [r for r in rows if r.kind == "portability"]
    if portability:
        back = spark.read.json(os.path.join(folder, "portability"))
        assert back.count() == len(portability)
