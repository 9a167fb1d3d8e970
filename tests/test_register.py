"""The bookstore register replayed from imports and erasures, against a walk event by event."""

import os

import pytest
from pyspark.sql import functions as F

from quire.operators.partners import replay_bookstores, shape_bookstores
from quire.plans import jobs
from quire.sources.tables import read_table


def _walk(shaped, requests):
    """Run all events one after the other over a dict of held stores."""
    events = [(r.date_import, 0, r.source_file, r.row_no, r) for r in shaped]
    events += [(r.requested_at, 1, "", r.request_id, r) for r in requests if r.kind == "erasure"]
    ids, held = {}, {}
    for _, erasure, _, _, row in sorted(events, key=lambda e: e[:4]):
        if erasure:
            held = {k: s for k, s in held.items()
                    if not (row.nom_librairie is not None and s.nom_librairie == row.nom_librairie
                            or row.contact_nom_hash is not None and s.contact_nom_hash == row.contact_nom_hash)}
        else:
            key = (row.nom_librairie, row.adresse, row.code_postal)
            held[key] = row
            ids.setdefault(key, len(ids) + 1)
    return {ids[k]: s for k, s in held.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_a_walk_over_all_events(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    partners, responses, requests = (read_table(spark, root, n) for n in ("partner_rows", "geocoder_responses", "privacy_requests"))
    # Erasures of stores that come back, and of stores erased at the moment of their last import.
    named = partners.groupBy("nom_librairie").agg(F.min("imported_at").alias("a"), F.max("imported_at").alias("b"))
    made = named.where(F.crc32("nom_librairie") % 3 < 2).select(
        F.lit(-1).cast("long").alias("request_id"), F.lit("erasure").alias("kind"), "nom_librairie",
        F.lit(None).cast("string").alias("contact_nom_hash"),
        F.when(F.crc32("nom_librairie") % 3 == 0, F.col("a")).otherwise(F.col("b")).alias("requested_at"))
    for asked in (requests, requests.unionByName(made)):
        expected = _walk(shape_bookstores(partners.distinct(), responses).collect(), asked.collect())
        got = {r.id: r for r in replay_bookstores(partners, responses, asked).collect()}
        assert got.keys() == expected.keys() and 0 < len(got)
        assert all(got[i][c] == expected[i][c] for i in got for c in ("nom_librairie", "ville", "date_import", "contact_email_hash"))


def test_the_stored_register_holds_no_expired_rows(spark, medium):
    everything = jobs.replay_partner_register(spark, medium, days=10_000)
    recent = jobs.replay_partner_register(spark, medium)
    cutoff = F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    assert 0 < recent.count() < everything.count()
    assert recent.exceptAll(everything.where(F.col("date_import") >= cutoff)).isEmpty()
    assert recent.count() == everything.where(F.col("date_import") >= cutoff).count()
