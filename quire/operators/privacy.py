"""Privacy operators: pseudonymisation, erasure, retention and subject-request matching.

Erasure and retention produce a new version of a table; removing the old version is the job of
the sink (:mod:`quire.sinks.versions`), since an erased row stays readable until it is gone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import pseudonym

CONTACT_COLUMNS = ("contact_nom", "contact_email", "contact_telephone")


def pseudonymize(df: DataFrame, columns: Sequence[str] = CONTACT_COLUMNS) -> DataFrame:
    """Replace each personal column ``c`` present by ``c_hash`` (16 hex digits of SHA-256)."""
    present = [c for c in columns if c in df.columns]
    out = df.withColumns({f"{c}_hash": pseudonym(c) for c in present})
    return out.drop(*present)


def _requests(requests: DataFrame, kinds: Sequence[str] | None) -> DataFrame:
    if kinds is not None:
        requests = requests.where(F.col("kind").isin(list(kinds)))
    return requests.select(
        "request_id", "kind", F.col("requested_at"),
        F.col("nom_librairie").alias("_req_nom"), F.col("contact_nom_hash").alias("_req_hash"))


def _matches(stores: DataFrame, requests: DataFrame, kinds: Sequence[str] | None) -> DataFrame:
    """(request, store id) pairs where the name or the contact-name hash matches; each pair once.

    Two equi-joins (one per key) instead of a join on an OR condition, which Spark could only
    run as a nested loop. NULL never matches.
    """
    req = _requests(requests, kinds)
    by_name = (stores.where(F.col("nom_librairie").isNotNull())
               .join(req.where(F.col("_req_nom").isNotNull()),
                     stores["nom_librairie"] == req["_req_nom"], "inner")
               .select("request_id", "kind", stores["id"]))
    by_hash = (stores.where(F.col("contact_nom_hash").isNotNull())
               .join(req.where(F.col("_req_hash").isNotNull()),
                     stores["contact_nom_hash"] == req["_req_hash"], "inner")
               .select("request_id", "kind", stores["id"]))
    return by_name.unionByName(by_hash).distinct()


def erase_subjects(stores: DataFrame, requests: DataFrame, kinds: Sequence[str] = ("erasure",)) -> DataFrame:
    """Store rows not named by any erasure request (by exact name or contact-name hash)."""
    req = _requests(requests, kinds)
    names = req.where(F.col("_req_nom").isNotNull()).select("_req_nom").distinct()
    hashes = req.where(F.col("_req_hash").isNotNull()).select("_req_hash").distinct()
    kept = stores.join(names, stores["nom_librairie"] == names["_req_nom"], "left_anti")
    return kept.join(hashes, kept["contact_nom_hash"] == hashes["_req_hash"], "left_anti")


def request_matches(stores: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request (every kind): the number of store rows it names; 0 when none."""
    pairs = _matches(stores, requests, None).groupBy("request_id").agg(F.count(F.lit(1)).alias("matched_rows"))
    base = requests.select("request_id", "kind", "requested_at")
    return (base.join(pairs, "request_id", "left")
            .select("request_id", "kind", "requested_at",
                    F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint").alias("matched_rows")))


def subject_rows(stores: DataFrame, requests: DataFrame,
                 kinds: Sequence[str] = ("access", "portability")) -> DataFrame:
    """One row per (access or portability request, store row it names), with the stored columns."""
    pairs = _matches(stores, requests, kinds)
    return pairs.join(stores, "id", "inner").select("request_id", "kind", *stores.columns)


def purge_expired(df: DataFrame, column: str, as_of, days: int) -> DataFrame:
    """Rows with ``column`` at or after ``as_of`` minus exactly ``days`` x 24 hours; NULL stays."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    c = F.col(column)
    return df.where(c.isNull() | (c >= cutoff))
