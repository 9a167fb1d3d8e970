"""Geocoding partner addresses from stored geocoder answers (an equi-join, never a per-row call)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions import geocode_query, strip_text

# The part of a geocoder FeatureCollection that is read. Numbers are parsed as decimals from their
# text so rounding to the table's scale is exact.
_NUM = T.DecimalType(38, 18)
GEOCODER_BODY = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("geometry", T.StructType([
            T.StructField("coordinates", T.ArrayType(_NUM)),
        ])),
        T.StructField("properties", T.StructType([
            T.StructField("score", _NUM),
        ])),
    ]))),
])

OUTCOMES = ("ok", "no_response", "failed_status", "bad_json", "no_feature", "missing_field")


def best_answers(responses: DataFrame) -> DataFrame:
    """One row per query: whether any answer exists, and the latest status-200 body.

    Ties on fetch time go to the greatest body. A hash aggregate with partial aggregation, so
    retried queries never gather in one task.
    """
    ok = F.when(F.col("status") == 200, F.struct("fetched_at", "body"))
    return (responses.groupBy("query")
            .agg(F.count(F.lit(1)).alias("_answers"), F.count_if(F.col("status") == 200).alias("_ok"),
                 F.max(ok).alias("_best"))
            .select("query", "_answers", "_ok", F.col("_best")["body"].alias("_body")))


def parse_answer(body) -> dict:
    """Columns for a geocoder body: outcome and the three values (zeros unless the outcome is ok)."""
    body = F.col(body) if isinstance(body, str) else body
    # get_json_object also takes single quotes and text after the value; the strict parser and the last sign do not.
    valid = F.try_parse_json(body).isNotNull() & body.rlike(r"[\]}]\s*\z")
    parsed = F.from_json(body, GEOCODER_BODY)
    first = F.get(parsed["features"], 0)
    lon = F.get(first["geometry"]["coordinates"], 0)
    lat = F.get(first["geometry"]["coordinates"], 1)
    score = first["properties"]["score"]
    outcome = (F.when(body.isNull() | ~valid, F.lit("bad_json"))
               .when(first.isNull(), F.lit("no_feature"))
               .when(lon.isNull() | lat.isNull() | score.isNull(), F.lit("missing_field"))
               .otherwise(F.lit("ok")))
    return {"outcome": outcome, "lon": lon, "lat": lat, "score": score}


def geocode_addresses(df: DataFrame, responses: DataFrame, with_outcome: bool = False) -> DataFrame:
    """Add ``longitude``, ``latitude``, ``geocodage_score`` (and optionally ``query``, ``outcome``).

    Left equi-join on the lookup text to one answer per query; every miss (no answer, failed
    status, bad JSON, no feature, missing field) gives zeros for all three. The row count never
    changes.
    """
    adresse = F.col("adresse") if "adresse" in df.columns else F.lit(None).cast("string")
    code_postal = F.col("code_postal") if "code_postal" in df.columns else F.lit(None).cast("string")
    rows = df.withColumn("_query", geocode_query(adresse, code_postal))
    answers = best_answers(responses)
    # Answers hold whole JSON bodies, far larger in memory than their files, so they are never broadcast.
    joined = rows.join(answers.hint("merge"), rows["_query"] == answers["query"], "left").drop(answers["query"])
    parsed = parse_answer(F.col("_body"))
    outcome = (F.when(F.col("_answers").isNull(), F.lit("no_response"))
               .when(F.col("_ok") == 0, F.lit("failed_status"))
               .otherwise(parsed["outcome"]))
    ok = outcome == F.lit("ok")
    zero6 = F.lit(0).cast("decimal(10,6)")
    out = joined.withColumns({
        "outcome": outcome,
        "longitude": F.when(ok, F.round(parsed["lon"], 6).cast("decimal(10,6)")).otherwise(zero6),
        "latitude": F.when(ok, F.round(parsed["lat"], 6).cast("decimal(10,6)")).otherwise(zero6),
        "geocodage_score": F.when(ok, F.round(parsed["score"], 2).cast("decimal(5,2)"))
                            .otherwise(F.lit(0).cast("decimal(5,2)")),
    })
    out = out.withColumnRenamed("_query", "query").drop("_answers", "_ok", "_body")
    if not with_outcome:
        out = out.drop("query", "outcome")
    return out


def addresses_to_geocode(partners: DataFrame, responses: DataFrame) -> DataFrame:
    """Address texts that still have no usable answer: why, how many rows wait, and the attempts so far."""
    rows = geocode_addresses(partners.select("adresse", "code_postal"), responses, with_outcome=True)
    waiting = rows.where((F.col("outcome") != "ok") & (strip_text("query") != "")).groupBy("query", "outcome").agg(
        F.count(F.lit(1)).alias("waiting_rows"))
    tries = responses.join(waiting.select("query"), "query", "left_semi").distinct().groupBy("query").agg(
        F.count(F.lit(1)).alias("tries"), F.max("fetched_at").alias("last_attempt"))
    return waiting.join(tries, "query", "left").select(
        "query", "outcome", "waiting_rows", F.coalesce("tries", F.lit(0)).cast("bigint").alias("attempts"), "last_attempt")
