"""What a job holds or sends at once must not grow with its input."""

import glob
import os

import pandas as pd
from pyspark.sql import functions as F
from quire.operators.geocode import geocode_addresses
from quire.plans import pipeline


def test_geocoder_answers_are_not_broadcast(spark):
    """A made-up address without an answer."""
    partners = spark.createDataFrame([("1 rue A", "01000")], "adresse string, code_postal string")
    answers = spark.createDataFrame([], "query string, status int, body string, fetched_at timestamp_ntz")
    assert "Broadcast" not in geocode_addresses(partners, answers)._jdf.queryExecution().executedPlan().toString()


def test_an_exported_request_is_one_file(spark, tmp_path):
    """Made-up stores that all have the name of one request."""
    stores = spark.range(0, 400, 1, 8).select("id", F.lit("a").alias("nom_librairie"), F.lit("h").alias("contact_nom_hash"))
    requests = spark.createDataFrame([("r1", "access", None, "a", None)], "request_id string, kind string, "
                                     "requested_at timestamp_ntz, nom_librairie string, contact_nom_hash string")
    assert pipeline.export_subjects(stores, requests, str(tmp_path)).count() == 400
    assert len(glob.glob(os.path.join(tmp_path, "access", "request_id=r1", "part-*"))) == 1
