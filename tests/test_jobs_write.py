"""Jobs store what they build, and reports read only the columns they show."""

import glob
import os

import pytest

from quire.plans import jobs
from quire.session import shared_dir


def _run_folders(spark):
    return set(glob.glob(os.path.join(shared_dir(spark), "*", "*"))) | set(glob.glob(os.path.join(shared_dir(spark), "*")))


def test_report_scans_only_its_columns(spark, data_root):
    plan = jobs.stock_by_category(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    schema = jobs.stock_by_category(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "monotonically_increasing_id" not in plan
    assert "image_urls" not in schema and "prix" not in schema
