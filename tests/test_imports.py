"""The library imports without a Spark session and places output under the session's setting."""

from __future__ import annotations

import os
import subprocess
import sys

from basketlens.plans.workspace import dataset_key, job_dir, shared_dir
from basketlens.session import RECOMMENDED, configure

MODULES = [
    "basketlens.config",
    "basketlens.session",
    "basketlens.functions.expressions",
    "basketlens.sources.readers",
    "basketlens.sources.sinks",
    "basketlens.operators.dimensions",
    "basketlens.operators.facts",
    "basketlens.operators.households",
    "basketlens.operators.spend",
    "basketlens.operators.cohorts",
    "basketlens.operators.promotions",
    "basketlens.operators.measures",
    "basketlens.operators.catalog",
    "basketlens.operators.validation",
    "basketlens.plans.tables",
    "basketlens.plans.aggregates",
    "basketlens.plans.reports",
    "basketlens.plans.analyses",
    "basketlens.plans.checks",
    "basketlens.plans.catalog",
    "basketlens.plans.builds",
    "basketlens.streaming.ingest",
    "basketlens.streaming.trend",
]


def test_modules_import_without_spark():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = "import importlib, sys\n" + "".join(f"importlib.import_module('{m}')\n" for m in MODULES)
    code += "from pyspark import SparkContext\nassert SparkContext._active_spark_context is None\n"
    result = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert result.returncode == 0, result.stderr[-2000:]


def test_output_goes_under_the_checkpoint_setting(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == base.rstrip("/")
    assert job_dir(spark, "/data/retail/", "model") == f"{base.rstrip('/')}/basketlens/{dataset_key('/data/retail')}/model"
    assert dataset_key("/data/retail") == dataset_key("/data/retail/") != dataset_key("/other/retail")


def test_recommended_settings_apply(spark):
    class Recorder:
        def __init__(self):
            self.seen = {}

        def config(self, key, value):
            self.seen[key] = value
            return self

    rec = configure(Recorder(), shuffle_partitions=64)
    assert rec.seen["spark.sql.shuffle.partitions"] == "64"
    assert all(rec.seen[k] == v for k, v in RECOMMENDED.items())
