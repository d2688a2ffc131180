"""Shared fixtures: one local Spark session, the test data folders, hand-made inputs."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from basketlens.plans.model import RetailModel
from basketlens.sources.schemas import INPUT_SCHEMAS
from tests.compare import register_inputs


def data_dir(name: str) -> str:
    """A folder of the test data, under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("basketlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def duck_sf001():
    con = duckdb.connect()
    register_inputs(con, data_dir("sf0.01"), INPUT_SCHEMAS)
    return con


@pytest.fixture(scope="session")
def duck_odd():
    con = duckdb.connect()
    register_inputs(con, data_dir("odd"), INPUT_SCHEMAS)
    return con


# Column order of each input, for building small tables by hand.
COLUMNS = {name: [f.name for f in schema.fields] for name, schema in INPUT_SCHEMAS.items()}


def make_model(spark, **tables) -> RetailModel:
    """A model over small hand-made inputs; every input not given is empty.

    Each keyword is an input name mapped to a list of row tuples in the
    input's column order (or to dicts with some columns, the rest null).
    """
    inputs = {}
    for name, schema in INPUT_SCHEMAS.items():
        rows = tables.get(name, [])
        if rows and isinstance(rows[0], dict):
            rows = [tuple(r.get(c) for c in COLUMNS[name]) for r in rows]
        inputs[name] = spark.createDataFrame(rows, schema)
    return RetailModel(spark, None, inputs)
