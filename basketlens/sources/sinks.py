"""Writers for model tables.

A build never deletes earlier output. Each run writes its tables into a fresh
folder ``<out>/runs/<run_id>/<table>`` and, only after every table is complete,
appends a small manifest of (table_name, row_count, run_id) under
``<out>/manifests``. Readers take a table from the newest run whose manifest
lists it, so a run that stopped half way is never visible and a rerun replaces
the published tables as a whole.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "table_name string, row_count bigint, run_id string, path string, input_version string"

#: Column by which facts are partitioned on storage; readers don't see it.
STORED_YEAR = "Stored_Year"


def new_run_id() -> str:
    """A sortable, unique identifier for one build run."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def table_path(out_dir: str, run_id: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/runs/{run_id}/{name}"


def write_table(df: DataFrame, path: str, partition_by: str | None = None, sort_by: str | None = None) -> int:
    """Write one table as zstd Parquet into a new folder and return its row count.

    With ``partition_by``, each value of that column gets a folder, so that readers can skip the others. With ``sort_by``,
    rows are in order within each file, so that its row groups can be skipped by that column.

    The rows are counted by an observation on the write itself, so counting
    costs no second job.
    """
    seen = Observation()
    order = [c for c in (partition_by, sort_by) if c]
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = (counted.sortWithinPartitions(*order) if sort_by else counted).write.mode("errorifexists").option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return int(seen.get["rows"])


def write_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out_dir: str,
    run_id: str | None = None,
    concurrency: int = 8,
    input_version: str | None = None,
    partition_by: dict[str, str] | None = None,
    sort_by: dict[str, str] | None = None,
) -> DataFrame:
    """Write named tables as one run and publish them; return (table_name, row_count).

    Tables are independent Spark jobs, so up to ``concurrency`` of them are
    submitted at once; small dimension writes then overlap with the large
    fact writes instead of leaving the cluster idle between jobs. The manifest
    keeps ``input_version``, so that a reader can tell whether the inputs have changed since.
    ``partition_by`` and ``sort_by`` give some tables' columns for ``write_table``.
    """
    run_id = run_id or new_run_id()
    paths = {name: table_path(out_dir, run_id, name) for name in tables}
    by, order = partition_by or {}, sort_by or {}
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        counts = dict(zip(tables, pool.map(lambda n: write_table(tables[n], paths[n], by.get(n), order.get(n)), tables)))
    entries = [(name, counts[name], run_id, paths[name], input_version) for name in tables]
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(
        f"{out_dir.rstrip('/')}/manifests/{run_id}"
    )
    return manifest.select("table_name", "row_count")


def published_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published run of every table under ``out_dir``."""
    manifests = spark.read.schema(MANIFEST_SCHEMA).json(f"{out_dir.rstrip('/')}/manifests/*")
    latest = manifests.groupBy("table_name").agg(
        F.max_by(F.struct("run_id", "path", "row_count", "input_version"), "run_id").alias("m")
    )
    return latest.select("table_name", "m.run_id", "m.path", "m.row_count", "m.input_version")


def published_paths(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Table name to folder of its newest published copy (one small row per table name)."""
    return {r["table_name"]: r["path"] for r in published_tables(spark, out_dir).select("table_name", "path").collect()}


def read_model_table(
    spark: SparkSession, out_dir: str, name: str, paths: dict[str, str] | None = None, year: int | None = None
) -> DataFrame:
    """Read the newest published copy of a model table; ``paths`` reuses a resolved manifest.

    ``year`` gives only that year's rows of a fact stored by year; the files of other years aren't opened.
    """
    paths = paths if paths is not None else published_paths(spark, out_dir)
    if name not in paths:
        raise FileNotFoundError(f"no published table {name!r} under {out_dir}")
    rows = spark.read.parquet(paths[name])
    if year is not None:
        rows = rows.where(F.col(STORED_YEAR) == year)
    return rows.drop(STORED_YEAR)
