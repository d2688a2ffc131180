"""Whole build jobs that write the model, the aggregates and the catalog.

All three write through ``sources.sinks.write_tables``: each run lands in a
fresh folder and is published by a manifest only once every table is
complete, so a stopped run is never read and a rerun replaces the published
tables as a whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import year_of_day
from basketlens.operators import catalog as cat
from basketlens.plans.model import AGGREGATE_TABLES, MODEL_TABLES, RetailModel, StoredModel
from basketlens.plans.workspace import job_dir
from basketlens.sources.readers import input_path, input_version, read_csv_input, read_input
from basketlens.sources.schemas import INPUT_SCHEMAS
from basketlens.sources.sinks import STORED_YEAR, published_paths, published_tables, read_model_table, write_tables

# What the model tables are built from; the catalog documents aren't part of it.
MODEL_INPUTS = tuple(name for name in INPUT_SCHEMAS if name != "model_specs")

# The large facts, and the column that orders their rows on storage.
FACT_ORDER = {"fact_transactions": "DAY", "fact_causal_weekly": "WEEK_NO"}


def _by_year(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The large facts with the year to store them under; a week belongs to the year of its last day."""
    days = {"fact_transactions": F.col("DAY"), "fact_causal_weekly": F.col("WEEK_NO") * config.WEEK_DAYS}
    return tables | {name: tables[name].withColumn(STORED_YEAR, year_of_day(day)) for name, day in days.items()}


def model_dir(spark: SparkSession, root: str) -> str:
    """Where the core build of a dataset publishes its model tables."""
    return job_dir(spark, root, "model")


def aux_dir(spark: SparkSession, root: str) -> str:
    """Where the second build of a dataset publishes its aggregates and catalog."""
    return job_dir(spark, root, "aux")


def model_input_version(spark: SparkSession, root: str, file_format: str = "parquet") -> str:
    """The version of the files that a dataset's model is built from."""
    return input_version(spark, [input_path(root, name, file_format) for name in MODEL_INPUTS])


def core_model_build(
    spark: SparkSession, root: str, out_dir: str | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Raw inputs to the eleven-table dimensional model, written as zstd Parquet.

    Every input is read with its declared schema (a missing or mistyped column
    fails the job). ``file_format`` is ``parquet`` or ``csv`` (headered files
    named like ``product.csv``). Facts are stored in a folder per year and, within their files, in order of
    day or week, so that later jobs can skip what they don't need. Returns the row count of each written table.
    """
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"file_format must be parquet or csv, not {file_format!r}")
    # Taken before any input is read: a file that changes during the build makes the result outdated.
    version = model_input_version(spark, root, file_format)
    inputs = None
    if file_format == "csv":
        inputs = {name: read_csv_input(spark, input_path(root, name, "csv"), name) for name in MODEL_INPUTS}
    m = RetailModel(spark, root, inputs)
    return write_tables(
        spark, _by_year(m.tables()), out_dir or model_dir(spark, root), input_version=version,
        partition_by=dict.fromkeys(FACT_ORDER, STORED_YEAR), sort_by=FACT_ORDER,
    )


def input_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every raw input, read with its declared schema, written once as zstd Parquet.

    Converting the inputs once lets every later job scan compressed columnar
    copies instead of the original files. Returns the row count of each
    written copy.
    """
    inputs = {name: read_input(spark, root, name) for name in INPUT_SCHEMAS}
    return write_tables(spark, inputs, out_dir or job_dir(spark, root, "inputs"))


def stored_model_tables(spark: SparkSession, root: str, model_out: str | None = None) -> DataFrame:
    """The published model tables read back by name, with the rows each holds.

    Builds the model first when none of the present inputs is published. Each count comes
    from the stored files, so it checks the published copy as readers see it.
    """
    model_out = model_out or model_dir(spark, root)
    if not has_published_model(spark, model_out, root):
        core_model_build(spark, root, model_out)
    paths = published_paths(spark, model_out)
    counts = [(name, read_model_table(spark, model_out, name, paths).count()) for name in MODEL_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def has_published_model(spark: SparkSession, out_dir: str, root: str, names: tuple[str, ...] = MODEL_TABLES) -> bool:
    """True when every table of ``names`` has a published copy under ``out_dir``, built from the present files of ``root``."""
    try:
        built = {r["table_name"]: r["input_version"] for r in published_tables(spark, out_dir).collect()}
    except AnalysisException:
        return False
    return set(names) <= set(built) and {built[name] for name in names} == {model_input_version(spark, root)}


def _catalog_tables(model_specs: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    classified = cat.classify_specs(model_specs)
    specs = cat.valid_specs(classified)
    return {name: build(specs) for name, build in cat.CATALOG_BUILDERS.items()}, cat.quarantined_specs(classified)


def aux_model_build(
    spark: SparkSession, root: str, model_out: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """The stored model to the four analytical aggregates and the five catalog tables.

    Reads the model published by ``core_model_build`` (building it first when
    none is published or its input files have changed since) instead of recomputing it from the raw files.
    Returns the row count of each written table.
    """
    model_out = model_out or model_dir(spark, root)
    if not has_published_model(spark, model_out, root):
        core_model_build(spark, root, model_out)
    version = model_input_version(spark, root)
    out_dir = out_dir or aux_dir(spark, root)
    m = StoredModel(spark, model_out, root)
    m.take_once(["category_trends"], f"{out_dir}/sums")
    tables = {name: getattr(m, name) for name in AGGREGATE_TABLES}
    catalog, _ = _catalog_tables(m.model_specs)
    tables.update(catalog)
    return write_tables(spark, tables, out_dir, input_version=version)


def model_catalog_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse every spec document, quarantine the unreadable ones, write the five catalog tables.

    Returns one row per written table; the ``quarantine`` row counts the
    invalid documents, which are written with their spec_id.
    """
    m = RetailModel(spark, root)
    catalog, quarantine = _catalog_tables(m.model_specs)
    catalog["quarantine"] = quarantine
    return write_tables(spark, catalog, out_dir or job_dir(spark, root, "catalog")).select(
        "table_name", F.col("row_count").cast("long")
    )


def _count_sql(name: str, query: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query.strip()})"


def _aux_model_build_sql() -> str:
    from basketlens.plans import aggregates, catalog

    parts = {name: getattr(aggregates, f"{name.upper()}_SQL") for name in AGGREGATE_TABLES}
    parts.update({name: getattr(catalog, f"{name.upper()}_SQL") for name in cat.CATALOG_BUILDERS})
    return "\nUNION ALL\n".join(_count_sql(n, q) for n, q in parts.items())


# Check SQL (DuckDB over the raw inputs): the row counts the aux build reports.
AUX_MODEL_BUILD_SQL = _aux_model_build_sql()

# Check SQL: the row count of every raw input.
INPUT_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in ("transaction_data", "product", "hh_demographic", "campaign_desc", "campaign_table", "coupon",
                 "coupon_redempt", "causal_data", "model_specs")
)
