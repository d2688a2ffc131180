"""Readers for the raw inputs.

Parquet inputs are checked against the declared schema from the file footer
before any data is read, then scanned with that schema so Spark prunes columns
and pushes filters into the scan. The columns of CSV inputs are found by the
names in their header and read with their declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.sources.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """An input lacks a declared column or stores it with another type."""


def input_path(root: str, name: str, file_format: str = "parquet") -> str:
    """Location of input ``name`` under the dataset folder ``root``."""
    return f"{root.rstrip('/')}/{name}.{file_format}"


def input_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of every file under ``paths``; their contents aren't read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select("path", "length", "modificationTime")


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes when a file under ``paths`` is added, removed or rewritten."""
    seen = input_files(spark, paths).agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("hash")).first()
    return f"{seen['n']}:{seen['hash']}"


def check_schema(name: str, found: T.StructType, wanted: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in wanted.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"input {name}: " + "; ".join(problems))


def read_input(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """Read one raw Parquet input by name with its declared schema."""
    wanted = INPUT_SCHEMAS[name]
    location = path or input_path(root, name)
    check_schema(name, spark.read.parquet(location).schema, wanted)
    return spark.read.schema(wanted).parquet(location).select(*wanted.fieldNames())


def read_inputs(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Read several raw inputs; all declared inputs by default."""
    return {n: read_input(spark, root, n) for n in (names or INPUT_SCHEMAS)}


# Quotes inside a value are doubled and backslashes are ordinary characters, as in RFC 4180.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one headered CSV input, its declared columns found by name.

    ``path`` is a file or a folder of files with the same header. Columns may stand in any order, and further ones are ignored. A
    missing column raises SchemaMismatch; a value that doesn't parse as its declared type fails the read. An empty field is null, quoted or
    not; ``NA`` stays text and outer spaces are kept. Where a file's lines end in CR LF, such a break within a text becomes LF.

    Text may hold line breaks, so a file with text columns is read by one task. Files with numbers only are split.
    """
    declared = INPUT_SCHEMAS[name]
    types = {f.name: f.dataType for f in declared.fields}
    header = spark.read.options(**CSV_FORMAT, multiLine=True).csv(path).columns
    found = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    check_schema(name, found, declared)
    text = any(isinstance(f.dataType, T.StringType) for f in found.fields)
    rows = spark.read.schema(found).options(**CSV_FORMAT, multiLine=text, enforceSchema=False, mode="FAILFAST").csv(path)
    return rows.select(*(F.nullif(c, F.lit("")).alias(c) if isinstance(types[c], T.StringType) else c for c in types))
