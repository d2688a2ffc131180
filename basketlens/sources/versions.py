"""Stored tables that change batch by batch.

A table is a set of parts, each a folder of Parquet files. A batch writes new parts into fresh folders and then publishes one small list
of the parts that make up every table from now on. Nothing is changed in place: a batch that stops half way leaves the
last version as it was, and a reader sees all of a batch or nothing. Parts that a later batch replaced are no longer read; their
folders stay until the owner of the store removes them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTS = "table_name string, part string, path string, note string"


class VersionedTables:
    """The newest published version of the tables under ``folder``. One writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        try:
            lists = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{self.folder}/versions")
            newest = lists.agg(F.max("path")).first()[0]
        except AnalysisException:
            newest = None
        rows = spark.read.schema(PARTS).json(newest).collect() if newest else []
        self.version = int(newest.rsplit("/", 2)[1].split("-")[0]) if newest else -1
        self.parts = {(r["table_name"], r["part"]): (r["path"], r["note"]) for r in rows}

    def notes(self, table: str) -> dict[str, str]:
        """What was noted with each part of a table."""
        return {part: note for (name, part), (_, note) in self.parts.items() if name == table}

    def read(self, table: str, schema: StructType | str, parts: set[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts; no rows if none is stored."""
        paths = sorted(path for (name, part), (path, _) in self.parts.items() if name == table and path and (parts is None or part in parts))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, by: str | None = None) -> str:
        """Write rows to a new folder, with a folder ``by=value`` per value of a column if given; return its path."""
        path = f"{self.folder}/parts/{uuid4().hex}"
        writer = rows.write.option("compression", "zstd")
        (writer.partitionBy(by) if by else writer).parquet(path)
        return path

    def publish(self, changed: dict[tuple[str, str], tuple[str | None, str | None]]) -> None:
        """Put the changed parts, given as (table, part) to (path, note), in place of those of the last version."""
        self.parts |= changed
        self.version += 1
        rows = [(*key, *value) for key, value in self.parts.items()]
        self.spark.createDataFrame(rows, PARTS).coalesce(1).write.json(f"{self.folder}/versions/{self.version:012d}-{uuid4().hex}")
