"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from basketlens.plans.workspace import shared_dir


def new_folder(spark, name: str) -> str:
    """A path not used before, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    This cuts the lineage, so a lost executor costs no recomputation, and gives Spark the
    table's true size, by which it decides whether a join may broadcast it. The folder stays
    until the owner of ``spark.checkpoint.dir`` clears it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
