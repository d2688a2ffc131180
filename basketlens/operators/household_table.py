"""A stored table with one row per household, kept in buckets so that a batch rewrites only those it touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.sources.versions import VersionedTables

TABLE = "household_trend"
SCHEMA = "household_key bigint, Spend_Y1 decimal(18,2), Spend_Y2 decimal(18,2), HH_Trend string"
#: Part of the stored layout: a table keeps the number of buckets that it began with.
BUCKETS = 64


def bucket() -> Column:
    return F.pmod(F.xxhash64("household_key"), F.lit(BUCKETS)).cast("int")


def touched_buckets(households: DataFrame) -> set[str]:
    """The buckets of the given households; at most ``BUCKETS`` values."""
    return {str(r[0]) for r in households.select(bucket()).distinct().collect()}


def stored_households(store: VersionedTables, buckets: set[str] | None = None) -> DataFrame:
    return store.read(TABLE, SCHEMA, buckets)


def write_buckets(store: VersionedTables, rows: DataFrame, buckets: set[str]) -> dict:
    """Write the new contents of whole buckets; returns the parts to publish."""
    path = store.write(rows.withColumn("bucket", bucket()).repartition("bucket"), by="bucket")
    return {(TABLE, b): (f"{path}/bucket={b}", None) for b in buckets}
