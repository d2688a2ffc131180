"""A reproducible shuffle into shards: a keyed permutation of global row numbers.

A Feistel network permutes a power of four that is at least the number of rows; a result beyond
the last row is permuted again until it falls within (cycle walking). So each row's shard and slot
follow from its row number alone, and no data need be moved to shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketlens.llm.byte_words import mix
from basketlens.llm.storage import stored

ROUNDS = 6


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Map 0 ... n-1 onto itself, one to one, in an order that depends on ``seed``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(ROUNDS + 1))
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def number_rows(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``row_number``: 0, 1, 2 ... over all rows in the given order.

    Rows are range partitioned and sorted, then each partition's numbers start where the
    last one's ended; only one count per partition meets in one task. Rows that tie in every
    ordering column are interchangeable.
    """
    place = F.monotonically_increasing_id()
    # Stored, since numbering must see the very partitions whose rows were counted.
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), "numbered")
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1)
    return placed.join(starts, "_part").withColumn("row_number", number).drop("_part", "_place", "_start")


def assign_shards(rows: DataFrame, *order: str, shards: int = 8, seed: int = 11) -> DataFrame:
    """Add ``shard`` and ``slot`` to each row: shard sizes are at most one apart, slots have no gaps.

    ``order`` names columns that fix the rows' numbers, so equal inputs give equal shards.
    Nulls come first. An input column named ``row_number``, ``shard`` or ``slot`` is replaced.
    """
    numbered = number_rows(rows.drop("row_number", "shard", "slot"), *order)
    n = numbered.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return (
        numbered.withColumn("_to", place("row_number"))
        .withColumns({"shard": (F.col("_to") % shards).cast("int"), "slot": F.floor(F.col("_to") / shards).cast("long")})
        .drop("_to")
    )


def _bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among eight shards of equally many rows."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(_bytes(F.col("text"))) + 1).cast("long").alias("size"), F.crc32(_bytes(F.col("text"))).alias("text_crc32"),
    )
    return assign_shards(docs, "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
