"""Recommended Spark settings for running the jobs.

The jobs do not require any of these; they are the settings the plans are
designed around. Pass an existing builder to ``configure`` before
``getOrCreate``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Adaptive execution: runtime broadcast choice (size-checked), partition
    # coalescing and splitting of skewed join partitions (hot households and
    # the fuel-like product).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Exact money arithmetic fails loudly on overflow instead of wrapping.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
    # Streaming aggregation state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the recommended settings; size shuffle partitions to the cluster if given."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
