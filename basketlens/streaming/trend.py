"""Household yearly spend and trend label, kept current as line items stream in.

A stateful streaming aggregation keeps each household's year-1 and year-2
totals in the state store. Every micro-batch emits the households it changed
(update mode), and ``foreachBatch`` puts their new rows in place of the old
ones in a stored table with one row per household. Only the buckets of the
changed households are rewritten. A batch replayed after a restart has the
same totals as at its first attempt, so restarts neither lose nor double lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.expressions import trend_label
from basketlens.operators.household_table import stored_households, touched_buckets, write_buckets
from basketlens.operators.households import yearly_spend_columns
from basketlens.plans.workspace import job_dir
from basketlens.sources.readers import input_path
from basketlens.sources.versions import VersionedTables
from basketlens.streaming.ingest import line_item_stream, source_dir

# Layout of the aggregation state (yearly sums in whole cents) and of the stored table. A change of
# layout gets a new folder, so a restart never loads state of another shape.
STATE_VERSION = 3


def _upsert(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("HH_Trend", trend_label("Spend_Y1", "Spend_Y2")).persist()
        buckets = touched_buckets(changed)
        if buckets:
            store = VersionedTables(batch.sparkSession, table_dir)
            kept = stored_households(store, buckets).join(changed, "household_key", "left_anti")
            store.publish(write_buckets(store, kept.unionByName(changed), buckets))
        changed.unpersist()

    return write


def start_trend_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Start the incremental household trend query; returns the StreamingQuery."""
    totals = line_item_stream(spark, source, max_files_per_trigger).groupBy("household_key").agg(
        *yearly_spend_columns()
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(_upsert(f"{out_dir}/table"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_trends(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored table after the last finished batch."""
    return stored_households(VersionedTables(spark, f"{out_dir}/table"))


def household_trend_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the dataset's line items into the per-household trend table and return it.

    A second run resumes from the last one's progress and reads only new files. If a file that was read has
    changed or gone since, it starts anew.
    """
    source = input_path(root, "transaction_data")
    out = out_dir or source_dir(spark, job_dir(spark, root, f"household_trend_stream/state-v{STATE_VERSION}"), source)
    query = start_trend_stream(spark, source, out)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_trends(spark, out)
