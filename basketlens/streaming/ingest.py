"""Streaming ingest of line items into the transaction fact.

The source is a folder of Parquet files read as a stream with the declared
schema; each micro-batch is transformed exactly as the batch fact and
appended by the Parquet file sink. The sink's commit log and the query's
checkpoint together make the append exactly once: a restart resumes from the
last committed batch, and readers of the sink folder only see files of
committed batches. Arrival order does not matter, so late lines (earlier days
arriving after later ones) are appended like any other.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.facts import build_fact_transactions
from basketlens.plans.workspace import job_dir
from basketlens.sources.readers import input_files, input_path
from basketlens.sources.schemas import TRANSACTION_DATA
from basketlens.sources.sinks import new_run_id


def as_glob(path: str) -> str:
    """The same location written as a glob pattern.

    The file stream source treats a plain path as the partition base folder,
    which fails when the path is a single file; a glob that matches only
    that path (its last character as a one-letter class) works for a file and
    for a folder alike.
    """
    clean = path.rstrip("/")
    if any(ch in clean for ch in "*?[{"):
        return clean
    return f"{clean[:-1]}[{clean[-1]}]"


def line_item_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw line items as a stream, with the declared schema."""
    reader = spark.readStream.schema(TRANSACTION_DATA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_glob(source))


def source_dir(spark: SparkSession, job_folder: str, source: str) -> str:
    """The folder to resume a stream over ``source`` in, or a new one if files that it has read were changed or removed.

    A stream's progress names the files it has read but doesn't notice when one is rewritten, so
    the sizes and times of the files are kept beside it.
    """
    files, seen = input_files(spark, [source]), f"{job_folder}/files"
    try:
        known = spark.read.parquet(seen)
        run = known.agg(F.max("run")).first()[0]
        known = known.where(F.col("run") == run).drop("run")
        if not known.exceptAll(files).isEmpty():
            run, known = new_run_id(), known.limit(0)
        new = files.exceptAll(known)
    except AnalysisException:
        run, new = new_run_id(), files
    new.withColumn("run", F.lit(run)).write.mode("append").parquet(seen)
    return f"{job_folder}/{run}"


def start_fact_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Start the ingest query; returns the StreamingQuery.

    ``out_dir`` holds the fact table (``fact``) and the query checkpoint
    (``checkpoint``); reuse the same folder to resume after a stop.
    """
    fact = build_fact_transactions(line_item_stream(spark, source, max_files_per_trigger))
    writer = (
        fact.writeStream.format("parquet")
        .option("compression", "zstd")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(f"{out_dir}/fact")


def read_ingested_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact table as committed so far."""
    return spark.read.schema(build_fact_transactions_schema(spark)).parquet(f"{out_dir}/fact")


def build_fact_transactions_schema(spark: SparkSession):
    return build_fact_transactions(spark.createDataFrame([], TRANSACTION_DATA)).schema


def transactions_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the dataset's line items as a stream into the fact table and return that table.

    Runs until everything available has been appended; a second run
    resumes from the last one's progress and adds only new files. If a file that was read has
    changed or gone since, it starts anew.
    """
    source = input_path(root, "transaction_data")
    out = out_dir or source_dir(spark, job_dir(spark, root, "transactions_stream"), source)
    query = start_fact_ingest(spark, source, out)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_ingested_fact(spark, out)
