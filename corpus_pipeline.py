"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it left (columns ``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``; others pass through) and decides over all of them:

1. line cleaning: bad lines go, and so do documents that lose too much or repeat themselves
2. near duplicates: one document of each group stays
3. personal data: replaced by placeholders
4. mixing: sources are repeated or thinned to their target weights, so ``doc_id`` may now repeat
5. pieces: the text's SentencePiece ids, with merge-dropout

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.mixing import mix
from basketlens.llm.near_duplicates import near_duplicates
from basketlens.llm.personal_data import redact
from basketlens.llm.pieces import encode_pieces
from basketlens.llm.quality import clean_lines
from basketlens.llm.storage import stored


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the line rules, without their bad lines. Null and empty texts are rejected."""
    kept = clean_lines(docs).where("kept").withColumn("text", F.col("clean_text"))
    return _counted(kept).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group alike in at least 80 % of its five-word shingles: that of the least id.

    Rows that repeat a ``doc_id`` are one document. Rows without one all stay.
    """
    chosen = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns).union(docs.where("doc_id IS NULL"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with placeholders for personal data."""
    return _counted(redact(docs)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mix(docs)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source`` and the piece ids of every document. Copies of a document are cut differently."""
    copy = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("source"))
    return encode_pieces(docs.withColumn("_copy", copy), copy=F.col("_copy")).select("doc_id", "source", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("line cleaning", clean),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixing", mix_sources),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
