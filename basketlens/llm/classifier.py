"""A text classifier on subword embeddings, trained by stochastic gradient descent.

Words and character n-grams are hashed to buckets, each with a learned vector. A text's vector is the
mean over its features, and a softmax layer over it gives the chance of each label. Since both steps
are linear up to the softmax, scoring needs just one number per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.byte_words import Chunk, chunks, mix, powers, prefix, spans

BUCKET_BITS = 17
N_GRAMS = (3, 4, 5)  # in bytes
DIMENSIONS = 10
EPOCHS = 8
RATE = 0.3
#: At most so many labelled texts are taken to train on, chosen by a hash of their ids.
TRAINING_TEXTS = 3000
#: The bucket of any word that repeats the word before it.
REPEAT = 0


class Model(NamedTuple):
    """What scoring needs: each bucket's share in the log-odds of label 1, and their offset."""

    weight: np.ndarray
    offset: float


def features(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of one kind of feature at a time, with where each text's buckets start and end."""
    total = prefix(chunk, fold=False)
    inverse = powers(len(chunk.data))[1]
    text, start, end = spans(chunk)
    key = (total[end] - total[start]) * inverse[start]
    bucket = (mix(key) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    bucket[1:][(key[1:] == key[:-1]) & (text[1:] == text[:-1])] = REPEAT
    at = np.searchsorted(text, np.arange(len(chunk.bounds)))
    yield bucket, at[:-1], at[1:]
    for n in N_GRAMS:
        if len(chunk.data) >= n:
            key = (total[n:] - total[:-n]) * inverse[: len(total) - n]
            key *= np.uint64(0xD6E8FEB86659FD93 + 2 * n)
            bucket = (key >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            # A text shorter than n bytes has none; at the end of the chunk it starts behind the last bucket.
            first = np.minimum(chunk.bounds[:-1], len(bucket))
            yield bucket, first, np.maximum(chunk.bounds[1:] - n + 1, first)


def _counted(texts: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct buckets and their shares among its features."""
    out = []
    for chunk in chunks(texts):
        kinds = list(features(chunk))
        for i in range(len(chunk.bounds) - 1):
            bucket, n = np.unique(np.concatenate([b[first[i] : last[i]] for b, first, last in kinds]), return_counts=True)
            out.append((bucket, (n / max(1, n.sum())).astype(np.float32)))
    return out


def fit(texts: pa.ChunkedArray, labels: np.ndarray, seed: int = 1) -> Model:
    """Train on texts and their labels (0 or 1)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, offset = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    output[0] = -1, 1
    rows = [(b, share, y) for (b, share), y in zip(_counted(texts), labels) if len(b)]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(rows)):
            bucket, share, label = rows[i]
            own = vectors[bucket]
            hidden = share @ own
            z = hidden @ output + offset
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            offset -= rate * 0.1 * error
            # Scaled so that the text's mean moves by rate x gradient, however many features it has.
            vectors[bucket] = own - np.outer(share, rate * back / (share @ share))
    return Model((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(offset[1] - offset[0]))


def score(texts: pa.Array, model: Model) -> np.ndarray:
    """The chance of label 1 for each text. A text without features gets that of the offset alone."""
    out = []
    for chunk in chunks(texts):
        total, count = np.zeros(len(chunk.bounds) - 1), np.zeros(len(chunk.bounds) - 1)
        for bucket, first, last in features(chunk):
            running = np.concatenate([[0.0], np.cumsum(model.weight[bucket], dtype=float)])
            total += running[last] - running[first]
            count += last - first
        out.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + model.offset))))
    return np.concatenate(out) if out else np.zeros(0)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Model:
    """Fit a model to the texts of ``docs`` that ``labels`` (``doc_id``, ``label`` 0 or 1) covers.

    At most ``most`` of them, whose ids hash lowest, come to the driver. Rows without an id, a text or a label are left out;
    without any label the model gives every text the same score.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(most).toArrow()
    return fit(rows["text"], rows["label"].to_numpy().astype(int))


def classify(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """Add each text's chance of label 1; a null text is taken as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts, shared.value))

    return docs.withColumn(into, scored("text"))


def held_out(doc_id: Column, of: int) -> Column:
    """True for about one in ``of`` documents, chosen by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % of == 0, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id"), 5))
    model = train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return classify(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
