"""Mix documents of several sources to target weights by repeating or thinning them.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.columns import word_list
from basketlens.llm.storage import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The words each source should give: its weight's share of the total.

    ``sizes`` has ``source`` and ``source_size``, one row per source. No target is above
    ``most`` times the source's size; what a source can't take goes to the others by weight.
    Sources get ``weights`` in code point order of their names, null last, starting over when
    the weights run out.

    The shares follow from one water level: every target is the smaller of its limit and
    level x weight, and the targets sum to the total. With sources ordered by the level at which they reach
    their limit, the level is the highest of those found by taking all sources before one as full.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    full = F.col("limit") / F.col("weight")
    up_to = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("full_at", "place").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(up_to), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("place", place)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("full_at", full)
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _chance(key: Column, seed: int) -> Column:
    """A number from 0 up to 1 that depends on the key and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """Add to each document how often the mix repeats it.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Added columns (an input column of the
    same name is replaced): ``size`` (words; a null text has none), ``source_size``, ``target``
    and ``copies``. A source's rate is its target over its size. Each of its documents is
    taken floor(rate) times, and once more with the rate's fraction as the chance, drawn from a hash
    of ``doc_id`` and ``seed``; so reruns agree, and rows that share a ``doc_id`` share the draw. Null is a
    source like any other.
    """
    sized = docs.withColumn("size", F.size(word_list(F.col("text"))).cast("long")).drop("source_size", "target", "copies")
    # One row per source; the stored table's true size lets Spark broadcast it when it is small.
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets")
    targets = targets.withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    extra = (_chance(F.col("doc_id"), seed) < rate - F.floor(rate)).cast("int")
    return (
        sized.join(targets, sized["source"].eqNullSafe(targets["_source"]), "left")
        .drop("_source")
        .withColumn("copies", (F.floor(rate) + extra).cast("int"))
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as ``plan_mix`` says, with the same columns."""
    planned = plan_mix(docs.select(F.struct("*").alias("_row"), "doc_id", "source", "text"), weights, most, seed)
    return planned.select(F.explode(F.array_repeat("_row", F.col("copies"))).alias("_row")).select("_row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What the mix of all sources takes of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
