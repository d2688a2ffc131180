"""Near duplicates: MinHash bands propose pairs, sequential Bayesian tests prune them, whole shingle sets confirm.

Texts with equal shingle sets form a class, and only one row of each class goes on. Classes that
share a band of their signatures are first compared with one centre per band. Members of bands that
still hold several components are then joined by their rarest shingles, of which any two similar sets share one. So no link
is lost, and texts that only have a common passage never meet, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.byte_words import Chunk, chunks, mix, words
from basketlens.llm.graph import connected_components
from basketlens.llm.storage import stored

# A pair at a similarity of 0.8 shares no band with a chance of 1 in 10,000, one at 0.85 of 1 in a million.
BANDS = 30
BAND_ROWS = 6
HASHES = BANDS * BAND_ROWS
#: Signature rows kept for the sequential test.
COMPARED = 96
#: Signature rows that the sequential test compares before each decision.
BATCH = 16
#: Chance accepted of pruning a pair that is similar enough.
MISS = 1e-6

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_TIMES, _PLUS = (_SEEDS[:HASHES] | np.uint64(1)).astype(np.uint32) | np.uint32(1), _SEEDS[HASHES:].astype(np.uint32)


def shingles(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys of each text's distinct ``size``-word shingles, sorted, and where each text's start.

    A-Z count as a-z. A text of fewer words has one shingle of all of them; one without words has none.
    """
    found = words(chunk, fold=True)
    n = len(chunk.bounds) - 1
    count = np.bincount(found.text, minlength=n)
    each = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.cumsum(count) - count
    text = np.repeat(np.arange(n), each)
    at = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    key = np.zeros(len(text), np.uint64)
    padded = np.concatenate([found.key, np.zeros(size, np.uint64)])
    last = (first + count)[text]
    for i in range(size):
        key = mix(key * np.uint64(31) + np.where(at + i < last, padded[at + i], np.uint64(0)) + np.uint64(1))
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    return key[new], np.searchsorted(text[new], np.arange(n + 1))


@lru_cache
def least_matches(percent: int, miss: float) -> np.ndarray:
    """After n compared signature rows, how many must match for a pair to stay a candidate.

    With a uniform prior, a pair's similarity after m matches of n follows a Beta(m + 1, n - m + 1)
    distribution; a pair is pruned once less than ``miss`` of it lies at or above the threshold.
    """
    grid = (np.arange(20000) + 0.5) / 20000
    least = np.zeros(COMPARED + 1, int)
    for n in range(1, COMPARED + 1):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= percent / 100].sum() >= miss * density.sum():
                break
        least[n] = m
    return least


def _signed(size: int):
    """Rows of id and text to rows of id, set size, set fingerprint, band keys and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                key, at = shingles(chunk, size)
                count = np.diff(at)
                full = np.flatnonzero(count)
                low = key.astype(np.uint32)
                signature = np.zeros((len(full), HASHES), np.uint32)
                prints = np.zeros((2, len(count)), np.uint64)
                if len(full):
                    for i in range(HASHES):
                        h = low * _TIMES[i] + _PLUS[i]
                        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                        signature[:, i] = np.minimum.reduceat(h, at[:-1][full])
                    for i in range(2):
                        prints[i, full] = np.add.reduceat(mix(key + np.uint64(i)), at[:-1][full])
                bands = np.zeros((len(full), BANDS), np.uint64)
                for i in range(BAND_ROWS):
                    bands = mix(bands + signature[:, i::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
                where = np.concatenate([[0], np.cumsum(count > 0)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, len(count)),
                    pa.array(count.astype(np.int64)),
                    pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array((where * BANDS).astype(np.int32)), pa.array(bands.ravel().view(np.int64))),
                    _binary(signature[:, :COMPARED].astype(np.uint16), where),
                ], ["doc_id", "n_shingles", "print_1", "print_2", "bands", "signature"])

    return run


def _binary(rows: np.ndarray, where: np.ndarray) -> pa.Array:
    offsets = (where * rows.shape[1] * rows.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(where) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


SIGNED = "doc_id long, n_shingles long, print_1 long, print_2 long, bands array<long>, signature binary"


def _likely(percent: int, miss: float):
    """Keep the pairs that the sequential test doesn't prune."""
    least = least_matches(percent, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, COMPARED) for c in ("sign_a", "sign_b")]
            alive = np.arange(batch.num_rows)
            matches = np.zeros(batch.num_rows, int)
            for at in range(0, COMPARED, BATCH):
                matches[alive] += (sides[0][alive, at : at + BATCH] == sides[1][alive, at : at + BATCH]).sum(axis=1)
                alive = alive[matches[alive] >= least[at + BATCH]]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return run


def _confirmed(size: int, percent: int):
    """Keep the pairs whose whole shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[key[i:j] for c in chunks(batch.column(side)) for key, at in [shingles(c, size)] for i, j in zip(at[:-1], at[1:])]
                    for side in ("text_a", "text_b")]
            good = []
            for a, b in zip(*sets):
                both = len(np.intersect1d(a, b, assume_unique=True))
                good.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return run


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int, miss: float) -> DataFrame:
    """The pairs (a, b) of classes that are truly similar, stored."""

    def sided(table: DataFrame, value: str, name: str, side: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(side), F.col(value).alias(f"{name}_{side}"))

    likely = (
        pairs.join(sided(classes, "signature", "sign", "a"), "a").join(sided(classes, "signature", "sign", "b"), "b")
        .select("a", "b", "sign_a", "sign_b").mapInArrow(_likely(percent, miss), "a long, b long")
    )
    likely = stored(likely, "likely")
    return stored(
        likely.join(sided(texts, "text", "text", "a"), "a").join(sided(texts, "text", "text", "b"), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(_confirmed(size, percent), "a long, b long"),
        "confirmed",
    )


def _shingle_lists(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                key, at = shingles(chunk, size)
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(key.view(np.int64)))
                own = batch.slice(chunk.first, len(at) - 1)
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), lists], ["doc_id", "component", "shingles"])

    return run


def _across(bands: DataFrame, links: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs in different components that may be similar, among the members of bands with several components.

    With its n shingles ordered from rare to common, a set shares one of the first n - least + 1 with any set
    that is similar enough, where least is the number that they must have in common. Of the sets that share such a
    shingle, those outside the largest component meet all others; pairs within a component never arise.
    """
    component = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = stored(bands.join(component, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "placed")
    several = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_ = placed.join(several, ["band", "key"], "left_semi").select("doc_id", "component").distinct()
    lists = open_.join(texts, "doc_id").select("doc_id", "component", "text").mapInArrow(_shingle_lists(size), "doc_id long, component long, shingles array<long>")
    each = stored(lists, "shingles").select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("often"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("often", "shingle"))
    first = each.join(often, "shingle").withColumn("place", place).where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-9) + 1)
    first = stored(first.where("often > 1").select("shingle", "doc_id", "component", "n", "place"), "prefixes")
    parts = first.groupBy("shingle", "component").agg(F.count("*").alias("members"))
    main = parts.groupBy("shingle").agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    members = first.join(main, "shingle")
    others = members.where("component != main").select("shingle", F.col("doc_id").alias("x"), F.col("component").alias("of_x"), F.col("n").alias("n_x"), F.col("place").alias("place_x"))
    # If this is the first shingle that two sets share, they can share no more than what follows it in either.
    common = 1 + F.least(F.col("n") - F.col("place"), F.col("n_x") - F.col("place_x"))
    alike = (100 + percent) * common >= percent * (F.col("n") + F.col("n_x"))
    return members.join(others, "shingle").where((F.col("component") != F.col("of_x")) & alike).select(
        F.least("x", "doc_id").alias("a"), F.greatest("x", "doc_id").alias("b")
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, miss: float = MISS) -> DataFrame:
    """Group documents whose word shingles are alike.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Two documents are
    linked if their sets of ``size``-word shingles share at least ``percent`` percent of their union. A-Z
    count as a-z. Returns one row per input row: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (the least ``doc_id`` reachable over links, itself included) and ``kept`` (true for that least
    one). A null, empty or blank text is linked with nothing. A row without ``doc_id`` takes no
    part: its component is null and it is kept. Rows that repeat a ``doc_id`` with an equal text share everything.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signed(size), SIGNED), "signatures")
    same = ["n_shingles", "print_1", "print_2"]
    usable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    # One row per distinct set: the least id stands for all.
    heads = stored(signed.where(usable).groupBy(*same).agg(F.min("doc_id").alias("head")), "classes")
    classes = stored(signed.join(heads.select(F.col("head").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "heads")
    texts = texts.join(classes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    bands = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = bands.groupBy("band", "key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    bands = stored(bands.join(shared, ["band", "key"]).select("band", "key", "doc_id", "a"), "bands")

    def confirm(pairs: DataFrame) -> DataFrame:
        return _links(stored(pairs.distinct(), "pairs"), classes, texts, size, percent, miss)

    links = confirm(bands.where("doc_id != a").select("a", F.col("doc_id").alias("b")))
    links = links.union(confirm(_across(bands, links, texts, size, percent)))
    component = connected_components(links).withColumnRenamed("node", "head")

    groups = heads.join(component, "head", "left").select(*same, F.coalesce("component", "head").alias("_component"))
    found = F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("_component"))).otherwise(F.col("doc_id"))
    return signed.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id", "n_shingles", found.alias("component_id"), F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept")
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles, at a similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=85)
