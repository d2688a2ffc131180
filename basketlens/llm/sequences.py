"""Ordered groups of any size: row numbers and checksums without gathering a group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored


def numbered(rows: DataFrame, group: str, order: list[str], ties: list[str]) -> DataFrame:
    """``rows`` with ``position``, which counts from 0 within each ``group`` by ``order``, then ``ties`` (nulls first), stored.

    Rows without a ``group`` (long) are left out. The others are dealt by ranges of the group and ``order``, so a large group
    spreads over many tasks. Each task numbers its own rows. At most one group goes on from one range to the next, so the counts to add are one small row per range.
    """

    columns = rows.columns

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, count = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            key = batch.column(group).to_numpy(zero_copy_only=False)
            if not len(key):
                continue
            new = np.flatnonzero(np.concatenate([[key[0] != last], key[1:] != key[:-1]]))
            begin = np.full(len(key), -count)
            begin[new] = new
            begin = np.maximum.accumulate(begin)
            position = np.arange(len(key)) - begin
            last, count = key[-1], int(position[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(key), part)), pa.array(position)], [*columns, "_part", "position"])

    schema = rows.select("*", F.lit(0).cast("long").alias("_part"), F.lit(0).cast("long").alias("position")).schema
    dealt = rows.where(F.col(group).isNotNull()).repartitionByRange(group, *order).sortWithinPartitions(group, *order, *ties)
    placed = stored(dealt.mapInArrow(local, schema), "ordered")
    ends = placed.groupBy("_part").agg(F.max(F.struct(group, "position")).alias("end")).select("_part", f"end.{group}", (F.col("end.position") + 1).alias("n"))
    # A range that starts in the midst of a group takes what all earlier ranges ending in that group hold of it.
    starts = placed.groupBy("_part").agg(F.min(group).alias(group))
    upto = F.sum("n").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sides = starts.join(ends, ["_part", group], "full").withColumn("before", upto)
    before = F.broadcast(sides.where("before > 0").select("_part", group, "before"))  # at most one row per range
    return placed.join(before, ["_part", group], "left").select(*columns, (F.col("position") + F.coalesce("before", F.lit(0))).alias("position"))


def joined_sha256(pieces: DataFrame, keys: list[str], order: list[str], separator: str) -> DataFrame:
    """The lowercase SHA-256 of each key's ``piece`` texts, joined by ``separator`` in the given order, as ``sha256``.

    A checksum can only be taken in sequence, so one task reads all pieces of a key; it holds one batch of them at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for *key, piece in zip(*(batch.column(c).to_pylist() for c in [*keys, "piece"])):
                if key == now:
                    digest.update((separator + piece).encode())
                else:
                    if digest:
                        done.append((*now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256(piece.encode())
            yield table(done)
        if digest:
            yield table([(*now, digest.hexdigest())])

    def table(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * (len(keys) + 1)
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.string())], [*keys, "sha256"])

    dealt = pieces.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, "piece")
    return dealt.mapInArrow(run, ", ".join(f"{k} long" for k in keys) + ", sha256 string")
