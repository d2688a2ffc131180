"""Near duplicates by SimHash fingerprints, compared in bit-sliced blocks.

A text's fingerprint holds, for each of 64 bits, what most of its shingle hashes have there, so texts
that share most shingles differ in few bits. Fingerprints within a small radius agree in all but that many of their eight
bytes. For every choice of bytes left out, those that agree in the rest form a bucket, and only its members are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketlens.llm.graph import connected_components
from basketlens.llm.storage import stored

BYTES = 8
LANES = 64
#: Blocks of 64 fingerprints that are compared with one fingerprint each at once.
COMPARED = 1 << 17
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, size: int, seed: int) -> int:
    """64 bits; each is set if it is set in over half of the hashes of the text's ``size``-word shingles."""
    words = (text or "").encode().lower().split()  # on bytes, both treat ASCII letters and blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    whole = [joined[i : j - 1] for i, j in zip(starts, ends[size - 1 :] or ends[-1:])]
    often = np.zeros(64, np.int64)
    for at in range(0, len(whole), COUNTED):
        part = whole[at : at + COUNTED]
        hashes = np.fromiter(map(xxh64_intdigest, part, repeat(seed)), "<u8", len(part))
        often += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * often > len(whole), bitorder="little").view("<i8")[0])


def _fingerprints(size: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), size, seed) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return run


def close_pairs(values: np.ndarray, bounds: np.ndarray, planes: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``values`` that lie in one bucket and differ in at most ``radius`` of the low ``planes`` bits.

    ``bounds`` says where each bucket starts, and the end. A bucket's values stand upright in blocks of 64: word
    p of a block holds bit p of each. One value is compared with a whole block by as many XORs as there are planes. Carry-save counters,
    a bit per value in each, add up the differences and start so high that they overflow beyond the radius. A block
    whose counters have all overflowed is abandoned.
    """
    sizes = np.diff(bounds)
    blocks = -(-sizes // LANES)
    first_block = np.cumsum(blocks) - blocks
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - bounds[bucket]
    own_block, lane = first_block[bucket] + place // LANES, place % LANES
    upright = np.zeros((int(blocks.sum()), LANES), values.dtype)
    upright[own_block, lane] = values
    sliced = [_packed((upright >> np.array(p, values.dtype)) & np.array(1, values.dtype)) for p in range(planes)]
    filled = np.zeros(upright.shape, np.uint8)
    filled[own_block, lane] = 1
    filled = _packed(filled)

    ahead = (first_block + blocks)[bucket] - own_block  # blocks from a value's own to its bucket's last
    upto = np.cumsum(ahead)
    bits = radius.bit_length()
    start = (1 << bits) - 1 - radius
    found = []
    low = 0
    while low < len(values):
        high = max(low + 1, int(np.searchsorted(upto, upto[low] - ahead[low] + COMPARED, "right")))
        who = np.repeat(np.arange(low, high), ahead[low:high])
        block = own_block[who] + np.arange(len(who)) - np.repeat((upto - ahead)[low:high] - (upto - ahead)[low], ahead[low:high])
        # Only later members of the bucket count, so every pair is seen once.
        later = np.where(block == own_block[who], (_FULL << lane[who].astype(np.uint64)) << np.uint64(1), _FULL)
        over = ~(filled[block] & later)
        counters = [np.full(len(who), _FULL if start >> b & 1 else 0, np.uint64) for b in range(bits)]
        for p in range(planes):
            carry = sliced[p][block] ^ np.where(values[who] >> np.array(p, values.dtype) & np.array(1, values.dtype), _FULL, np.uint64(0))
            for b in range(bits):
                counters[b], carry = counters[b] ^ carry, counters[b] & carry
            over |= carry
            if p % 4 == 3:
                alive = np.flatnonzero(over != _FULL)
                who, block, over, counters = who[alive], block[alive], over[alive], [c[alive] for c in counters]
        near, at = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little"))
        other = bounds[bucket[who[near]]] + (block[near] - first_block[bucket[who[near]]]) * LANES + at
        found.append((who[near], other))
        low = high
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.astype(np.uint8), axis=1, bitorder="little").view("<u8").ravel()


def _links(radius: int):
    """Buckets (free bytes, fingerprints, documents) to links (a, b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, docs = batch.column("fingerprints"), batch.column("docs").flatten().to_numpy()
            bounds = np.concatenate([[0], np.cumsum(prints.value_lengths().to_numpy())])
            free = np.repeat(batch.column("free").to_numpy().astype(np.uint64), np.diff(bounds))
            each = prints.flatten().to_numpy().view(np.uint64)
            rest = np.zeros(len(each), np.uint64)
            for i in range(radius):  # ``free`` lists the free bytes' numbers, three bits each
                number = (free >> np.uint64(3 * i)) & np.uint64(7)
                rest |= ((each >> (number * np.uint64(8))) & np.uint64(255)) << np.uint64(8 * i)
            a, b = close_pairs(rest, bounds, 8 * radius, radius)
            yield pa.RecordBatch.from_arrays([pa.array(docs[a]), pa.array(docs[b])], ["a", "b"])

    return run


def simhash_groups(docs: DataFrame, size: int = 5, radius: int = 2, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits (1 to 4).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A fingerprint is taken over the XXH64 hashes of
    all ``size``-word shingles, repeats included; A-Z count as a-z. A text of fewer words is one shingle. A null, empty or blank text has
    fingerprint 0, which links like any other. Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the least ``doc_id`` reachable over links, itself included) and ``kept`` (true for that least one). A row without
    ``doc_id`` takes no part: its component is null and it is kept. Of rows that share a ``doc_id``, each belongs to the group of its own text.

    A bucket holds at most 256 ** radius different fingerprints, however many documents there are, because
    equal ones count once; real ones hold far fewer.
    """
    if not 1 <= radius <= 4:
        raise ValueError("radius must be 1 to 4")
    signed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_fingerprints(size, seed), "doc_id long, fingerprint long"), "fingerprints")
    heads = stored(signed.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("head")), "heads")
    choices = []
    for free in combinations(range(BYTES), radius):
        mask = sum(255 << 8 * i for i in range(BYTES) if i not in free)
        mask -= (mask >> 63) << 64
        choices.append(F.struct(F.lit(sum(n << 3 * i for i, n in enumerate(free))).alias("free"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("same")))
    buckets = (
        heads.select("fingerprint", "head", F.explode(F.array(*choices)).alias("key")).groupBy("key")
        .agg(F.collect_list(F.struct("fingerprint", "head")).alias("members")).where(F.size("members") > 1)
        .select("key.free", F.col("members.fingerprint").alias("fingerprints"), F.col("members.head").alias("docs"))
    )
    links = stored(buckets.mapInArrow(_links(radius), "a long, b long"), "close")
    component = connected_components(links).withColumnRenamed("node", "head")
    groups = heads.join(component, "head", "left").select("fingerprint", F.coalesce("component", "head").alias("component"))
    found = F.when(F.col("doc_id").isNotNull(), F.col("component"))
    return signed.join(groups, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), found.alias("component_id"),
        F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents whose fingerprints over three-word shingles differ in two bits at most."""
    return simhash_groups(spark.read.parquet(f"{root}/documents.parquet"), size=3)
