"""Fingerprints and groups against a brute-force version over all pairs."""

import re

import numpy as np
import pytest
import xxhash

from basketlens.llm.simhash import close_pairs, document_fingerprints, simhash_groups
from tests.conftest import data_dir
from tests.llm.rows import PROSE, odd_documents, table


def plain_fingerprint(text, size):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(docs, size, radius=2):
    """(doc_id, fingerprint, component, kept) by comparing every fingerprint with all others."""
    prints = np.array([plain_fingerprint(t, size) for _, t in docs], np.uint64)
    group = np.array([d for d, _ in docs])
    linked = [np.flatnonzero(np.bitwise_count(prints ^ p) <= radius) for p in prints]
    while True:
        new = np.array([group[near].min() for near in linked])
        if (new == group).all():
            break
        group = new
    return {(d, f"{p:016x}", g, d == g) for (d, _), p, g in zip(docs, prints.tolist(), group.tolist())}


def test_groups_of_documents(spark):
    got = document_fingerprints(spark, data_dir("sf0.01")).collect()
    want = brute_force(table("sf0.01", "documents", "doc_id, text"), 3)
    assert {tuple(r) for r in got} == want
    assert len({r["component_id"] for r in got}) < len(got)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_sliced_comparison(radius):
    rng = np.random.default_rng(radius)
    sizes = [1, 2, 64, 65, 500, 3]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    values = rng.integers(0, 2 ** (8 * radius), bounds[-1]).astype(np.uint64) & np.uint64(0x0F0F0F)
    a, b = close_pairs(values, bounds, 8 * radius, radius)
    want = {(i, j) for lo, hi in zip(bounds[:-1], bounds[1:]) for i in range(lo, hi) for j in range(i + 1, hi) if int(values[i] ^ values[j]).bit_count() <= radius}
    assert len(a) == len(want) and set(zip(a.tolist(), b.tolist())) == want


def test_chain_of_edits_is_one_group(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in rng.integers(0, 10**6, 2000)]
    docs = []
    for i in range(80):
        docs.append((100 - i, " ".join(words)))
        words[int(rng.integers(0, 2000))] = f"new{i}"
    got = simhash_groups(spark.createDataFrame(docs, "doc_id long, text string"), radius=3).collect()
    assert {tuple(r) for r in got} == brute_force(docs, 5, 3)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    more = spark.createDataFrame([(None, PROSE * 3, "a", "", 1), (9, PROSE * 3, "a", "", 1)], docs.schema)
    got = sorted(map(tuple, simhash_groups(docs.union(more)).collect()), key=str)
    want = sorted(brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], 5), key=str)
    nine = next(r for r in want if r[0] == 9)
    assert got == sorted([*want, nine, (None, nine[1], None, True)], key=str)
    assert {r[2] for r in got if r[0] in (1, 2, 3)} == {1}
    assert simhash_groups(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash_groups(docs, radius=0)
