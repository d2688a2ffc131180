"""Groups against a brute-force comparison of all shingle sets."""

import re
from collections import Counter

import numpy as np
import pytest

from basketlens.llm.graph import connected_components
from basketlens.llm.near_duplicates import document_groups, least_matches, near_duplicates
from tests.conftest import data_dir
from tests.llm.rows import PROSE, odd_documents, table


def shingle_set(text, size):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(docs, size, percent):
    """(doc_id, set size, component, kept) by comparing every pair that shares a shingle."""
    sets = {d: shingle_set(t, size) for d, t in docs}
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    common = Counter((a, b) for h in holders.values() if len(h) > 1 for i, a in enumerate(h) for b in h[i + 1 :])
    for (a, b), both in common.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {(d, len(s), root(d), root(d) == d) for d, s in sets.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_groups_of_documents(spark, folder):
    got = document_groups(spark, data_dir(folder)).collect()
    assert {tuple(r) for r in got} == brute_force(table(folder, "documents", "doc_id, text"), 3, 85)


def test_chain_of_edits_is_one_group(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in rng.integers(0, 10**6, 300)]
    docs = []
    for i in range(60):  # each text differs from the one before by one word
        docs.append((100 - i, " ".join(words)))
        words[int(rng.integers(0, 300))] = f"new{i}"
    want = brute_force(docs, 5, 80)
    assert len({c for _, _, c, _ in want}) == 1
    assert {tuple(r) for r in near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()} == want


def test_odd_rows(spark):
    docs = odd_documents(spark)
    more = spark.createDataFrame([(None, PROSE * 3, "a", "", 1), (9, PROSE * 3, "a", "", 1)], docs.schema)
    got = Counter(tuple(r) for r in near_duplicates(docs.union(more)).collect())
    want = Counter(brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], 5, 80))
    size = len(shingle_set(PROSE * 3, 5))
    want[9, size, 9, True] += 1
    want[None, size, None, True] += 1
    assert got == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sequential_test_prunes_by_matches():
    least = least_matches(85, 1e-6)
    assert least[16] < least[96] < 82 and (np.diff(least) >= 0).all()


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (95, 100), (7, 7), (50, 51), (50, 51)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90, 50: 50, 51: 50}
