"""The permutation is one to one; shards are even, slots have no gaps, and reruns agree."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from basketlens.llm.sharding import assign_shards, document_shards, permute
from tests.conftest import data_dir
from tests.llm.rows import odd_documents, table


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 63, 64, 65, 1000, 65537])
def test_permutation(n):
    out = permute(np.arange(n), n, seed=3)
    assert sorted(out) == list(range(n))
    if n > 60:
        assert list(out) != list(permute(np.arange(n), n, seed=4))
        assert abs(np.corrcoef(out, np.arange(n))[0, 1]) < 0.3


def check_even(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(len(slots.get(i, [])) for i in range(8)) <= 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shards_of_documents(spark, folder):
    rows = document_shards(spark, data_dir(folder)).collect()
    check_even(rows)
    text = {d: (t or "").encode() for d, t in table(folder, "documents", "doc_id, text")}
    assert len(rows) == len(table(folder, "documents", "doc_id"))
    if folder == "sf0.01":
        assert all((r["size"], r["text_crc32"]) == (len(text[r["doc_id"]]) + 1, zlib.crc32(text[r["doc_id"]])) for r in rows)
        assert {r["doc_id"]: r["slot"] for r in document_shards(spark, data_dir(folder)).collect()} == {r["doc_id"]: r["slot"] for r in rows}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    twice = docs.union(docs).withColumn("shard", docs["text"])
    rows = assign_shards(twice, "source", "doc_id").collect()
    check_even(rows)
    assert len(rows) == 2 * docs.count()
    assert assign_shards(docs.limit(0), "doc_id").count() == 0
