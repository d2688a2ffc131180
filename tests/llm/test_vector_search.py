"""Searches against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm.vector_search import build_tree, nearest_embeddings, search_tree, top_by_product
from tests.conftest import data_dir
from tests.llm.rows import table


def brute_force(rows, asked, k=5):
    """query, rank, id and score by scoring every pair of equal length."""
    out = []
    for q, x in rows:
        if asked(q):
            best = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q and len(x) == len(y))[:k]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, folder):
    rows = [(i, np.floor(np.array(v, float) * 256)) for i, v in table(folder, "embeddings", "vec_id, embedding") if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    rows = [(i, [int(x) for x in v]) for i, v in rows]
    assert sorted(map(tuple, nearest_embeddings(spark, data_dir(folder)).collect())) == brute_force(rows, lambda q: q % 50 == 0)


def test_pages_cover_their_vectors_and_spare_most_products():
    rng = np.random.default_rng(2)
    middle = rng.normal(0, 200, (40, 8))
    vectors = np.unique(np.floor(middle[rng.integers(0, 40, 20000)] + rng.normal(0, 9, (20000, 8))), axis=0)
    tree = build_tree(vectors, np.arange(len(vectors))[:, None])
    assert sorted(tree["ids"][:, 0]) == list(range(len(vectors)))
    assert not tree["leaf"].all()

    class Counting(dict):
        pages = 0

        def __getitem__(self, name):
            self.pages += name == "own"
            return super().__getitem__(name)

    counted = Counting(tree)
    for i in range(0, len(vectors), 997):
        scores, ids = search_tree(counted, vectors[i], i, 5)
        product = vectors @ vectors[i]
        product[i] = -np.inf
        want = np.lexsort((np.arange(len(vectors)), -product))[:5]
        assert ids.tolist() == want.tolist() and scores.tolist() == product[want].tolist()
    assert counted.pages < 0.5 * tree["leaf"].sum() * len(range(0, len(vectors), 997))


def test_odd_rows(spark):
    rows = [(i, [1, 2, 3]) for i in range(20)] + [(20, [0, 0, 0]), (21, [-1, -2, -3]), (22, [5, 5]), (23, [1, 1]), (24, []), (25, [9] * 4)]
    odd = [(None, [1, 2, 3]), (30, None), (3, [1, 2, 3])]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_by_product(df, F.lit(True)).collect())) == brute_force(rows, lambda q: True)
    assert top_by_product(df.limit(0), F.lit(True)).count() == 0
