"""Exact top-k search by inner product with M-trees.

Inner products become distances by one more component: with all stored vectors x lifted to the same
length by sqrt(M^2 - |x|^2), the nearest ones to a query are those of the highest product. Each tree
holds a bounded share of the vectors in pages: a page has a centre, a covering radius
and its entries' distances to that centre. A search opens pages by least possible distance and skips, by the
triangle inequality on the stored distances, whatever can't be among the best.
"""

from __future__ import annotations

import io
import math
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

#: Vectors in a tree, entries in a page of pages, vectors in a page of vectors, queries in a block.
TREE, FANOUT, LEAF, BLOCK = 16_384, 16, 256, 1024
_NO_ID = np.iinfo(np.int64).max


def _distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - y) ** 2).sum(axis=1))


def build_tree(vectors: np.ndarray, ids: np.ndarray) -> dict[str, np.ndarray]:
    """Pages of an M-tree over distinct ``vectors`` (n x d); each row of ``ids`` holds the ids that share the vector.

    Node i has its centre, radius and distance to its parent's centre in ``centre``, ``radius``
    and ``up``; its entries are nodes (or, if ``leaf``, vectors) ``first`` to ``last``. Vectors
    stand in page order, with ``own`` their distances to their page's centre.
    """
    length = (vectors**2).sum(axis=1)
    lifted = np.column_stack([vectors, np.sqrt(length.max(initial=0) - length)])
    centre, radius, up, span, leaf, order, own = [], [], [], [], [], [], []
    # (members, parent's centre); nodes are numbered in the order of this list, so siblings adjoin.
    queue = [(np.arange(len(vectors)), None)]
    at = 0
    while at < len(queue):
        members, above = queue[at]
        at += 1
        middle = lifted[members].mean(axis=0)
        far = _distance(lifted[members], middle)
        centre.append(middle)
        radius.append(far.max())
        up.append(0.0 if above is None else math.dist(middle, above))
        leaf.append(len(members) <= LEAF)
        if leaf[-1]:
            span.append((len(order), len(order) + len(members)))
            order.extend(members.tolist())
            own.extend(far.tolist())
            continue
        # Spread-out members attract the others; each gets at least itself, as no two are equal.
        picked, near, home = int(far.argmax()), np.full(len(members), np.inf), np.zeros(len(members), int)
        for i in range(FANOUT):
            gap = _distance(lifted[members], lifted[members[picked]])
            home[gap < near] = i
            near = np.minimum(near, gap)
            picked = int(near.argmax())
        groups = [members[home == i] for i in range(FANOUT)]
        groups = [g for g in groups if len(g)]
        span.append((len(queue), len(queue) + len(groups)))
        queue.extend((g, middle) for g in groups)
    first, last = np.array(span).T
    return {
        "centre": np.array(centre), "radius": np.array(radius), "up": np.array(up), "leaf": np.array(leaf), "first": first, "last": last,
        "vectors": vectors[order], "ids": ids[order], "own": np.array(own), "longest": np.array(length.max(initial=0)),
    }


def search_tree(tree: dict[str, np.ndarray], query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (scores, ids) for one query among ids other than its own; ties go to the smaller id."""
    lifted = np.append(query, 0.0)
    reach = float(query @ query + tree["longest"])  # squared distance = reach - 2 x product
    slack = 1e-9 * reach + 1e-9
    scores, ids = np.zeros(0), np.zeros(0, np.int64)
    worst = math.inf  # distance of the k-th best so far
    radius, up, first, last, leaf = (tree[c] for c in ("radius", "up", "first", "last", "leaf"))
    start = math.dist(tree["centre"][0], lifted)
    agenda = [(max(0.0, start - radius[0]), 0, start)]
    while agenda:
        least, node, gap = heappop(agenda)
        if least > worst:
            break
        a, b = first[node], last[node]
        if not leaf[node]:
            entries = np.arange(a, b)
            entries = entries[np.abs(gap - up[a:b]) - radius[a:b] <= worst]
            far = _distance(tree["centre"][entries], lifted)
            for low, entry, x in zip(np.maximum(far - radius[entries], 0.0).tolist(), entries.tolist(), far.tolist()):
                if low <= worst:
                    heappush(agenda, (low, entry, x))
            continue
        inside = np.flatnonzero(np.abs(gap - tree["own"][a:b]) <= worst)
        # A view of the page is quicker than a copy of most of it.
        near = slice(a, b) if 2 * len(inside) > b - a else a + inside
        product = tree["vectors"][near] @ query
        if len(scores) == k:
            good = product >= scores[-1]
            if not good.any():
                continue
            product, found = product[good], tree["ids"][near][good]
        else:
            found = tree["ids"][near]
        row, column = np.nonzero((found != _NO_ID) & (found != own_id))
        scores, ids = np.concatenate([scores, product[row]]), np.concatenate([ids, found[row, column]])
        best = np.lexsort((ids, -scores))[:k]
        scores, ids = scores[best], ids[best]
        if len(scores) == k:
            worst = math.sqrt(max(0.0, reach - 2 * scores[-1]) + slack)
    return scores, ids


def _packed(tree: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **tree)
    return out.getvalue()


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(float).reshape(len(column), width)


def top_by_product(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """For each row of ``vectors`` where ``queries`` holds, the ``k`` other rows of the highest inner product.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (an array of whole numbers as longs, small enough that products
    stay below 2^53). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (long); ties
    go to the smaller id. Only vectors of equal length are compared. Rows with a null id or
    vector take no part; equal rows count once. A query with fewer than ``k`` partners gets them all.
    """
    rows = stored(vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector", F.size("vector").alias("width")).distinct(), "vectors")
    # Rows with equal vectors score alike, so only the k + 1 least ids of each can be among the best k.
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = stored(rows.withColumn("n", order).where(F.col("n") <= k + 1).groupBy("width", "vector").agg(F.collect_list("vec_id").alias("ids")), "distinct")
    trees = max(1, math.ceil(distinct.count() / TREE))
    asked = rows.where(queries)
    blocks = max(1, math.ceil(asked.count() / BLOCK))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        width, tree = key[0].as_py(), key[1].as_py()
        ids = np.full((table.num_rows, k + 1), _NO_ID)
        for i, each in enumerate(table["ids"].to_pylist()):
            ids[i, : len(each)] = each
        return pa.table({"width": pa.array([width], pa.int32()), "tree": pa.array([tree], pa.int32()), "pages": [_packed(build_tree(_matrix(table["vector"], width), ids))]})

    def search(key: tuple, asked: pa.Table, pages: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if asked.num_rows and pages.num_rows:
            with np.load(io.BytesIO(pages["pages"][0].as_py())) as file:
                tree = dict(file)
            for query_id, query in zip(asked["vec_id"].to_pylist(), _matrix(asked["vector"], key[0].as_py())):
                scores, ids = search_tree(tree, query, query_id, k)
                out += [(query_id, int(i), int(s)) for s, i in zip(scores, ids)]
        return pa.table({n: pa.array([r[c] for r in out], pa.int64()) for c, n in enumerate(("query_id", "vec_id", "score"))})

    index = stored(
        distinct.withColumn("tree", F.pmod(F.xxhash64("vector"), F.lit(trees)).cast("int"))
        .groupBy("width", "tree").applyInArrow(build, "width int, tree int, pages binary"), "trees",
    )
    # Every block of queries meets every tree.
    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("tree", spread(trees))
    right = index.withColumn("block", spread(blocks))
    keys = ["width", "tree", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embedding: Column) -> Column:
    """Components times 256, rounded down; null if the vector has a null, infinite or undefined one."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256)))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-scoring partners of every fiftieth embedding, among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_by_product(vectors, F.col("vec_id") % 50 == 0)
