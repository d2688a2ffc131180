"""Subtree totals and the tree of beginnings against plain versions."""

import hashlib
import random

import pytest

from basketlens.llm import conversation_tree
from basketlens.llm.conversation_tree import prefix_tree
from basketlens.llm.sequences import joined_sha256, numbered
from basketlens.llm.tree_totals import subtree_totals


def totals(parents, values):
    out = dict(values)
    for node in sorted(parents, reverse=True):  # children have greater ids
        if parents[node] is not None:
            out[parents[node]] += out[node]
    return out


@pytest.mark.parametrize("shape", ["chain", "star", "random", "broom", "forest"])
def test_subtree_totals(spark, shape):
    rng, n = random.Random(shape), 300
    choose = {"chain": lambda i: i - 1, "star": lambda i: 0, "random": lambda i: rng.randrange(i), "broom": lambda i: i - 1 if i < 150 else 149,
              "forest": lambda i: None if i % 3 == 0 else i - 1}[shape]
    parents = {0: None} | {i: choose(i) for i in range(1, n)}
    depth = {}
    for i, p in parents.items():
        depth[i] = 0 if p is None else depth[p] + 1
    values = {i: rng.randrange(100) for i in parents}
    nodes = spark.createDataFrame([(i, p, depth[i], values[i]) for i, p in parents.items()], "id long, parent long, depth int, v long")
    got = subtree_totals(nodes, ["v"]).collect()
    assert len(got) == n and dict(map(tuple, got)) == totals(parents, values)


def test_subtree_totals_of_nothing(spark):
    assert subtree_totals(spark.createDataFrame([], "id long, parent long, depth int, v long"), ["v"]).count() == 0


SCHEMA = "conv_id long, turn long, role string, text string, depth string, chars int"


def test_prefix_tree(spark):
    # These chats are made up for the test.
    rows = [
        (1, 0, "user", "Hi", "", 0), (1, 1, "assistant", "Hello", "", 0), (2, None, "user", "Hi", "", 0), (2, 4, "assistant", "Bye", "", 0),
        (3, 0, "user", "Hi", "", 0), (4, 0, "assistant", "Hi", "", 0), (5, 1, None, None, "", 0), (5, 2, "", "", "", 0), (None, 0, "user", "Hi", "", 0),
    ]
    ids = spark.createDataFrame([(9,), (1,), (None,)], "conv_id long")

    def ends(*ids):
        return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()

    assert set(map(tuple, prefix_tree(spark.createDataFrame(rows, SCHEMA), ids).collect())) == {
        (1, 0, None, 6, 3, 4, 4, ends(9)), (1, 1, 1, 3, 2, 2, 4, ends(3)), (1, 2, 1, 1, 0, 1, 0, ends(1)), (2, 2, 1, 1, 0, 1, 0, ends(2)),
        (4, 1, 1, 1, 0, 1, 0, ends(4)), (5, 1, 1, 1, 1, 1, 0, ends()), (5, 2, 5, 1, 0, 1, 0, ends(5)),
    }
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversations_share_their_start(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "BLOCK", 16)
    rows = spark.range(100).selectExpr("explode(array(1L, 2L, 3L)) AS conv_id", "id AS turn", "'user' AS role", "'word' AS text").where("turn < 40 * conv_id")
    got = {(r["conv_id"], r["depth"]): r for r in prefix_tree(rows).collect()}
    assert len(got) == 101 and got[1, 40]["n_convs"] == 3 and got[2, 41]["parent_conv_id"] == 1
    assert got[1, 0]["saved_tokens"] == 4 * (40 * 2 + 40) and {r["n_leaves"] for r in got.values()} == {1}


def test_numbers_within_groups_of_any_size(spark):
    rng = random.Random(4)
    rows = [(1, i, str(i)) for i in range(5000)] + [(g, rng.randrange(9), str(i)) for i in range(300) for g in (0, 2, 3)]
    rng.shuffle(rows)
    got = numbered(spark.createDataFrame(rows, "g long, t long, x string").repartition(5), "g", ["t"], ["x"]).orderBy("g", "position").collect()
    want, last = [], None
    for g, t, x in sorted(rows):
        count = count + 1 if g == last else 0
        last = g
        want.append((g, t, x, count))
    assert [tuple(r) for r in got] == want


def test_checksum_of_joined_pieces(spark):
    rows = [(g, i, f"é{i}") for g in range(4) for i in range(30)]
    got = joined_sha256(spark.createDataFrame(rows, "g long, i long, piece string"), ["g"], ["i"], "|").collect()
    assert {r["sha256"] for r in got} == {hashlib.sha256("|".join(f"é{i}" for i in range(30)).encode()).hexdigest()} and len(got) == 4
