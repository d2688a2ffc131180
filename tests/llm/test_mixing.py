"""Targets against repeated resharing of the excess, and what the mix takes."""

from collections import Counter, defaultdict

import pytest

from basketlens.llm.mixing import document_mix, mix, plan_mix, source_targets
from tests.conftest import data_dir
from tests.llm.rows import odd_documents, table


def shared_out(sizes):
    """Targets by repeatedly giving the excess of full sources to the others."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, open_, target = sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = 3 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [{"a": 10}, {"a": 1000, "b": 1, "c": 2, None: 3, "é": 0}, {"a": 5, "b": 100, "c": 7, "d": 300, "e": 9000, "f": 9, "g": 0}, {"a": 0, "b": 0}])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(shared_out(sizes))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_mix_of_documents(spark, folder):
    rows = document_mix(spark, data_dir(folder)).collect()
    source = dict(table(folder, "documents", "doc_id, source"))
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    assert target == pytest.approx(shared_out(size))
    if folder == "sf0.1":
        assert all(abs(taken[s] - target[s]) < 0.25 * target[s] for s in target)
        assert sum(taken.values()) == pytest.approx(sum(size.values()), rel=0.05)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, document_mix(spark, data_dir(folder)).collect()), key=str)


def test_mix_repeats_rows_as_planned(spark):
    docs = odd_documents(spark)
    planned = Counter({r["doc_id"]: r["copies"] for r in plan_mix(docs).collect()})
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == +planned
    assert mix(docs.limit(0)).count() == 0


def test_rates_are_met_over_many_documents(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "concat('s', id % 3) AS source", "'one two three' AS text")
    taken = defaultdict(int)
    for r in plan_mix(docs).groupBy("source", "target").agg({"copies": "sum"}).collect():
        taken[r["source"]] = 3 * r["sum(copies)"] / r["target"]
    assert all(0.97 < x < 1.03 for x in taken.values())
