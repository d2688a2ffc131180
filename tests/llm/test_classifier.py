"""Accuracy on labels held out of training; odd texts; features against plain ones."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from basketlens.llm.byte_words import chunks
from basketlens.llm.classifier import REPEAT, classify, document_scores, features, fit, score, train
from tests.conftest import data_dir
from tests.llm.rows import odd_documents, table


@pytest.mark.parametrize("folder,least", [("sf0.1", 0.97), ("sf0.01", 0.9)])
def test_accuracy_on_held_out_labels(spark, folder, least):
    quality = dict(table(folder, "labels", "doc_id, quality"))
    rows = document_scores(spark, data_dir(folder)).collect()
    assert len(rows) == len(table(folder, "documents", "doc_id"))
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    held = [r for r in rows if r["held_out"] and quality.get(r["doc_id"]) is not None]
    good = [r["score"] for r in held if quality[r["doc_id"]]]
    bad = [r["score"] for r in held if not quality[r["doc_id"]]]
    area = np.mean([[(g > b) + (g == b) / 2 for b in bad] for g in good])
    right = np.mean([r["predicted"] == quality[r["doc_id"]] for r in held])
    print(folder, area, right, len(held))
    assert area > least and right > least - 0.02


def test_features_are_those_of_each_text_alone():
    texts = ["one two two", "", None, "é", "one two two", "ab"]
    together = [[sorted(b[i:j].tolist()) for b, first, last in features(c) for i, j in [(first[k], last[k])]] for c in chunks(pa.array(texts)) for k in range(len(texts))]
    assert together[0] == together[4] and len(together[0][0]) == 3 and REPEAT in together[0][0]
    assert together[1] == together[2] == [[], [], [], []]
    assert [len(x) for x in together[3]] == [1, 0, 0, 0]
    for text, got in zip(texts, together):
        alone = [sorted(b[first[0] : last[0]].tolist()) for c in chunks(pa.array([text or ""])) for b, first, last in features(c)]
        assert alone + [[]] * (4 - len(alone)) == got


def test_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(None, 1), (9, 1), (99, None)], "doc_id long, label int")
    got = classify(docs, train(docs, labels)).collect()
    assert len(got) == docs.count() and all(0 <= r["score"] <= 1 for r in got)
    none = train(docs, labels.limit(0))
    assert {r["score"] for r in classify(docs, none).collect()} != {None}
    assert classify(docs.limit(0), none).count() == 0
    assert score(pa.array(["a", None]), fit(pa.chunked_array([["a b", "c d"]]), np.array([1, 0]))).shape == (2,)


@pytest.mark.parametrize("last", ["", "a", "ab", "abc", "abcd", None])
def test_a_short_text_may_end_a_group(last):
    model = fit(pa.chunked_array([["good words here", "bad words there"]]), np.array([1, 0]))
    texts = ["good words", "x", last]
    together = score(pa.array(texts), model)
    assert together == pytest.approx([score(pa.array([t], "string"), model)[0] for t in texts])
