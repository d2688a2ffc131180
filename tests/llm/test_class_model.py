"""Word scores against plain counting; the class model sums to one and beats word counts on held-out texts."""

import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from basketlens.llm.class_model import document_perplexity, exchange, perplexity_scores, train
from tests.conftest import data_dir
from tests.llm.rows import odd_documents, table


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


def plain_scores(texts, training):
    count = Counter(t for text in training for t in tokens(text))
    total = sum(count.values())
    for text in texts:
        own = tokens(text)
        yield len(own), sum(count[t] > 0 for t in own), total, sum(log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in own)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_documents(spark, folder):
    docs = sorted(table(folder, "documents", "doc_id, text"), key=str)
    out = [zlib.crc32(str(d).encode()) % 10 == 0 for d, _ in docs]
    want = list(plain_scores([t for _, t in docs], [t for (_, t), o in zip(docs, out) if not o]))
    got = document_perplexity(spark, data_dir(folder)).collect()
    assert sorted((r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in got) == sorted((d, o, *w[:3]) for (d, _), o, w in zip(docs, out, want))
    assert sorted(r["base_score"] for r in got) == pytest.approx(sorted(w[3] for w in want))
    base, score = (sum(r[c] for r in got if r["held_out"]) for c in ("base_score", "score"))
    print(folder, base, score)
    assert score > base


@pytest.mark.parametrize("most", [2, 10**6])
def test_chances_of_the_next_word_sum_to_one(spark, most):
    texts = ["a b a b c", "b a d e f", "a a b", "g"]
    model, counts = train(spark.createDataFrame([(t,) for t in texts], "text string"), most)
    nexts = ["a", "b", "c", "d", "e", "f", "g", "unseen"]
    for start in ("a", "d", "a unseen"):
        rows = spark.createDataFrame([(0, start)] + [(i, f"{start} {w}") for i, w in enumerate(nexts, 1)], "doc_id long, text string")
        score = {r["doc_id"]: r["score"] for r in perplexity_scores(rows, model, counts).collect()}
        lexicon, symbol = model.lexicon, lambda w: int(model.lexicon.look_up(keys(w))[0][0])
        end = lambda w: model.step[symbol(w), lexicon.end] + model.end_log_count
        before = score[0] - end(start.split()[-1])
        chance = [10 ** (score[i] - end(w) - before) for i, w in enumerate(nexts, 1)] + [10 ** end(start.split()[-1])]
        assert sum(chance) == pytest.approx(1, abs=0.02)


def keys(word):
    import pyarrow as pa

    from basketlens.llm.byte_words import chunks, words

    return next(words(c, fold=True).key.view(np.int64) for c in chunks(pa.array([word])))


def test_exchange_finds_planted_classes():
    rng = np.random.default_rng(3)
    planted = np.arange(60) % 4
    follow = np.full((4, 4), 1.0)
    follow[np.arange(4), (np.arange(4) + 1) % 4] = 40
    pairs = rng.poisson(follow[np.ix_(planted, planted)])
    home = exchange(np.pad(pairs, (0, 2), constant_values=3), 60, classes=4)
    assert len({(int(a), int(b)) for a, b in zip(home[:60], planted)}) == 4


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumnRenamed("spans", "score")
    model, counts = train(docs.select("text"))
    got = perplexity_scores(docs.union(docs), model, counts).collect()
    assert len(got) == 2 * docs.count() and all(np.isfinite(r["score"]) and r["size"] == "kept" for r in got)
    model, counts = train(docs.select("text").limit(0))
    assert [r["n_known"] for r in perplexity_scores(docs.where("doc_id = 1"), model, counts).collect()] == [0]
    assert perplexity_scores(docs.limit(0), model, counts).count() == 0
