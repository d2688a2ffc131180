"""Pieces against the SentencePiece library without dropout, and exact round trips with it."""

import numpy as np
import sentencepiece

from basketlens.llm.pieces import LONG, Encoder, Vocabulary, decode_pieces, document_pieces, encode_pieces, model_path
from tests.conftest import data_dir
from tests.llm.rows import ODD_DOCUMENTS, odd_documents, table

MORE = ["  two  spaces ", "a\nb\n\n c", "▁ literal ▁mark", "日本語 und \U0001f600́ x", "internationalization " * 3, "tab\tand\x00nul", "in" * 400]


def encoder(dropout, seed=5):
    return Encoder(Vocabulary(model_path()), dropout, seed)


def ids(encoder, texts):
    return [np.frombuffer(x, "<i4").tolist() for x in encoder.encode(texts, np.arange(len(texts)))]


def test_without_dropout_equals_the_library(spark):
    texts = [t for (t,) in table("sf0.01", "documents", "text")] + [t for _, t, _ in ODD_DOCUMENTS if t] + MORE
    texts = [t for t in texts if t and "▁" not in t]  # the library reads a literal mark as a space
    assert ids(encoder(0.0), texts) == sentencepiece.SentencePieceProcessor(model_file=model_path()).encode(texts)


def test_long_and_short_words_take_the_same_merges():
    e = encoder(0.3)
    words = [(s, w) for s in range(4) for w in ("internationalization", "\nthnonthwhable,", "aaaaaaa", "x" + "ab" * 20) if len(w) <= LONG]
    symbols, starts = e._cut(words)
    assert [x.tolist() for x in np.split(symbols, starts[1:])] == [e._cut_one(*w) for w in words]


def test_dropout_varies_cuts_and_repeats_on_rerun():
    texts = ["internationalization of the documentation " * 40] * 3
    once, again, other, none = ids(encoder(0.2), texts), ids(encoder(0.2), texts), ids(encoder(0.2, seed=6), texts), ids(encoder(0.0), texts)
    assert once == again != other
    assert len(once[0]) > len(none[0])
    assert ids(encoder(1.0), ["abc"])[0] == encoder(0)._start([(0, "abc")])[0].tolist()


def test_each_occurrence_and_copy_is_cut_anew():
    e, word = encoder(0.2), "internationalization"
    cuts = [[]]
    for i in ids(e, [" ".join([word] * 60)])[0]:
        if e.v.output[i].startswith(b" "):
            cuts.append([])
        cuts[-1].append(i)
    assert len(cuts) == 61 and len(set(map(tuple, cuts[1:]))) > 4
    texts = [f"{word} " * 20] * 2
    first, second = e.encode(texts, np.array([1, 1]), np.array([1, 2]))
    assert first != second


def test_remembered_merges_give_the_cuts_of_the_agenda():
    e = encoder(0.1)
    words = ["the", "documentation", "\nthnon", "naïve😀", "aaaaaaa"] * 200
    keys = np.arange(len(words), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    units = list(zip(keys.tolist(), words))
    assert e._cut_all(words, keys) == e._packed(units, *e._cut(units))


def test_words_met_again_are_not_merged_again(monkeypatch):
    e, done = encoder(0.1), []
    words = ["documentation", "internationalization", "naïve😀"] * 300
    keys = np.arange(len(words), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    agenda = e._cut
    monkeypatch.setattr(e, "_cut", lambda units, *more: done.append(len(units)) or agenda(units, *more))
    cuts = [e._cut_all(words, keys) for _ in range(6)]
    assert all(c == cuts[0] for c in cuts) and len(set(cuts[0])) > 10
    assert sum(done) < 2 * len(words)  # of six times as many
    done.clear()
    assert e._cut_all(words, keys) == cuts[0] and sum(done) < len(words) / 10  # those that skip more merges than any remembered way


def test_round_trips(spark):
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame(list(enumerate(MORE, 100)), "doc_id long, text string"))
    docs = docs.union(spark.createDataFrame([(None, "no id")], docs.schema))
    got = decode_pieces(encode_pieces(docs, dropout=0.3), into="back").collect()
    assert all(r["back"] == r["text"] for r in got) and len(got) == docs.count()
    rows = document_pieces(spark, data_dir("odd")).collect()
    assert all(r["lossless"] for r in rows) and len(rows) == len(table("odd", "documents", "doc_id"))
    assert encode_pieces(docs.limit(0)).count() == 0
