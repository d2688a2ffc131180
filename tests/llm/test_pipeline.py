"""The corpus pipeline stage by stage on made-up rows, and as a whole."""

import corpus_pipeline as pipeline
from basketlens.llm.pieces import decode_pieces
from tests.conftest import data_dir
from tests.llm.rows import PROSE, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size int"


def words(seed, n=60):
    return " ".join(f"w{seed}x{i}" for i in range(n)) + "."


def documents(spark):
    rows = [
        (1, words(1), "en", "a"), (2, words(1) + " more", "en", "a"), (3, words(1), None, None), (4, words(4), "en", "b"),
        (4, words(4), "en", "b"), (None, words(5) + " mail a@b.org", "en", "b"), (6, None, "en", "b"), (7, "", "en", "b"),
        (8, "Home | News | Sport\n" + words(8), "de", "a"), (9, PROSE * 9, "en", "a"), (10, words(10, 30000), "en", "c"),
    ]
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", 1) for r in rows], SCHEMA)


def test_stages(spark):
    docs = documents(spark)
    for name, stage in pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns and stage(spark, docs.limit(0), "").count() == 0
        rows = after.collect()
        assert all(r["n_chars"] == len(r["text"] or "") for r in rows)
        if name == "line cleaning":
            assert sorted(r["doc_id"] or 0 for r in rows) == [0, 1, 2, 3, 4, 4, 8, 10]
            assert {r["text"] for r in rows if r["doc_id"] == 8} == {words(8)}
        if name == "near duplicates":
            assert sorted(r["doc_id"] or 0 for r in rows) == [0, 1, 4, 8, 10]
        if name == "personal data":
            assert [r["text"] for r in rows if r["doc_id"] is None] == [words(5) + " mail <email>"]
        docs = spark.createDataFrame(rows, docs.schema)
    last = decode_pieces(pipeline.STAGES[-1][1](spark, docs, ""))
    assert sorted(r["text"] for r in last.collect()) == sorted(r["text"] for r in docs.collect())


def test_whole_run(spark):
    rows = pipeline.run(spark, data_dir("sf0.01")).collect()
    assert {r["doc_id"] for r in rows} < {d for (d,) in table("sf0.01", "documents", "doc_id")}
    assert len(rows) > 300 and all(len(r["pieces"]) == r["n_pieces"] > 0 for r in rows)
