"""Text measures against a plain Python statement of them; verdicts on made-up texts and labels."""

import re
from collections import Counter

import pytest

from basketlens.llm.quality import clean_lines, document_quality
from tests.conftest import data_dir
from tests.llm.rows import ODD_DOCUMENTS, PROSE, odd_documents, table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words),
    )


def test_measures_of_odd_texts(spark):
    got = {r["doc_id"]: r for r in clean_lines(odd_documents(spark)).collect()}
    for doc_id, text, _ in ODD_DOCUMENTS:
        assert tuple(got[doc_id][c] for c in MEASURES) == measured(text), doc_id
        assert got[doc_id]["size"] == "kept"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_measures_of_documents(spark, folder):
    texts = Counter((d, *measured(t)) for d, t in table(folder, "documents", "doc_id, text"))
    assert Counter(tuple(r) for r in document_quality(spark, data_dir(folder)).select("doc_id", *MEASURES).collect()) == texts


def test_verdict_follows_quality_labels(spark):
    quality = dict(table("sf0.1", "labels", "doc_id, quality"))
    rows = document_quality(spark, data_dir("sf0.1")).select("doc_id", "n_words", "kept").collect()
    right = Counter((quality[r["doc_id"]], r["kept"]) for r in rows if r["doc_id"] in quality and r["n_words"] >= 10)
    assert right[1, True] > 0.99 * (right[1, True] + right[1, False])
    assert right[0, False] > 0.95 * (right[0, True] + right[0, False])


def test_failing_lines_go_and_texts_that_lose_too_much_are_rejected(spark):
    menu = "Home | News | Sport | Help"
    rows = [(1, f"{menu}\n{PROSE}\nAll rights reserved.\n\n{PROSE}x"), (2, f"{menu}\n" * 9 + PROSE)]
    got = clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert (got[0]["clean_text"], got[0]["kept"]) == (f"{PROSE}\n\n{PROSE}x", False)  # repeated words
    assert (got[1]["clean_text"], got[1]["kept"]) == (PROSE, False)


def test_a_phrase_in_a_long_paragraph_fails_nothing(spark):
    # Made-up texts.
    long = " ".join(f"w{i}" for i in range(40))
    notice = "Privacy policy, terms of service, cookie, " * 8
    rows = [(1, f"{long} a cookie to read more {long[::-1]}"), (2, f"{long}.\nWe use cookies."), (3, f"{long}.\n{notice}")]
    got = clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["clean_text"] for r in got] == [rows[0][1], f"{long}.", f"{long}."] and got[0]["kept"]


def test_menus_with_one_link_per_line_go(spark):
    # Made-up texts; a heading or two short lines aren't a menu.
    rows = [
        f"Home\nNews\nContact\n{PROSE}", f"{PROSE}\nHome\n\nOur latest news\n \nContact\n\nAbout us", f"A heading\n\n{PROSE}\nAn end\nA name",
        f"Go.\nStop!\nWait.\n{PROSE}", "\n".join(["Home"] * 50000 + [PROSE]), "Home\n\n\nNews\n\n\nContact",
    ]
    want = [PROSE, f"{PROSE}\n\n \n", rows[2], rows[3], PROSE, rows[5]]
    got = clean_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["clean_text"] for r in got] == want


def test_lists_verse_and_code_stay(spark):
    # Made-up texts.
    rows = [
        f"Bean soup\n\n2 cups beans\n1 onion\n3 carrots\nsalt\n\n{PROSE}",
        "O little stream\nso cold and clear\nyou run along\nall through the year\n\nand when I rest\nbeside your bed",
        f"{PROSE}\ndef area(r)\n  x = r * r\n  return pi * x\nend",
        f"Home\n{PROSE}\none apple\ntwo pears\nthree plums",
    ]
    got = clean_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["clean_text"] for r in got] == rows and got[1]["kept"]


def test_empty_table(spark):
    assert clean_lines(odd_documents(spark).limit(0)).count() == 0
