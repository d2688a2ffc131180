"""Spans against Python's own regular expressions, and redaction of made-up personal data."""

import hashlib
import re
from collections import Counter

import pytest

from basketlens.llm.personal_data import document_personal_data, find_personal_data, redact
from tests.conftest import data_dir
from tests.llm.rows import ODD_DOCUMENTS, odd_documents, table

# All addresses and numbers below are made up for the tests.
MADE_UP = [
    "write to a@b.c-d.e_f@g.hh or x@y, a@b..c",
    "1.2.3.4.5.6.7.8 and 300.1.1.1 and 010.0.0.001 and 1.2.3",
    "pay 4111 1111 1111 1111 or 4111111111111112 or 4111-1111-1111-1111-0",
    "+1 (555) 010-9999 and +12 and +1.2.3.4.5.6.7.8-",
    "4111111111111111 4111111111111111",
    "9" * 5000 + ".1.2.3",
    "a." * 5000 + "@",
    "@" * 100 + "+1",
]


def luhn(digits):
    each = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in each) % 10 == 0


def base_spans(text):
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, good) in rules.items() for m in re.finditer(p, text) if good(m.group())]


def spans_of(row):
    return [f"{s['kind']}:{s['start']}:{s['end']}" for s in row["spans"] if s["kind"] in ("email", "ip", "card", "phone")]


def test_spans_of_odd_texts(spark):
    got = {r["doc_id"]: r for r in find_personal_data(odd_documents(spark)).collect()}
    for doc_id, text, _ in ODD_DOCUMENTS:
        assert spans_of(got[doc_id]) == base_spans(text), doc_id
    made_up = spark.createDataFrame(list(enumerate(MADE_UP)), "doc_id long, text string")
    for row in find_personal_data(made_up).collect():
        assert spans_of(row) == base_spans(row["text"]), row["text"][:80]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_spans_of_documents(spark, folder):
    want = Counter()
    for doc_id, text in table(folder, "documents", "doc_id, text"):
        spans = base_spans(text)
        count = Counter(s.split(":")[0] for s in spans)
        want[doc_id, *(count[k] for k in ("email", "ip", "card", "phone")), hashlib.sha256(",".join(spans).encode()).hexdigest()] += 1
    got = document_personal_data(spark, data_dir(folder)).drop("spans")
    assert Counter(tuple(r) for r in got.collect()) == want


def test_checksum_and_context_decide_on_other_kinds(spark):
    # Made-up texts: a valid and an invalid account number, a random token with and without context.
    token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(1, "account GB82 WEST 1234 5698 7654 32 it is"), (2, "account GB83WEST12345698765432"), (3, f'token = "{token}"'), (4, f"commit {token}")]
    got = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["iban"], 2: [], 3: ["secret"], 4: []}


def test_account_numbers_end_where_their_country_says(spark):
    # Made-up texts around the sample numbers that explain the format.
    gb, de, no = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO9386011117947"
    rows = [f"{gb} Thanks", f"{gb} BIC ABCD", f"{gb} {de} 2 {no} A", f"SE12 AB {gb} 7", f"{gb}1", f"x{gb}", f"{gb} " * 300]
    want = [[gb], [gb], [gb, de, no], [gb], [], [], [gb] * 300]
    got = find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    for row, found in zip(got, want):
        spans = [s for s in row["spans"] if s["kind"] == "iban"]
        assert [s["found"] for s in spans] == found == [row["text"][s["start"] : s["end"]] for s in spans]


def test_redaction(spark):
    rows = [(1, "mail é\U0001f600 a@b.org or c@d.org, call +1 555 010 9999 now", "en"), (2, None, "en"), (3, "none", None)]
    got = redact(spark.createDataFrame(rows, "doc_id long, text string, lang string")).orderBy("doc_id")
    assert [tuple(r) for r in got.collect()] == [(1, "mail é\U0001f600 <email> or <email>, call <phone> now", "en"), (2, None, "en"), (3, "none", None)]
