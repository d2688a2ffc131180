"""Token files against the tokenizers library applied to whole texts."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from tokenizers import Tokenizer

from basketlens.llm.storage import new_folder
from basketlens.llm.token_files import WordTokenizer, definition_path, document_tokens, read_tokens, write_tokens
from tests.conftest import data_dir
from tests.llm.rows import odd_documents, table

MORE = ["İstanbul ŞİŞLİ", "été café", "don't we'll 'S", "<|endoftext|> x<|startoftext|>y", "a b c", "́ alone", "ΑΣ Σ", "x1y2 3.14", "\x00 \x1f a\x1cb"]


def expected(docs):
    """doc_id, start, number of ids and checksum of each document, by the library alone."""
    docs = sorted(docs, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    ids = [x.ids + [1] for x in Tokenizer.from_file(definition_path()).encode_batch([t or "" for _, t in docs], add_special_tokens=False)]
    starts = [0, *accumulate(map(len, ids))]
    return [(d, s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for (d, _), s, i in zip(docs, starts, ids)]


def key(row):
    return row[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    got = sorted(map(tuple, document_tokens(spark, data_dir(folder)).collect()), key=key)
    assert got == expected(table(folder, "documents", "doc_id, text"))


def test_odd_rows_and_file_indexes(spark):
    docs = odd_documents(spark).select("text", "doc_id", "size").union(spark.createDataFrame([(t, i, "") for i, t in enumerate(MORE, 50)] + [("no id", None, "")], "text string, doc_id long, size string"))
    path = new_folder(spark, "tokens-test")
    write_tokens(docs, path)
    rows = sorted(read_tokens(spark, path).collect(), key=lambda r: r["start"])
    assert [(r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(np.array(r["ids"], "<u4").tobytes())) for r in rows] == expected([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert [r["ids"] for r in read_tokens(spark, path).where("doc_id = 2").collect()] == [[1]]
    write_tokens(docs.limit(0), path + "-none")
    assert read_tokens(spark, path + "-none").count() == 0
    file = next(f for f in spark.read.orc(path).inputFiles())
    assert pyarrow.orc.ORCFile(file.removeprefix("file://")).row_index_stride == 1000


def test_each_word_of_a_stretch_is_looked_up_once():
    class Counting(dict):
        asked = 0

        def __getitem__(self, word):
            self.asked += 1
            return super().__getitem__(word)

    with open(definition_path(), encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    words.known = Counting()
    texts = [" one two,  one\n", "", "two, three " * 500]
    ids, n = words.encode(pa.array(texts))
    alone = [x.ids for x in words.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert ids.tolist() == sum(alone, []) and n.tolist() == list(map(len, alone))
    assert words.known.asked <= 4  # three words and the blank start and end
