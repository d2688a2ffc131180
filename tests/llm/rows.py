"""Documents made up for the tests: odd texts, repeats, nulls and clashing columns."""

import duckdb

from tests.conftest import data_dir

PROSE = "The quick brown fox jumps over the lazy dog near the river bank today. "

#: doc_id, text, source
ODD_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\r\f ", None),
    (4, "word", "b"),
    (5, "one\x0btwo\x0cthree four   five", "b"),
    (6, "a b c d e a b c d e a b c d e f", "b"),
    (7, "same line here\nsame line here\n\nsame line here\nlast", "é"),
    (8, "x " * 3000, "é"),
    (9, PROSE * 3, "Z"),
    (10, PROSE * 3, "Z"),
    (11, "unbroken" * 20000, "Z"),
    (12, "menu | home | about | help\nA line of prose that stays, with a few more words in it.\n#$% *** &&& ||", "c"),
    (13, "\U0001f600 smile \U0001f600 mail a.b@c.org, \U0001f600 x@y.z-1.com.", None),
]


def odd_documents(spark):
    rows = [(i, t, s, "kept", 7) for i, t, s in ODD_DOCUMENTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, spans int")


def table(folder: str, name: str, columns: str = "*") -> list[tuple]:
    """Rows of a test table, read without Spark."""
    return duckdb.sql(f"SELECT {columns} FROM '{data_dir(folder)}/{name}.parquet'").fetchall()
