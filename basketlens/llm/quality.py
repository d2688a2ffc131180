"""Line-first cleaning: judge each line, drop the bad ones, reject texts that lose too much.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.columns import BLANK_RUN, BLANKS, once, word_list

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
#: Marks that prose uses sparingly: symbols, menu separators, heaped-up exclamation marks.
MARKS = r"[#*$%&|<>~^{}»•·]|[!?]{2,}"
#: Phrases of notices, menus and banners rather than of the text itself.
BOILERPLATE = (
    r"(?i)licensed under|released under the|public license|all rights reserved|privacy policy|"
    r"terms of (?:use|service)|cookie|enable javascript|click here|read more|sign up|log ?in to|"
    r"subscribe (?:to|now)|skip to content|copyright \(c\)|©"
)
#: A line of more words may name such a phrase, unless phrases are half of it.
NOTICE_WORDS = 20
#: A menu's lines have at most so many words and characters, and don't end like a sentence or clause.
LINK_WORDS, LINK_CHARS = 4, 40
CLOSED = r"[.!?:;,…。！？：；，、\"'”’»)\]][\x20\x09-\x0D]*$"
#: Usual labels of links. Short lines alone may as well be verse, a list or code.
LABEL = (
    r"(?i)^(?:home|start|news|blog|contact(?: us)?|about(?: us)?|help|faq|search|menu|log ?(?:in|out)|sign ?(?:in|up)|register|(?:my )?account|"
    r"cart|basket|shop|store|products|services|careers|jobs|press|site ?map|archive|categories|privacy|terms|legal|subscribe|"
    r"startseite|kontakt|impressum|accueil|nous contacter|inicio|contacto)$"
)
#: In a string with a letter per line (k: a usual label, l: short like a link, b: blank, t: other): those among three or
#: more links in a row, with at most one blank line between two, that have a usual label close by.
IN_MENU = (
    "(?:(?=[bl]{0,9}k)|(?<=k[bl]{0,9}))"
    "(?:[kl](?=b?[kl]b?[kl])|(?<=[kl]b?)[kl](?=b?[kl])|(?<=[kl]b?[kl]b?)[kl])"
)


def _holds_word(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS)) != ""


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more."""

    def covered(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        n = F.size(hashes)

        def neighbours(s: Column) -> Column:
            none = F.array().cast("array<int>")
            return F.flatten(F.zip_with(
                F.slice(s, 1, n - 1), F.slice(s, 2, n - 1),
                lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(none),
            ))

        starts = F.array_sort(F.array_distinct(once(order, neighbours)))
        return once(starts, lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.lit(window), F.coalesce(b - a, F.lit(window)))),
            F.lit(0), lambda total, x: total + x,
        ))

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window)))
        return once(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return once(words, lambda w: F.when(F.size(w) <= window, 0).otherwise(count(w)))


def good_line(line: Column) -> Column:
    """True for a line of prose: few marks for its words, and not a notice.

    A notice has a notice or menu phrase and is short or at least half made of such phrases. A
    line without words passes; it only separates paragraphs.
    """
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    marks = F.length(F.regexp_replace(line, MARKS, "$0\u0001")) - F.length(line)
    mostly = 2 * F.length(F.regexp_replace(line, BOILERPLATE, "")) <= F.length(line)
    notice = line.rlike(BOILERPLATE) & ((words <= NOTICE_WORDS) | mostly)
    return ~_holds_word(line) | ((4 * marks <= words) & ~notice)


def good_lines(lines: Column) -> Column:
    """The lines that pass ``good_line`` and aren't part of a menu with one link per line."""

    def letter(line: Column) -> Column:
        bare = F.btrim(line, F.lit(BLANKS))
        link = (F.length(bare) <= LINK_CHARS) & (F.size(F.split(bare, BLANK_RUN)) <= LINK_WORDS) & ~bare.rlike(CLOSED)
        return F.when(F.length(line) > 4 * LINK_CHARS, "t").when(bare == "", "b").when(bare.rlike(LABEL), "k").when(link, "l").otherwise("t")

    def outside(x: Column) -> Column:
        letters = F.regexp_replace(F.array_join(F.transform(x, letter), ""), IN_MENU, "m")
        return once(F.split(letters, ""), lambda kind: F.filter(x, lambda line, i: (kind[i] != "m") & good_line(line)))

    return once(lines, lambda x: F.when(F.size(x) < 3, F.filter(x, good_line)).otherwise(outside(x)))


def clean_lines(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Add text measures, the cleaned text and a verdict to each document.

    ``docs`` needs a ``text`` column; a null text counts as empty. Added columns (an input
    column of the same name is replaced):

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
      equal an earlier line), ``n_repeat_words`` (words in 5-word windows found twice or more)
    * ``base_failed``: fewer than 10 words, or over a fifth of them repeated
    * ``clean_text``: the text without notices, menus and lines full of marks (see ``good_lines``)
    * ``kept``: not ``base_failed``, and at most ``most_lost`` of the characters were removed

    Rows are neither dropped nor merged; repeated rows get the same verdict.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measures = once(word_list(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    with_word = F.filter(F.split(text, "\n"), _holds_word)
    removed = (F.length(text) - F.length("clean_text")).cast("double")
    return (
        docs.withColumns({
            "_measures": measures,
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": once(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "clean_text": F.array_join(good_lines(F.split(text, "\n")), "\n"),
        })
        .withColumns({k: F.col("_measures")[k] for k in ("n_words", "word_chars", "n_repeat_words")})
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (removed <= most_lost * F.length(text)))
        .drop("_measures")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the cleaning verdict of every document."""
    return clean_lines(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.length("clean_text").cast("long").alias("clean_chars"),
    )
