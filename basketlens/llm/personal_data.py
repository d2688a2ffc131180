"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is built from Spark's own column functions. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.columns import once

#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 40
#: Spans that score less are dropped.
LEAST_SCORE = 0.5

SPAN = "struct<kind:string,start:int,end:int,found:string,score:double>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The Luhn checksum of card numbers over a string of digits."""

    def value(i: Column) -> Column:
        x = digits.substr(F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return F.when(x > 9, x - 9).otherwise(x)

    each = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), value)
    return F.aggregate(each, F.lit(0), lambda total, x: total + x) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The mod-97 checksum of international bank account numbers."""
    moved = F.upper(F.concat(account.substr(F.lit(5), F.length(account)), account.substr(F.lit(1), F.lit(4))))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def step(rest: Column, i: Column) -> Column:
        c = moved.substr(i, F.lit(1))
        letter = F.instr(F.lit(letters), c)
        return F.when(letter > 0, (rest * 100 + letter + 9) % 97).otherwise((rest * 10 + F.try_to_number(c, F.lit("9")).cast("int")) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


#: Characters of an international bank account number, spaces left out, by its country codes.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}+" for n, codes in IBAN_LENGTHS.items())


class Kind(NamedTuple):
    name: str
    hint: str  # pattern that any text with such a span matches; quick to rule texts out
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float  # of a confirmed span
    context: str  # words that add to the score
    bonus: float
    group: int = 0  # of the pattern: the span, which may reach beyond the match into the next one


# Quantifiers are possessive and a match starts at a run's first character (or right after the
# previous match), so no text, however long its runs, takes more than linear time.
KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda x: F.lit(True), 0.8, "mail|contact|write to", 0.2),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
         lambda x: x.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), 0.6, "host|server|address|ip", 0.2),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9]){15,}+",
         lambda x: once(_digits(x), lambda d: F.length(d).between(16, 19) & F.when(F.length(d).between(16, 19), passes_luhn(d))),
         0.7, "card|visa|credit|pay", 0.3),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda x: F.length(_digits(x)).between(8, 15), 0.6, "phone|call|tel|mobile|fax", 0.3),
    Kind("iban", "[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?=((?:{_IBAN})(?![A-Za-z0-9])))[A-Z]{{2}}[0-9]{{2}}",
         lambda x: passes_mod97(F.replace(x, F.lit(" "), F.lit(""))), 0.7, "iban|account|bank", 0.3, 1),
    Kind("secret", "[0-9]", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,}+(?![A-Za-z0-9])",
         lambda x: F.lit(True), 0.3, "token|key|secret|passw", 0.4),
]


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order. Matches are leftmost and don't overlap; a span longer than its match may."""

    def matches(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(group))

    none = F.array().cast(f"array<{SPAN}>")

    def located(found: Column, matched: Column, gaps: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), none.alias("out"))

        def step(state: Column, i: Column) -> Column:
            at = state["at"] + F.length(gaps[i])
            span = F.struct(
                F.lit(kind.name).alias("kind"), at.alias("start"), (at + F.length(found[i])).alias("end"),
                found[i].alias("found"), F.lit(kind.score).alias("score"),
            )
            return F.struct((at + F.length(matched[i])).alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step, lambda state: state["out"])

    def scored(span: Column) -> Column:
        before = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        around = text.substr(before + 1, span["end"] + CONTEXT_CHARS - before)
        near = F.when(around.rlike(f"(?i){kind.context}"), kind.bonus).otherwise(0.0)
        return F.struct(*(span[c].alias(c) for c in ("kind", "start", "end", "found")), (span["score"] + near).alias("score"))

    proposed = once(matches(kind.group), lambda found: F.when(F.size(found) == 0, none).otherwise(
        once(matches(0) if kind.group else found, lambda matched: once(F.split(text, kind.pattern, -1), lambda gaps: located(found, matched, gaps)))
    ))
    confirmed = F.filter(proposed, lambda s: kind.confirmed(s["found"]))
    return F.when(text.rlike(kind.hint), F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= LEAST_SCORE)).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to each document: kind, start, end, the text found and its score.

    Spans are ordered by kind (email, ip, card, phone, iban, secret), then by start. Spans of
    different kinds may overlap. A null text is taken as empty and has none. An input column
    named ``spans`` is replaced.
    """
    none = F.array().cast(f"array<{SPAN}>")
    found = once(F.coalesce(F.col("text"), F.lit("")), lambda t: F.when(t.rlike("[0-9@]"), F.concat(*(_spans(t, k) for k in KINDS))).otherwise(none))
    return docs.withColumn("spans", found)


def redact(docs: DataFrame) -> DataFrame:
    """Replace each span of personal data in ``text`` by its kind, as in ``<email>``.

    Overlapping spans become one placeholder, named for the first. A null text stays null.
    """

    def rewritten(text: Column, spans: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            gap = text.substr(state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
            mark = F.when(s["start"] >= state["at"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
            return F.struct(F.greatest(s["end"], state["at"]).alias("at"), F.concat(state["out"], F.array(gap, mark)).alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
        order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.aggregate(order, start, step, lambda s: F.concat(F.array_join(s["out"], ""), text.substr(s["at"] + 1, F.length(text))))

    new = F.when(F.size("spans") == 0, F.col("text")).otherwise(once(F.col("text"), lambda t: rewritten(t, F.col("spans"))))
    return find_personal_data(docs).withColumn("text", new).drop("spans")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    base = [k.name for k in KINDS[:4]]

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *(counted(k) for k in base),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
