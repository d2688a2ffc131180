"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. Rows become symbols of role and
fault. Equal neighbours are collapsed to runs, and each run advances the costs of the four states by cached binary powers of its
symbol's min-plus transition. The choices behind the least cost are then unrolled to an edit per row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.columns import BLANKS
from basketlens.llm.sequences import numbered
from basketlens.llm.storage import stored

#: Costs of edits. Keeping or changing the role of a truncated turn costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Rows whose symbols are gathered in one string first.
BLOCK = 4096

# What has been said so far: nothing, a system turn, an open question, only whole pairs.
NOTHING, SYSTEM, ASKED, PAIRS = range(4)
#: A further user or assistant turn: the state that it leads to.
NEXT = {NOTHING: ASKED, SYSTEM: ASKED, ASKED: PAIRS, PAIRS: ASKED}
#: Cost to end a conversation in each state.
END = (0, 2 * INSERT, INSERT, 0)
#: Letters of the edits: user or assistant turn inserted (U, A), row deleted, kept, given the role user or assistant (u, a).
AUDIT = str.maketrans("UADKua", "IIDKRR")
ROLES = {"U": "user", "A": "assistant", "u": "user", "a": "assistant"}

Costs = tuple[int, ...]


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a row in audit order (D, K, R): letter, cost, state after it."""
    role, fault = symbol
    yield "D", DELETE, state
    if fault in "bd":
        return
    cost = TRUNCATED if fault == "t" else 0
    if role == "s" and state == NOTHING:
        yield "K", cost, SYSTEM
    if role == ("a" if state == ASKED else "u"):
        yield "K", cost, NEXT[state]
    yield "a" if state == ASKED else "u", cost + REROLE, NEXT[state]


@lru_cache(None)
def _power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Least cost from state to state over 2 ** k rows of ``symbol``, with any turns inserted before each."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(row[m] + half[m][j] for m in range(4)) for j in range(4)) for row in half)
    out = []
    for state in range(4):
        row = [1 << 30] * 4
        inserted = 0
        for _ in range(3):  # two inserts reach every state that inserts can reach
            for _, cost, to in _edits(symbol, state):
                row[to] = min(row[to], inserted + cost)
            state, inserted = NEXT[state], inserted + INSERT
        out.append(tuple(row))
    return tuple(out)


def _advance(symbol: str, n: int, after: Costs) -> Costs:
    """Least cost from each state before ``n`` rows of ``symbol`` to the end, given those after them."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            after = tuple(min(c + a for c, a in zip(row, after)) for row in _power(symbol, k))
    return after


@lru_cache(1 << 12)
def _unrolled(symbol: str, n: int, after: Costs, state: int) -> tuple[str, int]:
    """The first in order of the cheapest edits of ``n`` rows of ``symbol``, and the state that they lead to."""
    if n > 1:
        rest = n - n // 2
        first, state = _unrolled(symbol, n // 2, _relative(_advance(symbol, rest, after)), state)
        second, state = _unrolled(symbol, rest, after, state)
        return first + second, state
    here = _advance(symbol, 1, after)
    letters = ""
    while True:
        delete, *other = _edits(symbol, state)
        for letter, cost, to in [delete, ("A" if state == ASKED else "U", INSERT, None), *other]:
            if cost + (here[NEXT[state]] if to is None else after[to]) == here[state]:
                break
        letters += letter
        if to is not None:
            return letters, to
        state = NEXT[state]


def _relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)


def _runs(symbols: str) -> list[tuple[str, int]]:
    return [(s, len(list(g))) for s, g in groupby(symbols[i : i + 2] for i in range(0, len(symbols), 2))]


class Repair(NamedTuple):
    cost: int
    edits: list[str]  # letters of each block
    faults: Counter  # rows by fault
    illegal: int  # neighbours whose roles may not follow each other


def repair(blocks: list[str]) -> Repair:
    """The cheapest edits of one conversation, given its rows' symbols in blocks.

    A symbol is the role's initial (s, u, a or ?) and the fault (b blank, d duplicate, t truncated or -). Of equally cheap edits,
    those come first whose audit letters (D, I, K, R) do.
    """
    ends = [END]
    for block in reversed(blocks):
        costs = ends[-1]
        for symbol, n in reversed(_runs(block)):
            costs = _advance(symbol, n, costs)
        ends.append(costs)
    cost = ends.pop()[NOTHING]
    faults, illegal, state, before, edits = Counter(), 0, NOTHING, None, []
    for block in blocks:
        runs, afters = _runs(block), [ends.pop()]
        for symbol, n in runs[:0:-1]:
            afters.append(_advance(symbol, n, afters[-1]))
        letters = []
        for symbol, n in runs:
            done, state = _unrolled(symbol, n, _relative(afters.pop()), state)
            letters.append(done)
            faults[symbol[1]] += n
            illegal += n - 1 + (before is not None and before + symbol[0] not in ("su", "ua", "au"))
            before = symbol[0]
        edits.append("".join(letters))
    if edits:
        edits[-1] += {SYSTEM: "UA", ASKED: "A"}.get(state, "")
    return Repair(cost, edits, faults, illegal)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [repair(blocks) for blocks in batch.column("blocks").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column("conv_id"), *(pa.array([r.faults[f] for r in done], pa.int64()) for f in "bdt"),
            pa.array([r.illegal for r in done], pa.int64()), pa.array([r.cost for r in done], pa.int64()),
            pa.array(["".join(r.edits).translate(AUDIT) for r in done], pa.string()), pa.array([r.edits for r in done], pa.list_(pa.string())),
        ], ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"])


class Repaired(NamedTuple):
    report: DataFrame
    turns: DataFrame


def repair_conversations(rows: DataFrame) -> Repaired:
    """Turn every conversation into an optional system turn and pairs of a user and an assistant turn.

    ``rows`` needs ``conv_id`` and ``turn`` (long), ``role`` and ``text``; other columns are ignored. Rows without ``conv_id`` take no
    part. A conversation's rows are taken by turn, nulls first, then by role and text. A null role or text counts as one space. Roles are told apart by
    their first letter. A row is blank, or else a duplicate (role and text occurred before), or else truncated (its last
    character other than blanks is none of . ! ?), or sound.

    Returns two tables. ``report`` has one row per conversation: ``conv_id``, ``gaps`` (turn numbers missing between the first and last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and ``audit``, which lists
    the edits by initial: Keep, Rerole (cost 1), Delete (2; the only one for blank and duplicate rows) and Insert (5, an empty user or
    assistant turn). A truncated row that isn't deleted costs 5 more. ``turns`` has the repaired conversations: ``conv_id``, ``position``
    and ``step`` (their order), ``role`` and ``text``. Conversations with no row left occur only in ``report``.

    A conversation's texts are never gathered; its symbols are, at two bytes a row, as is its audit.
    """
    space = F.lit(" ")
    clean = rows.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
    )
    placed = stored(numbered(clean, "conv_id", ["turn"], ["role", "text"]), "turns")
    key = ["conv_id", "position"]
    first = placed.groupBy("conv_id", "role", "text").agg(F.min("position").alias("position")).select(*key, F.lit(True).alias("first"))
    bare, initial = F.btrim("text", F.lit(BLANKS)), F.substring("role", 1, 1)
    marks = placed.select(
        *key, F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"), (bare == "").alias("blank"),
        F.substring(bare, -1, 1).isin(".", "!", "?").alias("ended"),
    ).join(first, key, "left")
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(~F.col("ended"), "t").otherwise("-")
    symbol = F.struct("position", F.concat("initial", fault).alias("symbol"))
    # Two steps, so that a long conversation's rows are first gathered by block.
    blocks = marks.groupBy("conv_id", F.floor(F.col("position") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(symbol)).alias("rows"))
    blocks = blocks.select("conv_id", F.struct("block", F.array_join("rows.symbol", "").alias("symbols")).alias("block"))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list("block")).alias("blocks")).select("conv_id", F.col("blocks.symbols").alias("blocks"))
    done = stored(whole.mapInArrow(_repairs, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, edits array<string>"), "repairs")

    turns = placed.where("turn IS NOT NULL").select("conv_id", "turn").distinct().groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    report = done.drop("edits").join(turns, "conv_id", "left").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )

    # One edit of a row, with the turns inserted before it and, at the end, after it.
    each = F.regexp_extract_all("edits", F.lit("[UA]*[DKua](?:[UA]+$)?"), F.lit(0))
    edits = done.select("conv_id", F.posexplode("edits").alias("block", "edits")).select("conv_id", "block", F.posexplode(each).alias("at", "letters"))
    edits = edits.select("conv_id", (F.col("block").cast("long") * BLOCK + F.col("at")).alias("position"), "letters").where("letters != 'D'")
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    letter = F.col("letter")
    repaired = placed.join(edits, key).select(*key, "role", "text", F.posexplode(F.split("letters", "")).alias("step", "letter")).where("letter != 'D'")
    repaired = repaired.select(
        *key, "step", F.when(letter == "K", F.col("role")).otherwise(names[letter]).alias("role"),
        F.when(letter.isin("U", "A"), "").otherwise(F.col("text")).alias("text"),
    )
    return Repaired(report, repaired)
