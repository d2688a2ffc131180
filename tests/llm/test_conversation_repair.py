"""Cheapest edits against a search over all edits, and odd rows."""

import heapq
import random

import pytest

from basketlens.llm.conversation_repair import AUDIT, BLOCK, repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, position int"


def search(symbols):
    """Least cost and, among its audits, the least, by trying edits in order of cost and audit."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, said = heapq.heappop(queue)
        if (i, said) in seen:
            continue
        seen.add((i, said))
        if i == len(symbols) and said in ("", "a"):
            return cost, audit
        want = "a" if said == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", i, want))
        if i < len(symbols):
            role, fault = symbols[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, said))
            if fault in "-t":
                more = cost + 5 * (fault == "t")
                heapq.heappush(queue, (more + 1, audit + "R", i + 1, want))
                if role == want or (role == "s" and not said):
                    heapq.heappush(queue, (more, audit + "K", i + 1, role))


def audit(result):
    return result.cost, "".join(result.edits).translate(AUDIT)


def test_cheapest_edits():
    rng = random.Random(1)
    for _ in range(3000):
        symbols = []
        while len(symbols) < rng.randrange(14):
            symbols += [rng.choice("ssuuuaaa?") + rng.choice("-----tbd")] * rng.choice([1, 1, 2, 5])
        cut = rng.randrange(len(symbols) + 1)  # blocks must not change the result
        assert audit(repair(["".join(symbols[:cut]), "".join(symbols[cut:])])) == search(symbols), symbols
    assert audit(repair([])) == (0, "")


def test_long_runs():
    assert audit(repair(["u-" * 5000])) == search(["u-"] * 5000)


def turns(result):
    return [tuple(r) for r in result.turns.orderBy("conv_id", "position", "step").select("conv_id", "role", "text").collect()]


def test_repair(spark):
    # These chats are made up for the test.
    rows = [
        (1, 1, "system", "Be kind.", "x", 9), (1, 2, "user", "Hi.", "x", 9), (1, 2, "user", "Hi.", "x", 9), (1, 5, "assistant", "Hello!", "x", 9),
        (2, 1, "user", "Well?", "x", 9), (2, 2, "user", "So.", "x", 9),
        (3, None, None, None, "x", 9), (3, None, "tool", "\t\n", "x", 9),
        (4, 7, "assistant", "Cut of", "x", 9), (4, None, "user", "What is this? ", "x", 9),
        (None, 1, "user", "Nobody's.", "x", 9),
    ]
    result = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, result.report.collect())) == [
        (1, 2, 0, 1, 0, 1, 2, "KKDK"), (2, 0, 0, 0, 0, 1, 1, "KR"), (3, 0, 2, 0, 0, 1, 4, "DD"), (4, 0, 0, 0, 1, 0, 4, "DD"),
    ]
    assert turns(result) == [
        (1, "system", "Be kind."), (1, "user", "Hi."), (1, "assistant", "Hello!"), (2, "user", "Well?"), (2, "assistant", "So."),
    ]


def test_incomplete_ends_are_dropped(spark):
    # These chats are made up for the test.
    rows = [(1, i, r, f"Said {i}.", "", 0) for i, r in enumerate(["system", "user", "assistant", "user"])] + [(2, 0, "system", "Only this.", "", 0)]
    result = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [r["audit"] for r in result.report.orderBy("conv_id").collect()] == ["KKKD", "D"]
    assert [r for _, r, _ in turns(result)] == ["system", "user", "assistant"]


def test_one_long_conversation(spark):
    n = 2 * BLOCK + 100
    rows = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "CASE WHEN id % 2 = 0 THEN 'user' ELSE 'assistant' END AS role", "concat('Turn ', id, '.') AS text")
    result = repair_conversations(rows.unionByName(spark.createDataFrame([(7, n, "user", "More.")], rows.schema)))
    report = result.report.collect()
    assert [(r["cost"], r["audit"]) for r in report] == [(2, "K" * n + "D")]
    assert result.turns.count() == n


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None)]])
def test_empty(spark, rows):
    result = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert result.report.count() == 0 and result.turns.count() == 0
