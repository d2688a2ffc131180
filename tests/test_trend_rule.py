"""The trend rule against a plain-Python statement of it, over generated spend pairs."""

from __future__ import annotations

import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from basketlens.functions.expressions import trend_label


def expected(y1: D, y2: D) -> str:
    if y1 == 0 and y2 == 0:
        return "Inactive"
    if y1 == 0:
        return "New"
    if y2 == 0:
        return "Lost"
    if y1 > 0 and (y2 - y1) > D("0.05") * y1:
        return "Growing"
    if y1 > 0 and (y2 - y1) < -D("0.05") * y1:
        return "Declining"
    return "Flat"


def test_trend_rule_matches_plain_statement(spark):
    rng = random.Random(7)
    pairs = [(D("0"), D("0")), (D("0"), D("1")), (D("1"), D("0")), (D("100"), D("105")), (D("100"), D("95"))]
    for _ in range(300):
        y1 = D(rng.randint(-5000, 50000)) / 100
        kind = rng.random()
        if kind < 0.3:
            # Exactly on, or one cent either side of, the +/-5% boundary.
            y2 = (y1 * D(rng.choice(["1.05", "0.95"]))).quantize(D("0.01")) + D(rng.choice([-1, 0, 1])) / 100
        elif kind < 0.4:
            y2 = D(0)
        else:
            y2 = D(rng.randint(-5000, 50000)) / 100
        pairs.append((y1, y2))
    df = spark.createDataFrame(pairs, "y1 decimal(18,2), y2 decimal(18,2)")
    got = df.select("y1", "y2", trend_label("y1", "y2").alias("t")).collect()
    mismatches = [(r["y1"], r["y2"], r["t"]) for r in got if r["t"] != expected(r["y1"], r["y2"])]
    assert mismatches == []
    assert {r["t"] for r in got} == {"Inactive", "New", "Lost", "Growing", "Declining", "Flat"}
    assert df.filter(F.col("y1") < 0).count() > 0
