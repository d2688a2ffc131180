"""Running totals and as-of lookups against plain Python over generated line items.

All rows are generated for the test.
"""

from __future__ import annotations

import random
from decimal import Decimal as D

from basketlens.plans import aggregates
from tests.conftest import make_model
from tests.test_edge_cases import line


def test_cumulative_and_asof_match_brute_force(spark):
    rng = random.Random(11)
    lines = []
    for _ in range(600):
        hh = rng.randint(1, 12)
        # One household holds about a third of the lines.
        hh = 1 if rng.random() < 0.33 else hh
        lines.append((hh, rng.randint(1, 711), D(rng.randint(-300, 5000)) / 100))
    probes = [(rng.randint(1, 14), rng.randint(1, 711)) for _ in range(120)]
    m = make_model(
        spark,
        transaction_data=[line(h, d, str(v)) for h, d, v in lines],
        coupon_redempt=[(h, d, 100, 1) for h, d in probes],
    )

    daily: dict[tuple[int, int], D] = {}
    for h, d, v in lines:
        daily[(h, d)] = daily.get((h, d), D(0)) + v
    cum = {}
    for (h, d) in sorted(daily):
        cum[(h, d)] = sum(v for (hh, dd), v in daily.items() if hh == h and dd <= d)
    got = {(r["household_key"], r["DAY"]): (r["Daily_Spend"], r["Cum_Spend"])
           for r in aggregates.household_cumulative_spend.over(m).collect()}
    assert got == {k: (daily[k], cum[k]) for k in daily}

    want = {(h, d): sum((v for hh, dd, v in lines if hh == h and dd <= d), D(0)) for h, d in set(probes)}
    asof = {(r["household_key"], r["DAY"]): r["Cum_Spend"] for r in aggregates.household_spend_asof.over(m).collect()}
    assert asof == want
