"""Learned jobs over households. All rows are made up for the tests."""

from __future__ import annotations

import math

from basketlens.operators import decline, segments
from basketlens.plans import customers
from basketlens.sources.sinks import read_model_table
from tests.conftest import data_dir, make_model
from tests.test_edge_cases import line


def scores(spark, lines):
    households = decline.first_year(make_model(spark, transaction_data=lines).household_daily)
    return {r["household_key"]: (r["Score"], r["Declined"]) for r in decline.decline_scores(households).collect()}


def shoppers(n=60):
    """Every second household fades out during its first year and buys little in the next."""
    return [line(h, day, (300 - day if h % 2 else day) + h, basket=h * 1000 + day) for h in range(n) for day in (10, 100, 200, 290)] + [
        line(h, 500, 20 if h % 2 else 5000) for h in range(n)
    ]


def test_fading_households_get_the_higher_risk(spark):
    found = scores(spark, shoppers())
    assert len(found) == 60 and all(0 <= s <= 1 for s, _ in found.values())
    assert min(s for s, declined in found.values() if declined) > max(s for s, declined in found.values() if not declined)


def test_later_purchases_never_change_a_households_own_score(spark):
    before, after = scores(spark, shoppers()), scores(spark, [*shoppers(), line(1, 600, 90000)])
    assert before[1][1] and not after[1][1]
    assert before[1][0] == after[1][0]


def test_risk_with_one_outcome_one_household_and_none(spark):
    assert all(0 <= s <= 1 and declined for s, declined in scores(spark, [line(h, 5, 9 + h) for h in range(20)]).values())
    assert scores(spark, [line(1, 5, 9), line(2, 400, 9), line(3, 5, -9)]) == {1: (0.5, True)}
    assert scores(spark, []) == {}


def segment(spark, mixes, count=3):
    table = spark.createDataFrame([(i, m) for i, m in enumerate(mixes)], "household_key long, mix array<double>")
    return {r["household_key"]: (r["Segment"], r["Distance"]) for r in segments.household_segments(table, count).collect()}


def test_segments_are_numbered_by_size_around_their_mean(spark):
    found = segment(spark, [[1.0, 0.0, 0.0]] * 4 + [[0.0, 0.9, 0.1], [0.0, 0.7, 0.3], [0.0, 0.8, 0.2]] + [[0.0, 0.0, 1.0]] * 2)
    assert [found[i][0] for i in range(9)] == [1] * 4 + [2] * 3 + [3] * 2
    assert math.isclose(found[4][1], math.sqrt(0.02)) and abs(found[6][1]) < 1e-9 and found[0][1] == 0


def test_every_different_mix_is_a_segment_when_there_are_few(spark):
    assert len({s for s, _ in segment(spark, [[1.0, 0.0], [0.0, 1.0], [1.0, 0.0]]).values()}) == 2
    # One more mix than segments would leave: none of the three is empty.
    assert len({s for s, _ in segment(spark, [[1.0, 0.0]] * 50 + [[0.0, 1.0], [0.01, 0.99]]).values()}) == 3
    assert segment(spark, []) == {}


def test_mix_keeps_products_that_the_catalog_lacks(spark):
    m = make_model(
        spark, product=[{"PRODUCT_ID": 1, "MANUFACTURER": 1, "DEPARTMENT": "DELI"}],
        transaction_data=[line(1, 5, 3), line(1, 400, 1, product=9), line(2, 5, 3), line(2, 6, -3), line(3, 5, 4), line(3, 6, -2, product=9)],
    )
    rows = segments.department_mix(m.household_products, m.dim_product, ["DELI", "MEAT"]).collect()
    assert {r["household_key"]: r["mix"] for r in rows} == {1: [0.75, 0.0, 0.25], 3: [2.0, 0.0, -1.0]}


def test_segment_profile_adds_up(spark, tmp_path):
    found = customers.household_segments(spark, data_dir("sf0.001"), str(tmp_path))
    profile = read_model_table(spark, str(tmp_path), "segment_profile").collect()
    assert {r["Segment"]: r["Households"] for r in profile} == {r["Segment"]: r["count"] for r in found.groupBy("Segment").count().collect()}
    for r in profile:
        assert math.isclose(sum(x["Share"] for x in r["Mix"]), 1) and sum(x["Households"] for x in r["Trends"]) == r["Households"]
