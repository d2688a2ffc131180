"""What moves sales, against values worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from basketlens.plans import effects
from tests.conftest import make_model
from tests.test_edge_cases import line


def product(key, commodity="SOUP", department="GROCERY"):
    return {"PRODUCT_ID": key, "MANUFACTURER": 1, "DEPARTMENT": department, "COMMODITY_DESC": commodity, "SUB_COMMODITY_DESC": "ANY"}


def test_defection_counts_a_household_once_over_all_products_of_a_commodity(spark):
    m = make_model(
        spark,
        product=[product(1), product(2), product(3, "NO COMMODITY DESCRIPTION")],
        transaction_data=[
            line(1, 10, 5, product=1), line(1, 400, 5, product=2),  # kept, through another product
            line(2, 10, 7, product=1), line(2, 10, 7, product=1), line(2, 400, 14, product=3),  # dropped; no real category later
            line(3, 10, 9, product=3), line(3, 400, 9, product=2, qty=0),  # gained, by a line without quantity
        ],
    )
    assert [tuple(r) for r in effects.category_defection.over(m).collect()] == [("SOUP", "Flat", 1, 1, 1, 0.5, D("14.00"))]


def test_promotion_is_compared_with_all_plain_weeks(spark):
    placed = {"PRODUCT_ID": 1, "STORE_ID": 1, "display": "3", "mailer": "0"}
    m = make_model(
        spark,
        product=[product(1), product(2)],
        # Two promoted weeks, one without lines; 100 plain weeks share 50.00. Week 103 is past the promotion records.
        transaction_data=[line(1, 1, 4, week=1), line(1, 20, 50, week=3), line(1, 714, 99, week=103), line(1, 8, 5, product=2, week=2)],
        causal_data=[placed | {"WEEK_NO": w} for w in (1, 1, 2)] + [placed | {"WEEK_NO": 5, "STORE_ID": 2}],
    )
    assert [tuple(r) for r in effects.promotion_uplift.over(m).collect()] == [("GROCERY", "display", 1, 2, D("4.00"), 1.0, 3.0)]


@pytest.fixture
def campaign(spark):
    def build(recipients, lines):
        return make_model(
            spark, transaction_data=lines,
            campaign_desc=[{"CAMPAIGN": 1, "DESCRIPTION": "TypeA", "START_DAY": 100, "END_DAY": 120}],
            campaign_table=[{"CAMPAIGN": 1, "DESCRIPTION": "TypeA", "household_key": h} for h in recipients],
        )
    return build


def test_recipients_are_compared_with_their_closest_controls(campaign):
    lines = [
        line(1, 71, 10), line(1, 90, 4), line(1, 100, 9),
        line(2, 71, 8), line(2, 90, 1), line(2, 100, 2),  # as far below household 1 ...
        line(3, 71, 12), line(3, 90, 3), line(3, 100, 3),  # ... as this one is above
        line(4, 5, 199), line(5, 5, 201), line(6, 5, 190), line(6, 100, 50),  # 5 is closer to 4 than 6 is, across a range's end
    ]
    expected = (2, 2.0, 1.0, 2.5, 0.25, 2.25)
    rows = {r[0]: tuple(r)[1:] for r in effects.matched_campaign_effect.over(campaign([1, 4], lines)).collect()}
    assert rows == {1: expected, None: expected}


def test_a_campaign_that_everyone_received_has_no_effect_row(campaign):
    assert effects.matched_campaign_effect.over(campaign([1, 2], [line(1, 5, 1), line(2, 5, 1)])).collect() == []
