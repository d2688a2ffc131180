"""Drill-downs against values worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

from basketlens.plans import drilldowns
from tests.conftest import make_model
from tests.test_edge_cases import line


def test_retention_lists_months_without_activity(spark):
    m = make_model(spark, transaction_data=[line(1, 1, 5), line(1, 61, 7), line(2, 30, 1), line(3, 31, 2)])
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in drilldowns.household_retention.over(m).collect()}
    assert rows == {
        (1, 0): (2, 2, 1.0, D("6.00")), (1, 1): (2, 0, 0.0, D("0.00")), (1, 2): (2, 1, 0.5, D("7.00")),
        (2, 0): (1, 1, 1.0, D("2.00")), (2, 1): (1, 0, 0.0, D("0.00")),
    }


def test_coupon_purchases_count_lines_once_and_keep_unused_redemptions(spark):
    m = make_model(
        spark,
        transaction_data=[line(1, 5, 3, product=7, coupon="-1"), line(1, 5, 3, product=7, coupon="-1"), line(1, 5, 9, product=8), line(1, 6, 4, product=7)],
        coupon=[{"COUPON_UPC": 50, "PRODUCT_ID": 7, "CAMPAIGN": c} for c in (1, 2)],
        coupon_redempt=[{"household_key": 1, "DAY": 5, "COUPON_UPC": u, "CAMPAIGN": 1} for u in (50, 50, 51)],
    )
    rows = {r["COUPON_UPC"]: tuple(r)[4:] for r in drilldowns.coupon_attributed_sales.over(m).collect()}
    assert rows == {50: (2, 2, 1, D("6.00"), D("2.00")), 51: (1, 0, 0, D("0.00"), D("0.00"))}


def test_campaign_lift_with_an_empty_arm(spark):
    m = make_model(
        spark,
        transaction_data=[line(1, 90, 10), line(1, 100, 15)],
        campaign_desc=[{"CAMPAIGN": c, "DESCRIPTION": "TypeA", "START_DAY": s, "END_DAY": 720} for c, s in ((1, 100), (2, 690))],
        campaign_table=[{"CAMPAIGN": 1, "DESCRIPTION": "TypeA", "household_key": 1}] * 2,
    )
    zero = D("0.00")
    assert [tuple(r) for r in drilldowns.lift_by_campaign.over(m).collect()] == [
        (1, "TypeA", 1, 0, D("10.00"), D("15.00"), zero, zero, 0.5, None, None)
    ]


def test_demographic_effect_splits_the_variance(spark):
    ages, spend = ["25-34", "25-34", "35-44", "35-44", None], [10, 20, 40, 50, 99]
    m = make_model(
        spark,
        transaction_data=[line(h, 5, s) for h, s in enumerate(spend)],
        hh_demographic=[{"household_key": h, "AGE_DESC": a, "INCOME_DESC": "250K+", "HH_COMP_DESC": str(h), "HOMEOWNER_DESC": "Unknown" if h else None}
                        for h, a in enumerate(ages)],
    )
    rows = {r["Attribute"]: tuple(r)[1:] for r in drilldowns.demographic_spend_effect.over(m).collect()}
    # Means 15 and 45 around 30: 4 x 225 between the answers, 4 x 25 within them.
    assert rows.pop("AGE_DESC") == (4, 2, 0.9, 18.0)
    assert rows == {
        "INCOME_DESC": (4, 1, None, None), "HH_COMP_DESC": (4, 4, None, None), "HOMEOWNER_DESC": (3, 1, None, None),
        "MARITAL_STATUS_CODE": (0, 0, None, None), "HOUSEHOLD_SIZE_DESC": (0, 0, None, None), "KID_CATEGORY_DESC": (0, 0, None, None),
    }
