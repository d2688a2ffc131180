"""Hand-made inputs for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from basketlens.plans import aggregates, analyses, checks, reports, tables
from tests.conftest import make_model


def line(hh, day, sales, product=1, basket=None, week=None, qty=1, store=1, retail="0", coupon="0", match="0", time=1200):
    return {
        "household_key": hh,
        "BASKET_ID": basket if basket is not None else hh * 10000 + day,
        "DAY": day,
        "PRODUCT_ID": product,
        "QUANTITY": qty,
        "SALES_VALUE": D(str(sales)),
        "STORE_ID": store,
        "RETAIL_DISC": None if retail is None else D(retail),
        "TRANS_TIME": time,
        "WEEK_NO": week if week is not None else (day - 1) // 7 + 1,
        "COUPON_DISC": D(coupon),
        "COUPON_MATCH_DISC": None if match is None else D(match),
    }


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize(
    "y1,y2,label",
    [
        ("0", "0", "Inactive"),
        ("0", "5", "New"),
        ("5", "0", "Lost"),
        ("100", "105", "Flat"),
        ("100", "105.01", "Growing"),
        ("100", "95", "Flat"),
        ("100", "94.99", "Declining"),
        ("-10", "5", "Flat"),
    ],
)
def test_trend_rule(spark, y1, y2, label):
    m = make_model(spark, transaction_data=[line(1, 10, y1), line(1, 400, y2)])
    row = tables.dim_household.over(m).collect()[0]
    assert row["HH_Trend"] == label
    if D(y1) <= 0:
        assert row["Spend_Delta_Pct"] is None


def test_unequal_years_make_constant_spend_decline(spark):
    m = make_model(spark, transaction_data=[line(1, d, "1.00") for d in range(1, 712)])
    row = tables.dim_household.over(m).collect()[0]
    assert (row["Spend_Y1"], row["Spend_Y2"], row["HH_Trend"]) == (D("365.00"), D("346.00"), "Declining")
    assert (row["First_Day"], row["Last_Day"], row["Active_Days"], row["Basket_Count"]) == (1, 711, 711, 711)


def test_calendar_does_not_nest(spark):
    days = by_key(tables.dim_date.over(make_model(spark)), "Day_Idx")
    assert len(days) == 711
    assert (days[365]["Year_Idx"], days[366]["Year_Idx"], days[711]["Year_Idx"]) == (1, 2, 2)
    assert (days[365]["Week_No"], days[366]["Week_No"], days[711]["Week_No"]) == (53, 53, 102)
    assert (days[365]["Quarter_Idx"], days[365]["Month_Idx"]) == (5, 13)
    assert days[711]["AnchorDate"] == dt.date(2021, 12, 11)
    assert (days[1]["YearMonth"], days[1]["YearLabel"], days[1]["WeekLabel"], days[1]["DayOfWeek"]) == (
        "2020-01", "Y1", "W001", 1,
    )


def test_lift_windows_start_at_campaign_start(spark):
    spends = {71: "1", 72: "2", 99: "4", 100: "8", 127: "16", 128: "32"}
    m = make_model(
        spark,
        transaction_data=[line(1, d, v) for d, v in spends.items()],
        campaign_desc=[("TypeA", 1, 100, 300), ("TypeB", 2, 1, 5), ("TypeC", 3, 684, 720), ("TypeA", 4, 685, 700)],
        campaign_table=[("TypeA", 1, 1), ("TypeA", 1, 1), ("TypeB", 9, 2)],
    )
    rows = by_key(aggregates.agg_household_campaign_lift.over(m), "CAMPAIGN")
    assert len(rows) == 4
    c1 = rows[1]
    assert (c1["Pre_Spend"], c1["Post_Spend"], c1["Spend_Delta"], c1["Exposed"]) == (D("6"), D("24"), D("18"), True)
    assert rows[2]["Pre_Spend"] == D("0") and rows[2]["Exposed"] is False
    assert rows[3]["Has_Complete_Post_Window"] is True and rows[3]["Extends_Past_Observation"] is True
    assert rows[4]["Has_Complete_Post_Window"] is False and rows[4]["Extends_Past_Observation"] is False


def test_asof_lookup_boundaries(spark):
    m = make_model(
        spark,
        transaction_data=[line(1, 10, "5"), line(1, 20, "7"), line(1, 20, "7")],
        coupon_redempt=[(1, 5, 100, 1), (1, 20, 100, 1), (1, 20, 100, 1), (1, 25, 100, 1), (2, 30, 100, 1)],
    )
    rows = {(r["household_key"], r["DAY"]): r["Cum_Spend"] for r in aggregates.household_spend_asof.over(m).collect()}
    assert rows == {(1, 5): D("0"), (1, 20): D("19"), (1, 25): D("19"), (2, 30): D("0")}


def test_campaign_counts_use_raw_rows(spark):
    m = make_model(
        spark,
        transaction_data=[line(1, 10, "5")],
        campaign_table=[("TypeA", 1, 3), ("TYPEA ", 1, 3), ("TypeB", 7, 3)],
        coupon_redempt=[(1, 12, 100, 3), (1, 12, 100, 3)],
    )
    hh = tables.dim_household.over(m).collect()
    assert len(hh) == 1
    assert (hh[0]["Campaign_Count"], hh[0]["Redemption_Count"], hh[0]["ReceivedAnyCampaign"]) == (2, 2, True)
    received = tables.fact_campaign_received.over(m).collect()
    assert sorted((r[0], r[1]) for r in received) == [(1, 3), (7, 3)]


def test_mailed_household_that_never_bought(spark):
    m = make_model(
        spark,
        transaction_data=[line(1, 10, "5")],
        campaign_desc=[("TypeA", 3, 50, 80)],
        campaign_table=[("TypeA", 7, 3)],
    )
    assert [r["household_key"] for r in tables.dim_household.over(m).collect()] == [1]
    assert {r["household_key"] for r in aggregates.agg_household_campaign_lift.over(m).collect()} == {1}
    received = [
        r for r in checks.validate_relationships.over(m).collect()
        if r["From_Table"] == "fact_campaign_received" and r["From_Column"] == "household_key"
    ]
    assert received[0]["Orphan_Rows"] == 1 and received[0]["Passed"] is False


def test_coupon_campaign_prefers_master_then_lowest(spark):
    m = make_model(
        spark,
        coupon=[(100, 1, 9), (100, 2, 4), (100, 2, 4)],
        coupon_redempt=[(1, 10, 100, 2), (1, 11, 200, 7), (1, 11, 200, 5)],
    )
    rows = by_key(tables.dim_coupon.over(m), "COUPON_UPC")
    assert (rows[100]["CAMPAIGN"], rows[100]["Eligible_Product_Count"], rows[100]["Redemption_Count"]) == (4, 2, 1)
    assert (rows[200]["CAMPAIGN"], rows[200]["Eligible_Product_Count"], rows[200]["Was_Redeemed"]) == (5, 0, True)


def test_promotion_counts_and_codes(spark):
    m = make_model(
        spark,
        causal_data=[
            (1, 10, 5, "3", "0"),
            (1, 10, 5, "3", "0"),
            (2, 10, 5, "", None),
            (3, 10, 5, "0", "0"),
        ],
    )
    rows = by_key(tables.fact_causal_weekly.over(m), "PRODUCT_ID")
    assert (rows[1]["Stores_OnDisplay"], rows[1]["Total_Stores"], rows[1]["DisplayShare"]) == (2, 1, 2.0)
    assert rows[2]["OnDisplay_AnyStore"] is True and rows[2]["InMailer_AnyStore"] is True
    assert rows[3]["OnDisplay_AnyStore"] is False and rows[3]["MailerShare"] == 0.0
    codes = {(r["Kind"], r["Code"]): (r["Rows"], r["Product_Weeks"]) for r in analyses.promotion_footprint.over(m).collect()}
    assert codes[("display", "3")] == (2, 1)
    assert codes[("display", "")] == (1, 1)
    assert codes[("mailer", None)] == (1, 1)


def test_unknown_products_count_in_sales_not_in_categories(spark):
    m = make_model(
        spark,
        transaction_data=[line(1, 10, "5", product=1), line(1, 400, "7", product=99, week=3)],
        product=[(1, 5, "GROCERY", "Private", "SOUP", "CANNED SOUP", "10 OZ")],
    )
    assert reports.headline_kpis.over(m).collect()[0]["Total_Sales"] == D("12")
    weekly = {(r["PRODUCT_ID"], r["WEEK_NO"]) for r in aggregates.agg_promo_sales_weekly.over(m).collect()}
    assert weekly == {(1, 2), (99, 3)}
    assert {r["COMMODITY_DESC"] for r in aggregates.agg_commodity_cohort_yoy.over(m).collect()} == {"SOUP"}
    assert sum(r["Sales_Y1"] + r["Sales_Y2"] for r in aggregates.agg_dept_yoy_by_cohort.over(m).collect()) == D("5")
    weeks = {r["Week_No"] for r in reports.weekly_sales.over(m).collect()}
    assert weeks == {2, 58}


def test_product_cleaning(spark):
    m = make_model(
        spark,
        product=[
            (1, 5, None, "Private", "no commodity description", "X", " \t12 OZ  "),
            (2, 5, " ", None, "SOUP", "No Subcommodity Description", None),
            (3, 5, "GROCERY", "National", "CAFÉ", "ÑAME", ""),
        ],
    )
    rows = by_key(tables.dim_product.over(m), "PRODUCT_ID")
    assert (rows[1]["DEPARTMENT"], rows[1]["CURR_SIZE_OF_PRODUCT"], rows[1]["Has_Real_Category"]) == (
        "(unknown)", "12 OZ", False,
    )
    assert rows[1]["Is_Private_Brand"] is True
    assert (rows[2]["DEPARTMENT"], rows[2]["BRAND"], rows[2]["CURR_SIZE_OF_PRODUCT"]) == (" ", "(unknown)", "")
    assert rows[2]["Has_Real_Category"] is False and rows[2]["Is_Private_Brand"] is False
    assert (rows[3]["COMMODITY_DESC"], rows[3]["Has_Real_Category"]) == ("CAFÉ", True)


def test_demographic_repeats_pick_first_answers(spark):
    demo = [
        ("45-54", "A", "50-74K", "Homeowner", "2 Adults Kids", "3", "1", 1),
        ("35-44", "A", "50-74K", "Homeowner", "2 Adults Kids", "3", "1", 1),
        ("35-44", "A", "50-74K", "Homeowner", "2 Adults Kids", "3", "1", 1),
        (None, "B", "Under 15K", None, "Single Male", "1", "None/Unknown", 2),
        (None, None, "15-24K", None, "Single Male", "1", "None/Unknown", 3),
        ("25-34", None, "15-24K", None, "Single Male", "1", "None/Unknown", 3),
    ]
    m = make_model(spark, transaction_data=[line(h, 10, "5") for h in (1, 2, 3, 4)], hh_demographic=demo)
    rows = by_key(tables.dim_household.over(m), "household_key")
    assert rows[1]["AGE_DESC"] == "35-44" and rows[1]["HasDemographics"] is True
    assert rows[2]["HasDemographics"] is False and rows[2]["AGE_DESC"] == "(not surveyed)"
    assert rows[2]["INCOME_DESC"] == "Under 15K"
    assert rows[3]["AGE_DESC"] == "25-34" and rows[3]["MARITAL_STATUS_CODE"] == "(not surveyed)"
    assert rows[4]["HasDemographics"] is False and rows[4]["KID_CATEGORY_DESC"] == "(not surveyed)"


def test_null_discount_nulls_gross_and_total(spark):
    m = make_model(
        spark,
        transaction_data=[line(1, 10, "5", retail="-1.50", coupon="-0.25", match=None), line(1, 11, "5", retail="0.40")],
    )
    rows = sorted(tables.fact_transactions.over(m).collect(), key=lambda r: r["DAY"])
    assert (rows[0]["RETAIL_DISC"], rows[0]["COUPON_DISC"], rows[0]["TOTAL_DISC"], rows[0]["GROSS_SALES"]) == (
        D("1.50"), D("0.25"), None, None,
    )
    assert (rows[1]["RETAIL_DISC"], rows[1]["TOTAL_DISC"], rows[1]["GROSS_SALES"], rows[1]["TRANS_HOUR"]) == (
        D("0.40"), D("0.40"), D("5.40"), 12,
    )


def test_trend_cohort_profile_lists_empty_cohorts(spark):
    m = make_model(spark, transaction_data=[line(1, 10, "5"), line(1, 400, "9")])
    rows = by_key(analyses.trend_cohort_profile.over(m), "HH_Trend")
    assert set(rows) == {"Growing", "Declining", "Flat", "New", "Lost", "Inactive"}
    assert rows["Growing"]["Households"] == 1 and rows["Growing"]["Share"] == 1.0
    assert rows["Lost"]["Households"] == 0 and rows["Lost"]["Mean_Spend_Y1"] is None


def test_campaign_period_sales_counts_overlaps(spark):
    m = make_model(
        spark,
        transaction_data=[line(1, 10, "5"), line(2, 15, "7"), line(2, 40, "1")],
        campaign_desc=[("TypeA", 1, 5, 20), ("TypeB", 2, 15, 16), ("TypeC", 3, 700, 730), ("TypeC", 4, 100, 90)],
    )
    rows = by_key(analyses.campaign_period_sales.over(m), "CAMPAIGN")
    assert (rows[1]["Period_Sales"], rows[1]["Period_Households"], rows[1]["Days_Observed"]) == (D("12"), 2, 16)
    assert (rows[2]["Period_Sales"], rows[2]["Period_Households"]) == (D("7"), 1)
    assert (rows[3]["Period_Sales"], rows[3]["Period_Households"], rows[3]["Days_Observed"]) == (None, 0, 12)
    assert rows[4]["Period_Sales"] is None


def test_quantity_quantiles_against_brute_force(spark):
    quantities = [0, 0, 1, 1, 1, 2, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 30000, 25000, 1, 1] * 50
    m = make_model(spark, transaction_data=[line(1, 1 + i % 700, "1", qty=q) for i, q in enumerate(quantities)])
    row = analyses.quantity_outliers.over(m).collect()[0]
    ordered = sorted(quantities)
    n = len(ordered)
    for p, col in ((0.5, "Median_Quantity"), (0.95, "P95_Quantity"), (0.99, "P99_Quantity")):
        positions = [i + 1 for i, q in enumerate(ordered) if q == row[col]]
        assert any(abs(pos - p * n) <= 0.005 * n + 1 for pos in positions), (col, row[col])
    p99 = row["P99_Quantity"]
    assert row["Lines"] == n
    assert row["Mean_Quantity"] == pytest.approx(sum(quantities) / n)
    assert row["Outlier_Lines"] == sum(q > p99 for q in quantities)
    assert row["Capped_Units"] == sum(min(q, p99) for q in quantities)


def test_validation_flags_broken_tables(spark):
    m = make_model(
        spark,
        transaction_data=[line(1, 800, "-5", qty=-1, time=2500), line(1, 0, "1", week=1)],
        product=[(1, 5, "A", "Private", "B", "C", "D"), (1, 6, "A", "Private", "B", "C", "D")],
        campaign_desc=[("TypeA", 1, 5, 20), ("TypeA", 1, 5, 20)],
    )
    ranges = by_key(checks.validate_ranges.over(m), "Column_Name")
    assert all(not ranges[c]["Passed"] for c in ("DAY", "SALES_VALUE", "QUANTITY", "TRANS_HOUR"))
    assert ranges["WEEK_NO"]["Passed"] is False
    keys = {(r["Table_Name"], r["Key_Columns"]): r for r in checks.validate_keys.over(m).collect()}
    assert keys[("product", "PRODUCT_ID")]["Passed"] is False
    assert keys[("dim_campaign", "CAMPAIGN")]["Passed"] is False
    assert keys[("dim_date", "Day_Idx")]["Passed"] is True
    assert ranges["DAY"]["Out_Of_Range"] == 2
    rel = {(r["From_Table"], r["From_Column"]): r for r in checks.validate_relationships.over(m).collect()}
    # The calendar reaches the last sold day (800); only the day-0 line has no calendar row.
    assert rel[("fact_transactions", "DAY")]["Orphan_Rows"] == 1
    assert tables.dim_date.over(m).count() == 800


def test_headline_targets_within_tolerance(spark):
    m = make_model(spark, transaction_data=[line(1, 10, "100"), line(2, 11, "50")])
    targets = spark.createDataFrame(
        [("Total_Sales", 150.0, 0.0), ("Active_Households", 3.0, 0.1), ("Total_Baskets", 2.0, 0.5)],
        "KPI string, Expected double, Tolerance double",
    )
    rows = by_key(checks.validate_headline_kpis.over(m, targets=targets), "KPI")
    assert rows["Total_Sales"]["Passed"] is True
    assert rows["Active_Households"]["Passed"] is False
    assert rows["Total_Baskets"]["Passed"] is True
    assert rows["Coupons_Redeemed"]["Passed"] is None


def test_spend_band_transitions_against_brute_force(spark):
    # Made-up yearly spends for 40 households, including zero and negative years.
    rows = []
    for h in range(1, 41):
        rows.append(line(h, 10, str(h * 3 - 20)))
        rows.append(line(h, 400, str((h * 7) % 50)))
    m = make_model(spark, transaction_data=rows)
    out = analyses.spend_band_transitions.over(m).collect()
    assert sum(r["Households"] for r in out) == 40
    y1 = {h: D(h * 3 - 20) for h in range(1, 41)}
    y2 = {h: D((h * 7) % 50) for h in range(1, 41)}
    positive = sorted(v for v in y1.values() if v > 0)
    cut_rows = spark.createDataFrame([(float(v),) for v in positive], "v double")
    cuts = cut_rows.select(F.percentile_approx("v", [0.25, 0.5, 0.75], 10000)).first()[0]

    def band(v):
        return 0 if v <= 0 else 1 + sum(c < float(v) for c in cuts)

    expected = {}
    for h in range(1, 41):
        key = (band(y1[h]), band(y2[h]))
        n, a, b = expected.get(key, (0, D(0), D(0)))
        expected[key] = (n + 1, a + y1[h], b + y2[h])
    assert {(r["Band_Y1"], r["Band_Y2"]): (r["Households"], r["Sales_Y1"], r["Sales_Y2"]) for r in out} == expected
