"""Named measures under groupings and filters.

All rows built here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from basketlens.operators.measures import sliced_measures
from basketlens.plans import reports
from basketlens.plans.model import RetailModel
from tests.conftest import data_dir, make_model
from tests.test_edge_cases import line


def test_totals_match_the_headline(spark):
    m = RetailModel(spark, data_dir("sf0.01"))
    row = sliced_measures(m, ["total_sales", "total_baskets", "active_households", "avg_basket_value"]).collect()[0]
    head = reports.headline_kpis.over(m).collect()[0]
    assert row["total_sales"] == head["Total_Sales"]
    assert row["total_baskets"] == head["Total_Baskets"]
    assert row["avg_basket_value"] == pytest.approx(head["Avg_Basket_Value"])


def test_exposed_and_unexposed_add_up_per_group(spark):
    m = RetailModel(spark, data_dir("sf0.01"))
    df = sliced_measures(m, ["total_sales", "sales_exposed_hh", "sales_unexposed_hh"], by=["DEPARTMENT"], where={"CAMPAIGN": [1, 2, 3]})
    bad = df.filter(
        F.col("total_sales") != F.coalesce("sales_exposed_hh", F.lit(0)) + F.coalesce("sales_unexposed_hh", F.lit(0))
    )
    assert bad.count() == 0


def test_own_filter_replaces_slicer_and_grouping(spark):
    m = make_model(spark, transaction_data=[line(1, 10, "5"), line(1, 400, "9"), line(2, 20, "4"), line(2, 500, "1")])
    row = sliced_measures(m, ["sales_y1", "total_sales"], where={"Year_Idx": [2]}).collect()[0]
    assert (row["sales_y1"], row["total_sales"]) == (D("9"), D("10"))
    rows = {r["HH_Trend"]: r for r in sliced_measures(m, ["hh_growing", "hh_declining", "total_sales"], by=["HH_Trend"]).collect()}
    assert set(rows) == {"Growing", "Declining"}
    assert all(r["hh_growing"] == 1 and r["hh_declining"] == 1 for r in rows.values())


def test_promotion_week_reached_through_days(spark):
    m = make_model(
        spark,
        transaction_data=[line(1, 10, "5", product=7)],
        causal_data=[(7, 1, 2, "1", "0"), (7, 1, 3, "1", "0")],
    )
    row = sliced_measures(m, ["weeks_on_display"], where={"Day_Idx": list(range(8, 15))}).collect()[0]
    assert row["weeks_on_display"] == 1


def test_campaign_filter_moves_sales_but_not_exposed_count(spark):
    m = make_model(
        spark,
        transaction_data=[line(1, 10, "5"), line(2, 10, "3")],
        campaign_desc=[("TypeA", 1, 5, 20), ("TypeB", 2, 5, 20)],
        campaign_table=[("TypeA", 1, 1), ("TypeB", 2, 2)],
    )
    row = sliced_measures(
        m, ["sales_exposed_hh", "sales_unexposed_hh", "exposed_households", "marketing_lift_pct"], where={"CAMPAIGN": [1]}
    ).collect()[0]
    assert (row["sales_exposed_hh"], row["sales_unexposed_hh"], row["exposed_households"]) == (D("5"), D("3"), 2)


def test_unknown_names_are_rejected(spark):
    m = make_model(spark)
    with pytest.raises(ValueError):
        sliced_measures(m, ["no_such_measure"])
    with pytest.raises(ValueError):
        sliced_measures(m, ["total_sales"], by=["NOT_A_COLUMN"])


def test_grouped_measures_match_direct_aggregation(spark):
    m = RetailModel(spark, data_dir("odd"))
    got = sliced_measures(
        m, ["total_sales", "total_baskets", "active_households", "total_units"], by=["DEPARTMENT", "Year_Idx"],
        where={"HH_Trend": ["Growing", "Declining"]},
    )
    lines = (
        m.fact_transactions.join(m.dim_household.select("household_key", "HH_Trend"), "household_key")
        .filter(F.col("HH_Trend").isin("Growing", "Declining"))
        .join(m.dim_product.select("PRODUCT_ID", "DEPARTMENT"), "PRODUCT_ID", "left")
        .join(m.dim_date.select(F.col("Day_Idx").alias("DAY"), "Year_Idx"), "DAY", "left")
    )
    want = lines.groupBy("DEPARTMENT", "Year_Idx").agg(
        F.sum("SALES_VALUE").cast("decimal(18,2)").alias("total_sales"),
        F.count_distinct("BASKET_ID").alias("total_baskets"),
        F.count_distinct("household_key").alias("active_households"),
        F.sum("QUANTITY").alias("total_units"),
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_columns_that_no_single_table_reaches(spark):
    m = RetailModel(spark, data_dir("sf0.001"))
    both = sliced_measures(m, ["total_sales", "coupons_redeemed"], by=["DEPARTMENT", "CAMPAIGN_TYPE"]).collect()
    sales = {r[0]: r[1] for r in sliced_measures(m, ["total_sales"], by=["DEPARTMENT"]).collect()}
    coupons = {r[0]: r[1] for r in sliced_measures(m, ["coupons_redeemed"], by=["CAMPAIGN_TYPE"]).collect()}
    assert {(r[0], r[1]) for r in both} == {(d, c) for d in sales for c in coupons} and len(both) == len(sales) * len(coupons)
    assert all(r["total_sales"] == sales[r[0]] and r["coupons_redeemed"] == coupons[r[1]] for r in both)


def test_all_line_measures_share_one_pass(spark):
    m = RetailModel(spark, data_dir("sf0.001"))
    names = ["total_sales", "total_units", "active_households", "avg_basket_value", "yoy_growth_pct", "sales_exposed_hh", "sales_unexposed_hh"]
    df = sliced_measures(m, names, by=["DEPARTMENT"], where={"CAMPAIGN": [1, 2]})
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The calendar takes its last day from the lines.
    assert len([x for x in plan.splitlines() if "FileScan" in x and "SALES_VALUE" in x]) == 1


def test_groups_without_a_matching_line_are_left_out(spark):
    m = make_model(spark, transaction_data=[line(1, 10, "5", product=1), line(1, 400, "9", product=2)],
                   product=[{"PRODUCT_ID": 1, "DEPARTMENT": "A"}, {"PRODUCT_ID": 2, "DEPARTMENT": "B"}])
    assert [tuple(r) for r in sliced_measures(m, ["sales_y1"], by=["DEPARTMENT"]).collect()] == [("A", D("5.00"))]
    both = sliced_measures(m, ["total_baskets", "sales_y1"], by=["DEPARTMENT"], where={"Year_Idx": [2]})
    assert {tuple(r) for r in both.collect()} == {("A", None, D("5.00")), ("B", 1, None)}
