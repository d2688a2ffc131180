"""Relations between jobs that must hold on any data."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketlens.plans import aggregates, analyses, reports, tables
from tests.conftest import data_dir

ROOT_NAMES = ("sf0.01", "odd")


def one(df):
    return df.collect()[0]


def test_gross_is_net_plus_discounts(spark):
    for name in ROOT_NAMES:
        ft = tables.fact_transactions(spark, data_dir(name)).filter(F.col("TOTAL_DISC").isNotNull())
        bad = ft.filter(
            F.col("GROSS_SALES") != F.col("SALES_VALUE") + F.col("RETAIL_DISC") + F.col("COUPON_DISC") + F.col("COUPON_MATCH_DISC")
        )
        assert bad.count() == 0


def test_trend_counts_add_up_to_households(spark):
    for name in ROOT_NAMES:
        root = data_dir(name)
        total = sum(r["Households"] for r in reports.households_by_trend(spark, root).collect())
        assert total == one(reports.headline_kpis(spark, root))["Active_Households"]


def test_exposed_and_unexposed_sales_add_up(spark):
    for name in ROOT_NAMES:
        root = data_dir(name)
        k = one(reports.kpis_marketing(spark, root))
        assert (k["Sales_Exposed"] or 0) + (k["Sales_Unexposed"] or 0) == one(reports.headline_kpis(spark, root))["Total_Sales"]


def test_promotion_weekly_sales_add_up_to_total(spark):
    for name in ROOT_NAMES:
        root = data_dir(name)
        s = one(aggregates.agg_promo_sales_weekly(spark, root).agg(F.sum("Sales").alias("s")))["s"]
        assert s == one(reports.headline_kpis(spark, root))["Total_Sales"]


def test_lift_grid_equals_asof_differences(spark):
    root = data_dir("sf0.001")
    lift = aggregates.agg_household_campaign_lift(spark, root)
    cum = aggregates.household_cumulative_spend(spark, root)
    camp = spark.read.parquet(f"{root}/campaign_desc.parquet").select("CAMPAIGN", "START_DAY")

    def at(day_col, alias):
        probes = lift.join(camp, "CAMPAIGN").select("household_key", "CAMPAIGN", day_col.alias("probe"))
        joined = probes.join(cum, "household_key", "left").filter((F.col("DAY") <= F.col("probe")) | F.col("DAY").isNull())
        best = joined.groupBy("household_key", "CAMPAIGN", "probe").agg(
            F.max_by("Cum_Spend", "DAY").alias(alias)
        )
        return best.select("household_key", "CAMPAIGN", F.coalesce(alias, F.lit(0)).alias(alias))

    s = F.col("START_DAY")
    check = (
        lift.join(at(s - 1, "c0"), ["household_key", "CAMPAIGN"])
        .join(at(F.least(s + 27, F.lit(711)), "c1"), ["household_key", "CAMPAIGN"])
        .join(at(F.greatest(s - 29, F.lit(0)), "cm"), ["household_key", "CAMPAIGN"])
    )
    bad = check.filter(
        (F.col("Post_Spend") != F.col("c1") - F.col("c0")) | (F.col("Pre_Spend") != F.col("c0") - F.col("cm"))
    )
    assert bad.count() == 0


def test_rollup_levels_add_up(spark):
    root = data_dir("sf0.01")
    for df, n in ((analyses.category_rollup(spark, root), 3), (analyses.calendar_rollup(spark, root), 5)):
        sums = {r["Level"]: r["s"] for r in df.groupBy("Level").agg(F.sum("Sales").alias("s")).collect()}
        assert len({sums[level] for level in range(n + 1)}) == 1


def test_shares_add_up_to_one(spark):
    root = data_dir("sf0.01")
    for df, key in (
        (reports.department_share_by_income(spark, root), "INCOME_DESC"),
        (analyses.department_mix_by_composition(spark, root), "HH_COMP_DESC"),
    ):
        for r in df.groupBy(key).agg(F.sum("Share").alias("s")).collect():
            assert abs(r["s"] - 1.0) < 1e-9
    last = analyses.department_concentration(spark, root).orderBy(F.col("Rank").desc()).first()
    assert abs(last["Cumulative_Share"] - 1.0) < 1e-9
