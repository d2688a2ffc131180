"""Household dimension: demographics, marketing activity, yearly spend, trend and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import day_in_year, money_sum, ratio, trend_label, zero_money



def yearly_spend_columns() -> list[F.Column]:
    """Aggregates giving a household's net spend in year 1 and year 2 (0 when none)."""
    return [
        F.coalesce(money_sum(F.when(day_in_year(1), F.col("SALES_VALUE"))), zero_money()).alias("Spend_Y1"),
        F.coalesce(money_sum(F.when(day_in_year(2), F.col("SALES_VALUE"))), zero_money()).alias("Spend_Y2"),
    ]


def build_household_trend(transactions: DataFrame) -> DataFrame:
    """Per purchasing household: yearly net spend and trend label.

    The light form of the household dimension, for reports that only need the
    trend; it reads nothing but the line items.
    """
    return (
        transactions.groupBy("household_key")
        .agg(*yearly_spend_columns())
        .withColumn("HH_Trend", trend_label("Spend_Y1", "Spend_Y2"))
    )


def pick_demographics(hh_demographic: DataFrame) -> DataFrame:
    """One survey row per household.

    Identical repeats collapse; when a household's rows differ, the first by
    the seven answers ascending with nulls last is kept. ``HasDemographics`` is
    taken from that row before unanswered questions are filled.
    """
    order = [F.col(c).asc_nulls_last() for c in config.DEMOGRAPHIC_COLUMNS]
    first = Window.partitionBy("household_key").orderBy(*order)
    chosen = (
        hh_demographic.withColumn("_n", F.row_number().over(first))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )
    return chosen.select(
        "household_key",
        *config.DEMOGRAPHIC_COLUMNS,
        F.col("AGE_DESC").isNotNull().alias("HasDemographics"),
    )


def household_baskets(transactions: DataFrame) -> DataFrame:
    """Line items reduced to one row per (household, basket).

    Columns: household_key, BASKET_ID, sales (all days), y1, y2 (per-year
    sums, null without lines), lines, first_day, last_day.
    """
    return transactions.groupBy("household_key", "BASKET_ID").agg(
        money_sum("SALES_VALUE").alias("sales"),
        money_sum(F.when(day_in_year(1), F.col("SALES_VALUE"))).alias("y1"),
        money_sum(F.when(day_in_year(2), F.col("SALES_VALUE"))).alias("y2"),
        F.count(F.lit(1)).alias("lines"),
        F.min("DAY").alias("first_day"),
        F.max("DAY").alias("last_day"),
    )


def household_totals(baskets: DataFrame) -> DataFrame:
    """Net sales of all lines and basket records per purchasing household."""
    return baskets.groupBy("household_key").agg(
        money_sum("sales").alias("Sales"),
        F.count(F.lit(1)).alias("basket_records"),
    )


def build_dim_household(
    baskets: DataFrame,
    hh_demographic: DataFrame,
    campaign_table: DataFrame,
    coupon_redempt: DataFrame,
) -> DataFrame:
    """One row per household with a transaction line.

    ``baskets`` is the line items reduced per (household, basket) (see
    ``household_baskets``), so the distinct basket count needs no extra
    distinct aggregation. Basket records, raw campaign rows and raw
    redemption rows are unioned and aggregated once per household, which
    costs one exchange instead of three joins. Only the chosen survey row is
    joined afterwards. Households that were mailed or redeemed but never
    bought are left out.
    """
    none_money = F.lit(None).cast(config.MONEY_TYPE)
    none_int = F.lit(None).cast("int")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    records = (
        baskets.select(
            "household_key", "y1", "y2", "first_day", "last_day",
            one.alias("basket"), zero.alias("campaign"), zero.alias("redemption"),
        )
        .unionByName(
            campaign_table.select(
                "household_key", none_money.alias("y1"), none_money.alias("y2"),
                none_int.alias("first_day"), none_int.alias("last_day"),
                zero.alias("basket"), one.alias("campaign"), zero.alias("redemption"),
            )
        )
        .unionByName(
            coupon_redempt.select(
                "household_key", none_money.alias("y1"), none_money.alias("y2"),
                none_int.alias("first_day"), none_int.alias("last_day"),
                zero.alias("basket"), zero.alias("campaign"), one.alias("redemption"),
            )
        )
    )
    per_household = (
        records.groupBy("household_key")
        .agg(
            F.coalesce(money_sum("y1"), zero_money()).alias("Spend_Y1"),
            F.coalesce(money_sum("y2"), zero_money()).alias("Spend_Y2"),
            F.sum("basket").alias("Basket_Count"),
            F.sum("campaign").alias("Campaign_Count"),
            F.sum("redemption").alias("Redemption_Count"),
            F.min("first_day").alias("First_Day"),
            F.max("last_day").alias("Last_Day"),
        )
        .filter(F.col("Basket_Count") > 0)
    )
    demographics = pick_demographics(hh_demographic)
    joined = per_household.join(demographics, "household_key", "left")
    total = (F.col("Spend_Y1") + F.col("Spend_Y2")).cast(config.MONEY_TYPE)
    delta = (F.col("Spend_Y2") - F.col("Spend_Y1")).cast(config.MONEY_TYPE)
    filled = F.lit(config.NOT_SURVEYED)
    return joined.select(
        "household_key",
        *[F.coalesce(F.col(c), filled).alias(c) for c in config.DEMOGRAPHIC_COLUMNS],
        F.coalesce(F.col("HasDemographics"), F.lit(False)).alias("HasDemographics"),
        (F.col("Campaign_Count") > 0).alias("ReceivedAnyCampaign"),
        "Campaign_Count",
        (F.col("Redemption_Count") > 0).alias("RedeemedAnyCoupon"),
        "Redemption_Count",
        "Spend_Y1",
        "Spend_Y2",
        total.alias("Spend_Total"),
        delta.alias("Spend_Delta"),
        F.when(F.col("Spend_Y1") > 0, ratio(delta, "Spend_Y1")).alias("Spend_Delta_Pct"),
        trend_label("Spend_Y1", "Spend_Y2").alias("HH_Trend"),
        "Basket_Count",
        ratio(total, "Basket_Count").alias("Avg_Basket_Value"),
        "First_Day",
        "Last_Day",
        (F.col("Last_Day") - F.col("First_Day") + 1).alias("Active_Days"),
    )


def surveyed_households(hh_demographic: DataFrame) -> DataFrame:
    """Households whose chosen survey row has an age answer, with other unanswered questions filled.

    Includes households that never bought; a join with line items leaves those out.
    """
    return pick_demographics(hh_demographic).filter("HasDemographics").fillna(config.NOT_SURVEYED, list(config.DEMOGRAPHIC_COLUMNS))
