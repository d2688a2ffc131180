"""Fact tables: line items, campaign receipt, coupon redemption, weekly promotion state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import floor_div, promoted, ratio

DISCOUNTS = ("RETAIL_DISC", "COUPON_DISC", "COUPON_MATCH_DISC")


def build_fact_transactions(transaction_data: DataFrame) -> DataFrame:
    """Line items with positive discounts, gross sales, total discount and hour of day.

    Discounts are stored as negatives (with the odd positive sign slip); the
    fact keeps their absolute values. ``SALES_VALUE`` is already net, so gross
    is net plus the three discounts. A null discount makes the total and the
    gross null for that line. No line is dropped.
    """
    absolute = {c: F.abs(F.col(c)) for c in DISCOUNTS}
    total = (absolute["RETAIL_DISC"] + absolute["COUPON_DISC"] + absolute["COUPON_MATCH_DISC"]).cast(
        config.MONEY_TYPE
    )
    return transaction_data.select(
        "household_key",
        "BASKET_ID",
        "DAY",
        "PRODUCT_ID",
        "QUANTITY",
        "SALES_VALUE",
        "STORE_ID",
        absolute["RETAIL_DISC"].alias("RETAIL_DISC"),
        "TRANS_TIME",
        "WEEK_NO",
        absolute["COUPON_DISC"].alias("COUPON_DISC"),
        absolute["COUPON_MATCH_DISC"].alias("COUPON_MATCH_DISC"),
        (F.col("SALES_VALUE") + total).cast(config.MONEY_TYPE).alias("GROSS_SALES"),
        total.alias("TOTAL_DISC"),
        floor_div("TRANS_TIME", 100).alias("TRANS_HOUR"),
    )


def build_fact_campaign_received(campaign_table: DataFrame) -> DataFrame:
    """Distinct (household, campaign) pairs; the redundant type text is dropped."""
    return campaign_table.select("household_key", "CAMPAIGN").distinct()


def build_fact_coupon_redemption(coupon_redempt: DataFrame) -> DataFrame:
    """Redemption events as recorded, repeats included."""
    return coupon_redempt.select("household_key", "DAY", "COUPON_UPC", "CAMPAIGN")


def promotion_by_store_week(causal_data: DataFrame) -> DataFrame:
    """Promotion state per (product, store, week): any-row flags and raw row counts."""
    return causal_data.groupBy("PRODUCT_ID", "STORE_ID", "WEEK_NO").agg(
        F.count_if(promoted("display")).alias("display_rows"),
        F.count_if(promoted("mailer")).alias("mailer_rows"),
        F.count(F.lit(1)).alias("Raw_Rows"),
    )


def build_promotion_regrain(causal_data: DataFrame) -> DataFrame:
    """Promotion flags at product, store and week grain, with an any-promotion flag."""
    return promotion_by_store_week(causal_data).select(
        "PRODUCT_ID",
        "STORE_ID",
        "WEEK_NO",
        (F.col("display_rows") > 0).alias("OnDisplay"),
        (F.col("mailer_rows") > 0).alias("InMailer"),
        ((F.col("display_rows") > 0) | (F.col("mailer_rows") > 0)).alias("Any_Promotion"),
        "Raw_Rows",
    )


def build_fact_causal_weekly(causal_data: DataFrame) -> DataFrame:
    """Display and mailer state rolled up from product-store-week to product-week.

    Promoted rows are counted with repeats, stores are counted distinct, so a
    share can exceed 1. The raw rows are hash-partitioned once by (product,
    week); both the per-store and the per-week aggregation then run in the same
    stage without a second exchange.
    """
    per_store = promotion_by_store_week(causal_data.repartition("PRODUCT_ID", "WEEK_NO"))
    weekly = per_store.groupBy("PRODUCT_ID", "WEEK_NO").agg(
        F.sum("display_rows").alias("Stores_OnDisplay"),
        F.sum("mailer_rows").alias("Stores_InMailer"),
        F.count(F.lit(1)).alias("Total_Stores"),
    )
    return weekly.select(
        "PRODUCT_ID",
        "WEEK_NO",
        (F.col("Stores_OnDisplay") > 0).alias("OnDisplay_AnyStore"),
        (F.col("Stores_InMailer") > 0).alias("InMailer_AnyStore"),
        "Stores_OnDisplay",
        "Stores_InMailer",
        "Total_Stores",
        ratio("Stores_OnDisplay", "Total_Stores").alias("DisplayShare"),
        ratio("Stores_InMailer", "Total_Stores").alias("MailerShare"),
    )
