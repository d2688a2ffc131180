"""Dimension tables: calendar, product, campaign, coupon, store, and the coupon bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import floor_div

# Leading and trailing white space as Python's str.strip sees it: Unicode white
# space plus the four ASCII separator controls.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def calendar_columns(day: str = "DAY") -> dict[str, F.Column]:
    """Calendar indexes of an integer day, as in ``dim_date``.

    The calendar is synthetic and does not nest: day 365 is in year 1 but in
    quarter 5 and month 13. Day of week is 1 on day 1 whatever the weekday.
    """
    d = F.col(day)
    return {
        "Week_No": floor_div(d - 1, config.WEEK_DAYS) + 1,
        "Year_Idx": floor_div(d - 1, config.YEAR_LENGTH) + 1,
        "Half_Idx": floor_div(d - 1, config.HALF_DAYS) + 1,
        "Quarter_Idx": floor_div(d - 1, config.QUARTER_DAYS) + 1,
        "Month_Idx": floor_div(d - 1, config.MONTH_DAYS) + 1,
        "DayOfWeek": (F.pmod(d - 1, F.lit(config.WEEK_DAYS)) + 1).cast("int"),
    }


def build_dim_date(transactions: DataFrame, last_day: int = config.LAST_DAY) -> DataFrame:
    """One row per day with week, year, half, quarter and month indexes and labels.

    The calendar runs from day 1 to the later of ``last_day`` (the end of
    the observation period) and the last day in the line items, so every
    sold day has a calendar row. The day range is computed in Spark from a
    one-row aggregate and exploded there.
    """
    end = F.greatest(F.lit(last_day), F.max("DAY"))
    days = transactions.agg(F.explode(F.sequence(F.lit(1), end)).alias("Day_Idx"))
    days = days.select(F.col("Day_Idx").cast("int").alias("Day_Idx"))
    cal = calendar_columns("Day_Idx")
    anchor = F.date_add(F.lit(config.ANCHOR_DATE), F.col("Day_Idx") - 1)
    return days.select(
        "Day_Idx",
        *[c.alias(n) for n, c in cal.items()],
        anchor.alias("AnchorDate"),
        F.date_format(anchor, "yyyy-MM").alias("YearMonth"),
        F.concat(F.lit("Y"), cal["Year_Idx"].cast("string")).alias("YearLabel"),
        F.format_string("W%03d", cal["Week_No"]).alias("WeekLabel"),
    )


def build_dim_product(product: DataFrame) -> DataFrame:
    """Cleaned product master with placeholder-category and private-brand flags.

    Null texts become ``(unknown)``; blanks are kept. The size is null-filled to
    the empty string and stripped of white space. A category is a placeholder
    when the commodity says NO COMMODITY or the sub-commodity NO SUBCOMMODITY,
    in any case.
    """
    unknown = F.lit(config.UNKNOWN_TEXT)
    filled = {c: F.coalesce(F.col(c), unknown) for c in ("DEPARTMENT", "BRAND", "COMMODITY_DESC", "SUB_COMMODITY_DESC")}
    size = F.regexp_replace(F.coalesce(F.col("CURR_SIZE_OF_PRODUCT"), F.lit("")), _EDGE_SPACE, "")
    placeholder = F.upper(filled["COMMODITY_DESC"]).contains("NO COMMODITY") | F.upper(
        filled["SUB_COMMODITY_DESC"]
    ).contains("NO SUBCOMMODITY")
    return product.select(
        "PRODUCT_ID",
        "MANUFACTURER",
        filled["DEPARTMENT"].alias("DEPARTMENT"),
        filled["BRAND"].alias("BRAND"),
        filled["COMMODITY_DESC"].alias("COMMODITY_DESC"),
        filled["SUB_COMMODITY_DESC"].alias("SUB_COMMODITY_DESC"),
        size.alias("CURR_SIZE_OF_PRODUCT"),
        (~placeholder).alias("Has_Real_Category"),
        (filled["BRAND"] == F.lit("Private")).alias("Is_Private_Brand"),
    )


def build_dim_campaign(campaign_desc: DataFrame, last_day: int = config.LAST_DAY) -> DataFrame:
    """Campaign calendar with type, duration (end minus start), start and end weeks and overrun flag."""
    return campaign_desc.select(
        "CAMPAIGN",
        F.col("DESCRIPTION").alias("CAMPAIGN_TYPE"),
        "START_DAY",
        "END_DAY",
        (F.col("END_DAY") - F.col("START_DAY")).alias("Duration_Days"),
        (floor_div(F.col("START_DAY") - 1, config.WEEK_DAYS) + 1).alias("Start_Week"),
        (floor_div(F.col("END_DAY") - 1, config.WEEK_DAYS) + 1).alias("End_Week"),
        (F.col("END_DAY") > last_day).alias("Extends_Past_Observation"),
    )


def build_bridge_coupon_product(coupon: DataFrame) -> DataFrame:
    """Distinct (coupon, product, campaign) triples of the coupon master."""
    return coupon.select("COUPON_UPC", "PRODUCT_ID", "CAMPAIGN").distinct()


def build_dim_coupon(coupon: DataFrame, coupon_redempt: DataFrame) -> DataFrame:
    """Every coupon of the master or the redemptions with one campaign and its counts.

    The campaign is the lowest of the coupon's master rows, else the lowest of
    its redemptions. Both inputs are reduced to one record per (coupon,
    product) and per redemption, unioned and aggregated once per coupon.
    """
    master = coupon.groupBy("COUPON_UPC", "PRODUCT_ID").agg(F.min("CAMPAIGN").alias("master_campaign"))
    records = master.select(
        "COUPON_UPC",
        "master_campaign",
        F.lit(None).cast("long").alias("redeemed_campaign"),
        "PRODUCT_ID",
        F.lit(0).cast("long").alias("redemption"),
    ).unionByName(
        coupon_redempt.select(
            "COUPON_UPC",
            F.lit(None).cast("long").alias("master_campaign"),
            F.col("CAMPAIGN").alias("redeemed_campaign"),
            F.lit(None).cast("long").alias("PRODUCT_ID"),
            F.lit(1).cast("long").alias("redemption"),
        )
    )
    per_coupon = records.groupBy("COUPON_UPC").agg(
        F.min("master_campaign").alias("master_campaign"),
        F.min("redeemed_campaign").alias("redeemed_campaign"),
        F.count("PRODUCT_ID").alias("Eligible_Product_Count"),
        F.sum("redemption").alias("Redemption_Count"),
    )
    return per_coupon.select(
        "COUPON_UPC",
        F.coalesce("master_campaign", "redeemed_campaign").alias("CAMPAIGN"),
        "Eligible_Product_Count",
        "Redemption_Count",
        (F.col("Redemption_Count") > 0).alias("Was_Redeemed"),
    )


def build_dim_store(transaction_data: DataFrame, causal_data: DataFrame) -> DataFrame:
    """Every store seen in sales or in promotion records."""
    return transaction_data.select("STORE_ID").union(causal_data.select("STORE_ID")).distinct()
