"""Household spend over time: running totals, as-of lookups and campaign windows.

Everything here starts from ``household_daily_spend``: line items reduced to one
row per (household, day). A household has at most one row per observed day, so
per-household windows stay small however skewed the households are, and the
campaign calendar joins on the day key instead of on ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import money_sum, zero_money

# Parts that the campaign calendar is dealt into when every household meets every campaign.
GRID_PARTS = 16


def household_daily_spend(transactions: DataFrame) -> DataFrame:
    """Net spend per (household, day) with at least one line, repeats counted."""
    return transactions.groupBy("household_key", "DAY").agg(money_sum("SALES_VALUE").alias("Daily_Spend"))


def cumulative_spend(daily: DataFrame) -> DataFrame:
    """Daily spend with each household's running total through that day."""
    upto = Window.partitionBy("household_key").orderBy("DAY").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "household_key",
        "DAY",
        "Daily_Spend",
        F.sum("Daily_Spend").over(upto).cast(config.MONEY_TYPE).alias("Cum_Spend"),
    )


def spend_asof(daily: DataFrame, probes: DataFrame) -> DataFrame:
    """Backward as-of join: each probe's cumulative spend up to and including its day.

    Probes and daily spend are unioned and ordered per household by day, with
    a probe after the spend of its own day, so one running sum answers every
    probe. Probes before the first purchase, or of households that never
    bought, get 0.
    """
    rows = daily.select(
        "household_key", "DAY", F.col("Daily_Spend").alias("spend"), F.lit(False).alias("is_probe")
    ).unionByName(
        probes.select(
            "household_key", "DAY", F.lit(None).cast(config.MONEY_TYPE).alias("spend"), F.lit(True).alias("is_probe")
        )
    )
    upto = (
        Window.partitionBy("household_key")
        .orderBy("DAY", "is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.withColumn("Cum_Spend", F.coalesce(F.sum("spend").over(upto), zero_money()).cast(config.MONEY_TYPE))
        .filter(F.col("is_probe"))
        .select("household_key", "DAY", "Cum_Spend")
    )


def campaign_window_days(
    campaigns: DataFrame,
    pre_days: int = config.PRE_WINDOW_DAYS,
    post_days: int = config.POST_WINDOW_DAYS,
    last_day: int = config.LAST_DAY,
) -> DataFrame:
    """The days of each campaign's pre and post windows, one row per (campaign, day).

    With start ``s`` the pre window is ``max(1, s-pre)..s-1`` and the post
    window ``s..min(last_day, s+post-1)``; the campaign end plays no part. An
    empty window (a campaign starting on day 1) yields no rows.
    """
    s = F.col("START_DAY")
    pre_lo, pre_hi = F.greatest(F.lit(1), s - pre_days), s - 1
    post_lo, post_hi = s, F.least(F.lit(last_day), s + post_days - 1)

    def days(lo, hi):
        return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))

    pre = campaigns.select("CAMPAIGN", F.explode(days(pre_lo, pre_hi)).alias("DAY"), F.lit(False).alias("is_post"))
    post = campaigns.select("CAMPAIGN", F.explode(days(post_lo, post_hi)).alias("DAY"), F.lit(True).alias("is_post"))
    return pre.unionByName(post)


def window_contributions(daily: DataFrame, window_days: DataFrame) -> DataFrame:
    """Pre and post spend per (household, campaign) for households that spent in a window.

    The calendar is usually small enough for Spark to broadcast, and then the
    daily spend isn't shuffled.
    """
    joined = daily.join(window_days, "DAY")
    return joined.groupBy("household_key", "CAMPAIGN").agg(
        money_sum(F.when(~F.col("is_post"), F.col("Daily_Spend"))).alias("pre"),
        money_sum(F.when(F.col("is_post"), F.col("Daily_Spend"))).alias("post"),
    )


def household_campaign_lift(
    households: DataFrame,
    daily: DataFrame,
    campaigns: DataFrame,
    received: DataFrame,
    pre_days: int = config.PRE_WINDOW_DAYS,
    post_days: int = config.POST_WINDOW_DAYS,
    last_day: int = config.LAST_DAY,
) -> DataFrame:
    """Dense grid of every purchasing household and every campaign with window spend.

    ``households`` has one row per purchasing household and ``campaigns`` is
    the campaign dimension. Each household meets each part of the calendar in a
    join, so no task needs all campaigns at once; grid rows,
    window spend and received pairs are unioned and aggregated once per
    (household, campaign), so no join against the grid is needed.
    """
    part = F.pmod(F.xxhash64("CAMPAIGN"), F.lit(GRID_PARTS)).cast("int")
    calendar = campaigns.select("CAMPAIGN", part.alias("part")).distinct()
    none_money = F.lit(None).cast(config.MONEY_TYPE)
    spread = households.select("household_key", F.explode(F.sequence(F.lit(0), F.lit(GRID_PARTS - 1))).alias("part"))
    grid = spread.join(calendar, "part").select(
        "household_key",
        "CAMPAIGN",
        none_money.alias("pre"),
        none_money.alias("post"),
        F.lit(False).alias("exposed"),
        F.lit(True).alias("in_grid"),
    )
    spend = window_contributions(daily, campaign_window_days(campaigns, pre_days, post_days, last_day)).select(
        "household_key", "CAMPAIGN", "pre", "post", F.lit(False).alias("exposed"), F.lit(False).alias("in_grid")
    )
    exposure = received.select(
        "household_key",
        "CAMPAIGN",
        none_money.alias("pre"),
        none_money.alias("post"),
        F.lit(True).alias("exposed"),
        F.lit(False).alias("in_grid"),
    )
    pairs = (
        grid.unionByName(spend)
        .unionByName(exposure)
        .groupBy("household_key", "CAMPAIGN")
        .agg(
            F.coalesce(money_sum("pre"), zero_money()).alias("Pre_Spend"),
            F.coalesce(money_sum("post"), zero_money()).alias("Post_Spend"),
            F.bool_or("exposed").alias("Exposed"),
            F.bool_or("in_grid").alias("in_grid"),
        )
        .filter(F.col("in_grid"))
    )
    attrs = campaigns.select(
        "CAMPAIGN",
        "CAMPAIGN_TYPE",
        (F.col("START_DAY") + post_days - 1 <= last_day).alias("Has_Complete_Post_Window"),
        (F.col("END_DAY") > last_day).alias("Extends_Past_Observation"),
    )
    return pairs.join(attrs, "CAMPAIGN").select(
        "household_key",
        "CAMPAIGN",
        "CAMPAIGN_TYPE",
        "Exposed",
        "Pre_Spend",
        "Post_Spend",
        (F.col("Post_Spend") - F.col("Pre_Spend")).cast(config.MONEY_TYPE).alias("Spend_Delta"),
        "Has_Complete_Post_Window",
        "Extends_Past_Observation",
    )


def campaign_arm_totals(
    daily: DataFrame,
    campaigns: DataFrame,
    received: DataFrame,
    windows: Sequence[tuple[int, int]] = ((config.PRE_WINDOW_DAYS, config.POST_WINDOW_DAYS),),
    last_day: int = config.LAST_DAY,
) -> DataFrame:
    """Per campaign and window: pair counts and pre/post spend sums of the exposed and control arms.

    ``windows`` lists lengths in days before and from the start. Equal to summing the dense household x campaign grid
    per campaign, but without building it: the control arm is all purchasing households minus the exposed ones, and zero
    spenders add nothing to a sum. The daily spend is read once, however many windows there are: it is summed per day
    for each campaign's recipients and for everyone, and every window is a sum over some of these days.

    Columns: CAMPAIGN, Pre_Days, Post_Days, Exposed_Pairs, Control_Pairs, Exposed_Pre, Exposed_Post, Control_Pre,
    Control_Post (exact decimals; arm sums are 0 for a non-empty arm without spend and null for an empty arm).
    """
    start, none = F.col("START_DAY"), F.lit(None).cast("long")
    mailed = received.groupBy("household_key").agg(F.collect_set("CAMPAIGN").alias("mailed"))
    # A household counts once, on its first day. The group without a campaign is everyone.
    first = (F.col("DAY") == F.min("DAY").over(Window.partitionBy("household_key"))).cast("int")
    groups = F.concat(F.array(none), F.coalesce("mailed", F.array().cast("array<long>")))
    spent = daily.withColumn("first", first).join(mailed, "household_key", "left").select(F.explode(groups).alias("CAMPAIGN"), "DAY", "Daily_Spend", "first")

    # Days without spend by recipients still need everyone's.
    low = F.greatest(F.lit(1), start - max(pre for pre, _ in windows))
    high = F.least(F.lit(last_day), start + max(post for _, post in windows) - 1)
    days = F.when(low <= high, F.sequence(low, high)).otherwise(F.array("START_DAY"))
    calendar = campaigns.select("CAMPAIGN", F.explode(days).alias("DAY"), zero_money().alias("Daily_Spend"), F.lit(0).alias("first"))
    cells = spent.unionByName(calendar).groupBy("CAMPAIGN", "DAY").agg(money_sum("Daily_Spend").alias("spend"), F.sum("first").alias("first"))
    # From here on there is one row per campaign and day.
    everyone = F.max(F.when(F.col("CAMPAIGN").isNull(), F.col("spend"))).over(Window.partitionBy("DAY"))
    lengths = F.inline(F.array(*(F.struct(F.lit(pre).alias("Pre_Days"), F.lit(post).alias("Post_Days")) for pre, post in windows)))
    cells = cells.withColumn("everyone", everyone).join(campaigns.select("CAMPAIGN", "START_DAY"), "CAMPAIGN", "left").select("*", lengths)
    day = F.col("DAY")
    pre = day.between(F.greatest(F.lit(1), start - F.col("Pre_Days")), start - 1)
    post = day.between(start, F.least(F.lit(last_day), start + F.col("Post_Days") - 1))
    sums = [
        F.coalesce(money_sum(F.when(window, F.col(who))), zero_money()).alias(f"{who}_{name}")
        for who in ("spend", "everyone") for name, window in (("pre", pre), ("post", post))
    ]
    totals = cells.groupBy("CAMPAIGN", "START_DAY", "Pre_Days", "Post_Days").agg(F.sum("first").alias("Exposed_Pairs"), *sums)
    buyers = F.max(F.when(F.col("CAMPAIGN").isNull(), F.col("Exposed_Pairs"))).over(Window.partitionBy("Pre_Days", "Post_Days"))
    t = totals.withColumn("Control_Pairs", F.coalesce(buyers, F.lit(0)) - F.col("Exposed_Pairs")).where("START_DAY IS NOT NULL")

    def arm(pairs: str, value):
        return F.when(F.col(pairs) > 0, value.cast(config.MONEY_TYPE))

    return t.select(
        "CAMPAIGN",
        "Pre_Days",
        "Post_Days",
        "Exposed_Pairs",
        "Control_Pairs",
        arm("Exposed_Pairs", F.col("spend_pre")).alias("Exposed_Pre"),
        arm("Exposed_Pairs", F.col("spend_post")).alias("Exposed_Post"),
        arm("Control_Pairs", F.col("everyone_pre") - F.col("spend_pre")).alias("Control_Pre"),
        arm("Control_Pairs", F.col("everyone_post") - F.col("spend_post")).alias("Control_Post"),
    )


def campaign_period_sales(daily: DataFrame, campaigns: DataFrame, last_day: int = config.LAST_DAY) -> DataFrame:
    """Net sales and distinct shoppers within each campaign's own days (inclusive).

    Campaigns overlap, so a day counts for every campaign running on it. The
    campaign calendar is expanded to its days, and the daily spend joins it
    on the day.
    """
    running = campaigns.select(
        "CAMPAIGN",
        F.explode(
            F.when(F.col("START_DAY") <= F.col("END_DAY"), F.sequence("START_DAY", "END_DAY")).otherwise(
                F.array().cast("array<int>")
            )
        ).alias("DAY"),
    )
    per_household = (
        daily.join(running, "DAY")
        .groupBy("CAMPAIGN", "household_key")
        .agg(money_sum("Daily_Spend").alias("spend"))
    )
    per_campaign = per_household.groupBy("CAMPAIGN").agg(
        money_sum("spend").alias("Period_Sales"), F.count(F.lit(1)).alias("Period_Households")
    )
    return campaigns.select(
        "CAMPAIGN", (F.least(F.col("END_DAY"), F.lit(last_day)) - F.col("START_DAY") + 1).alias("Days_Observed")
    ).join(per_campaign, "CAMPAIGN", "left").select(
        "CAMPAIGN",
        "Period_Sales",
        F.coalesce("Period_Households", F.lit(0).cast("long")).alias("Period_Households"),
        "Days_Observed",
    )
