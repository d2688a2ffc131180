"""Analyses of the model: cohorts, demographics, marketing effect, categories, promotions, quality.

Each function answers one question the model is built for. Fact tables are
reduced to the grain the answer needs before they meet a dimension, and
windows only run over aggregates that are already small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import floor_div, money_sum, ratio, zero_money
from basketlens.operators import spend
from basketlens.operators.cohorts import commodity_trend_sales
from basketlens.operators.dimensions import calendar_columns
from basketlens.operators.rollups import hierarchy_totals, lowest_totals, numbered_nodes, rolled_up
from basketlens.plans import sql_common as sql
from basketlens.plans.aggregates import AGG_HOUSEHOLD_CAMPAIGN_LIFT_SQL
from basketlens.plans.base import model_query
from basketlens.plans.model import RetailModel
from basketlens.plans.reports import _ranked, _share_within, _surveyed_baskets, _surveyed_department_sales
from basketlens.plans.sql_common import with_ctes



def _labels(m: RetailModel, column: str, values) -> DataFrame:
    """A one-column table of fixed labels."""
    return m.spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(column))


def _mean(total, count) -> F.Column:
    return ratio(total, count)


# ---------------------------------------------------------------------------
# Trend cohorts


@model_query
def trend_cohort_profile(m: RetailModel) -> DataFrame:
    """Size, share and mean yearly spend of each trend cohort; empty cohorts listed with 0."""
    per_trend = m.household_trend.groupBy("HH_Trend").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Spend_Y1").alias("y1"), F.sum("Spend_Y2").alias("y2")
    )
    all_households = m.household_trend.select(F.count(F.lit(1))).scalar()
    labels = _labels(m, "HH_Trend", config.TREND_LABELS)
    joined = labels.join(F.broadcast(per_trend), "HH_Trend", "left")
    households = F.coalesce("n", F.lit(0).cast("long"))
    return joined.select(
        "HH_Trend",
        households.alias("Households"),
        ratio(households, all_households).alias("Share"),
        _mean("y1", "n").alias("Mean_Spend_Y1"),
        _mean("y2", "n").alias("Mean_Spend_Y2"),
    )


@model_query
def trend_by_demographics(m: RetailModel) -> DataFrame:
    """Cross-tab of household trend against each demographic attribute, surveyed households only."""
    long = m.surveyed.unpivot(["household_key", "HH_Trend"], list(config.DEMOGRAPHIC_COLUMNS), "Attribute", "Value")
    return long.groupBy("Attribute", "Value", "HH_Trend").agg(F.count(F.lit(1)).alias("Households"))


@model_query
def cohort_sizes_over_time(m: RetailModel) -> DataFrame:
    """Active households per calendar week within each trend cohort."""
    weeks = (
        m.household_daily.select("household_key", (floor_div(F.col("DAY") - 1, config.WEEK_DAYS) + 1).alias("Week_No"))
        .distinct()
        .join(m.household_trend.select("household_key", "HH_Trend"), "household_key")
    )
    return weeks.groupBy("Week_No", "HH_Trend").agg(F.count(F.lit(1)).alias("Active_Households"))


@model_query
def category_winners_losers(
    m: RetailModel, k: int = 5, floor: str = "5000.00", exclude: tuple[str, ...] = ()
) -> DataFrame:
    """Top commodities by dollar gain among Growing and by dollar loss among Declining households.

    Commodities below the year-1 sales floor, or in the exclusion list, are
    left out; ties are broken by commodity name.
    """
    cells = commodity_trend_sales(m.agg_commodity_cohort_yoy.filter(F.col("HH_Trend").isin("Growing", "Declining")))
    cells = cells.withColumn("Sales_Delta", (F.col("Sales_Y2") - F.col("Sales_Y1")).cast(config.MONEY_TYPE)).filter(
        F.col("Sales_Y1") >= F.lit(floor).cast(config.MONEY_TYPE)
    )
    if exclude:
        cells = cells.filter(~F.col("COMMODITY_DESC").isin(list(exclude)))
    signed = F.when(F.col("HH_Trend") == "Growing", -F.col("Sales_Delta")).otherwise(F.col("Sales_Delta"))
    rank = F.row_number().over(Window.partitionBy("HH_Trend").orderBy(signed.asc(), F.col("COMMODITY_DESC").asc()))
    return (
        cells.withColumn("Rank", rank.cast("int"))
        .filter(F.col("Rank") <= k)
        .select("HH_Trend", "Rank", "COMMODITY_DESC", "Sales_Y1", "Sales_Y2", "Sales_Delta")
    )


@model_query
def spend_band_transitions(m: RetailModel, bands: int = 4, accuracy: int = 10000) -> DataFrame:
    """Households per (year-1 spend band, year-2 spend band): where growing and declining households move.

    Band 0 holds households with no positive spend in the year. The other
    bands split positive year-1 spend at its approximate quantiles (Spark's
    quantile sketch, so no global sort); the same cut points band year-2
    spend, so a household that grows moves to a higher band. Columns:
    Band_Y1, Band_Y2, Households, Sales_Y1, Sales_Y2.
    """
    trends = m.household_trend
    probs = [i / bands for i in range(1, bands)]
    cuts = (
        trends.filter(F.col("Spend_Y1") > 0)
        .select(F.percentile_approx(F.col("Spend_Y1").cast("double"), probs, accuracy).alias("c"))
        .scalar()
    )

    def band(c: str) -> F.Column:
        v = F.col(c).cast("double")
        above = F.lit(0)
        for i in range(len(probs)):
            above = above + F.when(F.get(cuts, i) < v, 1).otherwise(0)
        return F.when(F.col(c) > 0, above + 1).otherwise(F.lit(0)).cast("int")

    return (
        trends.groupBy(band("Spend_Y1").alias("Band_Y1"), band("Spend_Y2").alias("Band_Y2"))
        .agg(
            F.count(F.lit(1)).alias("Households"),
            money_sum("Spend_Y1").alias("Sales_Y1"),
            money_sum("Spend_Y2").alias("Sales_Y2"),
        )
    )


# ---------------------------------------------------------------------------
# Demographics


@model_query
def demographic_distributions(m: RetailModel) -> DataFrame:
    """Survey coverage and value counts of the seven demographic attributes."""
    households = m.dim_household
    total = households.select(F.count(F.lit(1))).scalar()
    coverage = households.groupBy(F.lower(F.col("HasDemographics").cast("string")).alias("Value")).agg(
        F.count(F.lit(1)).alias("Households")
    )
    coverage = coverage.select(
        F.lit("HasDemographics").alias("Attribute"), "Value", "Households", ratio("Households", total).alias("Share")
    )
    surveyed = m.surveyed
    n_surveyed = surveyed.select(F.count(F.lit(1))).scalar()
    values = (
        surveyed.unpivot(["household_key"], list(config.DEMOGRAPHIC_COLUMNS), "Attribute", "Value")
        .groupBy("Attribute", "Value")
        .agg(F.count(F.lit(1)).alias("Households"))
    )
    values = values.select("Attribute", "Value", "Households", ratio("Households", n_surveyed).alias("Share"))
    return coverage.unionByName(values)


@model_query
def basket_by_household_size(m: RetailModel) -> DataFrame:
    """Average basket value per household size, with household and basket counts."""
    t = _surveyed_baskets(m, "HOUSEHOLD_SIZE_DESC").groupBy("HOUSEHOLD_SIZE_DESC").agg(
        F.count_distinct("household_key").alias("Households"),
        F.count_distinct("BASKET_ID").alias("Baskets"),
        money_sum("sales").alias("Total_Sales"),
    )
    return t.withColumn("Avg_Basket_Value", ratio("Total_Sales", "Baskets"))


@model_query
def department_mix_by_composition(m: RetailModel) -> DataFrame:
    """Each department's share of net spend within each household composition."""
    return _share_within(_surveyed_department_sales(m, "HH_COMP_DESC"), "HH_COMP_DESC").select(
        "HH_COMP_DESC", "DEPARTMENT", "Sales", "Share"
    )


# ---------------------------------------------------------------------------
# Marketing effect


@model_query
def exposure_comparison(m: RetailModel) -> DataFrame:
    """Exposed against unexposed households: size, reach share, mean spend and baskets, raw ratio.

    The ratio is confounded by targeting and is reported as it is.
    """
    groups = m.dim_household.groupBy("ReceivedAnyCampaign").agg(
        F.count(F.lit(1)).alias("Households"),
        F.sum("Spend_Y1").alias("y1"),
        F.sum("Spend_Y2").alias("y2"),
        F.sum("Spend_Total").alias("total"),
        F.sum("Basket_Count").alias("baskets"),
    )
    both = Window.partitionBy()
    stats = groups.select(
        "ReceivedAnyCampaign",
        "Households",
        ratio("Households", F.sum("Households").over(both)).alias("Reach_Share"),
        _mean("y1", "Households").alias("Mean_Spend_Y1"),
        _mean("y2", "Households").alias("Mean_Spend_Y2"),
        _mean("total", "Households").alias("Mean_Spend_Total"),
        _mean("baskets", "Households").alias("Mean_Baskets"),
    )
    exposed = F.max(F.when(F.col("ReceivedAnyCampaign"), F.col("Mean_Spend_Total"))).over(both)
    unexposed = F.max(F.when(~F.col("ReceivedAnyCampaign"), F.col("Mean_Spend_Total"))).over(both)
    return stats.withColumn("Spend_Ratio", ratio(exposed, unexposed))


def arm_totals(m: RetailModel, *windows: tuple[int, int]) -> DataFrame:
    """Both arms' totals per campaign and window, with the campaign's attributes; 28 days each way by default."""
    windows = windows or ((config.PRE_WINDOW_DAYS, config.POST_WINDOW_DAYS),)
    return spend.campaign_arm_totals(m.household_daily, m.dim_campaign, m.fact_campaign_received, windows).join(m.dim_campaign, "CAMPAIGN")


@model_query
def diff_in_diff(m: RetailModel, window: str = "complete") -> DataFrame:
    """Difference in differences of mean spend after campaign start, exposed against control.

    Pools every (purchasing household, campaign) pair, zero spenders
    included. ``window="complete"`` keeps campaigns whose 28-day post window
    lies within the observation period; ``"within_observation"`` keeps
    campaigns that end within it instead.
    """
    t = arm_totals(m)
    if window == "complete":
        t = t.filter(F.col("START_DAY") + config.POST_WINDOW_DAYS - 1 <= config.LAST_DAY)
    elif window == "within_observation":
        t = t.filter(~F.col("Extends_Past_Observation"))
    else:
        raise ValueError(f"unknown window filter {window!r}")
    s = t.agg(
        F.sum("Exposed_Pairs").alias("Exposed_Pairs"),
        F.sum("Control_Pairs").alias("Control_Pairs"),
        F.sum("Exposed_Pre").alias("ep"),
        F.sum("Exposed_Post").alias("eq"),
        F.sum("Control_Pre").alias("cp"),
        F.sum("Control_Post").alias("cq"),
    )
    exposed_delta = _mean(F.col("eq") - F.col("ep"), "Exposed_Pairs")
    control_delta = _mean(F.col("cq") - F.col("cp"), "Control_Pairs")
    return s.select(
        F.coalesce("Exposed_Pairs", F.lit(0).cast("long")).cast("long").alias("Exposed_Pairs"),
        F.coalesce("Control_Pairs", F.lit(0).cast("long")).cast("long").alias("Control_Pairs"),
        _mean("ep", "Exposed_Pairs").alias("Exposed_Mean_Pre"),
        _mean("eq", "Exposed_Pairs").alias("Exposed_Mean_Post"),
        exposed_delta.alias("Exposed_Mean_Delta"),
        _mean("cp", "Control_Pairs").alias("Control_Mean_Pre"),
        _mean("cq", "Control_Pairs").alias("Control_Mean_Post"),
        control_delta.alias("Control_Mean_Delta"),
        (exposed_delta - control_delta).alias("Diff_In_Diff"),
    )


@model_query
def diff_in_diff_by_campaign(m: RetailModel) -> DataFrame:
    """Difference in differences per campaign with a complete post window.

    The pooled estimate split by campaign: mean change in spend (post minus
    pre, zero spenders included) of exposed and of control households, and
    their difference. Columns: CAMPAIGN, CAMPAIGN_TYPE, Exposed_Pairs,
    Control_Pairs, Exposed_Mean_Delta, Control_Mean_Delta, Diff_In_Diff.
    """
    t = arm_totals(m).filter(
        F.col("START_DAY") + config.POST_WINDOW_DAYS - 1 <= config.LAST_DAY
    )
    exposed = _mean(F.col("Exposed_Post") - F.col("Exposed_Pre"), "Exposed_Pairs")
    control = _mean(F.col("Control_Post") - F.col("Control_Pre"), "Control_Pairs")
    return t.select(
        "CAMPAIGN",
        "CAMPAIGN_TYPE",
        "Exposed_Pairs",
        "Control_Pairs",
        exposed.alias("Exposed_Mean_Delta"),
        control.alias("Control_Mean_Delta"),
        (exposed - control).alias("Diff_In_Diff"),
    )


def _lift_by_type(m: RetailModel, window_lengths: tuple[int, ...]) -> DataFrame:
    t = arm_totals(m, *((days, days) for days in window_lengths)).filter(F.col("START_DAY") + F.col("Post_Days") - 1 <= config.LAST_DAY)
    s = t.groupBy(F.col("Post_Days").alias("Window_Days"), "CAMPAIGN_TYPE").agg(
        F.count(F.lit(1)).alias("Campaigns"),
        money_sum("Exposed_Pre").alias("Exposed_Pre"),
        money_sum("Exposed_Post").alias("Exposed_Post"),
        money_sum("Control_Pre").alias("Control_Pre"),
        money_sum("Control_Post").alias("Control_Post"),
    )
    exposed = ratio(F.col("Exposed_Post") - F.col("Exposed_Pre"), "Exposed_Pre")
    control = ratio(F.col("Control_Post") - F.col("Control_Pre"), "Control_Pre")
    return s.select("*", exposed.alias("Exposed_Lift"), control.alias("Control_Lift"), (exposed - control).alias("Lift_Gap"))


@model_query
def lift_by_campaign_type(m: RetailModel, window_days: int = 28) -> DataFrame:
    """Relative spend change after campaign start per arm and campaign type, for a window length.

    Only campaigns whose post window fits in the observation period take
    part; pre and post windows both have ``window_days`` days.
    """
    return _lift_by_type(m, (window_days,)).drop("Window_Days")


@model_query
def lift_window_sensitivity(m: RetailModel, windows: tuple[int, ...] = (14, 28, 56)) -> DataFrame:
    """Lift by campaign type at several window lengths, one block of rows per length.

    Shows how much the exposed-minus-control gap depends on the window; a
    longer window leaves out campaigns whose post window would run past the
    observation period. Columns: Window_Days, then those of
    ``lift_by_campaign_type``.
    """
    return _lift_by_type(m, windows)


@model_query
def coupon_funnel(m: RetailModel) -> DataFrame:
    """Per campaign: recipients, recipients offered a coupon, redeemers, and their mean spend.

    No table records which household got which coupon, so a recipient counts
    as offered when the campaign has at least one coupon.
    """
    redeemers = m.coupon_redempt.select("household_key", "CAMPAIGN").distinct().withColumn("redeemed", F.lit(True))
    recipients = (
        m.fact_campaign_received.join(redeemers, ["household_key", "CAMPAIGN"], "left")
        .join(m.household_totals.select("household_key", "Sales"), "household_key", "left")
        .withColumn("spend", F.coalesce("Sales", zero_money()))
        .withColumn("redeemed", F.coalesce("redeemed", F.lit(False)))
    )
    per_campaign = recipients.groupBy("CAMPAIGN").agg(
        F.count(F.lit(1)).alias("Recipients"),
        F.count_if("redeemed").alias("Redeemers"),
        F.sum(F.when(F.col("redeemed"), F.col("spend"))).alias("r_spend"),
        F.sum(F.when(~F.col("redeemed"), F.col("spend"))).alias("n_spend"),
    )
    with_coupons = m.coupon.select("CAMPAIGN").distinct().withColumn("has_coupon", F.lit(True))
    zero = F.lit(0).cast("long")
    recipients_n = F.coalesce("Recipients", zero)
    redeemers_n = F.coalesce("Redeemers", zero)
    return (
        m.campaign_desc.select("CAMPAIGN")
        .join(per_campaign, "CAMPAIGN", "left")
        .join(with_coupons, "CAMPAIGN", "left")
        .select(
            "CAMPAIGN",
            recipients_n.alias("Recipients"),
            F.when(F.col("has_coupon"), recipients_n).otherwise(zero).alias("Offered"),
            redeemers_n.alias("Redeemers"),
            _mean("r_spend", redeemers_n).alias("Redeemer_Mean_Spend"),
            _mean("n_spend", recipients_n - redeemers_n).alias("Non_Redeemer_Mean_Spend"),
        )
    )


@model_query
def campaign_period_sales(m: RetailModel) -> DataFrame:
    """Net sales and shoppers within each campaign's own running days."""
    return spend.campaign_period_sales(m.household_daily, m.campaign_desc)


@model_query
def campaign_portfolio(m: RetailModel) -> DataFrame:
    """Campaigns per type with start, end, duration range and overruns, plus an all-types row."""
    c = m.dim_campaign
    return c.rollup("CAMPAIGN_TYPE").agg(
        F.count(F.lit(1)).alias("Campaigns"),
        F.min("START_DAY").alias("Earliest_Start"),
        F.max("END_DAY").alias("Latest_End"),
        F.min("Duration_Days").alias("Min_Duration"),
        F.max("Duration_Days").alias("Max_Duration"),
        F.count_if("Extends_Past_Observation").alias("Overrunning"),
    )


# ---------------------------------------------------------------------------
# Categories and products


@model_query
def department_concentration(m: RetailModel) -> DataFrame:
    """Departments ranked by net sales with share and cumulative share of all sales."""
    per_dept = (
        m.product_sales.join(m.dim_product.select("PRODUCT_ID", "DEPARTMENT"), "PRODUCT_ID", "left")
        .groupBy("DEPARTMENT")
        .agg(money_sum("sales").alias("Sales"))
    )
    order = [F.col("Sales").desc(), F.col("DEPARTMENT").asc_nulls_last()]
    ranked = Window.orderBy(*order)
    running = ranked.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("Sales").over(Window.partitionBy())
    return per_dept.select(
        "DEPARTMENT",
        "Sales",
        F.row_number().over(ranked).cast("int").alias("Rank"),
        ratio("Sales", total).alias("Share"),
        ratio(F.sum("Sales").over(running), total).alias("Cumulative_Share"),
    )


@model_query
def top_commodities(m: RetailModel, k: int = 10) -> DataFrame:
    """The commodities with the highest net sales (products missing from the master excluded)."""
    per_commodity = (
        m.product_sales.join(m.dim_product.select("PRODUCT_ID", "COMMODITY_DESC"), "PRODUCT_ID")
        .groupBy("COMMODITY_DESC")
        .agg(money_sum("sales").alias("Sales"), F.sum("units").alias("Units"))
    )
    top = _ranked(per_commodity, [F.col("Sales").desc(), F.col("COMMODITY_DESC").asc()], k)
    return top.select("Rank", "COMMODITY_DESC", "Sales", "Units")


@model_query
def product_catalog_profile(m: RetailModel) -> DataFrame:
    """Products, departments, commodities, sub-commodities, manufacturers and private-brand share."""
    t = m.dim_product.agg(
        F.count(F.lit(1)).alias("Products"),
        F.count_distinct("DEPARTMENT").alias("Departments"),
        F.count_distinct("COMMODITY_DESC").alias("Commodities"),
        F.count_distinct("SUB_COMMODITY_DESC").alias("Sub_Commodities"),
        F.count_distinct("MANUFACTURER").alias("Manufacturers"),
        F.count_if("Is_Private_Brand").alias("private"),
    )
    return t.select(
        "Products",
        "Departments",
        "Commodities",
        "Sub_Commodities",
        "Manufacturers",
        ratio("private", "Products").alias("Private_Share"),
    )


@model_query
def private_label_penetration(m: RetailModel) -> DataFrame:
    """Private-brand share of net sales per department."""
    t = (
        m.product_sales.join(m.dim_product.select("PRODUCT_ID", "DEPARTMENT", "Is_Private_Brand"), "PRODUCT_ID")
        .groupBy("DEPARTMENT")
        .agg(
            money_sum("sales").alias("Sales"),
            F.coalesce(money_sum(F.when(F.col("Is_Private_Brand"), F.col("sales"))), zero_money()).alias("Private_Sales"),
        )
    )
    return t.withColumn("Private_Share", ratio("Private_Sales", "Sales"))


@model_query
def coupon_eligible_products(m: RetailModel) -> DataFrame:
    """Products covered by coupons that were ever redeemed, each with its sales counted once."""
    selected = m.coupon_redempt.select("COUPON_UPC").distinct()
    covered = (
        m.coupon.select("COUPON_UPC", "PRODUCT_ID")
        .distinct()
        .join(selected, "COUPON_UPC", "left_semi")
        .groupBy("PRODUCT_ID")
        .agg(F.count(F.lit(1)).alias("Coupons"))
    )
    return covered.join(m.product_sales.select("PRODUCT_ID", "sales"), "PRODUCT_ID", "left").select(
        "PRODUCT_ID", "Coupons", F.col("sales").cast(config.MONEY_TYPE).alias("Sales")
    )


@model_query
def category_rollup(m: RetailModel) -> DataFrame:
    """Sales, units, baskets and households at every level of department > commodity > sub-commodity.

    Lines carry the numbers of their categories; the names are put back on the totals.
    """
    levels = ["DEPARTMENT", "COMMODITY_DESC", "SUB_COMMODITY_DESC"]
    categories = numbered_nodes(m.dim_product, levels)
    numbers = [f"node_{k}" for k in range(len(levels))]
    products = m.dim_product.select("PRODUCT_ID", *levels).join(categories, levels).select("PRODUCT_ID", *numbers)
    lines = m.fact_transactions.select(
        "PRODUCT_ID", "BASKET_ID", "household_key", F.col("SALES_VALUE").alias("sales"), F.col("QUANTITY").alias("units")
    )
    totals = lowest_totals(lines.join(products, "PRODUCT_ID"), numbers)
    return rolled_up(totals.join(categories, numbers), levels)


@model_query
def calendar_rollup(m: RetailModel) -> DataFrame:
    """Sales, baskets and households at every level of year > quarter > month > week > day.

    The calendar does not nest, so each node is the whole prefix of indexes.
    """
    per_day = m.fact_transactions.groupBy("DAY", "BASKET_ID", "household_key").agg(
        money_sum("SALES_VALUE").alias("sales")
    )
    cal = calendar_columns("DAY")
    levels = ["Year_Idx", "Quarter_Idx", "Month_Idx", "Week_No", "Day_Idx"]
    dated = per_day.select(
        cal["Year_Idx"].alias("Year_Idx"),
        cal["Quarter_Idx"].alias("Quarter_Idx"),
        cal["Month_Idx"].alias("Month_Idx"),
        cal["Week_No"].alias("Week_No"),
        F.col("DAY").alias("Day_Idx"),
        "BASKET_ID",
        "household_key",
        "sales",
        F.lit(0).alias("units"),
    )
    return hierarchy_totals(dated, levels).drop("Units")


# ---------------------------------------------------------------------------
# Promotions and line items


@model_query
def promotion_footprint(m: RetailModel) -> DataFrame:
    """Display and mailer codes in use, with promotion rows and product-weeks per code."""
    codes = m.causal_data.select(
        "PRODUCT_ID",
        "WEEK_NO",
        F.explode(
            F.array(
                F.struct(F.lit("display").alias("Kind"), F.col("display").alias("Code")),
                F.struct(F.lit("mailer").alias("Kind"), F.col("mailer").alias("Code")),
            )
        ).alias("kc"),
    ).select("kc.Kind", "kc.Code", "PRODUCT_ID", "WEEK_NO")
    per_week = codes.groupBy("Kind", "Code", "PRODUCT_ID", "WEEK_NO").agg(F.count(F.lit(1)).alias("rows"))
    return per_week.groupBy("Kind", "Code").agg(
        F.sum("rows").alias("Rows"), F.count(F.lit(1)).alias("Product_Weeks")
    )


@model_query
def quantity_outliers(m: RetailModel, accuracy: int = 10000) -> DataFrame:
    """Line quantity distribution: mean, approximate median, p95 and p99, and p99 capping.

    Quantiles come from Spark's streaming quantile sketch with relative rank
    error ``1/accuracy``; the outlier count and capped units are exact given
    the returned p99.
    """
    q = m.fact_transactions.select("QUANTITY")
    cuts = q.select(F.percentile_approx("QUANTITY", [0.5, 0.95, 0.99], accuracy).alias("p")).scalar()
    with_cuts = q.select("QUANTITY", cuts.alias("p"))
    p99 = F.col("p")[2]
    return with_cuts.agg(
        F.count(F.lit(1)).alias("Lines"),
        ratio(F.sum("QUANTITY"), F.count(F.lit(1))).alias("Mean_Quantity"),
        F.first(F.col("p")[0]).alias("Median_Quantity"),
        F.first(F.col("p")[1]).alias("P95_Quantity"),
        F.first(p99).alias("P99_Quantity"),
        F.count_if(F.col("QUANTITY") > p99).alias("Outlier_Lines"),
        F.sum(F.least(F.col("QUANTITY"), p99)).alias("Capped_Units"),
    )


@model_query
def sales_by_hour(m: RetailModel) -> DataFrame:
    """Net sales, lines and baskets per hour of day; lines without a time form their own row."""
    per_basket = m.fact_transactions.groupBy("TRANS_HOUR", "BASKET_ID").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("SALES_VALUE").alias("sales")
    )
    return per_basket.groupBy("TRANS_HOUR").agg(
        F.sum("lines").alias("Lines"), F.count(F.lit(1)).alias("Baskets"), money_sum("sales").alias("Sales")
    )


@model_query
def basket_rollup(m: RetailModel) -> DataFrame:
    """Line items rolled up to one row per basket (shopping trip)."""
    return m.fact_transactions.groupBy("BASKET_ID").agg(
        F.min("household_key").alias("household_key"),
        F.min("DAY").alias("DAY"),
        F.min("STORE_ID").alias("STORE_ID"),
        F.count(F.lit(1)).alias("Lines"),
        F.sum("QUANTITY").alias("Units"),
        money_sum("SALES_VALUE").alias("Sales"),
        money_sum("GROSS_SALES").alias("Gross_Sales"),
        money_sum("TOTAL_DISC").alias("Total_Disc"),
    )


# ---------------------------------------------------------------------------
# Check SQL (DuckDB over the raw inputs).


def _div(a: str, b: str) -> str:
    return f"CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)"


TREND_COHORT_PROFILE_SQL = with_ctes(sql.HOUSEHOLD_TREND) + f"""
, labels AS (SELECT unnest(['Growing', 'Declining', 'Flat', 'New', 'Lost', 'Inactive']) AS HH_Trend),
a AS (SELECT HH_Trend, count(*) AS n, sum(Spend_Y1) AS y1, sum(Spend_Y2) AS y2 FROM household_trend GROUP BY 1)
SELECT l.HH_Trend, coalesce(a.n, 0) AS Households,
       {_div('coalesce(a.n, 0)', '(SELECT count(*) FROM household_trend)')} AS Share,
       {_div('a.y1', 'a.n')} AS Mean_Spend_Y1, {_div('a.y2', 'a.n')} AS Mean_Spend_Y2
FROM labels l LEFT JOIN a USING (HH_Trend)
"""

TREND_BY_DEMOGRAPHICS_SQL = with_ctes(sql.DIM_HOUSEHOLD) + """
, long AS (UNPIVOT (SELECT household_key, HH_Trend, AGE_DESC, MARITAL_STATUS_CODE, INCOME_DESC, HOMEOWNER_DESC,
                           HH_COMP_DESC, HOUSEHOLD_SIZE_DESC, KID_CATEGORY_DESC FROM surveyed)
           ON AGE_DESC, MARITAL_STATUS_CODE, INCOME_DESC, HOMEOWNER_DESC, HH_COMP_DESC, HOUSEHOLD_SIZE_DESC,
              KID_CATEGORY_DESC INTO NAME Attribute VALUE Value)
SELECT Attribute, Value, HH_Trend, count(*) AS Households FROM long GROUP BY 1, 2, 3
"""

COHORT_SIZES_OVER_TIME_SQL = with_ctes(sql.HOUSEHOLD_TREND) + """
SELECT CAST((t.DAY - 1) // 7 + 1 AS INTEGER) AS Week_No, h.HH_Trend, count(DISTINCT t.household_key) AS Active_Households
FROM transaction_data t JOIN household_trend h USING (household_key) GROUP BY 1, 2
"""

CATEGORY_WINNERS_LOSERS_SQL = with_ctes(sql.AGG_COMMODITY_COHORT_YOY) + """
, c AS (SELECT HH_Trend, COMMODITY_DESC, CAST(sum(Sales_Y1) AS DECIMAL(18,2)) AS Sales_Y1,
               CAST(sum(Sales_Y2) AS DECIMAL(18,2)) AS Sales_Y2, CAST(sum(Sales_Y2) - sum(Sales_Y1) AS DECIMAL(18,2)) AS Sales_Delta
        FROM agg_commodity_cohort_yoy WHERE HH_Trend IN ('Growing', 'Declining') GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY HH_Trend ORDER BY
               CASE WHEN HH_Trend = 'Growing' THEN -Sales_Delta ELSE Sales_Delta END, COMMODITY_DESC) AS INTEGER) AS Rank
      FROM c WHERE Sales_Y1 >= 5000.00)
SELECT HH_Trend, Rank, COMMODITY_DESC, Sales_Y1, Sales_Y2, Sales_Delta FROM r WHERE Rank <= 5
"""

DEMOGRAPHIC_DISTRIBUTIONS_SQL = with_ctes(sql.DIM_HOUSEHOLD) + f"""
, long AS (UNPIVOT (SELECT household_key, AGE_DESC, MARITAL_STATUS_CODE, INCOME_DESC, HOMEOWNER_DESC,
                           HH_COMP_DESC, HOUSEHOLD_SIZE_DESC, KID_CATEGORY_DESC FROM surveyed)
           ON AGE_DESC, MARITAL_STATUS_CODE, INCOME_DESC, HOMEOWNER_DESC, HH_COMP_DESC, HOUSEHOLD_SIZE_DESC,
              KID_CATEGORY_DESC INTO NAME Attribute VALUE Value)
SELECT 'HasDemographics' AS Attribute, CASE WHEN HasDemographics THEN 'true' ELSE 'false' END AS Value,
       count(*) AS Households, {_div('count(*)', '(SELECT count(*) FROM dim_household)')} AS Share
FROM dim_household GROUP BY 1, 2
UNION ALL
SELECT Attribute, Value, count(*), {_div('count(*)', '(SELECT count(*) FROM surveyed)')} FROM long GROUP BY 1, 2
"""

BASKET_BY_HOUSEHOLD_SIZE_SQL = with_ctes(sql.DIM_HOUSEHOLD) + f"""
, a AS (SELECT s.HOUSEHOLD_SIZE_DESC, count(DISTINCT t.household_key) AS Households, count(DISTINCT t.BASKET_ID) AS Baskets,
               CAST(sum(t.SALES_VALUE) AS DECIMAL(18,2)) AS Total_Sales
        FROM transaction_data t JOIN surveyed s USING (household_key) GROUP BY 1)
SELECT *, {_div('Total_Sales', 'Baskets')} AS Avg_Basket_Value FROM a
"""

DEPARTMENT_MIX_BY_COMPOSITION_SQL = with_ctes(sql.DIM_HOUSEHOLD, sql.DIM_PRODUCT) + f"""
, a AS (SELECT s.HH_COMP_DESC, p.DEPARTMENT, CAST(sum(t.SALES_VALUE) AS DECIMAL(18,2)) AS Sales
        FROM transaction_data t JOIN surveyed s USING (household_key) LEFT JOIN dim_product p USING (PRODUCT_ID) GROUP BY 1, 2)
SELECT *, {_div('Sales', 'sum(Sales) OVER (PARTITION BY HH_COMP_DESC)')} AS Share FROM a
"""

EXPOSURE_COMPARISON_SQL = with_ctes(sql.DIM_HOUSEHOLD) + f"""
, g AS (SELECT ReceivedAnyCampaign, count(*) AS Households, {_div('sum(Spend_Y1)', 'count(*)')} AS Mean_Spend_Y1,
               {_div('sum(Spend_Y2)', 'count(*)')} AS Mean_Spend_Y2, {_div('sum(Spend_Total)', 'count(*)')} AS Mean_Spend_Total,
               {_div('sum(Basket_Count)', 'count(*)')} AS Mean_Baskets
        FROM dim_household GROUP BY 1)
SELECT ReceivedAnyCampaign, Households, {_div('Households', 'sum(Households) OVER ()')} AS Reach_Share,
       Mean_Spend_Y1, Mean_Spend_Y2, Mean_Spend_Total, Mean_Baskets,
       (SELECT max(Mean_Spend_Total) FROM g WHERE ReceivedAnyCampaign)
         / nullif((SELECT max(Mean_Spend_Total) FROM g WHERE NOT ReceivedAnyCampaign), 0) AS Spend_Ratio
FROM g
"""

DIFF_IN_DIFF_SQL = """
WITH l AS (""" + AGG_HOUSEHOLD_CAMPAIGN_LIFT_SQL.strip() + f"""),
c AS (SELECT * FROM l WHERE Has_Complete_Post_Window),
e AS (SELECT count(*) AS n, avg(CAST(Pre_Spend AS DOUBLE)) AS pre, avg(CAST(Post_Spend AS DOUBLE)) AS post,
             avg(CAST(Spend_Delta AS DOUBLE)) AS d FROM c WHERE Exposed),
k AS (SELECT count(*) AS n, avg(CAST(Pre_Spend AS DOUBLE)) AS pre, avg(CAST(Post_Spend AS DOUBLE)) AS post,
             avg(CAST(Spend_Delta AS DOUBLE)) AS d FROM c WHERE NOT Exposed)
SELECT e.n AS Exposed_Pairs, k.n AS Control_Pairs, e.pre AS Exposed_Mean_Pre, e.post AS Exposed_Mean_Post,
       e.d AS Exposed_Mean_Delta, k.pre AS Control_Mean_Pre, k.post AS Control_Mean_Post, k.d AS Control_Mean_Delta,
       e.d - k.d AS Diff_In_Diff
FROM e, k
"""

DIFF_IN_DIFF_BY_CAMPAIGN_SQL = """
WITH l AS (""" + AGG_HOUSEHOLD_CAMPAIGN_LIFT_SQL.strip() + """)
SELECT CAMPAIGN, CAMPAIGN_TYPE, count(*) FILTER (WHERE Exposed) AS Exposed_Pairs,
       count(*) FILTER (WHERE NOT Exposed) AS Control_Pairs,
       avg(CAST(Spend_Delta AS DOUBLE)) FILTER (WHERE Exposed) AS Exposed_Mean_Delta,
       avg(CAST(Spend_Delta AS DOUBLE)) FILTER (WHERE NOT Exposed) AS Control_Mean_Delta,
       avg(CAST(Spend_Delta AS DOUBLE)) FILTER (WHERE Exposed) - avg(CAST(Spend_Delta AS DOUBLE)) FILTER (WHERE NOT Exposed)
         AS Diff_In_Diff
FROM l WHERE Has_Complete_Post_Window GROUP BY CAMPAIGN, CAMPAIGN_TYPE
"""


def _lift_sql(w: int, label: bool = False) -> str:
    return f"""
WITH h AS (SELECT DISTINCT household_key FROM transaction_data),
q AS (SELECT * FROM campaign_desc WHERE START_DAY + {w - 1} <= 711),
x AS (SELECT DISTINCT household_key, CAMPAIGN FROM campaign_table),
g AS (SELECT h.household_key, q.CAMPAIGN, q.DESCRIPTION AS CAMPAIGN_TYPE, q.START_DAY AS s,
             x.CAMPAIGN IS NOT NULL AS exposed
      FROM h CROSS JOIN q LEFT JOIN x ON x.household_key = h.household_key AND x.CAMPAIGN = q.CAMPAIGN),
sp AS (SELECT g.CAMPAIGN_TYPE, g.exposed,
              coalesce(sum(CASE WHEN t.DAY BETWEEN greatest(1, g.s - {w}) AND g.s - 1 THEN t.SALES_VALUE END), 0) AS pre,
              coalesce(sum(CASE WHEN t.DAY BETWEEN g.s AND g.s + {w - 1} THEN t.SALES_VALUE END), 0) AS post
       FROM g LEFT JOIN transaction_data t ON t.household_key = g.household_key
            AND t.DAY BETWEEN greatest(1, g.s - {w}) AND g.s + {w - 1}
       GROUP BY g.household_key, g.CAMPAIGN, g.CAMPAIGN_TYPE, g.exposed),
a AS (SELECT CAMPAIGN_TYPE,
             CAST(sum(pre) FILTER (WHERE exposed) AS DECIMAL(18,2)) AS Exposed_Pre,
             CAST(sum(post) FILTER (WHERE exposed) AS DECIMAL(18,2)) AS Exposed_Post,
             CAST(sum(pre) FILTER (WHERE NOT exposed) AS DECIMAL(18,2)) AS Control_Pre,
             CAST(sum(post) FILTER (WHERE NOT exposed) AS DECIMAL(18,2)) AS Control_Post
      FROM sp GROUP BY 1)
SELECT {str(w) + ' AS Window_Days, ' if label else ''}a.CAMPAIGN_TYPE, (SELECT count(*) FROM q WHERE q.DESCRIPTION = a.CAMPAIGN_TYPE) AS Campaigns,
       Exposed_Pre, Exposed_Post, Control_Pre, Control_Post,
       {_div('Exposed_Post - Exposed_Pre', 'Exposed_Pre')} AS Exposed_Lift,
       {_div('Control_Post - Control_Pre', 'Control_Pre')} AS Control_Lift,
       {_div('Exposed_Post - Exposed_Pre', 'Exposed_Pre')} - {_div('Control_Post - Control_Pre', 'Control_Pre')} AS Lift_Gap
FROM a
"""


LIFT_BY_CAMPAIGN_TYPE_SQL = _lift_sql(28)

LIFT_WINDOW_SENSITIVITY_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + _lift_sql(w, label=True).strip() + ")" for w in (14, 28, 56)
)

COUPON_FUNNEL_SQL = with_ctes(sql.DIM_HOUSEHOLD) + f"""
, rc AS (SELECT DISTINCT household_key, CAMPAIGN FROM campaign_table),
rd AS (SELECT DISTINCT household_key, CAMPAIGN FROM coupon_redempt),
j AS (SELECT rc.CAMPAIGN, rd.household_key IS NOT NULL AS red, coalesce(x.Sales, 0) AS sp
      FROM rc LEFT JOIN rd USING (household_key, CAMPAIGN) LEFT JOIN hh_sales x USING (household_key)),
a AS (SELECT CAMPAIGN, count(*) AS n, count(*) FILTER (WHERE red) AS r,
             sum(sp) FILTER (WHERE red) AS rs, sum(sp) FILTER (WHERE NOT red) AS ns FROM j GROUP BY 1)
SELECT c.CAMPAIGN, coalesce(a.n, 0) AS Recipients,
       CASE WHEN c.CAMPAIGN IN (SELECT CAMPAIGN FROM coupon) THEN coalesce(a.n, 0) ELSE 0 END AS Offered,
       coalesce(a.r, 0) AS Redeemers, {_div('a.rs', 'a.r')} AS Redeemer_Mean_Spend,
       {_div('a.ns', 'a.n - a.r')} AS Non_Redeemer_Mean_Spend
FROM campaign_desc c LEFT JOIN a USING (CAMPAIGN)
"""

CAMPAIGN_PERIOD_SALES_SQL = """
SELECT c.CAMPAIGN, CAST(sum(t.SALES_VALUE) AS DECIMAL(18,2)) AS Period_Sales,
       count(DISTINCT t.household_key) AS Period_Households, least(c.END_DAY, 711) - c.START_DAY + 1 AS Days_Observed
FROM campaign_desc c LEFT JOIN transaction_data t ON t.DAY BETWEEN c.START_DAY AND c.END_DAY
GROUP BY c.CAMPAIGN, c.START_DAY, c.END_DAY
"""

CAMPAIGN_PORTFOLIO_SQL = """
SELECT DESCRIPTION AS CAMPAIGN_TYPE, count(*) AS Campaigns, min(START_DAY) AS Earliest_Start, max(END_DAY) AS Latest_End,
       min(END_DAY - START_DAY) AS Min_Duration, max(END_DAY - START_DAY) AS Max_Duration,
       count(*) FILTER (WHERE END_DAY > 711) AS Overrunning
FROM campaign_desc GROUP BY ROLLUP (DESCRIPTION)
"""

DEPARTMENT_CONCENTRATION_SQL = with_ctes(sql.DIM_PRODUCT) + f"""
, a AS (SELECT p.DEPARTMENT, CAST(sum(t.SALES_VALUE) AS DECIMAL(18,2)) AS Sales
        FROM transaction_data t LEFT JOIN dim_product p USING (PRODUCT_ID) GROUP BY 1)
SELECT DEPARTMENT, Sales, CAST(row_number() OVER (ORDER BY Sales DESC, DEPARTMENT ASC NULLS LAST) AS INTEGER) AS Rank,
       {_div('Sales', 'sum(Sales) OVER ()')} AS Share,
       {_div('sum(Sales) OVER (ORDER BY Sales DESC, DEPARTMENT ASC NULLS LAST ROWS UNBOUNDED PRECEDING)', 'sum(Sales) OVER ()')}
         AS Cumulative_Share
FROM a
"""

TOP_COMMODITIES_SQL = with_ctes(sql.DIM_PRODUCT) + """
, a AS (SELECT p.COMMODITY_DESC, CAST(sum(t.SALES_VALUE) AS DECIMAL(18,2)) AS Sales, sum(t.QUANTITY) AS Units
        FROM transaction_data t JOIN dim_product p USING (PRODUCT_ID) GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY Sales DESC, COMMODITY_DESC) AS INTEGER) AS Rank, COMMODITY_DESC,
                      Sales, Units FROM a) WHERE Rank <= 10
"""

PRODUCT_CATALOG_PROFILE_SQL = with_ctes(sql.DIM_PRODUCT) + f"""
SELECT count(*) AS Products, count(DISTINCT DEPARTMENT) AS Departments, count(DISTINCT COMMODITY_DESC) AS Commodities,
       count(DISTINCT SUB_COMMODITY_DESC) AS Sub_Commodities, count(DISTINCT MANUFACTURER) AS Manufacturers,
       {_div('count(*) FILTER (WHERE Is_Private_Brand)', 'count(*)')} AS Private_Share
FROM dim_product
"""

PRIVATE_LABEL_PENETRATION_SQL = with_ctes(sql.DIM_PRODUCT) + f"""
, a AS (SELECT p.DEPARTMENT, CAST(sum(t.SALES_VALUE) AS DECIMAL(18,2)) AS Sales,
               CAST(coalesce(sum(t.SALES_VALUE) FILTER (WHERE p.Is_Private_Brand), 0) AS DECIMAL(18,2)) AS Private_Sales
        FROM transaction_data t JOIN dim_product p USING (PRODUCT_ID) GROUP BY 1)
SELECT *, {_div('Private_Sales', 'Sales')} AS Private_Share FROM a
"""

PROMOTION_FOOTPRINT_SQL = """
WITH k AS (SELECT 'display' AS Kind, display AS Code, PRODUCT_ID, WEEK_NO FROM causal_data
           UNION ALL SELECT 'mailer', mailer, PRODUCT_ID, WEEK_NO FROM causal_data)
SELECT Kind, Code, count(*) AS Rows, count(DISTINCT (PRODUCT_ID, WEEK_NO)) AS Product_Weeks FROM k GROUP BY 1, 2
"""

SALES_BY_HOUR_SQL = """
SELECT CAST(TRANS_TIME // 100 AS INTEGER) AS TRANS_HOUR, count(*) AS Lines, count(DISTINCT BASKET_ID) AS Baskets,
       CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Sales
FROM transaction_data GROUP BY 1
"""

BASKET_ROLLUP_SQL = with_ctes(sql.FACT_TRANSACTIONS) + """
SELECT BASKET_ID, min(household_key) AS household_key, min(DAY) AS DAY, min(STORE_ID) AS STORE_ID, count(*) AS Lines,
       sum(QUANTITY) AS Units, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Sales,
       CAST(sum(GROSS_SALES) AS DECIMAL(18,2)) AS Gross_Sales, CAST(sum(TOTAL_DISC) AS DECIMAL(18,2)) AS Total_Disc
FROM fact_transactions GROUP BY 1
"""

CATEGORY_ROLLUP_SQL = with_ctes(sql.DIM_PRODUCT) + """
SELECT CAST(3 - (grouping(DEPARTMENT) + grouping(COMMODITY_DESC) + grouping(SUB_COMMODITY_DESC)) AS INTEGER) AS Level,
       DEPARTMENT, COMMODITY_DESC, SUB_COMMODITY_DESC, CAST(sum(t.SALES_VALUE) AS DECIMAL(18,2)) AS Sales,
       sum(t.QUANTITY) AS Units, count(DISTINCT t.BASKET_ID) AS Baskets, count(DISTINCT t.household_key) AS Households
FROM transaction_data t JOIN dim_product p USING (PRODUCT_ID)
GROUP BY ROLLUP (DEPARTMENT, COMMODITY_DESC, SUB_COMMODITY_DESC)
"""

CALENDAR_ROLLUP_SQL = """
WITH d AS (SELECT CAST((DAY - 1) // 365 + 1 AS INTEGER) AS Year_Idx, CAST((DAY - 1) // 91 + 1 AS INTEGER) AS Quarter_Idx,
                  CAST((DAY - 1) // 30 + 1 AS INTEGER) AS Month_Idx, CAST((DAY - 1) // 7 + 1 AS INTEGER) AS Week_No,
                  DAY AS Day_Idx, BASKET_ID, household_key, SALES_VALUE FROM transaction_data)
SELECT CAST(5 - (grouping(Year_Idx) + grouping(Quarter_Idx) + grouping(Month_Idx) + grouping(Week_No) + grouping(Day_Idx))
            AS INTEGER) AS Level, Year_Idx, Quarter_Idx, Month_Idx, Week_No, Day_Idx,
       CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Sales, count(DISTINCT BASKET_ID) AS Baskets,
       count(DISTINCT household_key) AS Households
FROM d GROUP BY ROLLUP (Year_Idx, Quarter_Idx, Month_Idx, Week_No, Day_Idx)
"""

COUPON_ELIGIBLE_PRODUCTS_SQL = """
WITH c AS (SELECT PRODUCT_ID, count(DISTINCT COUPON_UPC) AS Coupons FROM coupon
           WHERE COUPON_UPC IN (SELECT COUPON_UPC FROM coupon_redempt) GROUP BY 1),
s AS (SELECT PRODUCT_ID, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Sales FROM transaction_data GROUP BY 1)
SELECT c.PRODUCT_ID, c.Coupons, s.Sales FROM c LEFT JOIN s USING (PRODUCT_ID)
"""
