"""The tables behind the five report pages and the headline KPIs.

Pages: spend trends, categories (real categories only), demographics
(surveyed households only), marketing (campaigns running past the
observation period excluded where stated) and promotions (real categories
only). Each function returns the table one visual is drawn from.

Sums that combine several facts are aggregated per fact and put side by side
as scalar subqueries; two facts are never joined line to line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import floor_div, money_sum, money_total, ratio, zero_money
from basketlens.operators import measures as measures_op
from basketlens.operators.cohorts import commodity_trend_sales
from basketlens.plans import sql_common as sql
from basketlens.plans.base import model_query
from basketlens.plans.model import RetailModel
from basketlens.plans.sql_common import with_ctes



def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based Rank; a distributed top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _growth(s1: str, s2: str) -> F.Column:
    """(S2 - S1) / S1 in double: null without a year-1 total or when it is 0; a missing S2 is 0."""
    return ratio(F.coalesce(F.col(s2), zero_money()) - F.col(s1), s1)


# ---------------------------------------------------------------------------
# Headline


@model_query
def headline_kpis(m: RetailModel) -> DataFrame:
    """Sales, gross, units, baskets, households, basket value, discounts, reach and redemptions.

    The sums take one pass over the line items; each distinct count is its
    own single-distinct aggregate (a scan of one column with map-side
    de-duplication), which avoids expanding every line once per count.
    """
    ft = m.fact_transactions
    t = ft.agg(
        money_total("SALES_VALUE").alias("Total_Sales"),
        money_total("GROSS_SALES").alias("Gross_Sales"),
        F.sum("QUANTITY").alias("Total_Units"),
        money_total("TOTAL_DISC").alias("Total_Discount"),
        money_total("RETAIL_DISC").alias("Retail_Discount"),
        money_total("COUPON_DISC").alias("Coupon_Discount"),
    )
    baskets = ft.select(F.count_distinct("BASKET_ID")).scalar()
    households = ft.select(F.count_distinct("household_key")).scalar()
    reached = m.campaign_table.select(F.count_distinct("household_key")).scalar()
    redeemed = m.coupon_redempt.select(F.count(F.lit(1))).scalar()
    redeeming = m.coupon_redempt.select(F.count_distinct("household_key")).scalar()
    return t.select(
        "Total_Sales",
        "Gross_Sales",
        "Total_Units",
        baskets.alias("Total_Baskets"),
        households.alias("Active_Households"),
        ratio("Total_Sales", baskets).alias("Avg_Basket_Value"),
        ratio("Total_Sales", households).alias("Spend_per_Household"),
        "Total_Discount",
        ratio(F.col("Gross_Sales") - F.col("Total_Sales"), "Gross_Sales").alias("Discount_Rate"),
        "Retail_Discount",
        "Coupon_Discount",
        reached.alias("Households_Reached"),
        redeemed.alias("Coupons_Redeemed"),
        redeeming.alias("Households_Redeeming"),
    )


# ---------------------------------------------------------------------------
# Page 1: spend trends


@model_query
def kpis_spend_trends(m: RetailModel) -> DataFrame:
    """Total sales, active households, year-over-year growth, growing and declining households."""
    t = m.household_baskets.agg(
        money_sum("sales").alias("Total_Sales"),
        F.count_distinct("household_key").alias("Active_Households"),
        money_sum("y1").alias("Sales_Y1"),
        money_sum("y2").alias("Sales_Y2"),
    )
    trends = m.household_trend
    growing = trends.select(F.count_if(F.col("HH_Trend") == "Growing")).scalar()
    declining = trends.select(F.count_if(F.col("HH_Trend") == "Declining")).scalar()
    return t.select(
        "Total_Sales",
        "Active_Households",
        _growth("Sales_Y1", "Sales_Y2").alias("YoY_Growth_Pct"),
        growing.alias("HH_Growing"),
        declining.alias("HH_Declining"),
    )


@model_query
def households_by_trend(m: RetailModel) -> DataFrame:
    """How many households are growing, declining, flat, new, lost or inactive."""
    return m.household_trend.groupBy("HH_Trend").agg(F.count(F.lit(1)).alias("Households"))


@model_query
def household_y1_vs_y2(m: RetailModel) -> DataFrame:
    """Each household's year-1 and year-2 net spend with its trend label."""
    return m.household_trend.select("household_key", "Spend_Y1", "Spend_Y2", "HH_Trend")


@model_query
def weekly_sales(m: RetailModel) -> DataFrame:
    """Net sales and active households per calendar week (computed from the day)."""
    per_household = (
        m.household_daily.withColumn("Week_No", floor_div(F.col("DAY") - 1, config.WEEK_DAYS) + 1)
        .groupBy("Week_No", "household_key")
        .agg(F.sum("Daily_Spend").alias("spend"))
    )
    return per_household.groupBy("Week_No").agg(
        money_sum("spend").alias("Total_Sales"), F.count(F.lit(1)).alias("Active_Households")
    )


@model_query
def top_households_by_delta(m: RetailModel, k: int = 25) -> DataFrame:
    """The households whose net spend grew most from year 1 to year 2."""
    t = m.household_trend.withColumn(
        "Spend_Delta", (F.col("Spend_Y2") - F.col("Spend_Y1")).cast(config.MONEY_TYPE)
    )
    top = _ranked(t, [F.col("Spend_Delta").desc(), F.col("household_key").asc()], k)
    return top.select("Rank", "household_key", "Spend_Y1", "Spend_Y2", "Spend_Delta", "HH_Trend")


# ---------------------------------------------------------------------------
# Page 2: categories (real categories only)


def _real_products(m: RetailModel) -> DataFrame:
    return m.dim_product.filter("Has_Real_Category")


@model_query
def kpis_categories(m: RetailModel) -> DataFrame:
    """Net sales overall and in each year over products with a real category."""
    real = m.product_sales.join(_real_products(m).select("PRODUCT_ID"), "PRODUCT_ID")
    return real.agg(
        money_sum("sales").alias("Total_Sales"),
        money_sum("sales_y1").alias("Sales_Y1"),
        money_sum("sales_y2").alias("Sales_Y2"),
    )


@model_query
def commodity_trend_matrix(m: RetailModel) -> DataFrame:
    """Year-over-year growth per commodity (rows) and household trend (columns)."""
    cells = commodity_trend_sales(m.agg_commodity_cohort_yoy).withColumn("g", _growth("Sales_Y1", "Sales_Y2"))
    return cells.groupBy("COMMODITY_DESC").agg(
        *[F.max(F.when(F.col("HH_Trend") == label, F.col("g"))).alias(label) for label in config.TREND_LABELS]
    )


def _commodities_in_cohort(m: RetailModel, trend: str) -> DataFrame:
    cells = commodity_trend_sales(m.agg_commodity_cohort_yoy.filter(F.col("HH_Trend") == trend))
    return cells.withColumn("YoY_Growth_Pct", ratio(F.col("Sales_Y2") - F.col("Sales_Y1"), "Sales_Y1")).filter(
        F.col("YoY_Growth_Pct").isNotNull()
    )


@model_query
def top_growing_commodities(m: RetailModel, k: int = 20) -> DataFrame:
    """The real commodities with the highest growth among Growing households."""
    top = _ranked(
        _commodities_in_cohort(m, "Growing"), [F.col("YoY_Growth_Pct").desc(), F.col("COMMODITY_DESC").asc()], k
    )
    return top.select("Rank", "COMMODITY_DESC", "Sales_Y1", "Sales_Y2", "YoY_Growth_Pct")


@model_query
def top_declining_commodities(m: RetailModel, k: int = 20) -> DataFrame:
    """The real commodities with the lowest growth among Declining households."""
    top = _ranked(
        _commodities_in_cohort(m, "Declining"), [F.col("YoY_Growth_Pct").asc(), F.col("COMMODITY_DESC").asc()], k
    )
    return top.select("Rank", "COMMODITY_DESC", "Sales_Y1", "Sales_Y2", "YoY_Growth_Pct")


@model_query
def department_sales_y2(m: RetailModel) -> DataFrame:
    """Year-2 net sales per department over products with a real category."""
    real = m.product_sales.join(_real_products(m).select("PRODUCT_ID", "DEPARTMENT"), "PRODUCT_ID")
    return real.groupBy("DEPARTMENT").agg(money_sum("sales_y2").alias("Sales_Y2"))


# ---------------------------------------------------------------------------
# Page 3: demographics (surveyed households only)


def _surveyed_baskets(m: RetailModel, *attributes: str) -> DataFrame:
    return m.household_baskets.join(m.survey.select("household_key", *attributes), "household_key")


@model_query
def kpis_demographics(m: RetailModel) -> DataFrame:
    """Active households, spend per household and average basket value of surveyed households."""
    t = _surveyed_baskets(m).agg(
        F.count_distinct("household_key").alias("Active_Households"),
        money_sum("sales").alias("Total_Sales"),
        F.count_distinct("BASKET_ID").alias("baskets"),
    )
    return t.select(
        "Active_Households",
        "Total_Sales",
        ratio("Total_Sales", "Active_Households").alias("Spend_per_Household"),
        ratio("Total_Sales", "baskets").alias("Avg_Basket_Value"),
    )


@model_query
def spend_by_income(m: RetailModel) -> DataFrame:
    """Net spend per household by income bracket in bracket order, with a small-sample flag."""
    per_household = m.survey.select("household_key", "INCOME_DESC").join(m.household_totals, "household_key")
    t = per_household.groupBy("INCOME_DESC").agg(
        F.count(F.lit(1)).alias("Households"), money_sum("Sales").alias("Total_Sales")
    )
    brackets = F.array(*[F.lit(b) for b in config.INCOME_BRACKETS])
    return t.select(
        "INCOME_DESC",
        F.nullif(F.array_position(brackets, F.col("INCOME_DESC")), F.lit(0)).cast("int").alias("Bracket_Order"),
        "Households",
        "Total_Sales",
        ratio("Total_Sales", "Households").alias("Spend_per_Household"),
        (F.col("Households") < config.SMALL_SAMPLE_HOUSEHOLDS).alias("Small_Sample"),
    )


@model_query
def basket_by_composition(m: RetailModel) -> DataFrame:
    """Average basket value by household composition."""
    t = _surveyed_baskets(m, "HH_COMP_DESC").groupBy("HH_COMP_DESC").agg(
        money_sum("sales").alias("Total_Sales"), F.count_distinct("BASKET_ID").alias("Baskets")
    )
    return t.withColumn("Avg_Basket_Value", ratio("Total_Sales", "Baskets"))


@model_query
def spend_by_age(m: RetailModel) -> DataFrame:
    """Net spend per household by age bucket."""
    per_household = m.survey.select("household_key", "AGE_DESC").join(m.household_totals, "household_key")
    t = per_household.groupBy("AGE_DESC").agg(
        money_sum("Sales").alias("Total_Sales"), F.count(F.lit(1)).alias("Active_Households")
    )
    return t.withColumn("Spend_per_Household", ratio("Total_Sales", "Active_Households"))


def _surveyed_department_sales(m: RetailModel, attribute: str) -> DataFrame:
    """Sales of surveyed households per (attribute, DEPARTMENT); unknown products under null."""
    return m.surveyed_departments.groupBy(attribute, "DEPARTMENT").agg(money_sum("Sales").alias("Sales"))


def _share_within(df: DataFrame, group: str) -> DataFrame:
    total = F.sum("Sales").over(Window.partitionBy(group))
    return df.withColumn("Share", ratio("Sales", total))


@model_query
def department_share_by_income(m: RetailModel) -> DataFrame:
    """Each department's share of an income bracket's net sales."""
    return _share_within(_surveyed_department_sales(m, "INCOME_DESC"), "INCOME_DESC").select(
        "INCOME_DESC", "DEPARTMENT", "Sales", "Share"
    )


@model_query
def sales_decomposition(m: RetailModel) -> DataFrame:
    """Net sales level by level: income, composition, age, then department.

    The finest level is aggregated first; the rollup then runs over that
    small table instead of expanding every line five times.
    """
    levels = ["INCOME_DESC", "HH_COMP_DESC", "AGE_DESC", "DEPARTMENT"]
    rolled = m.surveyed_departments.rollup(*levels).agg(money_sum("Sales").alias("Total_Sales"), F.grouping_id().alias("gid"))
    return rolled.select(
        (F.lit(len(levels)) - F.bit_count("gid")).cast("int").alias("Level"), *levels, "Total_Sales"
    )


# ---------------------------------------------------------------------------
# Page 4: marketing


def _exposed_households(m: RetailModel) -> DataFrame:
    """Households that received a campaign ending within the observation period."""
    kept = m.kept_campaigns.select("CAMPAIGN")
    return (
        m.fact_campaign_received.join(kept, "CAMPAIGN", "left_semi")
        .select("household_key")
        .distinct()
        .withColumn("exposed", F.lit(True))
    )


@model_query
def kpis_marketing(m: RetailModel) -> DataFrame:
    """Exposed and unexposed sales, marketing lift, redeeming households and redemption rate."""
    sales = m.household_totals.join(_exposed_households(m), "household_key", "left").agg(
        money_sum(F.when(F.col("exposed"), F.col("Sales"))).alias("Sales_Exposed"),
        money_sum(F.when(F.col("exposed").isNull(), F.col("Sales"))).alias("Sales_Unexposed"),
    )
    reach = m.dim_household.select("ReceivedAnyCampaign")
    n_exposed = reach.select(F.count_if("ReceivedAnyCampaign")).scalar()
    n_unexposed = reach.select(F.count_if(~F.col("ReceivedAnyCampaign"))).scalar()
    kept = m.kept_campaigns.select("CAMPAIGN")
    redeeming = (
        m.coupon_redempt.join(kept, "CAMPAIGN", "left_semi")
        .select(F.count_distinct("household_key"))
        .scalar()
    )
    exposed_mean = ratio("Sales_Exposed", n_exposed)
    unexposed_mean = ratio("Sales_Unexposed", n_unexposed)
    return sales.select(
        "Sales_Exposed",
        "Sales_Unexposed",
        ratio(exposed_mean - unexposed_mean, unexposed_mean).alias("Marketing_Lift_Pct"),
        redeeming.alias("Households_Redeeming"),
        ratio(redeeming, n_exposed).alias("Redemption_Rate"),
    )


@model_query
def spend_by_exposure(m: RetailModel) -> DataFrame:
    """Net spend per household for households that received any campaign against the rest."""
    per_household = m.dim_household.select("household_key", "ReceivedAnyCampaign").join(
        m.household_totals, "household_key"
    )
    t = per_household.groupBy("ReceivedAnyCampaign").agg(
        money_sum("Sales").alias("Total_Sales"), F.count(F.lit(1)).alias("Active_Households")
    )
    return t.withColumn("Spend_per_Household", ratio("Total_Sales", "Active_Households"))


@model_query
def sales_by_campaign_type(m: RetailModel) -> DataFrame:
    """Net sales of households exposed to each campaign type, total and per household."""
    kept = m.kept_campaigns.select("CAMPAIGN", "CAMPAIGN_TYPE")
    type_households = (
        m.fact_campaign_received.join(kept, "CAMPAIGN")
        .select("CAMPAIGN_TYPE", "household_key")
        .distinct()
    )
    per_type = (
        type_households.join(m.household_totals, "household_key")
        .groupBy("CAMPAIGN_TYPE")
        .agg(F.count(F.lit(1)).alias("Exposed_Households"), money_sum("Sales").alias("Sales_Exposed"))
    )
    types = kept.select("CAMPAIGN_TYPE").distinct()
    return types.join(per_type, "CAMPAIGN_TYPE", "left").select(
        "CAMPAIGN_TYPE",
        F.coalesce("Exposed_Households", F.lit(0).cast("long")).alias("Exposed_Households"),
        "Sales_Exposed",
        ratio("Sales_Exposed", "Exposed_Households").alias("Sales_per_Exposed_Household"),
    )


@model_query
def weekly_sales_by_exposure(m: RetailModel) -> DataFrame:
    """Weekly net sales of exposed households against all other households."""
    days = m.household_daily.join(_exposed_households(m), "household_key", "left")
    week = floor_div(F.col("DAY") - 1, config.WEEK_DAYS) + 1
    return days.groupBy(week.alias("Week_No")).agg(
        money_sum(F.when(F.col("exposed"), F.col("Daily_Spend"))).alias("Sales_Exposed"),
        money_sum(F.when(F.col("exposed").isNull(), F.col("Daily_Spend"))).alias("Sales_Unexposed"),
    )


@model_query
def marketing_funnel(m: RetailModel) -> DataFrame:
    """All purchasing households, those reached by a campaign, those that redeemed a coupon."""
    counts = m.dim_household.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if("ReceivedAnyCampaign").alias("reached"),
        F.count_if("RedeemedAnyCoupon").alias("redeemed"),
    )
    return counts.selectExpr(
        "stack(3, 1, 'All households', `all`, 2, 'Reached', reached, 3, 'Redeemed', redeemed) "
        "as (Stage_Order, Stage, Households)"
    ).select(F.col("Stage_Order").cast("int"), "Stage", "Households")


@model_query
def campaign_metrics(m: RetailModel) -> DataFrame:
    """Per campaign: type, start, duration, coupons redeemed and sales of its recipients."""
    redeemed = m.coupon_redempt.groupBy("CAMPAIGN").agg(F.count(F.lit(1)).alias("Coupons_Redeemed"))
    sales = (
        m.fact_campaign_received.join(m.household_totals, "household_key")
        .groupBy("CAMPAIGN")
        .agg(money_sum("Sales").alias("Sales_Exposed"))
    )
    return (
        m.kept_campaigns.select("CAMPAIGN", "CAMPAIGN_TYPE", "START_DAY", "Duration_Days")
        .join(redeemed, "CAMPAIGN", "left")
        .join(sales, "CAMPAIGN", "left")
        .select(
            "CAMPAIGN",
            "CAMPAIGN_TYPE",
            "START_DAY",
            "Duration_Days",
            F.coalesce("Coupons_Redeemed", F.lit(0).cast("long")).alias("Coupons_Redeemed"),
            "Sales_Exposed",
        )
    )


# ---------------------------------------------------------------------------
# Page 5: promotions (real categories only)


@model_query
def kpis_promotions(m: RetailModel) -> DataFrame:
    """Product-weeks on display, product-weeks in a mailer and net sales over real categories."""
    real = _real_products(m).select("PRODUCT_ID")
    weeks = m.fact_causal_weekly.join(real, "PRODUCT_ID", "left_semi")
    on_display = weeks.select(F.count_if("OnDisplay_AnyStore")).scalar()
    in_mailer = weeks.select(F.count_if("InMailer_AnyStore")).scalar()
    sales = m.product_sales.join(real, "PRODUCT_ID", "left_semi").agg(money_sum("sales").alias("Total_Sales"))
    return sales.select(
        on_display.alias("Weeks_On_Display"), in_mailer.alias("Weeks_In_Mailer"), "Total_Sales"
    )


def _real_promo_weeks(m: RetailModel, *product_columns: str) -> DataFrame:
    real = _real_products(m).select("PRODUCT_ID", *product_columns)
    return m.agg_promo_sales_weekly.join(real, "PRODUCT_ID")


def _sales_by_flag(m: RetailModel, flag: str) -> DataFrame:
    t = _real_promo_weeks(m).groupBy(flag).agg(
        money_sum("Sales").alias("Sales"), F.sum("Units").alias("Units"), F.count(F.lit(1)).alias("Product_Weeks")
    )
    return t.withColumn("Sales_per_Product_Week", ratio("Sales", "Product_Weeks"))


@model_query
def sales_by_display(m: RetailModel) -> DataFrame:
    """Sales of product-weeks on display in any store against the others."""
    return _sales_by_flag(m, "OnDisplay_AnyStore")


@model_query
def sales_by_mailer(m: RetailModel) -> DataFrame:
    """Sales of product-weeks in a mailer in any store against the others."""
    return _sales_by_flag(m, "InMailer_AnyStore")


@model_query
def display_effect_by_department(m: RetailModel) -> DataFrame:
    """Per department, sales of product-weeks on display against those not on display."""
    return _real_promo_weeks(m, "DEPARTMENT").groupBy("DEPARTMENT").agg(
        money_sum(F.when(F.col("OnDisplay_AnyStore"), F.col("Sales"))).alias("Sales_On_Display"),
        money_sum(F.when(~F.col("OnDisplay_AnyStore"), F.col("Sales"))).alias("Sales_Off_Display"),
    )


@model_query
def display_share_vs_sales(m: RetailModel) -> DataFrame:
    """Per commodity and source week: the share of promoted store slots on display, and sales."""
    t = _real_promo_weeks(m, "COMMODITY_DESC").groupBy("COMMODITY_DESC", "WEEK_NO").agg(
        money_sum("Sales").alias("Sales"),
        F.sum("Stores_OnDisplay").alias("on_display"),
        F.sum("Total_Stores").alias("stores"),
    )
    return t.select("COMMODITY_DESC", "WEEK_NO", "Sales", ratio("on_display", "stores").alias("Display_Share"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB over the raw inputs).

_D = "CAST({0} AS DOUBLE) / NULLIF(CAST({1} AS DOUBLE), 0)"


def _div(a: str, b: str) -> str:
    return _D.format(a, b)


HEADLINE_KPIS_SQL = with_ctes(sql.FACT_TRANSACTIONS) + f"""
, t AS (SELECT CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Total_Sales, CAST(sum(GROSS_SALES) AS DECIMAL(18,2)) AS Gross_Sales,
               sum(QUANTITY) AS Total_Units, count(DISTINCT BASKET_ID) AS Total_Baskets,
               count(DISTINCT household_key) AS Active_Households, CAST(sum(TOTAL_DISC) AS DECIMAL(18,2)) AS Total_Discount,
               CAST(sum(RETAIL_DISC) AS DECIMAL(18,2)) AS Retail_Discount, CAST(sum(COUPON_DISC) AS DECIMAL(18,2)) AS Coupon_Discount
        FROM fact_transactions)
SELECT Total_Sales, Gross_Sales, Total_Units, Total_Baskets, Active_Households,
       {_div('Total_Sales', 'Total_Baskets')} AS Avg_Basket_Value,
       {_div('Total_Sales', 'Active_Households')} AS Spend_per_Household,
       Total_Discount, {_div('Gross_Sales - Total_Sales', 'Gross_Sales')} AS Discount_Rate,
       Retail_Discount, Coupon_Discount,
       (SELECT count(DISTINCT household_key) FROM campaign_table) AS Households_Reached,
       (SELECT count(*) FROM coupon_redempt) AS Coupons_Redeemed,
       (SELECT count(DISTINCT household_key) FROM coupon_redempt) AS Households_Redeeming
FROM t
"""

KPIS_SPEND_TRENDS_SQL = with_ctes(sql.HOUSEHOLD_TREND) + f"""
, t AS (SELECT CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Total_Sales, count(DISTINCT household_key) AS Active_Households,
               sum(CASE WHEN DAY BETWEEN 1 AND 365 THEN SALES_VALUE END) AS s1,
               sum(CASE WHEN DAY BETWEEN 366 AND 730 THEN SALES_VALUE END) AS s2
        FROM transaction_data)
SELECT Total_Sales, Active_Households, {_div('coalesce(s2, 0) - s1', 's1')} AS YoY_Growth_Pct,
       (SELECT count(*) FROM household_trend WHERE HH_Trend = 'Growing') AS HH_Growing,
       (SELECT count(*) FROM household_trend WHERE HH_Trend = 'Declining') AS HH_Declining
FROM t
"""

HOUSEHOLDS_BY_TREND_SQL = with_ctes(sql.HOUSEHOLD_TREND) + """
SELECT HH_Trend, count(*) AS Households FROM household_trend GROUP BY HH_Trend
"""

HOUSEHOLD_Y1_VS_Y2_SQL = with_ctes(sql.HOUSEHOLD_TREND) + "SELECT * FROM household_trend"

WEEKLY_SALES_SQL = """
SELECT CAST((DAY - 1) // 7 + 1 AS INTEGER) AS Week_No, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Total_Sales,
       count(DISTINCT household_key) AS Active_Households
FROM transaction_data GROUP BY 1
"""

TOP_HOUSEHOLDS_BY_DELTA_SQL = with_ctes(sql.HOUSEHOLD_TREND) + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY Spend_Y2 - Spend_Y1 DESC, household_key) AS INTEGER) AS Rank,
         household_key, Spend_Y1, Spend_Y2, CAST(Spend_Y2 - Spend_Y1 AS DECIMAL(18,2)) AS Spend_Delta, HH_Trend
  FROM household_trend) WHERE Rank <= 25
"""

_REAL_LINES = with_ctes(sql.DIM_PRODUCT) + """
, real_lines AS (SELECT t.* FROM transaction_data t JOIN dim_product p USING (PRODUCT_ID) WHERE p.Has_Real_Category)
"""

KPIS_CATEGORIES_SQL = _REAL_LINES + """
SELECT CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Total_Sales,
       CAST(sum(CASE WHEN DAY BETWEEN 1 AND 365 THEN SALES_VALUE END) AS DECIMAL(18,2)) AS Sales_Y1,
       CAST(sum(CASE WHEN DAY BETWEEN 366 AND 730 THEN SALES_VALUE END) AS DECIMAL(18,2)) AS Sales_Y2
FROM real_lines
"""

_COMMODITY_TREND = with_ctes(sql.HOUSEHOLD_TREND, sql.DIM_PRODUCT) + """
, ct AS (
  SELECT p.COMMODITY_DESC, h.HH_Trend,
         sum(CASE WHEN t.DAY BETWEEN 1 AND 365 THEN t.SALES_VALUE END) AS s1,
         sum(CASE WHEN t.DAY BETWEEN 366 AND 730 THEN t.SALES_VALUE END) AS s2
  FROM transaction_data t JOIN dim_product p USING (PRODUCT_ID) JOIN household_trend h USING (household_key)
  WHERE p.Has_Real_Category GROUP BY p.COMMODITY_DESC, h.HH_Trend)
"""

COMMODITY_TREND_MATRIX_SQL = _COMMODITY_TREND + ", g AS (SELECT COMMODITY_DESC, HH_Trend, " + _div(
    "coalesce(s2, 0) - s1", "s1"
) + """ AS v FROM ct)
SELECT COMMODITY_DESC,
       max(v) FILTER (WHERE HH_Trend = 'Growing') AS Growing,
       max(v) FILTER (WHERE HH_Trend = 'Declining') AS Declining,
       max(v) FILTER (WHERE HH_Trend = 'Flat') AS Flat,
       max(v) FILTER (WHERE HH_Trend = 'New') AS New,
       max(v) FILTER (WHERE HH_Trend = 'Lost') AS Lost,
       max(v) FILTER (WHERE HH_Trend = 'Inactive') AS Inactive
FROM g GROUP BY COMMODITY_DESC
"""


def _top_commodities_sql(trend: str, direction: str) -> str:
    return _COMMODITY_TREND + f"""
, c AS (SELECT COMMODITY_DESC, CAST(coalesce(s1, 0) AS DECIMAL(18,2)) AS Sales_Y1,
               CAST(coalesce(s2, 0) AS DECIMAL(18,2)) AS Sales_Y2,
               {_div('coalesce(s2, 0) - coalesce(s1, 0)', 'coalesce(s1, 0)')} AS YoY_Growth_Pct
        FROM ct WHERE HH_Trend = '{trend}')
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY YoY_Growth_Pct {direction}, COMMODITY_DESC) AS INTEGER) AS Rank,
         COMMODITY_DESC, Sales_Y1, Sales_Y2, YoY_Growth_Pct
  FROM c WHERE YoY_Growth_Pct IS NOT NULL) WHERE Rank <= 20
"""


TOP_GROWING_COMMODITIES_SQL = _top_commodities_sql("Growing", "DESC")
TOP_DECLINING_COMMODITIES_SQL = _top_commodities_sql("Declining", "ASC")

DEPARTMENT_SALES_Y2_SQL = with_ctes(sql.DIM_PRODUCT) + """
SELECT p.DEPARTMENT, CAST(sum(CASE WHEN t.DAY BETWEEN 366 AND 730 THEN t.SALES_VALUE END) AS DECIMAL(18,2)) AS Sales_Y2
FROM transaction_data t JOIN dim_product p USING (PRODUCT_ID) WHERE p.Has_Real_Category GROUP BY p.DEPARTMENT
"""

_SURVEYED_LINES = with_ctes(sql.DIM_HOUSEHOLD) + """
, sl AS (SELECT t.*, s.INCOME_DESC, s.HH_COMP_DESC, s.AGE_DESC, s.HOUSEHOLD_SIZE_DESC
         FROM transaction_data t JOIN surveyed s USING (household_key))
"""

KPIS_DEMOGRAPHICS_SQL = _SURVEYED_LINES + f"""
, a AS (SELECT count(DISTINCT household_key) AS Active_Households, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Total_Sales,
               count(DISTINCT BASKET_ID) AS b FROM sl)
SELECT Active_Households, Total_Sales, {_div('Total_Sales', 'Active_Households')} AS Spend_per_Household,
       {_div('Total_Sales', 'b')} AS Avg_Basket_Value FROM a
"""

SPEND_BY_INCOME_SQL = with_ctes(sql.DIM_HOUSEHOLD) + f"""
, a AS (SELECT s.INCOME_DESC, count(*) AS Households, CAST(sum(x.Sales) AS DECIMAL(18,2)) AS Total_Sales
        FROM surveyed s JOIN hh_sales x USING (household_key) GROUP BY s.INCOME_DESC)
SELECT INCOME_DESC,
       CAST(nullif(list_position(['Under 15K', '15-24K', '25-34K', '35-49K', '50-74K', '75-99K', '100-124K', '125-149K',
                                  '150-174K', '175-199K', '200-249K', '250K+'], INCOME_DESC), 0) AS INTEGER) AS Bracket_Order,
       Households, Total_Sales, {_div('Total_Sales', 'Households')} AS Spend_per_Household,
       Households < 10 AS Small_Sample
FROM a
"""

BASKET_BY_COMPOSITION_SQL = _SURVEYED_LINES + f"""
, a AS (SELECT HH_COMP_DESC, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Total_Sales, count(DISTINCT BASKET_ID) AS Baskets
        FROM sl GROUP BY HH_COMP_DESC)
SELECT *, {_div('Total_Sales', 'Baskets')} AS Avg_Basket_Value FROM a
"""

SPEND_BY_AGE_SQL = _SURVEYED_LINES + f"""
, a AS (SELECT AGE_DESC, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Total_Sales,
               count(DISTINCT household_key) AS Active_Households FROM sl GROUP BY AGE_DESC)
SELECT *, {_div('Total_Sales', 'Active_Households')} AS Spend_per_Household FROM a
"""

_SURVEYED_DEPT = _SURVEYED_LINES + "," + sql.DIM_PRODUCT.strip("\n") + """
, sd AS (SELECT sl.*, p.DEPARTMENT FROM sl LEFT JOIN dim_product p USING (PRODUCT_ID))
"""

DEPARTMENT_SHARE_BY_INCOME_SQL = _SURVEYED_DEPT + f"""
, a AS (SELECT INCOME_DESC, DEPARTMENT, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Sales FROM sd GROUP BY 1, 2)
SELECT INCOME_DESC, DEPARTMENT, Sales, {_div('Sales', 'sum(Sales) OVER (PARTITION BY INCOME_DESC)')} AS Share FROM a
"""

SALES_DECOMPOSITION_SQL = _SURVEYED_DEPT + """
SELECT CAST(4 - (grouping(INCOME_DESC) + grouping(HH_COMP_DESC) + grouping(AGE_DESC) + grouping(DEPARTMENT)) AS INTEGER)
         AS Level, INCOME_DESC, HH_COMP_DESC, AGE_DESC, DEPARTMENT, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Total_Sales
FROM sd GROUP BY ROLLUP (INCOME_DESC, HH_COMP_DESC, AGE_DESC, DEPARTMENT)
"""

_EXPOSED = """
, kept AS (SELECT CAMPAIGN, DESCRIPTION FROM campaign_desc WHERE END_DAY <= 711),
exposed AS (SELECT DISTINCT household_key FROM campaign_table WHERE CAMPAIGN IN (SELECT CAMPAIGN FROM kept))
"""

KPIS_MARKETING_SQL = with_ctes(sql.DIM_HOUSEHOLD) + _EXPOSED + f"""
, s AS (SELECT CAST(sum(SALES_VALUE) FILTER (WHERE household_key IN (SELECT household_key FROM exposed)) AS DECIMAL(18,2)) AS se,
               CAST(sum(SALES_VALUE) FILTER (WHERE household_key NOT IN (SELECT household_key FROM exposed)) AS DECIMAL(18,2)) AS su
        FROM transaction_data),
n AS (SELECT count(*) FILTER (WHERE ReceivedAnyCampaign) AS e, count(*) FILTER (WHERE NOT ReceivedAnyCampaign) AS u
      FROM dim_household),
r AS (SELECT count(DISTINCT household_key) AS hr FROM coupon_redempt WHERE CAMPAIGN IN (SELECT CAMPAIGN FROM kept))
SELECT se AS Sales_Exposed, su AS Sales_Unexposed,
       ({_div('se', 'e')} - {_div('su', 'u')}) / nullif({_div('su', 'u')}, 0) AS Marketing_Lift_Pct,
       hr AS Households_Redeeming, {_div('hr', 'e')} AS Redemption_Rate
FROM s, n, r
"""

SPEND_BY_EXPOSURE_SQL = with_ctes(sql.DIM_HOUSEHOLD) + f"""
, a AS (SELECT h.ReceivedAnyCampaign, CAST(sum(x.Sales) AS DECIMAL(18,2)) AS Total_Sales, count(*) AS Active_Households
        FROM dim_household h JOIN hh_sales x USING (household_key) GROUP BY 1)
SELECT *, {_div('Total_Sales', 'Active_Households')} AS Spend_per_Household FROM a
"""

SALES_BY_CAMPAIGN_TYPE_SQL = with_ctes(sql.DIM_HOUSEHOLD) + _EXPOSED + f"""
, th AS (SELECT DISTINCT k.DESCRIPTION AS CAMPAIGN_TYPE, c.household_key FROM campaign_table c JOIN kept k USING (CAMPAIGN)),
a AS (SELECT th.CAMPAIGN_TYPE, count(*) AS n, CAST(sum(x.Sales) AS DECIMAL(18,2)) AS s
      FROM th JOIN hh_sales x USING (household_key) GROUP BY 1)
SELECT t.CAMPAIGN_TYPE, coalesce(a.n, 0) AS Exposed_Households, a.s AS Sales_Exposed,
       {_div('a.s', 'a.n')} AS Sales_per_Exposed_Household
FROM (SELECT DISTINCT DESCRIPTION AS CAMPAIGN_TYPE FROM kept) t LEFT JOIN a USING (CAMPAIGN_TYPE)
"""

WEEKLY_SALES_BY_EXPOSURE_SQL = "WITH " + _EXPOSED.strip().lstrip(",") + """
SELECT CAST((DAY - 1) // 7 + 1 AS INTEGER) AS Week_No,
       CAST(sum(SALES_VALUE) FILTER (WHERE household_key IN (SELECT household_key FROM exposed)) AS DECIMAL(18,2)) AS Sales_Exposed,
       CAST(sum(SALES_VALUE) FILTER (WHERE household_key NOT IN (SELECT household_key FROM exposed)) AS DECIMAL(18,2)) AS Sales_Unexposed
FROM transaction_data GROUP BY 1
"""

MARKETING_FUNNEL_SQL = with_ctes(sql.DIM_HOUSEHOLD) + """
SELECT 1 AS Stage_Order, 'All households' AS Stage, count(*) AS Households FROM dim_household
UNION ALL SELECT 2, 'Reached', count(*) FILTER (WHERE ReceivedAnyCampaign) FROM dim_household
UNION ALL SELECT 3, 'Redeemed', count(*) FILTER (WHERE RedeemedAnyCoupon) FROM dim_household
"""

CAMPAIGN_METRICS_SQL = with_ctes(sql.DIM_HOUSEHOLD, sql.DIM_CAMPAIGN) + """
, r AS (SELECT CAMPAIGN, count(*) AS n FROM coupon_redempt GROUP BY 1),
s AS (SELECT c.CAMPAIGN, CAST(sum(x.Sales) AS DECIMAL(18,2)) AS s
      FROM (SELECT DISTINCT household_key, CAMPAIGN FROM campaign_table) c JOIN hh_sales x USING (household_key) GROUP BY 1)
SELECT d.CAMPAIGN, d.CAMPAIGN_TYPE, d.START_DAY, d.Duration_Days, coalesce(r.n, 0) AS Coupons_Redeemed, s.s AS Sales_Exposed
FROM dim_campaign d LEFT JOIN r USING (CAMPAIGN) LEFT JOIN s USING (CAMPAIGN) WHERE NOT d.Extends_Past_Observation
"""

KPIS_PROMOTIONS_SQL = with_ctes(sql.DIM_PRODUCT, sql.FACT_CAUSAL_WEEKLY) + """
, rp AS (SELECT PRODUCT_ID FROM dim_product WHERE Has_Real_Category)
SELECT (SELECT count(*) FROM fact_causal_weekly WHERE OnDisplay_AnyStore AND PRODUCT_ID IN (SELECT PRODUCT_ID FROM rp))
         AS Weeks_On_Display,
       (SELECT count(*) FROM fact_causal_weekly WHERE InMailer_AnyStore AND PRODUCT_ID IN (SELECT PRODUCT_ID FROM rp))
         AS Weeks_In_Mailer,
       (SELECT CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) FROM transaction_data WHERE PRODUCT_ID IN (SELECT PRODUCT_ID FROM rp))
         AS Total_Sales
"""

_REAL_PROMO = with_ctes(sql.DIM_PRODUCT, sql.AGG_PROMO_SALES_WEEKLY) + """
, rw AS (SELECT a.*, p.DEPARTMENT, p.COMMODITY_DESC FROM agg_promo_sales_weekly a JOIN dim_product p USING (PRODUCT_ID)
         WHERE p.Has_Real_Category)
"""


def _sales_by_flag_sql(flag: str) -> str:
    return _REAL_PROMO + f"""
, a AS (SELECT {flag}, CAST(sum(Sales) AS DECIMAL(18,2)) AS Sales, sum(Units) AS Units, count(*) AS Product_Weeks
        FROM rw GROUP BY 1)
SELECT *, {_div('Sales', 'Product_Weeks')} AS Sales_per_Product_Week FROM a
"""


SALES_BY_DISPLAY_SQL = _sales_by_flag_sql("OnDisplay_AnyStore")
SALES_BY_MAILER_SQL = _sales_by_flag_sql("InMailer_AnyStore")

DISPLAY_EFFECT_BY_DEPARTMENT_SQL = _REAL_PROMO + """
SELECT DEPARTMENT, CAST(sum(Sales) FILTER (WHERE OnDisplay_AnyStore) AS DECIMAL(18,2)) AS Sales_On_Display,
       CAST(sum(Sales) FILTER (WHERE NOT OnDisplay_AnyStore) AS DECIMAL(18,2)) AS Sales_Off_Display
FROM rw GROUP BY 1
"""

DISPLAY_SHARE_VS_SALES_SQL = _REAL_PROMO + f"""
SELECT COMMODITY_DESC, WEEK_NO, CAST(sum(Sales) AS DECIMAL(18,2)) AS Sales,
       {_div('sum(Stores_OnDisplay)', 'sum(Total_Stores)')} AS Display_Share
FROM rw GROUP BY 1, 2
"""


@model_query
def sliced_measures(
    m: RetailModel,
    measures: tuple[str, ...] = (
        "total_sales", "active_households", "avg_basket_value", "sales_y1", "sales_y2", "yoy_growth_pct",
        "hh_growing", "hh_declining", "sales_exposed_hh", "sales_unexposed_hh", "marketing_lift_pct",
        "coupons_redeemed", "households_redeeming", "redemption_rate", "weeks_on_display", "households_reached",
    ),
    by: tuple[str, ...] = ("HH_Trend",),
    where: dict | None = None,
) -> DataFrame:
    """Named measures evaluated together under groupings and filters (default: by trend cohort)."""
    return measures_op.sliced_measures(m, measures, by, where)


# The default measure slice (by trend cohort), stated directly. Measures whose
# table the household trend does not reach, or whose own filter replaces it,
# repeat their total on every row; redemptions and campaign receipts of
# households that never bought fall under a null trend.
SLICED_MEASURES_SQL = with_ctes(sql.DIM_HOUSEHOLD, sql.FACT_CAUSAL_WEEKLY) + f"""
, ex AS (SELECT DISTINCT household_key FROM campaign_table),
lines AS (SELECT f.*, h.HH_Trend FROM transaction_data f JOIN dim_household h USING (household_key)),
t AS (SELECT HH_Trend, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS total_sales,
             count(DISTINCT household_key) AS active_households, count(DISTINCT BASKET_ID) AS total_baskets
      FROM lines GROUP BY HH_Trend),
y1 AS (SELECT HH_Trend, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS sales_y1 FROM lines WHERE DAY BETWEEN 1 AND 365 GROUP BY HH_Trend),
y2 AS (SELECT HH_Trend, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS sales_y2 FROM lines WHERE DAY BETWEEN 366 AND 711 GROUP BY HH_Trend),
se AS (SELECT HH_Trend, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS sales_exposed_hh FROM lines
       WHERE household_key IN (SELECT household_key FROM ex) GROUP BY HH_Trend),
su AS (SELECT HH_Trend, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS sales_unexposed_hh FROM lines
       WHERE household_key NOT IN (SELECT household_key FROM ex) GROUP BY HH_Trend),
he AS (SELECT HH_Trend, count(*) AS exposed_households FROM dim_household WHERE ReceivedAnyCampaign GROUP BY HH_Trend),
hu AS (SELECT HH_Trend, count(*) AS unexposed_households FROM dim_household WHERE NOT ReceivedAnyCampaign GROUP BY HH_Trend),
rd AS (SELECT h.HH_Trend, count(*) AS coupons_redeemed, count(DISTINCT r.household_key) AS households_redeeming
       FROM coupon_redempt r LEFT JOIN dim_household h USING (household_key) GROUP BY h.HH_Trend),
rc AS (SELECT h.HH_Trend, count(DISTINCT c.household_key) AS households_reached
       FROM campaign_table c LEFT JOIN dim_household h USING (household_key) GROUP BY h.HH_Trend),
k AS (SELECT HH_Trend FROM t UNION SELECT HH_Trend FROM y1 UNION SELECT HH_Trend FROM y2 UNION SELECT HH_Trend FROM se
      UNION SELECT HH_Trend FROM su UNION SELECT HH_Trend FROM he UNION SELECT HH_Trend FROM hu
      UNION SELECT HH_Trend FROM rd UNION SELECT HH_Trend FROM rc)
SELECT k.HH_Trend, t.total_sales, t.active_households, {_div('t.total_sales', 't.total_baskets')} AS avg_basket_value,
       y1.sales_y1, y2.sales_y2, {_div('coalesce(y2.sales_y2, 0) - y1.sales_y1', 'y1.sales_y1')} AS yoy_growth_pct,
       (SELECT count(*) FROM dim_household WHERE HH_Trend = 'Growing') AS hh_growing,
       (SELECT count(*) FROM dim_household WHERE HH_Trend = 'Declining') AS hh_declining,
       se.sales_exposed_hh, su.sales_unexposed_hh,
       ({_div('se.sales_exposed_hh', 'he.exposed_households')} - {_div('su.sales_unexposed_hh', 'hu.unexposed_households')})
         / nullif({_div('su.sales_unexposed_hh', 'hu.unexposed_households')}, 0) AS marketing_lift_pct,
       rd.coupons_redeemed, rd.households_redeeming,
       {_div('rd.households_redeeming', 'he.exposed_households')} AS redemption_rate,
       (SELECT count(*) FROM fact_causal_weekly WHERE OnDisplay_AnyStore) AS weeks_on_display,
       rc.households_reached
FROM k LEFT JOIN t ON t.HH_Trend IS NOT DISTINCT FROM k.HH_Trend
LEFT JOIN y1 ON y1.HH_Trend IS NOT DISTINCT FROM k.HH_Trend
LEFT JOIN y2 ON y2.HH_Trend IS NOT DISTINCT FROM k.HH_Trend
LEFT JOIN se ON se.HH_Trend IS NOT DISTINCT FROM k.HH_Trend
LEFT JOIN su ON su.HH_Trend IS NOT DISTINCT FROM k.HH_Trend
LEFT JOIN he ON he.HH_Trend IS NOT DISTINCT FROM k.HH_Trend
LEFT JOIN hu ON hu.HH_Trend IS NOT DISTINCT FROM k.HH_Trend
LEFT JOIN rd ON rd.HH_Trend IS NOT DISTINCT FROM k.HH_Trend
LEFT JOIN rc ON rc.HH_Trend IS NOT DISTINCT FROM k.HH_Trend
"""
