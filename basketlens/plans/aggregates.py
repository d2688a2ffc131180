"""The analytical aggregates and the spend-over-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlens.operators import spend
from basketlens.plans import sql_common as sql
from basketlens.plans.sql_common import with_ctes
from basketlens.plans.base import model_query
from basketlens.plans.model import RetailModel


@model_query
def household_cumulative_spend(m: RetailModel) -> DataFrame:
    """Daily net spend per household and its running total through each purchase day."""
    return spend.cumulative_spend(m.household_daily)


@model_query
def household_spend_asof(m: RetailModel) -> DataFrame:
    """Each redeeming household's cumulative spend up to and including each redemption day."""
    probes = m.fact_coupon_redemption.select("household_key", "DAY").distinct()
    return spend.spend_asof(m.household_daily, probes)


@model_query
def agg_commodity_cohort_yoy(m: RetailModel) -> DataFrame:
    """Per commodity, department and trend cohort: yearly sales, units and households."""
    return m.agg_commodity_cohort_yoy


@model_query
def agg_dept_yoy_by_cohort(m: RetailModel) -> DataFrame:
    """Per department and trend cohort: yearly sales and their change."""
    return m.agg_dept_yoy_by_cohort


@model_query
def agg_household_campaign_lift(m: RetailModel) -> DataFrame:
    """Every purchasing household x every campaign: exposure and 28-day pre/post spend."""
    return m.agg_household_campaign_lift


@model_query
def agg_promo_sales_weekly(m: RetailModel) -> DataFrame:
    """Sales per product and source week with the week's display and mailer state."""
    return m.agg_promo_sales_weekly


# Check SQL (DuckDB over the raw inputs).

HOUSEHOLD_CUMULATIVE_SPEND_SQL = """
WITH d AS (SELECT household_key, DAY, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Daily_Spend
           FROM transaction_data GROUP BY household_key, DAY)
SELECT household_key, DAY, Daily_Spend,
       CAST(sum(Daily_Spend) OVER (PARTITION BY household_key ORDER BY DAY) AS DECIMAL(18,2)) AS Cum_Spend
FROM d
"""

HOUSEHOLD_SPEND_ASOF_SQL = """
WITH p AS (SELECT DISTINCT household_key, DAY FROM coupon_redempt)
SELECT p.household_key, p.DAY,
       CAST(coalesce((SELECT sum(t.SALES_VALUE) FROM transaction_data t
                      WHERE t.household_key = p.household_key AND t.DAY <= p.DAY), 0) AS DECIMAL(18,2)) AS Cum_Spend
FROM p
"""

AGG_COMMODITY_COHORT_YOY_SQL = with_ctes(sql.AGG_COMMODITY_COHORT_YOY) + """
SELECT *, CAST(Sales_Y2 - Sales_Y1 AS DECIMAL(18,2)) AS Sales_Delta,
       CASE WHEN Sales_Y1 > 0 THEN CAST(Sales_Y2 - Sales_Y1 AS DOUBLE) / CAST(Sales_Y1 AS DOUBLE) END AS Sales_Delta_Pct
FROM agg_commodity_cohort_yoy
"""

AGG_DEPT_YOY_BY_COHORT_SQL = with_ctes(sql.HOUSEHOLD_TREND, sql.DIM_PRODUCT) + """
, a AS (
  SELECT p.DEPARTMENT, h.HH_Trend,
         CAST(coalesce(sum(CASE WHEN t.DAY BETWEEN 1 AND 365 THEN t.SALES_VALUE END), 0) AS DECIMAL(18,2)) AS Sales_Y1,
         CAST(coalesce(sum(CASE WHEN t.DAY BETWEEN 366 AND 730 THEN t.SALES_VALUE END), 0) AS DECIMAL(18,2)) AS Sales_Y2
  FROM transaction_data t JOIN dim_product p USING (PRODUCT_ID) JOIN household_trend h USING (household_key)
  GROUP BY p.DEPARTMENT, h.HH_Trend)
SELECT *, CAST(Sales_Y2 - Sales_Y1 AS DECIMAL(18,2)) AS Sales_Delta,
       CASE WHEN Sales_Y1 > 0 THEN CAST(Sales_Y2 - Sales_Y1 AS DOUBLE) / CAST(Sales_Y1 AS DOUBLE) END AS Sales_Delta_Pct
FROM a
"""

AGG_HOUSEHOLD_CAMPAIGN_LIFT_SQL = """
WITH h AS (SELECT DISTINCT household_key FROM transaction_data),
g AS (SELECT h.household_key, c.CAMPAIGN, c.DESCRIPTION AS CAMPAIGN_TYPE, c.START_DAY AS s, c.END_DAY AS e
      FROM h CROSS JOIN campaign_desc c),
x AS (SELECT DISTINCT household_key, CAMPAIGN FROM campaign_table),
sp AS (
  SELECT g.household_key, g.CAMPAIGN,
         CAST(coalesce(sum(CASE WHEN t.DAY BETWEEN greatest(1, g.s - 28) AND g.s - 1 THEN t.SALES_VALUE END), 0)
              AS DECIMAL(18,2)) AS Pre_Spend,
         CAST(coalesce(sum(CASE WHEN t.DAY BETWEEN g.s AND least(711, g.s + 27) THEN t.SALES_VALUE END), 0)
              AS DECIMAL(18,2)) AS Post_Spend
  FROM g LEFT JOIN transaction_data t ON t.household_key = g.household_key
       AND t.DAY BETWEEN greatest(1, g.s - 28) AND least(711, g.s + 27)
  GROUP BY g.household_key, g.CAMPAIGN)
SELECT g.household_key, g.CAMPAIGN, g.CAMPAIGN_TYPE, x.CAMPAIGN IS NOT NULL AS Exposed,
       sp.Pre_Spend, sp.Post_Spend, CAST(sp.Post_Spend - sp.Pre_Spend AS DECIMAL(18,2)) AS Spend_Delta,
       g.s + 27 <= 711 AS Has_Complete_Post_Window, g.e > 711 AS Extends_Past_Observation
FROM g JOIN sp USING (household_key, CAMPAIGN)
LEFT JOIN x USING (household_key, CAMPAIGN)
"""

AGG_PROMO_SALES_WEEKLY_SQL = with_ctes(sql.AGG_PROMO_SALES_WEEKLY) + "SELECT * FROM agg_promo_sales_weekly"
