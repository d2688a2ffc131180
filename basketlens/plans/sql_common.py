"""Shared DuckDB SQL fragments for the check queries.

The check queries restate what each job returns in plain SQL over the
raw input tables (registered as views under their input names). They are
the independent side of the tests: the Spark jobs are checked against them.
The fragments below are common table expressions the queries build on.
"""

from __future__ import annotations

# Line items with absolute discounts, gross sales, total discount and hour.
FACT_TRANSACTIONS = """
fact_transactions AS (
  SELECT household_key, BASKET_ID, DAY, PRODUCT_ID, QUANTITY, SALES_VALUE, STORE_ID,
         abs(RETAIL_DISC) AS RETAIL_DISC, TRANS_TIME, WEEK_NO, abs(COUPON_DISC) AS COUPON_DISC,
         abs(COUPON_MATCH_DISC) AS COUPON_MATCH_DISC,
         CAST(SALES_VALUE + abs(RETAIL_DISC) + abs(COUPON_DISC) + abs(COUPON_MATCH_DISC) AS DECIMAL(18,2)) AS GROSS_SALES,
         CAST(abs(RETAIL_DISC) + abs(COUPON_DISC) + abs(COUPON_MATCH_DISC) AS DECIMAL(18,2)) AS TOTAL_DISC,
         CAST(TRANS_TIME // 100 AS INTEGER) AS TRANS_HOUR
  FROM transaction_data
)"""

# Cleaned products: null texts filled, size stripped of any white space, flags.
DIM_PRODUCT = r"""
dim_product AS (
  SELECT PRODUCT_ID, MANUFACTURER,
         coalesce(DEPARTMENT, '(unknown)') AS DEPARTMENT,
         coalesce(BRAND, '(unknown)') AS BRAND,
         coalesce(COMMODITY_DESC, '(unknown)') AS COMMODITY_DESC,
         coalesce(SUB_COMMODITY_DESC, '(unknown)') AS SUB_COMMODITY_DESC,
         regexp_replace(coalesce(CURR_SIZE_OF_PRODUCT, ''),
                        '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')
           AS CURR_SIZE_OF_PRODUCT,
         NOT (upper(coalesce(COMMODITY_DESC, '(unknown)')) LIKE '%NO COMMODITY%'
              OR upper(coalesce(SUB_COMMODITY_DESC, '(unknown)')) LIKE '%NO SUBCOMMODITY%') AS Has_Real_Category,
         coalesce(BRAND, '(unknown)') = 'Private' AS Is_Private_Brand
  FROM product
)"""

# Yearly spend and trend label per purchasing household.
HOUSEHOLD_TREND = """
hh_years AS (
  SELECT household_key,
         CAST(coalesce(sum(CASE WHEN DAY BETWEEN 1 AND 365 THEN SALES_VALUE END), 0) AS DECIMAL(18,2)) AS Spend_Y1,
         CAST(coalesce(sum(CASE WHEN DAY BETWEEN 366 AND 730 THEN SALES_VALUE END), 0) AS DECIMAL(18,2)) AS Spend_Y2
  FROM transaction_data GROUP BY household_key
),
household_trend AS (
  SELECT household_key, Spend_Y1, Spend_Y2,
         CASE WHEN Spend_Y1 = 0 AND Spend_Y2 = 0 THEN 'Inactive'
              WHEN Spend_Y1 = 0 THEN 'New'
              WHEN Spend_Y2 = 0 THEN 'Lost'
              WHEN Spend_Y1 > 0 AND Spend_Y2 - Spend_Y1 > 0.05 * Spend_Y1 THEN 'Growing'
              WHEN Spend_Y1 > 0 AND Spend_Y2 - Spend_Y1 < -0.05 * Spend_Y1 THEN 'Declining'
              ELSE 'Flat' END AS HH_Trend
  FROM hh_years
)"""

# The full household dimension.
DIM_HOUSEHOLD = HOUSEHOLD_TREND + """,
demo_pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY household_key ORDER BY
      AGE_DESC ASC NULLS LAST, MARITAL_STATUS_CODE ASC NULLS LAST, INCOME_DESC ASC NULLS LAST,
      HOMEOWNER_DESC ASC NULLS LAST, HH_COMP_DESC ASC NULLS LAST, HOUSEHOLD_SIZE_DESC ASC NULLS LAST,
      KID_CATEGORY_DESC ASC NULLS LAST) AS rn
    FROM hh_demographic) WHERE rn = 1
),
hh_activity AS (
  SELECT household_key, count(DISTINCT BASKET_ID) AS Basket_Count, min(DAY) AS First_Day, max(DAY) AS Last_Day
  FROM transaction_data GROUP BY household_key
),
hh_campaigns AS (SELECT household_key, count(*) AS n FROM campaign_table GROUP BY household_key),
hh_redemptions AS (SELECT household_key, count(*) AS n FROM coupon_redempt GROUP BY household_key),
dim_household AS (
  SELECT t.household_key,
         coalesce(d.AGE_DESC, '(not surveyed)') AS AGE_DESC,
         coalesce(d.MARITAL_STATUS_CODE, '(not surveyed)') AS MARITAL_STATUS_CODE,
         coalesce(d.INCOME_DESC, '(not surveyed)') AS INCOME_DESC,
         coalesce(d.HOMEOWNER_DESC, '(not surveyed)') AS HOMEOWNER_DESC,
         coalesce(d.HH_COMP_DESC, '(not surveyed)') AS HH_COMP_DESC,
         coalesce(d.HOUSEHOLD_SIZE_DESC, '(not surveyed)') AS HOUSEHOLD_SIZE_DESC,
         coalesce(d.KID_CATEGORY_DESC, '(not surveyed)') AS KID_CATEGORY_DESC,
         coalesce(d.AGE_DESC IS NOT NULL, false) AS HasDemographics,
         coalesce(c.n, 0) > 0 AS ReceivedAnyCampaign,
         coalesce(c.n, 0) AS Campaign_Count,
         coalesce(r.n, 0) > 0 AS RedeemedAnyCoupon,
         coalesce(r.n, 0) AS Redemption_Count,
         t.Spend_Y1, t.Spend_Y2,
         CAST(t.Spend_Y1 + t.Spend_Y2 AS DECIMAL(18,2)) AS Spend_Total,
         CAST(t.Spend_Y2 - t.Spend_Y1 AS DECIMAL(18,2)) AS Spend_Delta,
         CASE WHEN t.Spend_Y1 > 0 THEN CAST(t.Spend_Y2 - t.Spend_Y1 AS DOUBLE) / CAST(t.Spend_Y1 AS DOUBLE) END
           AS Spend_Delta_Pct,
         t.HH_Trend,
         a.Basket_Count,
         CAST(t.Spend_Y1 + t.Spend_Y2 AS DOUBLE) / CAST(a.Basket_Count AS DOUBLE) AS Avg_Basket_Value,
         a.First_Day, a.Last_Day, a.Last_Day - a.First_Day + 1 AS Active_Days
  FROM household_trend t
  JOIN hh_activity a USING (household_key)
  LEFT JOIN demo_pick d USING (household_key)
  LEFT JOIN hh_campaigns c USING (household_key)
  LEFT JOIN hh_redemptions r USING (household_key)
),
surveyed AS (SELECT * FROM dim_household WHERE HasDemographics),
hh_sales AS (
  SELECT household_key, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Sales FROM transaction_data GROUP BY household_key
)"""

# Campaign calendar with derived columns.
DIM_CAMPAIGN = """
dim_campaign AS (
  SELECT CAMPAIGN, DESCRIPTION AS CAMPAIGN_TYPE, START_DAY, END_DAY, END_DAY - START_DAY AS Duration_Days,
         CAST((START_DAY - 1) // 7 + 1 AS INTEGER) AS Start_Week, CAST((END_DAY - 1) // 7 + 1 AS INTEGER) AS End_Week,
         END_DAY > 711 AS Extends_Past_Observation
  FROM campaign_desc
)"""

# Weekly promotion state per product.
FACT_CAUSAL_WEEKLY = """
fact_causal_weekly AS (
  SELECT PRODUCT_ID, WEEK_NO,
         bool_or(coalesce(display, '') <> '0') AS OnDisplay_AnyStore,
         bool_or(coalesce(mailer, '') <> '0') AS InMailer_AnyStore,
         count(*) FILTER (WHERE coalesce(display, '') <> '0') AS Stores_OnDisplay,
         count(*) FILTER (WHERE coalesce(mailer, '') <> '0') AS Stores_InMailer,
         count(DISTINCT STORE_ID) AS Total_Stores,
         (count(*) FILTER (WHERE coalesce(display, '') <> '0'))::DOUBLE / count(DISTINCT STORE_ID) AS DisplayShare,
         (count(*) FILTER (WHERE coalesce(mailer, '') <> '0'))::DOUBLE / count(DISTINCT STORE_ID) AS MailerShare
  FROM causal_data GROUP BY PRODUCT_ID, WEEK_NO
)"""

# Sales per product and source week with promotion state.
AGG_PROMO_SALES_WEEKLY = FACT_CAUSAL_WEEKLY + """,
agg_promo_sales_weekly AS (
  SELECT s.PRODUCT_ID, s.WEEK_NO, s.Sales, s.Units, s.Baskets,
         coalesce(c.OnDisplay_AnyStore, false) AS OnDisplay_AnyStore,
         coalesce(c.InMailer_AnyStore, false) AS InMailer_AnyStore,
         coalesce(c.Stores_OnDisplay, 0) AS Stores_OnDisplay,
         coalesce(c.Stores_InMailer, 0) AS Stores_InMailer,
         coalesce(c.Total_Stores, 0) AS Total_Stores,
         coalesce(c.DisplayShare, 0.0) AS DisplayShare,
         coalesce(c.MailerShare, 0.0) AS MailerShare
  FROM (SELECT PRODUCT_ID, WEEK_NO, CAST(sum(SALES_VALUE) AS DECIMAL(18,2)) AS Sales, sum(QUANTITY) AS Units,
               count(DISTINCT BASKET_ID) AS Baskets
        FROM transaction_data GROUP BY PRODUCT_ID, WEEK_NO) s
  LEFT JOIN fact_causal_weekly c USING (PRODUCT_ID, WEEK_NO)
)"""

# Commodity cohort table (real categories only).
AGG_COMMODITY_COHORT_YOY = HOUSEHOLD_TREND + "," + DIM_PRODUCT + """,
agg_commodity_cohort_yoy AS (
  SELECT p.COMMODITY_DESC, p.DEPARTMENT, h.HH_Trend,
         count(DISTINCT CASE WHEN t.DAY BETWEEN 1 AND 365 THEN t.household_key END) AS Households_Y1,
         count(DISTINCT CASE WHEN t.DAY BETWEEN 366 AND 730 THEN t.household_key END) AS Households_Y2,
         CAST(coalesce(sum(CASE WHEN t.DAY BETWEEN 1 AND 365 THEN t.SALES_VALUE END), 0) AS DECIMAL(18,2)) AS Sales_Y1,
         CAST(coalesce(sum(CASE WHEN t.DAY BETWEEN 366 AND 730 THEN t.SALES_VALUE END), 0) AS DECIMAL(18,2)) AS Sales_Y2,
         coalesce(sum(CASE WHEN t.DAY BETWEEN 1 AND 365 THEN t.QUANTITY END), 0) AS Units_Y1,
         coalesce(sum(CASE WHEN t.DAY BETWEEN 366 AND 730 THEN t.QUANTITY END), 0) AS Units_Y2
  FROM transaction_data t
  JOIN dim_product p ON p.PRODUCT_ID = t.PRODUCT_ID AND p.Has_Real_Category
  JOIN household_trend h ON h.household_key = t.household_key
  GROUP BY p.COMMODITY_DESC, p.DEPARTMENT, h.HH_Trend
)"""


def with_ctes(*fragments: str) -> str:
    """``WITH`` followed by the given fragments, comma separated."""
    return "WITH " + ",".join(f.strip("\n") for f in fragments) + "\n"

# The calendar: day 1 to the later of day 711 and the last sold day.
DIM_DATE = """
dim_date AS (
  SELECT CAST(d AS INTEGER) AS Day_Idx, CAST((d - 1) // 7 + 1 AS INTEGER) AS Week_No,
         CAST((d - 1) // 365 + 1 AS INTEGER) AS Year_Idx, CAST((d - 1) // 182 + 1 AS INTEGER) AS Half_Idx,
         CAST((d - 1) // 91 + 1 AS INTEGER) AS Quarter_Idx, CAST((d - 1) // 30 + 1 AS INTEGER) AS Month_Idx,
         CAST((d - 1) % 7 + 1 AS INTEGER) AS DayOfWeek, CAST(DATE '2020-01-01' + CAST(d - 1 AS INTEGER) AS DATE) AS AnchorDate,
         strftime(DATE '2020-01-01' + CAST(d - 1 AS INTEGER), '%Y-%m') AS YearMonth,
         'Y' || CAST((d - 1) // 365 + 1 AS VARCHAR) AS YearLabel,
         'W' || lpad(CAST((d - 1) // 7 + 1 AS VARCHAR), 3, '0') AS WeekLabel
  FROM (SELECT unnest(range(1, greatest(711, (SELECT max(DAY) FROM transaction_data)) + 1)) AS d)
)"""

DIM_COUPON = """
dim_coupon AS (
  WITH ids AS (SELECT COUPON_UPC FROM coupon UNION SELECT COUPON_UPC FROM coupon_redempt),
  m AS (SELECT COUPON_UPC, min(CAMPAIGN) AS c, count(DISTINCT PRODUCT_ID) AS p FROM coupon GROUP BY COUPON_UPC),
  r AS (SELECT COUPON_UPC, min(CAMPAIGN) AS c, count(*) AS n FROM coupon_redempt GROUP BY COUPON_UPC)
  SELECT ids.COUPON_UPC, coalesce(m.c, r.c) AS CAMPAIGN, coalesce(m.p, 0) AS Eligible_Product_Count,
         coalesce(r.n, 0) AS Redemption_Count, coalesce(r.n, 0) > 0 AS Was_Redeemed
  FROM ids LEFT JOIN m USING (COUPON_UPC) LEFT JOIN r USING (COUPON_UPC)
)"""

DIM_STORE = """
dim_store AS (SELECT STORE_ID FROM transaction_data UNION SELECT STORE_ID FROM causal_data)"""

BRIDGE_COUPON_PRODUCT = """
bridge_coupon_product AS (SELECT DISTINCT COUPON_UPC, PRODUCT_ID, CAMPAIGN FROM coupon)"""

FACT_CAMPAIGN_RECEIVED = """
fact_campaign_received AS (SELECT DISTINCT household_key, CAMPAIGN FROM campaign_table)"""

FACT_COUPON_REDEMPTION = """
fact_coupon_redemption AS (SELECT household_key, DAY, COUPON_UPC, CAMPAIGN FROM coupon_redempt)"""

# Every model table, for checks over the whole model.
ALL_MODEL_TABLES = (
    DIM_DATE, DIM_PRODUCT, DIM_CAMPAIGN, BRIDGE_COUPON_PRODUCT, DIM_COUPON, FACT_TRANSACTIONS, DIM_STORE,
    FACT_CAMPAIGN_RECEIVED, FACT_COUPON_REDEMPTION, FACT_CAUSAL_WEEKLY, DIM_HOUSEHOLD,
)

# Columns of each model table, in output order.
MODEL_COLUMNS = {
    "dim_date": ("Day_Idx", "Week_No", "Year_Idx", "Half_Idx", "Quarter_Idx", "Month_Idx", "DayOfWeek", "AnchorDate",
                 "YearMonth", "YearLabel", "WeekLabel"),
    "dim_product": ("PRODUCT_ID", "MANUFACTURER", "DEPARTMENT", "BRAND", "COMMODITY_DESC", "SUB_COMMODITY_DESC",
                    "CURR_SIZE_OF_PRODUCT", "Has_Real_Category", "Is_Private_Brand"),
    "dim_campaign": ("CAMPAIGN", "CAMPAIGN_TYPE", "START_DAY", "END_DAY", "Duration_Days", "Start_Week", "End_Week",
                     "Extends_Past_Observation"),
    "bridge_coupon_product": ("COUPON_UPC", "PRODUCT_ID", "CAMPAIGN"),
    "dim_coupon": ("COUPON_UPC", "CAMPAIGN", "Eligible_Product_Count", "Redemption_Count", "Was_Redeemed"),
    "fact_transactions": ("household_key", "BASKET_ID", "DAY", "PRODUCT_ID", "QUANTITY", "SALES_VALUE", "STORE_ID",
                          "RETAIL_DISC", "TRANS_TIME", "WEEK_NO", "COUPON_DISC", "COUPON_MATCH_DISC", "GROSS_SALES",
                          "TOTAL_DISC", "TRANS_HOUR"),
    "dim_store": ("STORE_ID",),
    "fact_campaign_received": ("household_key", "CAMPAIGN"),
    "fact_coupon_redemption": ("household_key", "DAY", "COUPON_UPC", "CAMPAIGN"),
    "fact_causal_weekly": ("PRODUCT_ID", "WEEK_NO", "OnDisplay_AnyStore", "InMailer_AnyStore", "Stores_OnDisplay",
                           "Stores_InMailer", "Total_Stores", "DisplayShare", "MailerShare"),
    "dim_household": ("household_key", "AGE_DESC", "MARITAL_STATUS_CODE", "INCOME_DESC", "HOMEOWNER_DESC",
                      "HH_COMP_DESC", "HOUSEHOLD_SIZE_DESC", "KID_CATEGORY_DESC", "HasDemographics",
                      "ReceivedAnyCampaign", "Campaign_Count", "RedeemedAnyCoupon", "Redemption_Count", "Spend_Y1",
                      "Spend_Y2", "Spend_Total", "Spend_Delta", "Spend_Delta_Pct", "HH_Trend", "Basket_Count",
                      "Avg_Basket_Value", "First_Day", "Last_Day", "Active_Days"),
}
