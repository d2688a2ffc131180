"""Each model table on its own, as a job over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlens.operators import facts
from basketlens.plans import sql_common as sql
from basketlens.plans.sql_common import with_ctes
from basketlens.plans.base import model_query
from basketlens.plans.model import RetailModel


@model_query
def dim_date(m: RetailModel) -> DataFrame:
    """The synthetic calendar over the observation period."""
    return m.dim_date


@model_query
def dim_product(m: RetailModel) -> DataFrame:
    """Cleaned product dimension with placeholder-category and private-brand flags."""
    return m.dim_product


@model_query
def dim_campaign(m: RetailModel) -> DataFrame:
    """Campaign dimension with type, duration, weeks and overrun flag, by start day."""
    return m.dim_campaign.orderBy("START_DAY", "CAMPAIGN")


@model_query
def bridge_coupon_product(m: RetailModel) -> DataFrame:
    """Distinct coupon, product and campaign triples."""
    return m.bridge_coupon_product


@model_query
def dim_coupon(m: RetailModel) -> DataFrame:
    """Every coupon of the master or the redemptions with campaign and counts."""
    return m.dim_coupon


@model_query
def fact_transactions(m: RetailModel) -> DataFrame:
    """Line-item fact with positive discounts, gross sales and hour of day."""
    return m.fact_transactions


@model_query
def dim_store(m: RetailModel) -> DataFrame:
    """Every store seen in sales or promotions, ascending."""
    return m.dim_store.orderBy("STORE_ID")


@model_query
def fact_campaign_received(m: RetailModel) -> DataFrame:
    """Distinct household and campaign pairs."""
    return m.fact_campaign_received


@model_query
def fact_coupon_redemption(m: RetailModel) -> DataFrame:
    """Redemption events, repeats included."""
    return m.fact_coupon_redemption


@model_query
def fact_causal_weekly(m: RetailModel) -> DataFrame:
    """Display and mailer state per product and week."""
    return m.fact_causal_weekly


@model_query
def dim_household(m: RetailModel) -> DataFrame:
    """One row per purchasing household with demographics, activity, spend and trend."""
    return m.dim_household


@model_query
def promotion_regrain(m: RetailModel) -> DataFrame:
    """Promotion flags per product, store and week, with an any-promotion flag."""
    return facts.build_promotion_regrain(m.causal_data)


# Check SQL (DuckDB over the raw inputs) stating what each table holds.

DIM_DATE_SQL = with_ctes(sql.DIM_DATE) + "SELECT * FROM dim_date"

DIM_PRODUCT_SQL = with_ctes(sql.DIM_PRODUCT) + "SELECT * FROM dim_product"

DIM_CAMPAIGN_SQL = with_ctes(sql.DIM_CAMPAIGN) + "SELECT * FROM dim_campaign"

BRIDGE_COUPON_PRODUCT_SQL = "SELECT DISTINCT COUPON_UPC, PRODUCT_ID, CAMPAIGN FROM coupon"

DIM_COUPON_SQL = """
WITH ids AS (SELECT COUPON_UPC FROM coupon UNION SELECT COUPON_UPC FROM coupon_redempt),
m AS (SELECT COUPON_UPC, min(CAMPAIGN) AS c, count(DISTINCT PRODUCT_ID) AS p FROM coupon GROUP BY COUPON_UPC),
r AS (SELECT COUPON_UPC, min(CAMPAIGN) AS c, count(*) AS n FROM coupon_redempt GROUP BY COUPON_UPC)
SELECT ids.COUPON_UPC, coalesce(m.c, r.c) AS CAMPAIGN, coalesce(m.p, 0) AS Eligible_Product_Count,
       coalesce(r.n, 0) AS Redemption_Count, coalesce(r.n, 0) > 0 AS Was_Redeemed
FROM ids LEFT JOIN m USING (COUPON_UPC) LEFT JOIN r USING (COUPON_UPC)
"""

FACT_TRANSACTIONS_SQL = with_ctes(sql.FACT_TRANSACTIONS) + "SELECT * FROM fact_transactions"

DIM_STORE_SQL = "SELECT STORE_ID FROM transaction_data UNION SELECT STORE_ID FROM causal_data"

FACT_CAMPAIGN_RECEIVED_SQL = "SELECT DISTINCT household_key, CAMPAIGN FROM campaign_table"

FACT_COUPON_REDEMPTION_SQL = "SELECT household_key, DAY, COUPON_UPC, CAMPAIGN FROM coupon_redempt"

FACT_CAUSAL_WEEKLY_SQL = with_ctes(sql.FACT_CAUSAL_WEEKLY) + "SELECT * FROM fact_causal_weekly"

DIM_HOUSEHOLD_SQL = with_ctes(sql.DIM_HOUSEHOLD) + "SELECT * FROM dim_household"

PROMOTION_REGRAIN_SQL = """
SELECT PRODUCT_ID, STORE_ID, WEEK_NO,
       bool_or(coalesce(display, '') <> '0') AS OnDisplay,
       bool_or(coalesce(mailer, '') <> '0') AS InMailer,
       bool_or(coalesce(display, '') <> '0' OR coalesce(mailer, '') <> '0') AS Any_Promotion,
       count(*) AS Raw_Rows
FROM causal_data GROUP BY PRODUCT_ID, STORE_ID, WEEK_NO
"""
