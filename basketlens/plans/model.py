"""The dimensional model of one dataset as a bundle of lazy DataFrames.

``RetailModel`` reads the raw inputs of a dataset folder and exposes every
model table as an attribute built on first use. Attributes are plain lazy
DataFrames, so a query that uses the same table twice gets one scan and one
exchange through Spark's exchange reuse. ``StoredModel`` exposes the same
tables from a published build instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.expressions import money_sum
from basketlens.operators import cohorts, dimensions, facts, households, promotions, spend
from basketlens.sources.readers import read_input
from basketlens.sources.sinks import new_run_id, published_paths, read_model_table, table_path, write_tables

MODEL_TABLES = (
    "dim_date",
    "dim_product",
    "dim_campaign",
    "bridge_coupon_product",
    "dim_coupon",
    "fact_transactions",
    "dim_store",
    "fact_campaign_received",
    "fact_coupon_redemption",
    "fact_causal_weekly",
    "dim_household",
)

AGGREGATE_TABLES = (
    "agg_commodity_cohort_yoy",
    "agg_dept_yoy_by_cohort",
    "agg_household_campaign_lift",
    "agg_promo_sales_weekly",
)


class RetailModel:
    """Raw inputs and model tables of one dataset folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, inputs: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._inputs = dict(inputs or {})

    def input(self, name: str) -> DataFrame:
        if name not in self._inputs:
            if self.root is None:
                raise KeyError(f"input {name} was not given and no dataset folder is set")
            self._inputs[name] = read_input(self.spark, self.root, name)
        return self._inputs[name]

    # Raw inputs.
    @property
    def transaction_data(self) -> DataFrame:
        return self.input("transaction_data")

    @property
    def product(self) -> DataFrame:
        return self.input("product")

    @property
    def hh_demographic(self) -> DataFrame:
        return self.input("hh_demographic")

    @property
    def campaign_desc(self) -> DataFrame:
        return self.input("campaign_desc")

    @property
    def campaign_table(self) -> DataFrame:
        return self.input("campaign_table")

    @property
    def coupon(self) -> DataFrame:
        return self.input("coupon")

    @property
    def coupon_redempt(self) -> DataFrame:
        return self.input("coupon_redempt")

    @property
    def causal_data(self) -> DataFrame:
        return self.input("causal_data")

    @property
    def model_specs(self) -> DataFrame:
        return self.input("model_specs")

    # Model tables.
    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.build_dim_date(self.transaction_data)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.build_dim_product(self.product)

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return dimensions.build_dim_campaign(self.campaign_desc)

    @cached_property
    def bridge_coupon_product(self) -> DataFrame:
        return dimensions.build_bridge_coupon_product(self.coupon)

    @cached_property
    def dim_coupon(self) -> DataFrame:
        return dimensions.build_dim_coupon(self.coupon, self.coupon_redempt)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return facts.build_fact_transactions(self.transaction_data)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dimensions.build_dim_store(self.transaction_data, self.causal_data)

    @cached_property
    def fact_campaign_received(self) -> DataFrame:
        return facts.build_fact_campaign_received(self.campaign_table)

    @cached_property
    def fact_coupon_redemption(self) -> DataFrame:
        return facts.build_fact_coupon_redemption(self.coupon_redempt)

    @cached_property
    def fact_causal_weekly(self) -> DataFrame:
        return facts.build_fact_causal_weekly(self.causal_data)

    @cached_property
    def dim_household(self) -> DataFrame:
        return households.build_dim_household(
            self.household_baskets, self.hh_demographic, self.campaign_table, self.coupon_redempt
        )

    @cached_property
    def household_trend(self) -> DataFrame:
        """Yearly spend and trend per purchasing household, from the line items alone."""
        return households.build_household_trend(self.fact_transactions)

    # Shared intermediate results and the analytical aggregates.
    @cached_property
    def household_baskets(self) -> DataFrame:
        """Sales, yearly sales, lines and days per (household, basket)."""
        return households.household_baskets(self.fact_transactions)

    @cached_property
    def household_totals(self) -> DataFrame:
        """Net sales of all lines per purchasing household."""
        return households.household_totals(self.household_baskets)

    @cached_property
    def product_sales(self) -> DataFrame:
        """Sales, yearly sales and units per product."""
        return cohorts.product_sales(self.fact_transactions)

    @cached_property
    def surveyed(self) -> DataFrame:
        """Purchasing households whose chosen survey row has an age answer."""
        return self.dim_household.filter("HasDemographics")

    @cached_property
    def survey(self) -> DataFrame:
        """Surveyed households, buyers or not: for joins with sales, which need no second pass over the lines."""
        return households.surveyed_households(self.hh_demographic)

    @cached_property
    def kept_campaigns(self) -> DataFrame:
        """Campaigns that end within the observation period."""
        return self.dim_campaign.filter(~F.col("Extends_Past_Observation"))

    @cached_property
    def household_daily(self) -> DataFrame:
        """Net spend per (household, day)."""
        return spend.household_daily_spend(self.fact_transactions)

    @cached_property
    def household_products(self) -> DataFrame:
        """Per-year sales, units and lines per (household, product)."""
        return cohorts.household_product_years(self.fact_transactions)

    @cached_property
    def surveyed_departments(self) -> DataFrame:
        """Sales of surveyed households per income, composition, age and department; unknown products under null."""
        answers = ("INCOME_DESC", "HH_COMP_DESC", "AGE_DESC")
        lines = self.household_products.select("household_key", "PRODUCT_ID", "sales").join(
            self.survey.select("household_key", *answers), "household_key"
        )
        with_dept = lines.join(self.dim_product.select("PRODUCT_ID", "DEPARTMENT"), "PRODUCT_ID", "left")
        return with_dept.groupBy(*answers, "DEPARTMENT").agg(money_sum("sales").alias("Sales"))

    @cached_property
    def buyers(self) -> DataFrame:
        """One row per household with a transaction line."""
        return self.household_trend.select("household_key")

    @cached_property
    def category_trends(self) -> DataFrame:
        """Yearly sales, units and households per category and household trend."""
        return cohorts.category_trends(self.household_products, self.dim_product, self.household_trend)

    @cached_property
    def agg_commodity_cohort_yoy(self) -> DataFrame:
        return cohorts.commodity_cohort_yoy(self.category_trends)

    @cached_property
    def agg_dept_yoy_by_cohort(self) -> DataFrame:
        return cohorts.dept_yoy_by_cohort(self.category_trends)

    @cached_property
    def agg_household_campaign_lift(self) -> DataFrame:
        return spend.household_campaign_lift(
            self.buyers, self.household_daily, self.dim_campaign, self.fact_campaign_received
        )

    @cached_property
    def agg_promo_sales_weekly(self) -> DataFrame:
        return promotions.promo_sales_weekly(self.fact_transactions, self.fact_causal_weekly)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MODEL_TABLES}


class StoredModel(RetailModel):
    """Model tables read from a published build; raw inputs that the model doesn't hold come from the dataset folder.

    ``aux_dir`` has the aggregates of a published second build, which are then read too.
    """

    def __init__(self, spark: SparkSession, model_dir: str, root: str | None = None, aux_dir: str | None = None):
        super().__init__(spark, root)
        self.model_dir = model_dir
        paths = published_paths(spark, model_dir)
        for name in MODEL_TABLES:
            self.__dict__[name] = read_model_table(spark, model_dir, name, paths)
        # The model keeps every redemption as it came.
        self._inputs["coupon_redempt"] = self.fact_coupon_redemption
        if aux_dir is not None:
            paths = published_paths(spark, aux_dir)
            for name in AGGREGATE_TABLES:
                self.__dict__[name] = read_model_table(spark, aux_dir, name, paths)

    def take_once(self, names: Iterable[str], out_dir: str) -> None:
        """Write tables of this model to a new folder under ``out_dir`` and read them from there afterwards.

        For tables that several results are made from, each of which would compute them anew. Call it before those are built.
        """
        run_id = new_run_id()
        write_tables(self.spark, {name: getattr(self, name) for name in names}, out_dir, run_id)
        for name in names:
            self.__dict__[name] = self.spark.read.parquet(table_path(out_dir, run_id, name))

    @cached_property
    def household_trend(self) -> DataFrame:
        return self.dim_household.select("household_key", "Spend_Y1", "Spend_Y2", "HH_Trend")

    @cached_property
    def survey(self) -> DataFrame:
        return self.surveyed

    @cached_property
    def buyers(self) -> DataFrame:
        return self.dim_household.select("household_key")
