"""Category sales by household trend cohort, year over year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import cents, day_in_year, money_of_cents, money_sum, ratio, zero_money
from basketlens.operators.rollups import numbered_nodes


def household_product_years(transactions: DataFrame) -> DataFrame:
    """Line items reduced to one row per (household, product) with per-year sums.

    Aggregating before any join collapses the hottest keys (a fuel product on
    a tenth of all lines, very large households), so later joins to products
    and households move one row per pair instead of every line. Most pairs
    have a line or two, so lines are dealt out by pair as they are: summing
    them before would need memory for nearly every line that a task reads.
    Columns: household_key, PRODUCT_ID, sales (all days), sales_y1, sales_y2, units_y1,
    units_y2, lines_y1, lines_y2 (sums are null for a year without lines).
    """
    y1, y2 = day_in_year(1), day_in_year(2)
    return transactions.repartition("household_key", "PRODUCT_ID").groupBy("household_key", "PRODUCT_ID").agg(
        money_sum("SALES_VALUE").alias("sales"),
        money_sum(F.when(y1, F.col("SALES_VALUE"))).alias("sales_y1"),
        money_sum(F.when(y2, F.col("SALES_VALUE"))).alias("sales_y2"),
        F.sum(F.when(y1, F.col("QUANTITY"))).alias("units_y1"),
        F.sum(F.when(y2, F.col("QUANTITY"))).alias("units_y2"),
        F.count_if(y1).alias("lines_y1"),
        F.count_if(y2).alias("lines_y2"),
    )


def product_sales(transactions: DataFrame) -> DataFrame:
    """Line items reduced to one row per product: sales, yearly sales, units and lines."""
    y1, y2 = day_in_year(1), day_in_year(2)
    return transactions.groupBy("PRODUCT_ID").agg(
        money_sum("SALES_VALUE").alias("sales"),
        money_sum(F.when(y1, F.col("SALES_VALUE"))).alias("sales_y1"),
        money_sum(F.when(y2, F.col("SALES_VALUE"))).alias("sales_y2"),
        F.sum("QUANTITY").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def _with_delta(df: DataFrame) -> DataFrame:
    delta = (F.col("Sales_Y2") - F.col("Sales_Y1")).cast(config.MONEY_TYPE)
    return df.withColumn("Sales_Delta", delta).withColumn(
        "Sales_Delta_Pct", F.when(F.col("Sales_Y1") > 0, ratio(delta, "Sales_Y1"))
    )


def category_trends(household_products: DataFrame, dim_product: DataFrame, trends: DataFrame) -> DataFrame:
    """Per (commodity, department, trend): yearly sales, units and households, with a flag for real categories.

    Lines of products missing from the product master drop out (inner join).
    Households are counted once per year in which they have a line, so the
    data is first grouped per household and category. Until then the rows
    carry a number instead of the names of their category.

    Columns: COMMODITY_DESC, DEPARTMENT, Has_Real_Category, HH_Trend, households_y1, households_y2,
    sales_y1, sales_y2, units_y1, units_y2 (sums are null for a year without lines).
    """
    category = F.struct("COMMODITY_DESC", "DEPARTMENT", "Has_Real_Category")
    products = dim_product.select("PRODUCT_ID", category.alias("category"))
    categories = numbered_nodes(products, ["category"])
    per_household = (
        household_products.join(products.join(categories, "category").select("PRODUCT_ID", "node_0"), "PRODUCT_ID")
        .groupBy("household_key", "node_0")
        .agg(
            F.sum(cents("sales_y1")).alias("s1"),
            F.sum(cents("sales_y2")).alias("s2"),
            F.sum("units_y1").alias("u1"),
            F.sum("units_y2").alias("u2"),
            F.bool_or(F.col("lines_y1") > 0).alias("in_y1"),
            F.bool_or(F.col("lines_y2") > 0).alias("in_y2"),
        )
    )
    totals = (
        per_household.join(trends.select("household_key", "HH_Trend"), "household_key")
        .groupBy("node_0", "HH_Trend")
        .agg(
            F.count_if("in_y1").alias("households_y1"),
            F.count_if("in_y2").alias("households_y2"),
            money_of_cents(F.sum("s1")).alias("sales_y1"),
            money_of_cents(F.sum("s2")).alias("sales_y2"),
            F.sum("u1").alias("units_y1"),
            F.sum("u2").alias("units_y2"),
        )
    )
    return totals.join(categories, "node_0").drop("node_0").select("category.*", "*").drop("category")


def commodity_cohort_yoy(category_trends: DataFrame) -> DataFrame:
    """Per (commodity, department, trend): yearly sales, units and households, real categories only."""
    out = category_trends.filter("Has_Real_Category").select(
        "COMMODITY_DESC",
        "DEPARTMENT",
        "HH_Trend",
        F.col("households_y1").alias("Households_Y1"),
        F.col("households_y2").alias("Households_Y2"),
        F.coalesce("sales_y1", zero_money()).alias("Sales_Y1"),
        F.coalesce("sales_y2", zero_money()).alias("Sales_Y2"),
        F.coalesce("units_y1", F.lit(0).cast("long")).alias("Units_Y1"),
        F.coalesce("units_y2", F.lit(0).cast("long")).alias("Units_Y2"),
    )
    return _with_delta(out)


def dept_yoy_by_cohort(category_trends: DataFrame) -> DataFrame:
    """Per (department, trend): yearly sales and change; placeholder categories kept."""
    out = category_trends.groupBy("DEPARTMENT", "HH_Trend").agg(
        F.coalesce(money_sum("sales_y1"), zero_money()).alias("Sales_Y1"),
        F.coalesce(money_sum("sales_y2"), zero_money()).alias("Sales_Y2"),
    )
    return _with_delta(out)


def commodity_trend_sales(cohort_yoy: DataFrame) -> DataFrame:
    """The commodity cohort table re-summed across departments: (commodity, trend) -> yearly sales."""
    return cohort_yoy.groupBy("COMMODITY_DESC", "HH_Trend").agg(
        money_sum("Sales_Y1").alias("Sales_Y1"),
        money_sum("Sales_Y2").alias("Sales_Y2"),
    )
