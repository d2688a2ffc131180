"""Sales joined to in-store promotion state at product-week grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.expressions import money_sum

STATE_COLUMNS = (
    "OnDisplay_AnyStore",
    "InMailer_AnyStore",
    "Stores_OnDisplay",
    "Stores_InMailer",
    "Total_Stores",
    "DisplayShare",
    "MailerShare",
)


def promo_sales_weekly(transactions: DataFrame, causal_weekly: DataFrame) -> DataFrame:
    """Sales, units and baskets per (product, source week) with that week's promotion state.

    Uses the week written on the line. Lines are reduced per basket first so
    the distinct basket count is a plain count. Hardly two lines share product
    and basket, so they are dealt out by product and week as they are, once for
    both sums and the left join. A product-week without promotion rows gets false flags and zero
    counts and shares.
    """
    per_basket = transactions.repartition("PRODUCT_ID", "WEEK_NO").groupBy("PRODUCT_ID", "WEEK_NO", "BASKET_ID").agg(
        money_sum("SALES_VALUE").alias("sales"), F.sum("QUANTITY").alias("units")
    )
    weekly = per_basket.groupBy("PRODUCT_ID", "WEEK_NO").agg(
        money_sum("sales").alias("Sales"),
        F.sum("units").alias("Units"),
        F.count(F.lit(1)).alias("Baskets"),
    )
    joined = weekly.join(causal_weekly, ["PRODUCT_ID", "WEEK_NO"], "left")
    fills = {
        "OnDisplay_AnyStore": F.lit(False),
        "InMailer_AnyStore": F.lit(False),
        "Stores_OnDisplay": F.lit(0).cast("long"),
        "Stores_InMailer": F.lit(0).cast("long"),
        "Total_Stores": F.lit(0).cast("long"),
        "DisplayShare": F.lit(0.0),
        "MailerShare": F.lit(0.0),
    }
    return joined.select(
        "PRODUCT_ID",
        "WEEK_NO",
        "Sales",
        "Units",
        "Baskets",
        *[F.coalesce(F.col(c), fills[c]).alias(c) for c in STATE_COLUMNS],
    )
