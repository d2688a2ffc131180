"""What moves sales: categories that households give up, promotions, and campaigns against comparable households."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import cents, money_sum, promoted, ratio, zero_money
from basketlens.plans import sql_common as sql
from basketlens.plans.base import model_query
from basketlens.plans.model import RetailModel
from basketlens.plans.sql_common import with_ctes

# Weeks covered by both the sales and the promotion records.
PROMOTION_WEEKS = 102

# Spending histories are compared within ranges of this many cents, so a range has at most this many different ones.
HISTORY_RANGE = 10_000


@model_query
def category_defection(m: RetailModel) -> DataFrame:
    """Buyers that each real commodity kept, lost and gained from year 1 to later days, per household trend.

    A line makes its household a buyer, whatever its quantity or value. The drop rate is null without buyers in year 1.
    """
    first = F.col("DAY").between(1, config.YEAR_LENGTH)
    later = F.col("DAY") > config.YEAR_LENGTH
    real = m.dim_product.where("Has_Real_Category").select("PRODUCT_ID", "COMMODITY_DESC")
    bought = (
        m.transaction_data.groupBy("household_key", "PRODUCT_ID")
        .agg(F.bool_or(first).alias("y1"), F.bool_or(later).alias("y2"), money_sum(F.when(first, F.col("SALES_VALUE"))).alias("sales"))
        .join(real, "PRODUCT_ID")
        .groupBy("household_key", "COMMODITY_DESC")
        .agg(F.bool_or("y1").alias("y1"), F.bool_or("y2").alias("y2"), money_sum("sales").alias("sales"))
    )
    kept, dropped, gained = F.col("y1") & F.col("y2"), F.col("y1") & ~F.col("y2"), ~F.col("y1") & F.col("y2")
    return (
        bought.join(m.household_trend.select("household_key", "HH_Trend"), "household_key")
        .groupBy("COMMODITY_DESC", "HH_Trend")
        .agg(
            F.count_if(kept).alias("Kept"), F.count_if(dropped).alias("Dropped"), F.count_if(gained).alias("Gained"),
            F.coalesce(money_sum(F.when(dropped, F.col("sales"))), zero_money()).alias("Dropped_Sales"),
        )
        .select("COMMODITY_DESC", "HH_Trend", "Kept", "Dropped", "Gained", ratio("Dropped", F.col("Kept") + F.col("Dropped")).alias("Drop_Rate"), "Dropped_Sales")
    )


@model_query
def promotion_uplift(m: RetailModel) -> DataFrame:
    """Sales in promoted weeks against the plain weeks of the same product in the same store, per department and medium.

    A plain week without lines has sales of 0. Products that a store never sold, promoted in every week or never promoted take no part.
    """
    slot = ["PRODUCT_ID", "STORE_ID", "WEEK_NO"]
    seen = F.col("WEEK_NO").between(1, PROMOTION_WEEKS)
    none, no = F.lit(None).cast(config.MONEY_TYPE), F.lit(False)
    sold = m.transaction_data.where(seen).select(*slot, "SALES_VALUE", no.alias("display"), no.alias("mailer"))
    placed = m.causal_data.where(seen).select(*slot, none.alias("SALES_VALUE"), promoted("display").alias("display"), promoted("mailer").alias("mailer"))
    weeks = sold.unionByName(placed).groupBy(*slot).agg(
        F.sum(cents("SALES_VALUE")).alias("sales"), F.bool_or("display").alias("display"), F.bool_or("mailer").alias("mailer")
    )
    media = ("display", "mailer")
    pairs = weeks.groupBy("PRODUCT_ID", "STORE_ID").agg(
        F.sum("sales").alias("sales"),
        *(F.struct(F.lit(c).alias("Medium"), F.count_if(c).alias("weeks"), F.coalesce(F.sum(F.when(F.col(c), F.col("sales"))), F.lit(0)).alias("sales")).alias(c) for c in media),
    )
    plain_weeks = F.lit(PROMOTION_WEEKS) - F.col("p.weeks")
    real = m.dim_product.where("Has_Real_Category").select("PRODUCT_ID", "DEPARTMENT")
    return (
        pairs.where("sales IS NOT NULL")
        .select("PRODUCT_ID", "sales", F.explode(F.array(*media)).alias("p"))
        .where((F.col("p.weeks") > 0) & (plain_weeks > 0))
        .select("PRODUCT_ID", "p.Medium", "p.weeks", "p.sales", ((F.col("sales") - F.col("p.sales")) * F.col("p.weeks") / plain_weeks / 100).alias("expected"))
        .join(real, "PRODUCT_ID")
        .groupBy("DEPARTMENT", "Medium")
        .agg(
            F.count("*").alias("Pairs"), F.sum("weeks").alias("Promoted_Weeks"),
            (F.sum("sales").cast("decimal(20,0)") / 100).cast(config.MONEY_TYPE).alias("Promoted_Sales"), F.sum("expected").alias("Expected_Sales"),
        )
        .withColumn("Uplift", F.when(F.col("Expected_Sales") > 0, F.col("Promoted_Sales").cast("double") / F.col("Expected_Sales") - 1))
    )


def _with_closest_controls(points: DataFrame) -> DataFrame:
    """Adds ``below`` and ``above``: the controls at the nearest history up to and from each row's own.

    ``points`` has one row per campaign and ``history``, with ``controls`` (null without any). Rows are ordered within ranges of
    histories only, which bounds a window's rows; what lies beyond a range comes from the ends of the other ranges.
    """
    ranges = points.withColumn("range", F.floor(F.col("history") / HISTORY_RANGE))
    ends = ranges.groupBy("CAMPAIGN", "range").agg(F.min("controls").alias("lowest"), F.max("controls").alias("highest"))
    up = Window.partitionBy("CAMPAIGN").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy("CAMPAIGN").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("CAMPAIGN", "range", F.max("highest").over(up).alias("before"), F.min("lowest").over(down).alias("after"))
    within = Window.partitionBy("CAMPAIGN", "range")
    upto = within.orderBy("history").rowsBetween(Window.unboundedPreceding, 0)
    since = within.orderBy(F.desc("history")).rowsBetween(Window.unboundedPreceding, 0)
    return ranges.join(ends, ["CAMPAIGN", "range"]).select(
        "*", F.coalesce(F.max("controls").over(upto), "before").alias("below"), F.coalesce(F.min("controls").over(since), "after").alias("above")
    )


@model_query
def matched_campaign_effect(m: RetailModel) -> DataFrame:
    """Spend change of campaign recipients against their twins: the non-recipients with the closest spending history.

    History is all spend before the campaign's pre window. Every control at the smallest distance is a twin. Households with equal histories
    share their twins, so households are summed per history first. The row without a campaign is over all recipients.
    """
    starts = m.dim_campaign.select("CAMPAIGN", (F.col("START_DAY") - config.PRE_WINDOW_DAYS - 1).alias("DAY"))
    no_spend = F.lit(None).cast(config.MONEY_TYPE)
    asked = (
        m.agg_household_campaign_lift.where("Has_Complete_Post_Window").join(starts, "CAMPAIGN")
        .select("household_key", "DAY", no_spend.alias("Daily_Spend"), "CAMPAIGN", "Exposed", cents("Pre_Spend").alias("pre"), cents("Spend_Delta").alias("delta"))
    )
    # A campaign's row comes after the spend of its own day: rows without a campaign sort first.
    upto = Window.partitionBy("household_key").orderBy("DAY", F.asc_nulls_first("CAMPAIGN")).rowsBetween(Window.unboundedPreceding, 0)
    history = F.coalesce(F.sum(cents("Daily_Spend")).over(upto), F.lit(0))
    known = asked.unionByName(m.household_daily, allowMissingColumns=True).withColumn("history", history).where("CAMPAIGN IS NOT NULL")

    def sums(who: Column) -> Column:
        return F.struct(F.count_if(who).alias("n"), *(F.sum(F.when(who, F.col(c))).alias(c) for c in ("pre", "delta")))

    points = known.groupBy("CAMPAIGN", "history").agg(sums(F.col("Exposed")).alias("r"), sums(~F.col("Exposed")).alias("c"))
    points = points.select("CAMPAIGN", "history", "r", F.when(F.col("c.n") > 0, F.struct("history", "c.*")).alias("controls"))
    down, up = F.col("history") - F.col("below.history"), F.col("above.history") - F.col("history")
    # The two are the same where a control has the very same history.
    use_below = F.coalesce(down <= up, F.col("below").isNotNull())
    use_above = F.coalesce((up <= down) & (up > 0), F.col("above").isNotNull())

    def twins(c: str) -> Column:
        return F.when(use_below, F.col(f"below.{c}")).otherwise(0) + F.when(use_above, F.col(f"above.{c}")).otherwise(0)

    matched = _with_closest_controls(points).where("r.n > 0 AND (below IS NOT NULL OR above IS NOT NULL)").select(
        "CAMPAIGN", "r.*", *((twins(c) / twins("n") * F.col("r.n")).alias(f"twin_{c}") for c in ("pre", "delta"))
    )
    means = matched.rollup("CAMPAIGN").agg(
        F.sum("n").alias("Recipients"),
        *((F.sum(c) / F.sum("n") / 100).alias(name) for c, name in (("pre", "Mean_Pre"), ("twin_pre", "Twin_Mean_Pre"), ("delta", "Mean_Delta"), ("twin_delta", "Twin_Mean_Delta"))),
    )
    return means.where("Recipients > 0").withColumn("Effect", F.col("Mean_Delta") - F.col("Twin_Mean_Delta"))


# ---------------------------------------------------------------------------
# Check SQL

CATEGORY_DEFECTION_SQL = with_ctes(sql.HOUSEHOLD_TREND, sql.DIM_PRODUCT) + """
, b AS (SELECT household_key, COMMODITY_DESC, bool_or(DAY BETWEEN 1 AND 365) AS y1, bool_or(DAY > 365) AS y2,
               sum(SALES_VALUE) FILTER (WHERE DAY BETWEEN 1 AND 365) AS v
        FROM transaction_data JOIN dim_product USING (PRODUCT_ID) WHERE Has_Real_Category GROUP BY 1, 2)
SELECT COMMODITY_DESC, HH_Trend, count(*) FILTER (WHERE y1 AND y2) AS Kept, count(*) FILTER (WHERE y1 AND NOT y2) AS Dropped,
       count(*) FILTER (WHERE NOT y1 AND y2) AS Gained,
       CAST(count(*) FILTER (WHERE y1 AND NOT y2) AS DOUBLE) / nullif(count(*) FILTER (WHERE y1), 0) AS Drop_Rate,
       CAST(coalesce(sum(v) FILTER (WHERE y1 AND NOT y2), 0) AS DECIMAL(18,2)) AS Dropped_Sales
FROM b JOIN household_trend USING (household_key) GROUP BY 1, 2
"""

PROMOTION_UPLIFT_SQL = with_ctes(sql.DIM_PRODUCT) + """
, s AS (SELECT PRODUCT_ID, STORE_ID, WEEK_NO, sum(SALES_VALUE) AS v FROM transaction_data WHERE WEEK_NO BETWEEN 1 AND 102 GROUP BY 1, 2, 3),
t AS (SELECT PRODUCT_ID, STORE_ID, sum(v) AS v FROM s GROUP BY 1, 2),
p AS (SELECT DISTINCT PRODUCT_ID, STORE_ID, WEEK_NO, 'display' AS Medium FROM causal_data WHERE coalesce(display, '') <> '0' AND WEEK_NO BETWEEN 1 AND 102
      UNION ALL
      SELECT DISTINCT PRODUCT_ID, STORE_ID, WEEK_NO, 'mailer' FROM causal_data WHERE coalesce(mailer, '') <> '0' AND WEEK_NO BETWEEN 1 AND 102),
w AS (SELECT PRODUCT_ID, STORE_ID, Medium, count(*) AS n, coalesce(sum(v), 0) AS v FROM p LEFT JOIN s USING (PRODUCT_ID, STORE_ID, WEEK_NO) GROUP BY 1, 2, 3),
e AS (SELECT DEPARTMENT, Medium, n, w.v, CAST(t.v - w.v AS DOUBLE) / (102 - n) * n AS x
      FROM w JOIN t USING (PRODUCT_ID, STORE_ID) JOIN dim_product USING (PRODUCT_ID) WHERE n < 102 AND Has_Real_Category)
SELECT DEPARTMENT, Medium, count(*) AS Pairs, sum(n) AS Promoted_Weeks, CAST(sum(v) AS DECIMAL(18,2)) AS Promoted_Sales, sum(x) AS Expected_Sales,
       CASE WHEN sum(x) > 0 THEN CAST(sum(v) AS DOUBLE) / sum(x) - 1 END AS Uplift
FROM e GROUP BY 1, 2
"""

# Every recipient meets every control of its campaign, which only small data allow.
MATCHED_CAMPAIGN_EFFECT_SQL = """
WITH d AS (SELECT household_key, DAY, sum(SALES_VALUE) AS v FROM transaction_data GROUP BY 1, 2),
x AS (SELECT DISTINCT household_key, CAMPAIGN, true AS e FROM campaign_table),
c AS (SELECT CAMPAIGN, START_DAY AS s FROM campaign_desc WHERE START_DAY + 27 <= 711),
w AS (SELECT household_key, CAMPAIGN, coalesce(sum(v) FILTER (WHERE DAY BETWEEN greatest(1, s - 28) AND s - 1), 0) AS pre,
             coalesce(sum(v) FILTER (WHERE DAY BETWEEN s AND s + 27), 0) AS post, coalesce(sum(v) FILTER (WHERE DAY < s - 28), 0) AS h
      FROM d CROSS JOIN c GROUP BY 1, 2),
g AS (SELECT w.*, post - pre AS delta, coalesce(e, false) AS e FROM w LEFT JOIN x USING (household_key, CAMPAIGN)),
r AS (SELECT a.household_key, a.CAMPAIGN, a.pre, a.delta, b.pre AS twin_pre, b.delta AS twin_delta,
             rank() OVER (PARTITION BY a.household_key, a.CAMPAIGN ORDER BY abs(a.h - b.h)) AS k
      FROM g a JOIN g b ON a.CAMPAIGN = b.CAMPAIGN AND a.e AND NOT b.e),
t AS (SELECT household_key, CAMPAIGN, avg(pre) AS pre, avg(delta) AS delta, avg(twin_pre) AS twin_pre, avg(twin_delta) AS twin_delta
      FROM r WHERE k = 1 GROUP BY 1, 2)
SELECT CAMPAIGN, count(*) AS Recipients, avg(pre) AS Mean_Pre, avg(twin_pre) AS Twin_Mean_Pre, avg(delta) AS Mean_Delta, avg(twin_delta) AS Twin_Mean_Delta,
       avg(delta) - avg(twin_delta) AS Effect
FROM t GROUP BY GROUPING SETS ((CAMPAIGN), ()) HAVING count(*) > 0
"""
