"""Drill-downs that follow up on the report pages: single campaigns, coupons, placements, cohorts and baskets.

Line items are reduced to the grain of the answer before they meet another table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import money_sum, promoted, ratio, zero_money
from basketlens.operators.dimensions import calendar_columns
from basketlens.plans import sql_common as sql
from basketlens.plans.analyses import DIFF_IN_DIFF_SQL, arm_totals, diff_in_diff
from basketlens.plans.base import model_query
from basketlens.plans.model import RetailModel
from basketlens.plans.sql_common import with_ctes


@model_query
def diff_in_diff_within_observation(m: RetailModel) -> DataFrame:
    """Difference in differences over the campaigns that end within the observation period."""
    return diff_in_diff.over(m, window="within_observation")


@model_query
def lift_by_campaign(m: RetailModel) -> DataFrame:
    """Relative spend change after each campaign's start, for its recipients and for all other buyers.

    Only campaigns whose post window fits in the observation period take part. An arm without
    households or spend has sums of 0 and no lift.
    """
    sums = ("Exposed_Pre", "Exposed_Post", "Control_Pre", "Control_Post")
    t = arm_totals(m).where(
        F.col("START_DAY") + config.POST_WINDOW_DAYS - 1 <= config.LAST_DAY
    )
    exposed = ratio(F.col("Exposed_Post") - F.col("Exposed_Pre"), "Exposed_Pre")
    control = ratio(F.col("Control_Post") - F.col("Control_Pre"), "Control_Pre")
    return t.select(
        "CAMPAIGN",
        "CAMPAIGN_TYPE",
        F.col("Exposed_Pairs").alias("Exposed_Households"),
        F.col("Control_Pairs").alias("Control_Households"),
        *(F.coalesce(c, zero_money()).alias(c) for c in sums),
    ).select("*", exposed.alias("Exposed_Lift"), control.alias("Control_Lift"), (exposed - control).alias("Lift_Gap"))


@model_query
def product_week_promotion(m: RetailModel) -> DataFrame:
    """Whether a product was on display or in a mailer in any store, per week with promotion records."""
    return m.causal_data.groupBy("PRODUCT_ID", "WEEK_NO").agg(
        F.bool_or(promoted("display") | promoted("mailer")).alias("Any_Promotion")
    )


@model_query
def sales_by_placement(m: RetailModel) -> DataFrame:
    """Sales of products in the store and week of each display spot or mailer section.

    A placement with several codes counts in full under each. Unsold placements count in the mean.
    """
    slot = ["PRODUCT_ID", "STORE_ID", "WEEK_NO"]

    def codes(medium: str):
        # One code per kind of spot, so a set stays small however often its rows repeat.
        return F.transform(f"{medium}s", lambda c: F.struct(F.lit(medium).alias("Medium"), c.alias("Code")))

    placed = m.causal_data.groupBy(*slot).agg(
        *(F.collect_set(F.coalesce(c, F.lit(""))).alias(f"{c}s") for c in ("display", "mailer"))
    )
    sold = m.transaction_data.groupBy(*slot).agg(money_sum("SALES_VALUE").alias("sales"), F.sum("QUANTITY").alias("units"))
    return (
        placed.join(sold, slot, "left")
        .select("sales", "units", F.inline(F.concat(codes("display"), codes("mailer"))))
        .groupBy("Medium", "Code")
        .agg(
            F.count("*").alias("Slots"),
            F.count("sales").alias("Slots_Sold"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("Units"),
            F.coalesce(money_sum("sales"), zero_money()).alias("Sales"),
        )
        .withColumn("Sales_per_Slot", ratio("Sales", "Slots"))
    )


@model_query
def coupon_attributed_sales(m: RetailModel) -> DataFrame:
    """What each redeeming household bought that day of the products its coupon covers.

    Redemptions without such a purchase stay, with zeros. A line can belong to several redemptions.
    """
    key = ["household_key", "DAY", "COUPON_UPC", "CAMPAIGN"]
    redeemed = m.coupon_redempt.groupBy(*key).agg(F.count("*").alias("Redemptions"))
    lines = m.transaction_data.select("household_key", "DAY", "PRODUCT_ID", "BASKET_ID", "SALES_VALUE", "COUPON_DISC")
    # A household's lines of one day are few; a coupon's products may be many, so those only filter.
    used = (
        redeemed.join(lines, ["household_key", "DAY"])
        .join(m.coupon.select("COUPON_UPC", "PRODUCT_ID"), ["COUPON_UPC", "PRODUCT_ID"], "left_semi")
        .groupBy(*key)
        .agg(
            F.count("*").alias("Lines"),
            F.count_distinct("BASKET_ID").alias("Baskets"),
            money_sum("SALES_VALUE").alias("Sales"),
            money_sum(F.abs("COUPON_DISC")).alias("Coupon_Discount"),
        )
    )
    return redeemed.join(used, key, "left").select(
        *key,
        "Redemptions",
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("Lines", "Baskets")),
        *(F.coalesce(c, zero_money()).alias(c) for c in ("Sales", "Coupon_Discount")),
    )


@model_query
def household_retention(m: RetailModel) -> DataFrame:
    """Per month of first purchase: households still active and their spend in each later month."""
    monthly = m.transaction_data.groupBy("household_key", calendar_columns("DAY")["Month_Idx"].alias("month")).agg(
        money_sum("SALES_VALUE").alias("sales")
    )
    first = F.min("month").over(Window.partitionBy("household_key"))
    active = (
        monthly.withColumn("Cohort_Month", first)
        .groupBy("Cohort_Month", (F.col("month") - F.col("Cohort_Month")).alias("Months_Since"))
        .agg(F.count("*").alias("active"), money_sum("sales").alias("sales"))
    )
    # From here on there is one row per pair of months.
    last = F.max(F.col("Cohort_Month") + F.col("Months_Since")).over(Window.partitionBy())
    cohorts = active.withColumn("last", last).where("Months_Since = 0").select(
        "Cohort_Month",
        F.col("active").alias("Cohort_Households"),
        F.explode(F.sequence(F.lit(0), F.col("last") - F.col("Cohort_Month"))).alias("Months_Since"),
    )
    return (
        cohorts.join(active, ["Cohort_Month", "Months_Since"], "left")
        .withColumn("Active_Households", F.coalesce("active", F.lit(0).cast("long")))
        .select(
            "Cohort_Month",
            "Months_Since",
            "Cohort_Households",
            "Active_Households",
            ratio("Active_Households", "Cohort_Households").alias("Retention"),
            F.coalesce("sales", zero_money()).alias("Sales"),
        )
    )


@model_query
def private_label_by_group(m: RetailModel) -> DataFrame:
    """Private-brand share of net sales by commodity, household trend, income and year."""

    def groups(**values):
        return F.inline(F.array(*(F.struct(F.lit(k).alias("Grouping"), v.alias("Group_Value")) for k, v in values.items())))

    year = calendar_columns("DAY")["Year_Idx"]
    sold = (
        m.transaction_data.groupBy("household_key", "PRODUCT_ID", year.alias("year")).agg(money_sum("SALES_VALUE").alias("sales"))
        .join(m.dim_product.select("PRODUCT_ID", "COMMODITY_DESC", "Has_Real_Category", "Is_Private_Brand"), "PRODUCT_ID")
    )
    by_product = sold.groupBy("COMMODITY_DESC", "Has_Real_Category", "year", "Is_Private_Brand").agg(money_sum("sales").alias("sales"))
    by_household = (
        sold.groupBy("household_key", "Is_Private_Brand").agg(money_sum("sales").alias("sales"))
        .join(m.household_trend.select("household_key", "HH_Trend"), "household_key")
        .join(m.survey.select("household_key", "INCOME_DESC"), "household_key", "left")
    )
    commodity = F.when(F.col("Has_Real_Category"), F.col("COMMODITY_DESC"))
    parts = by_product.select("Is_Private_Brand", "sales", groups(COMMODITY_DESC=commodity, Year_Idx=F.col("year").cast("string"))).union(
        by_household.select("Is_Private_Brand", "sales", groups(HH_Trend=F.col("HH_Trend"), INCOME_DESC=F.col("INCOME_DESC")))
    )
    return (
        parts.where("Group_Value IS NOT NULL")
        .groupBy("Grouping", "Group_Value")
        .agg(
            money_sum("sales").alias("Sales"),
            F.coalesce(money_sum(F.when(F.col("Is_Private_Brand"), F.col("sales"))), zero_money()).alias("Private_Sales"),
        )
        .withColumn("Private_Share", ratio("Private_Sales", "Sales"))
    )


@model_query
def commodity_affinity(m: RetailModel) -> DataFrame:
    """Pairs of real commodities bought in one basket, with support, confidence and lift.

    A basket holds a commodity once, so its pairs are bounded by the catalog, not by its lines.
    """
    real = m.dim_product.where("Has_Real_Category").select("PRODUCT_ID", "COMMODITY_DESC")
    held = m.transaction_data.select("BASKET_ID", "PRODUCT_ID").join(real, "PRODUCT_ID").select("BASKET_ID", "COMMODITY_DESC").distinct()
    each = held.groupBy("COMMODITY_DESC").agg(F.count("*").alias("n"))
    baskets = held.select(F.count_distinct("BASKET_ID")).scalar()

    def side(table: DataFrame, x: str) -> DataFrame:
        return table.withColumnsRenamed({"COMMODITY_DESC": f"Commodity_{x}", "n": f"Baskets_{x}"})

    both = (
        side(held, "A").join(side(held, "B"), "BASKET_ID").where("Commodity_A < Commodity_B")
        .groupBy("Commodity_A", "Commodity_B").agg(F.count("*").alias("Baskets_Both"))
    )
    return (
        both.join(side(each, "A"), "Commodity_A").join(side(each, "B"), "Commodity_B").withColumn("N", baskets)
        .select(
            "Commodity_A", "Commodity_B", "Baskets_A", "Baskets_B", "Baskets_Both",
            ratio("Baskets_Both", "N").alias("Support"),
            ratio("Baskets_Both", "Baskets_A").alias("Confidence_A_B"),
            ratio("Baskets_Both", "Baskets_B").alias("Confidence_B_A"),
            ratio(F.col("Baskets_Both").cast("double") * F.col("N"), F.col("Baskets_A").cast("double") * F.col("Baskets_B")).alias("Lift"),
        )
    )


@model_query
def demographic_spend_effect(m: RetailModel) -> DataFrame:
    """How strongly each demographic attribute separates household spend: share of variance explained and F statistic.

    Households are reduced to their number, sum and sum of squares per answer. These are whole cents, so that the
    variance within and between answers is exact until the last division.
    """
    whole = "decimal(38,0)"
    cents = (F.col("Spend_Total") * 100).cast(whole)
    answers = m.surveyed.select(cents.alias("x"), *config.DEMOGRAPHIC_COLUMNS).unpivot(["x"], list(config.DEMOGRAPHIC_COLUMNS), "Attribute", "Answer")
    groups = answers.where(F.col("Answer") != config.NOT_SURVEYED).groupBy("Attribute", "Answer").agg(
        F.count("*").cast(whole).alias("n"), F.sum("x").cast(whole).alias("s"), F.sum((F.col("x") * F.col("x")).cast(whole)).cast(whole).alias("q")
    )
    # From here on there is one row per answer.
    every = Window.partitionBy("Attribute")
    n, s = F.col("n"), F.col("s")
    total = groups.select("*", F.sum("n").over(every).cast(whole).alias("all_n"), F.sum("s").over(every).cast(whole).alias("all_s"))
    apart = (s * F.col("all_n") - n * F.col("all_s")).cast("double") / F.col("all_n")
    parts = total.groupBy("Attribute").agg(
        F.sum("n").cast("long").alias("N"), F.count("*").alias("G"), F.sum(apart * apart / n).alias("B"), F.sum((n * F.col("q") - s * s).cast("double") / n).alias("W")
    )
    enough = (F.col("G") > 1) & (F.col("N") > F.col("G")) & (F.col("W") > 0)
    labels = m.spark.range(1).select(F.explode(F.array(*(F.lit(c) for c in config.DEMOGRAPHIC_COLUMNS))).alias("Attribute"))
    return labels.join(parts, "Attribute", "left").select(
        "Attribute", F.coalesce("N", F.lit(0).cast("long")).alias("Households"), F.coalesce("G", F.lit(0).cast("long")).alias("Answers"),
        F.when(enough, F.col("B") / (F.col("B") + F.col("W"))).alias("Eta_Squared"),
        F.when(enough, (F.col("B") / (F.col("G") - 1)) / (F.col("W") / (F.col("N") - F.col("G")))).alias("F_Statistic"),
    )


# ---------------------------------------------------------------------------
# Check SQL

DEMOGRAPHIC_SPEND_EFFECT_SQL = with_ctes(sql.DIM_HOUSEHOLD) + """
, long AS (UNPIVOT (SELECT CAST(Spend_Total AS DOUBLE) AS x, AGE_DESC, MARITAL_STATUS_CODE, INCOME_DESC, HOMEOWNER_DESC, HH_COMP_DESC,
                           HOUSEHOLD_SIZE_DESC, KID_CATEGORY_DESC FROM surveyed)
           ON AGE_DESC, MARITAL_STATUS_CODE, INCOME_DESC, HOMEOWNER_DESC, HH_COMP_DESC, HOUSEHOLD_SIZE_DESC,
              KID_CATEGORY_DESC INTO NAME Attribute VALUE Answer),
answered AS (SELECT *, avg(x) OVER (PARTITION BY Attribute) AS mean FROM long WHERE Answer <> '(not surveyed)'),
groups AS (SELECT Attribute, Answer, count(*) AS n, var_pop(x) * count(*) AS w, count(*) * (avg(x) - any_value(mean)) ** 2 AS b FROM answered GROUP BY 1, 2),
t AS (SELECT Attribute, CAST(sum(n) AS BIGINT) AS N, count(*) AS G, sum(b) AS B, sum(w) AS W FROM groups GROUP BY 1),
names AS (SELECT unnest(['AGE_DESC', 'MARITAL_STATUS_CODE', 'INCOME_DESC', 'HOMEOWNER_DESC', 'HH_COMP_DESC', 'HOUSEHOLD_SIZE_DESC',
                         'KID_CATEGORY_DESC']) AS Attribute)
SELECT Attribute, coalesce(N, 0) AS Households, coalesce(G, 0) AS Answers,
       CASE WHEN G > 1 AND N > G AND W > 0 THEN B / (B + W) END AS Eta_Squared,
       CASE WHEN G > 1 AND N > G AND W > 0 THEN (B / (G - 1)) / (W / (N - G)) END AS F_Statistic
FROM names LEFT JOIN t USING (Attribute)
"""

LIFT_BY_CAMPAIGN_SQL = """
WITH h AS (SELECT DISTINCT household_key FROM transaction_data),
x AS (SELECT DISTINCT household_key, CAMPAIGN FROM campaign_table),
g AS (SELECT h.household_key, c.CAMPAIGN, c.DESCRIPTION AS CAMPAIGN_TYPE, c.START_DAY AS s, x.CAMPAIGN IS NOT NULL AS e
      FROM h CROSS JOIN campaign_desc c LEFT JOIN x ON x.household_key = h.household_key AND x.CAMPAIGN = c.CAMPAIGN
      WHERE c.START_DAY + 27 <= 711),
w AS (SELECT g.household_key, g.CAMPAIGN, sum(SALES_VALUE) FILTER (WHERE DAY < s) AS pre, sum(SALES_VALUE) FILTER (WHERE DAY >= s) AS post
      FROM g JOIN transaction_data t ON t.household_key = g.household_key AND DAY BETWEEN greatest(1, s - 28) AND s + 27 GROUP BY 1, 2),
a AS (SELECT CAMPAIGN, CAMPAIGN_TYPE, count(*) FILTER (WHERE e) AS Exposed_Households, count(*) FILTER (WHERE NOT e) AS Control_Households,
             CAST(coalesce(sum(pre) FILTER (WHERE e), 0) AS DECIMAL(18,2)) AS Exposed_Pre,
             CAST(coalesce(sum(post) FILTER (WHERE e), 0) AS DECIMAL(18,2)) AS Exposed_Post,
             CAST(coalesce(sum(pre) FILTER (WHERE NOT e), 0) AS DECIMAL(18,2)) AS Control_Pre,
             CAST(coalesce(sum(post) FILTER (WHERE NOT e), 0) AS DECIMAL(18,2)) AS Control_Post
      FROM g LEFT JOIN w USING (household_key, CAMPAIGN) GROUP BY 1, 2)
SELECT *, CAST(Exposed_Post - Exposed_Pre AS DOUBLE) / nullif(CAST(Exposed_Pre AS DOUBLE), 0) AS Exposed_Lift,
       CAST(Control_Post - Control_Pre AS DOUBLE) / nullif(CAST(Control_Pre AS DOUBLE), 0) AS Control_Lift,
       CAST(Exposed_Post - Exposed_Pre AS DOUBLE) / nullif(CAST(Exposed_Pre AS DOUBLE), 0)
       - CAST(Control_Post - Control_Pre AS DOUBLE) / nullif(CAST(Control_Pre AS DOUBLE), 0) AS Lift_Gap
FROM a
"""

PRODUCT_WEEK_PROMOTION_SQL = """
SELECT PRODUCT_ID, WEEK_NO, bool_or(coalesce(display, '') <> '0' OR coalesce(mailer, '') <> '0') AS Any_Promotion
FROM causal_data GROUP BY 1, 2
"""

SALES_BY_PLACEMENT_SQL = """
WITH p AS (SELECT DISTINCT PRODUCT_ID, STORE_ID, WEEK_NO, 'display' AS Medium, coalesce(display, '') AS Code FROM causal_data
           UNION ALL SELECT DISTINCT PRODUCT_ID, STORE_ID, WEEK_NO, 'mailer', coalesce(mailer, '') FROM causal_data),
s AS (SELECT PRODUCT_ID, STORE_ID, WEEK_NO, sum(SALES_VALUE) AS v, sum(QUANTITY) AS q FROM transaction_data GROUP BY 1, 2, 3)
SELECT Medium, Code, count(*) AS Slots, count(v) AS Slots_Sold, coalesce(sum(q), 0) AS Units,
       CAST(coalesce(sum(v), 0) AS DECIMAL(18,2)) AS Sales, CAST(coalesce(sum(v), 0) AS DOUBLE) / count(*) AS Sales_per_Slot
FROM p LEFT JOIN s USING (PRODUCT_ID, STORE_ID, WEEK_NO) GROUP BY 1, 2
"""

COUPON_ATTRIBUTED_SALES_SQL = """
WITH r AS (SELECT household_key, DAY, COUPON_UPC, CAMPAIGN, count(*) AS n FROM coupon_redempt GROUP BY ALL),
c AS (SELECT DISTINCT COUPON_UPC, PRODUCT_ID FROM coupon),
l AS (SELECT t.* , c.COUPON_UPC FROM transaction_data t JOIN c USING (PRODUCT_ID))
SELECT r.household_key, r.DAY, r.COUPON_UPC, r.CAMPAIGN, r.n AS Redemptions, count(l.BASKET_ID) AS Lines,
       count(DISTINCT l.BASKET_ID) AS Baskets, CAST(coalesce(sum(l.SALES_VALUE), 0) AS DECIMAL(18,2)) AS Sales,
       CAST(coalesce(sum(abs(l.COUPON_DISC)), 0) AS DECIMAL(18,2)) AS Coupon_Discount
FROM r LEFT JOIN l ON l.household_key = r.household_key AND l.DAY = r.DAY AND l.COUPON_UPC = r.COUPON_UPC GROUP BY 1, 2, 3, 4, 5
"""

HOUSEHOLD_RETENTION_SQL = """
WITH t AS (SELECT household_key, CAST((DAY - 1) // 30 + 1 AS INTEGER) AS m, SALES_VALUE FROM transaction_data),
f AS (SELECT household_key, min(m) AS c FROM t GROUP BY 1),
n AS (SELECT c, count(*) AS n FROM f GROUP BY 1),
a AS (SELECT f.c, t.m, count(DISTINCT household_key) AS h, sum(SALES_VALUE) AS v FROM t JOIN f USING (household_key) GROUP BY 1, 2),
g AS (SELECT CAST(unnest(range(1, (SELECT max(m) FROM t) + 1)) AS INTEGER) AS m)
SELECT n.c AS Cohort_Month, g.m - n.c AS Months_Since, n.n AS Cohort_Households, coalesce(a.h, 0) AS Active_Households,
       CAST(coalesce(a.h, 0) AS DOUBLE) / n.n AS Retention, CAST(coalesce(a.v, 0) AS DECIMAL(18,2)) AS Sales
FROM n JOIN g ON g.m >= n.c LEFT JOIN a ON a.c = n.c AND a.m = g.m
"""

PRIVATE_LABEL_BY_GROUP_SQL = with_ctes(sql.DIM_HOUSEHOLD, sql.DIM_PRODUCT) + """
, l AS (SELECT t.DAY, t.SALES_VALUE AS v, p.COMMODITY_DESC, p.Has_Real_Category, p.Is_Private_Brand AS b, h.HH_Trend, h.INCOME_DESC,
               h.HasDemographics
        FROM transaction_data t JOIN dim_product p USING (PRODUCT_ID) JOIN dim_household h USING (household_key)),
g AS (SELECT 'COMMODITY_DESC' AS k, COMMODITY_DESC AS x, v, b FROM l WHERE Has_Real_Category
      UNION ALL SELECT 'HH_Trend', HH_Trend, v, b FROM l
      UNION ALL SELECT 'INCOME_DESC', INCOME_DESC, v, b FROM l WHERE HasDemographics
      UNION ALL SELECT 'Year_Idx', CAST(CAST((DAY - 1) // 365 + 1 AS INTEGER) AS VARCHAR), v, b FROM l)
SELECT k AS "Grouping", x AS Group_Value, CAST(sum(v) AS DECIMAL(18,2)) AS Sales,
       CAST(coalesce(sum(v) FILTER (WHERE b), 0) AS DECIMAL(18,2)) AS Private_Sales,
       CAST(coalesce(sum(v) FILTER (WHERE b), 0) AS DOUBLE) / nullif(CAST(sum(v) AS DOUBLE), 0) AS Private_Share
FROM g GROUP BY 1, 2
"""

COMMODITY_AFFINITY_SQL = with_ctes(sql.DIM_PRODUCT) + """
, b AS (SELECT DISTINCT BASKET_ID, COMMODITY_DESC AS c FROM transaction_data JOIN dim_product USING (PRODUCT_ID) WHERE Has_Real_Category),
n AS (SELECT c, CAST(count(*) AS DOUBLE) AS n FROM b GROUP BY 1),
p AS (SELECT x.c AS a, y.c AS z, count(*) AS k FROM b x JOIN b y ON x.BASKET_ID = y.BASKET_ID AND x.c < y.c GROUP BY 1, 2)
SELECT a AS Commodity_A, z AS Commodity_B, CAST(f.n AS BIGINT) AS Baskets_A, CAST(s.n AS BIGINT) AS Baskets_B, k AS Baskets_Both,
       k / t.n AS Support, k / f.n AS Confidence_A_B, k / s.n AS Confidence_B_A, k * t.n / (f.n * s.n) AS Lift
FROM p JOIN n f ON f.c = a JOIN n s ON s.c = z, (SELECT CAST(count(DISTINCT BASKET_ID) AS DOUBLE) AS n FROM b) t
"""

DIFF_IN_DIFF_WITHIN_OBSERVATION_SQL = DIFF_IN_DIFF_SQL.replace("Has_Complete_Post_Window)", "NOT Extends_Past_Observation)")
