"""The risk that a household cuts its spending, learned from its first year."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import day_in_year, money_sum, trend_label, zero_money

# Households are dealt into this many parts; each part is scored by a model of the others.
FOLDS = 5


def first_year(daily: DataFrame) -> DataFrame:
    """Per household with positive spend in year 1: ``features`` of that year alone, and whether it ``Declined`` after it.

    ``daily`` is the spend per household and day. The features are the log of the year's spend and of its shopping days, the first and
    last day, and the share of the year's spend in each quarter and in the last four weeks. Refunds can push a share out of its range,
    so shares are held between -1 and 2.
    """
    year, day, spend = config.YEAR_LENGTH, F.col("DAY"), F.col("Daily_Spend")
    quarter = config.QUARTER_DAYS
    spans = [(1, quarter), (quarter + 1, 2 * quarter), (2 * quarter + 1, 3 * quarter), (3 * quarter + 1, year), (year - 27, year)]

    def total(when: Column) -> Column:
        return F.coalesce(money_sum(F.when(when, spend)), zero_money())

    sums = daily.groupBy("household_key").agg(
        total(day_in_year(1)).alias("y1"), total(day_in_year(2)).alias("y2"), F.count_if(day_in_year(1)).alias("days"),
        F.min(F.when(day_in_year(1), day)).alias("first"), F.max(F.when(day_in_year(1), day)).alias("last"),
        *(total(day.between(*span)).alias(f"s{i}") for i, span in enumerate(spans)),
    ).where("y1 > 0")
    shares = [F.least(F.greatest(F.col(f"s{i}").cast("double") / F.col("y1").cast("double"), F.lit(-1.0)), F.lit(2.0)) for i in range(len(spans))]
    features = F.array(F.log1p(F.col("y1").cast("double")), F.log1p("days"), F.col("first") / year, F.col("last") / year, *shares)
    return sums.select("household_key", features.alias("features"), trend_label("y1", "y2").isin("Declining", "Lost").alias("Declined"))


def _probability(examples: DataFrame) -> Column:
    """The learned probability as an expression over ``features``; one half without examples."""
    if examples.isEmpty():
        return F.lit(0.5)
    learned = examples.select(array_to_vector("features").alias("features"), F.col("Declined").cast("double").alias("label"))
    model = LogisticRegression(family="binomial", regParam=0.001, maxIter=50).fit(learned)
    if math.isinf(model.intercept):  # all examples had the same outcome
        return F.lit(1.0 if model.intercept > 0 else 0.0)
    weights = F.array(*(F.lit(float(w)) for w in model.coefficients))
    product = F.aggregate(F.zip_with("features", weights, lambda x, w: x * w), F.lit(float(model.intercept)), lambda a, b: a + b)
    return 1 / (1 + F.exp(-product))


def decline_scores(households: DataFrame) -> DataFrame:
    """``household_key``, ``Score`` and ``Declined`` for every row of ``first_year``.

    No household takes part in the model that scores it, so its own later purchases never change its score. Scores have eight decimals:
    beyond them, the order in which Spark adds numbers could show.
    """
    fold = F.pmod(F.xxhash64("household_key"), F.lit(FOLDS))
    score = F.lit(None).cast("double")
    for k in range(FOLDS):
        score = F.when(fold == k, _probability(households.where(fold != k))).otherwise(score)
    return households.select("household_key", F.round(score, 8).alias("Score"), "Declined")
