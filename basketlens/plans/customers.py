"""Jobs that learn from how households buy: the risk of a decline, and segments of similar customers.

Each job stores one row per household first, since learning reads these rows many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import decline, segments
from basketlens.plans.model import RetailModel
from basketlens.plans.workspace import job_dir
from basketlens.sources.sinks import new_run_id, write_table, write_tables

SEGMENTS = 6


def _stored(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/households/{new_run_id()}"
    write_table(rows, path)
    return spark.read.parquet(path)


def household_decline_risk(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Households with spend in year 1: the probability, judged by that year, that they spend less in year 2, and whether they did."""
    households = decline.first_year(RetailModel(spark, root).household_daily)
    return decline.decline_scores(_stored(spark, households, out_dir or job_dir(spark, root, "decline-risk")))


def household_segments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Six segments of households with a similar department mix, largest first, and each household's distance to its segment's mean.

    Also publishes the table ``segment_profile``: per segment its households, mean department mix and households per trend.
    The department without a name holds products that the catalog lacks.
    """
    m = RetailModel(spark, root)
    out = out_dir or job_dir(spark, root, "segments")
    # Departments are a short list of the catalog; every household's mix has a place for each.
    departments = [r[0] for r in m.dim_product.select("DEPARTMENT").distinct().orderBy("DEPARTMENT").collect()]
    mixes = _stored(spark, segments.department_mix(m.household_products, m.dim_product, departments), out)
    found = _stored(spark, segments.household_segments(mixes, SEGMENTS), out)
    write_tables(spark, {"segment_profile": segment_profile(found, m.household_trend, departments)}, out)
    return found.select("household_key", "Segment", "Distance")


def segment_profile(found: DataFrame, trends: DataFrame, departments: list[str]) -> DataFrame:
    """Per segment: ``Households``, ``Mix`` (department and mean share) and ``Trends`` (label and households)."""
    names = [*departments, None]
    mix = F.array(*(F.struct(F.lit(d).cast("string").alias("DEPARTMENT"), F.avg(F.col("mix")[i]).alias("Share")) for i, d in enumerate(names)))
    means = found.groupBy("Segment").agg(F.count("*").alias("Households"), mix.alias("Mix"))
    labels = (
        found.join(trends, "household_key").groupBy("Segment", "HH_Trend").agg(F.count("*").alias("Households"))
        .groupBy("Segment").agg(F.sort_array(F.collect_list(F.struct("HH_Trend", "Households"))).alias("Trends"))
    )
    return means.join(labels, "Segment")
