"""The third build job: every table behind the five report pages, from the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans import reports
from basketlens.plans.builds import AGGREGATE_TABLES, aux_dir, aux_model_build, core_model_build, has_published_model, model_dir
from basketlens.plans.model import StoredModel
from basketlens.plans.workspace import job_dir
from basketlens.sources.sinks import write_tables

PAGES = {
    1: (reports.kpis_spend_trends, reports.households_by_trend, reports.household_y1_vs_y2, reports.weekly_sales, reports.top_households_by_delta),
    2: (
        reports.kpis_categories, reports.commodity_trend_matrix, reports.top_growing_commodities, reports.top_declining_commodities,
        reports.department_sales_y2,
    ),
    3: (
        reports.kpis_demographics, reports.spend_by_income, reports.basket_by_composition, reports.spend_by_age,
        reports.department_share_by_income, reports.sales_decomposition,
    ),
    4: (
        reports.kpis_marketing, reports.spend_by_exposure, reports.sales_by_campaign_type, reports.weekly_sales_by_exposure,
        reports.marketing_funnel, reports.campaign_metrics,
    ),
    5: (
        reports.kpis_promotions, reports.sales_by_display, reports.sales_by_mailer, reports.display_effect_by_department,
        reports.display_share_vs_sales,
    ),
}

# Sums over the line items that several page tables are made from.
SUMS = ("household_baskets", "household_daily", "product_sales", "surveyed_departments")


def report_pages_build(
    spark: SparkSession, root: str, model_out: str | None = None, aux_out: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the tables of all report pages from the published model and aggregates; return each table's page and row count.

    A build that is missing, or older than its input files, runs first. The sums that several tables are made from are taken once. A rerun replaces the published page tables as a whole.
    """
    model_out, aux_out = model_out or model_dir(spark, root), aux_out or aux_dir(spark, root)
    if not has_published_model(spark, model_out, root):
        core_model_build(spark, root, model_out)
    if not has_published_model(spark, aux_out, root, AGGREGATE_TABLES):
        aux_model_build(spark, root, model_out, aux_out)
    out_dir = out_dir or job_dir(spark, root, "pages")
    m = StoredModel(spark, model_out, aux_dir=aux_out)
    m.take_once(SUMS, f"{out_dir}/sums")
    page = {report.__name__: number for number, reports_of_page in PAGES.items() for report in reports_of_page}
    tables = {report.__name__: report.over(m) for reports_of_page in PAGES.values() for report in reports_of_page}
    written = write_tables(spark, tables, out_dir)
    pages = F.create_map(*(F.lit(x) for item in page.items() for x in item))
    return written.select(pages[F.col("table_name")].alias("Page"), "table_name", "row_count")
