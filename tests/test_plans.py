"""Physical plans stay on built-in operators, prune scans and never pair rows blindly."""

from __future__ import annotations

import pytest

from basketlens.plans import aggregates, analyses, catalog, checks, drilldowns, effects, reports, tables
from tests.conftest import data_dir

JOBS = [
    job
    for module in (tables, aggregates, reports, analyses, drilldowns, effects, checks, catalog)
    for job in vars(module).values()
    if callable(job) and hasattr(job, "over") and job.__module__ == module.__name__
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_workers_or_pairing_joins(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", [
    reports.kpis_demographics, reports.spend_by_income, reports.basket_by_composition, reports.spend_by_age,
    reports.department_share_by_income, reports.sales_decomposition,
    analyses.basket_by_household_size, analyses.department_mix_by_composition,
], ids=lambda j: j.__name__)
def test_demographic_pages_scan_the_lines_once(spark, job):
    scans = [line for line in plan_text(job(spark, data_dir("sf0.001"))).splitlines() if "FileScan" in line and "transaction_data" in line]
    assert len(scans) == 1


def test_scans_read_only_needed_columns(spark):
    text = plan_text(reports.households_by_trend(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<household_key:bigint,DAY:int,SALES_VALUE:decimal(18,2)>" in text


@pytest.mark.parametrize("job", [
    analyses.lift_window_sensitivity, analyses.lift_by_campaign_type, analyses.diff_in_diff, drilldowns.lift_by_campaign,
], ids=lambda j: j.__name__)
def test_campaign_lift_reads_the_lines_once(spark, job):
    assert len([x for x in plan_text(job(spark, data_dir("sf0.001"))).splitlines() if "FileScan" in x and "transaction_data" in x]) == 1


@pytest.mark.parametrize("job", [analyses.category_rollup, analyses.calendar_rollup], ids=lambda j: j.__name__)
def test_rollups_read_the_lines_once_and_repeat_no_rows(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert text.count("Expand") == 0 and len([x for x in text.splitlines() if "FileScan" in x and "transaction_data" in x]) == 1
