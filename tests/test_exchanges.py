"""What large jobs send between tasks: narrow rows, and no sums where hardly any rows fall together."""

from __future__ import annotations

import re

from basketlens.operators.cohorts import household_product_years
from basketlens.operators.rollups import numbered_nodes
from basketlens.plans import aggregates, analyses
from tests.conftest import data_dir


def _explained(df, capsys, mode: str) -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_category_rollup_moves_lines_without_names(spark, capsys):
    plan = _explained(analyses.category_rollup(spark, data_dir("sf0.001")), capsys, "formatted")
    moved = [b for b in re.split(r"\n\n+", plan) if re.match(r"\(\d+\) Exchange", b) and "BASKET_ID" in b]
    assert moved and not [b for b in moved if "DEPARTMENT" in b or "COMMODITY_DESC" in b]


def test_nodes_are_numbered_within_their_parent(spark):
    rows = [("a", "x"), ("a", "y"), ("b", "x"), ("a", "x"), ("b", "z")]
    got = numbered_nodes(spark.createDataFrame(rows, "top string, low string"), ["top", "low"]).select("top", "low", "node_0", "node_1").collect()
    assert {tuple(r) for r in got} == {("a", "x", 1, 1), ("a", "y", 1, 2), ("b", "x", 2, 1), ("b", "z", 2, 2)} and len(got) == 4


def test_lines_are_not_summed_before_they_are_dealt_out(spark, capsys):
    lines = "household_key long, PRODUCT_ID long, DAY int, SALES_VALUE decimal(18,2), QUANTITY long"
    df = spark.createDataFrame([], lines).repartition(3)
    plan = _explained(household_product_years(df), capsys, "simple")
    # Printed from the result down to the input.
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning(household_key")


def test_winners_and_losers_deal_out_lines_first(spark, capsys):
    plan = _explained(analyses.category_winners_losers(spark, data_dir("sf0.001")), capsys, "simple")
    assert re.search(r"Exchange hashpartitioning\(household_key#\d+L, PRODUCT_ID#\d+L, \d+\), REPARTITION_BY_COL", plan)


def test_households_are_counted_without_category_names(spark, capsys):
    for job in (aggregates.agg_commodity_cohort_yoy, aggregates.agg_dept_yoy_by_cohort):
        plan = _explained(job(spark, data_dir("sf0.001")), capsys, "formatted")
        moved = [b for b in re.split(r"\n\n+", plan) if re.match(r"\(\d+\) Exchange", b) and "household_key" in b]
        assert moved and not [b for b in moved if "COMMODITY_DESC" in b or "DEPARTMENT" in b or "category" in b]


def test_promotion_sales_deal_out_lines_once(spark, capsys):
    plan = _explained(aggregates.agg_promo_sales_weekly(spark, data_dir("sf0.001")), capsys, "formatted")
    assert len([b for b in re.split(r"\n\n+", plan) if re.match(r"\(\d+\) Exchange", b) and "SALES_VALUE" in b]) == 1
    assert not [b for b in re.split(r"\n\n+", plan) if re.match(r"\(\d+\) Exchange", b) and "BASKET_ID" in b and "SALES_VALUE" not in b]
