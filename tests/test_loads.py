"""Loads added one by one, and raw inputs checked before a build. All hand-made rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from basketlens.plans import loads, quarantine, reports, tables
from basketlens.sources.readers import read_input
from basketlens.sources.schemas import TRANSACTION_DATA
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_dir, make_model
from tests.test_edge_cases import line


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_loads_add_up_to_a_full_build(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "model")
    report = loads.weekly_model_load(spark, root, out)
    before = sorted(map(tuple, report.collect()))
    assert [r[0] for r in before] == [0, 1, 2, 3, 4]
    assert same(loads.loaded_fact(spark, out), tables.fact_transactions(spark, root))
    assert same(loads.loaded_households(spark, out), reports.household_y1_vs_y2(spark, root))
    version = sorted((tmp_path / "model" / "versions").iterdir())
    loads.add_load(spark, out, 2, read_input(spark, root, "transaction_data"))
    assert sorted(map(tuple, loads.load_report(spark, out).collect())) == before
    assert sorted((tmp_path / "model" / "versions").iterdir()) == version


def test_report_of_loads(spark, tmp_path):
    out = str(tmp_path)
    given = [[line(1, 10, 5), line(1, 10, 5), line(2, 20, 9)], [], [line(1, 400, 20), line(3, 700, "1.50")]]
    for n, rows in enumerate(given):
        loads.add_load(spark, out, n, make_model(spark, transaction_data=rows).transaction_data)
    assert sorted(map(tuple, loads.load_report(spark, out).collect())) == [
        (0, 3, 2, 2, 0, D("19.00")), (1, 0, 0, 0, 0, D("19.00")), (2, 2, 2, 1, 1, D("40.50")),
    ]
    assert {r["household_key"]: r["HH_Trend"] for r in loads.loaded_households(spark, out).collect()} == {1: "Growing", 2: "Lost", 3: "New"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_report_matches_check_sql(spark, duck_sf001, duck_odd, folder):
    con = duck_odd if folder == "odd" else duck_sf001
    assert diff(spark_rows(loads.weekly_model_load(spark, data_dir(folder))), duck_rows(con, loads.WEEKLY_MODEL_LOAD_SQL)) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_row_is_on_one_side(spark, duck_sf001, duck_odd, tmp_path, folder):
    con, root, out = duck_odd if folder == "odd" else duck_sf001, data_dir(folder), str(tmp_path)
    report = quarantine.raw_input_quarantine(spark, root, out)
    assert diff(spark_rows(report), duck_rows(con, quarantine.RAW_INPUT_QUARANTINE_SQL)) is None
    for name in ("transaction_data", "causal_data", "coupon_redempt", "hh_demographic"):
        bad = quarantine.quarantined_rows(spark, out, name)
        assert same(quarantine.accepted_rows(spark, out, name).unionByName(bad.drop("Broken_Rules")), read_input(spark, root, name))
        assert bad.where("size(Broken_Rules) = 0").isEmpty()


def test_broken_rules_are_named(spark, tmp_path):
    rows = [line(1, 5, 3, product=7), line(1, 5, 3, product=7), line(1, 712, -1, product=8)]
    m = make_model(spark, transaction_data=rows, product=[{"PRODUCT_ID": 7}], causal_data=[(7, 1, 1, "8", "a"), (7, 1, 1, None, "A")],
                   hh_demographic=[{"household_key": k} for k in (1, 2, 2)])
    lines = m.transaction_data.withColumn("TRANS_TIME", F.when(F.col("DAY") == 5, 1159).otherwise(1160)).withColumn("WEEK_NO", F.lit(1)).withColumn("QUANTITY", F.lit(1).cast("long"))
    m._inputs["transaction_data"] = spark.createDataFrame(lines.collect(), TRANSACTION_DATA)
    report = {(r["Table_Name"], r["Rule"]): (r["Rows_Read"], r["Failed_Rows"]) for r in quarantine.quarantine_inputs(m, str(tmp_path)).collect()}
    assert report["transaction_data", "any"] == (3, 1) and report["causal_data", "any"] == (2, 2) and report["coupon_redempt", "any"] == (0, 0)
    assert report["hh_demographic", "household"] == (3, 2)
    bad = quarantine.quarantined_rows(spark, str(tmp_path), "transaction_data").first()
    assert set(bad["Broken_Rules"]) == {"day", "sales", "time", "product"}
