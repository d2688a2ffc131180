"""Build jobs write complete tables, report their counts and can be rerun."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from basketlens.plans import builds, tables
from basketlens.plans.model import MODEL_TABLES
from basketlens.sources.readers import SchemaMismatch, read_input
from basketlens.sources.schemas import INPUT_SCHEMAS
from basketlens.sources.sinks import published_tables, read_model_table
from tests.conftest import data_dir


def test_core_build_writes_every_table_and_reruns(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "model")
    first = {r["table_name"]: r["row_count"] for r in builds.core_model_build(spark, root, out).collect()}
    assert set(first) == set(MODEL_TABLES)
    assert first["fact_transactions"] == spark.read.parquet(f"{root}/transaction_data.parquet").count()
    assert first["dim_household"] == tables.dim_household(spark, root).count()
    second = {r["table_name"]: r["row_count"] for r in builds.core_model_build(spark, root, out).collect()}
    assert second == first
    runs = {r["run_id"] for r in published_tables(spark, out).collect()}
    assert len(runs) == 1
    stored = read_model_table(spark, out, "dim_household")
    assert stored.exceptAll(tables.dim_household(spark, root)).count() == 0
    files = list((tmp_path / "model").rglob("*.parquet"))
    assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD" for f in files[:5])


def test_aux_build_reads_the_stored_model(spark, tmp_path):
    root = data_dir("sf0.001")
    model_out, aux_out = str(tmp_path / "model"), str(tmp_path / "aux")
    counts = {r["table_name"]: r["row_count"] for r in builds.aux_model_build(spark, root, model_out, aux_out).collect()}
    assert set(counts) == set(builds.AGGREGATE_TABLES) | {
        "catalog_tables", "catalog_columns", "catalog_relationships", "catalog_measures", "catalog_hierarchies",
    }
    assert builds.has_published_model(spark, model_out, root)
    households = spark.read.parquet(f"{root}/transaction_data.parquet").select("household_key").distinct().count()
    campaigns = spark.read.parquet(f"{root}/campaign_desc.parquet").count()
    assert counts["agg_household_campaign_lift"] == households * campaigns
    again = {r["table_name"]: r["row_count"] for r in builds.aux_model_build(spark, root, model_out, aux_out).collect()}
    assert again == counts


def test_changed_inputs_rebuild_the_stored_model(spark, tmp_path):
    root, model_out, aux_out = str(tmp_path / "data"), str(tmp_path / "model"), str(tmp_path / "aux")
    for name in INPUT_SCHEMAS:
        read_input(spark, data_dir("sf0.001"), name).write.parquet(f"{root}/{name}.parquet")

    def lift_rows() -> int:
        return {r["table_name"]: r["row_count"] for r in builds.aux_model_build(spark, root, model_out, aux_out).collect()}["agg_household_campaign_lift"]

    campaigns = read_input(spark, root, "campaign_desc").count()
    before = lift_rows()
    run = published_tables(spark, model_out).first()["run_id"]
    assert lift_rows() == before and published_tables(spark, model_out).first()["run_id"] == run
    few = read_input(spark, data_dir("sf0.001"), "transaction_data").where("household_key % 2 = 0")
    few.write.mode("overwrite").parquet(f"{root}/transaction_data.parquet")
    assert lift_rows() == few.select("household_key").distinct().count() * campaigns < before


def test_csv_inputs_give_the_same_model(spark, tmp_path):
    root = data_dir("sf0.001")
    for name in builds.MODEL_INPUTS:
        read_input(spark, root, name).write.option("header", True).csv(f"{tmp_path}/{name}.csv")
    builds.core_model_build(spark, str(tmp_path), f"{tmp_path}/model", file_format="csv")
    for name in ("dim_product", "dim_household", "fact_transactions", "fact_causal_weekly"):
        built, expected = read_model_table(spark, f"{tmp_path}/model", name), getattr(tables, name)(spark, root)
        assert built.count() == expected.count() and built.exceptAll(expected).isEmpty()


def test_missing_or_mistyped_column_fails(spark, tmp_path):
    root = str(tmp_path)
    good = spark.read.parquet(f"{data_dir('sf0.001')}/coupon.parquet")
    good.drop("CAMPAIGN").write.parquet(f"{root}/coupon.parquet")
    with pytest.raises(SchemaMismatch, match="missing column CAMPAIGN"):
        read_input(spark, root, "coupon")
    camp = spark.read.parquet(f"{data_dir('sf0.001')}/campaign_desc.parquet")
    camp.withColumn("START_DAY", camp.START_DAY.cast("string")).write.parquet(f"{root}/campaign_desc.parquet")
    with pytest.raises(SchemaMismatch, match="START_DAY is string"):
        read_input(spark, root, "campaign_desc")


def test_input_snapshot_and_stored_scan(spark, tmp_path):
    root = data_dir("sf0.001")
    snap = {r["table_name"]: r["row_count"] for r in builds.input_snapshot(spark, root, str(tmp_path / "in")).collect()}
    assert snap["transaction_data"] == spark.read.parquet(f"{root}/transaction_data.parquet").count()
    assert len(snap) == 9
    model_out = str(tmp_path / "model")
    scanned = {r["table_name"]: r["row_count"] for r in builds.stored_model_tables(spark, root, model_out).collect()}
    built = {r["table_name"]: r["row_count"] for r in published_tables(spark, model_out).collect()}
    assert scanned == built and set(scanned) == set(MODEL_TABLES)


def test_a_query_on_one_year_skips_the_files_of_the_other(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path / "model")
    builds.core_model_build(spark, root, out)
    whole, second = read_model_table(spark, out, "fact_transactions"), read_model_table(spark, out, "fact_transactions", year=2)
    assert whole.columns == second.columns == tables.fact_transactions(spark, root).columns
    assert second.count() == whole.where("DAY > 365").count() > 0
    plan = second._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Stored_Year" in plan
    for file in (tmp_path / "model").rglob("Stored_Year=2/*.parquet"):
        days = pq.read_table(file, columns=["DAY"])["DAY"].to_pylist() if "fact_transactions" in str(file) else []
        assert days == sorted(days)
    weekly = read_model_table(spark, out, "fact_causal_weekly", year=1)
    assert 0 < weekly.count() < read_model_table(spark, out, "fact_causal_weekly").count()
