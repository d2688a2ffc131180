"""Readers and writers: CSV round trip, header checks, run manifests."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from basketlens.sources.readers import SchemaMismatch, read_csv_input, read_input
from basketlens.sources.schemas import INPUT_SCHEMAS
from basketlens.sources.sinks import published_tables, read_model_table, table_path, write_tables
from tests.conftest import data_dir


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    root = data_dir("odd")
    for name in ("transaction_data", "product", "hh_demographic", "causal_data"):
        original = read_input(spark, root, name)
        path = str(tmp_path / name)
        (
            original.write.option("header", True)
            .option("escape", '"')
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        back = read_csv_input(spark, path, name)
        assert back.schema == original.schema
        if name == "transaction_data":
            assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
        else:
            # CSV cannot tell an empty string from a missing value; compare with that folded.
            def fold(df):
                return df.select([F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])

            assert fold(back).exceptAll(fold(original)).count() == 0
            assert fold(original).exceptAll(fold(back)).count() == 0


# Made up for the test: values that a careless reader would split, unescape, trim or take for null.
ODD_TEXTS = ['5" "x" pan', "a,b", "line\nbreak", "both\r\nbreaks", "back\\slash\\", " padded\t", "ÈÑ ü", "NA", '"', ",", "", None]


def test_standard_csv_is_read_by_column_name(spark, tmp_path):
    names = ["COMMODITY_DESC", "PRODUCT_ID", "extra", "BRAND", "MANUFACTURER", "CURR_SIZE_OF_PRODUCT", "SUB_COMMODITY_DESC", "DEPARTMENT"]
    path = tmp_path / "product.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(names)
        writer.writerows([t, i, "x,\ny", t, 7, t, t, "D"] for i, t in enumerate(ODD_TEXTS))
    rows = {r["PRODUCT_ID"]: r for r in read_csv_input(spark, str(path), "product").collect()}
    assert len(rows) == len(ODD_TEXTS) and list(rows[0].asDict()) == INPUT_SCHEMAS["product"].fieldNames()
    for i, text in enumerate(ODD_TEXTS):
        assert (rows[i]["COMMODITY_DESC"], rows[i]["BRAND"], rows[i]["MANUFACTURER"], rows[i]["DEPARTMENT"]) == (text or None, text or None, 7, "D")


def test_csv_without_a_column_or_with_a_wrong_value_fails(spark, tmp_path):
    camp = read_input(spark, data_dir("sf0.001"), "campaign_desc")
    camp.drop("END_DAY").write.option("header", True).csv(str(tmp_path / "missing"))
    with pytest.raises(SchemaMismatch, match="missing column END_DAY"):
        read_csv_input(spark, str(tmp_path / "missing"), "campaign_desc")
    camp.withColumn("END_DAY", F.lit("soon")).write.option("header", True).csv(str(tmp_path / "wrong"))
    with pytest.raises(Exception, match="soon"):
        read_csv_input(spark, str(tmp_path / "wrong"), "campaign_desc").collect()


def test_newest_complete_run_is_read(spark, tmp_path):
    out = str(tmp_path / "out")
    first = spark.range(3).withColumnRenamed("id", "x")
    write_tables(spark, {"t": first}, out, run_id="20200101T000000-aaaa")
    write_tables(spark, {"t": spark.range(5).withColumnRenamed("id", "x")}, out, run_id="20200102T000000-bbbb")
    # A run that stopped before publishing leaves tables but no manifest.
    spark.range(9).withColumnRenamed("id", "x").write.parquet(table_path(out, "20200103T000000-cccc", "t"))
    assert read_model_table(spark, out, "t").count() == 5
    latest = published_tables(spark, out).collect()
    assert [(r["table_name"], r["row_count"], r["run_id"]) for r in latest] == [("t", 5, "20200102T000000-bbbb")]
