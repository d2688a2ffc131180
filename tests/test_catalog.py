"""Catalog tables from semantic-model spec documents.

The documents below are made up for the tests, including a truncated one.
"""

from __future__ import annotations

import datetime as dt
import json

from basketlens.sources.schemas import INPUT_SCHEMAS
from basketlens.operators import catalog as cat
from basketlens.plans import builds, catalog
from tests.conftest import make_model

SPEC = {
    "name": "shop-model",
    "version": "1",
    "tables": [
        {
            "name": "fact_sales",
            "source": "fact_sales.parquet",
            "kind": "fact",
            "grain": "one row per line",
            "rowCount": 12,
            "columns": [{"name": "day", "type": "Int64", "description": "Day index"}, {"name": "amount"}],
            "hierarchies": [{"name": "Path", "levels": ["year", "week", "day"]}],
        },
        {
            "name": "dim_shop",
            "kind": "dimension",
            "primaryKey": "shop_id",
            "isStorytellingTable": True,
            "$comment": "Shops",
            "columns": [{"name": "shop_id", "type": "Int64"}],
        },
    ],
    "relationships": [
        {"from": "fact_sales", "fromColumn": "shop_id", "to": "dim_shop", "toColumn": "shop_id", "cardinality": "many-to-one"},
        {"from": "fact_sales", "fromColumn": "shop_id", "to": "dim_shop", "toColumn": "shop_id", "cardinality": "many-to-one"},
    ],
    "measures": [
        {"name": "DISCOUNT Y1", "table": "fact_sales", "expression": "SUM(x)"},
        {"name": "Flat Shoppers", "table": "fact_sales", "expression": "COUNT(x)", "format": "0"},
        {"name": "Tráfico Display", "table": "fact_sales", "expression": "SUM(y)", "description": "d"},
        {"name": "Redemption Rate", "table": "fact_sales", "expression": "r"},
        {"name": "HH Declining", "table": "fact_sales", "expression": "c"},
        {"name": "Total Discount", "table": "fact_sales", "expression": "d"},
    ],
}


def specs_model(spark):
    text = json.dumps(SPEC, ensure_ascii=False)
    t = dt.datetime(2021, 1, 1)
    return make_model(
        spark,
        model_specs=[
            (1, t, text),
            (2, t, text),
            (3, t, text[: len(text) // 2]),
            (4, t, json.dumps({"name": 5, "tables": []})),
            (5, t, json.dumps({"name": "x", "tables": {}})),
            (6, t, json.dumps(["not", "an", "object"])),
            (7, t, json.dumps({"name": "bare", "tables": []})),
        ],
    )


def test_validity_and_quarantine(spark):
    classified = cat.classify_specs(specs_model(spark).model_specs)
    valid = {r["spec_id"]: r["valid"] for r in classified.collect()}
    assert valid == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: True}
    assert sorted(r["spec_id"] for r in cat.quarantined_specs(classified).collect()) == [3, 4, 5, 6]


def test_catalog_tables_and_columns(spark):
    m = specs_model(spark)
    t = {(r["spec_id"], r["Table_Order"]): r for r in catalog.catalog_tables.over(m).collect()}
    assert len(t) == 4
    first, second = t[(1, 1)], t[(1, 2)]
    assert (first["model_name"], first["table_name"], first["grain"], first["row_count"]) == (
        "shop-model", "fact_sales", "one row per line", 12,
    )
    assert (first["is_storytelling_table"], first["comment"], first["primary_key"]) == (False, "", None)
    assert (second["is_storytelling_table"], second["comment"], second["source_file"]) == (True, "Shops", None)
    cols = {(r["spec_id"], r["Table_Order"], r["Column_Order"]): r for r in catalog.catalog_columns.over(m).collect()}
    assert len(cols) == 6
    assert (cols[(1, 1, 2)]["column_name"], cols[(1, 1, 2)]["data_type"], cols[(1, 1, 2)]["description"]) == (
        "amount", None, "",
    )


def test_catalog_relationships_keep_repeats(spark):
    rows = catalog.catalog_relationships.over(specs_model(spark)).collect()
    assert sorted((r["spec_id"], r["Relationship_Order"]) for r in rows) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert all(r["cross_filter"] is None and r["comment"] == "" for r in rows)


def test_measure_categories(spark):
    rows = {r["measure_name"]: r for r in catalog.catalog_measures.over(specs_model(spark)).collect() if r["spec_id"] == 1}
    assert {n: r["category"] for n, r in rows.items()} == {
        "DISCOUNT Y1": "YoY",
        "Flat Shoppers": "Headline",
        "Tráfico Display": "Promotion",
        "Redemption Rate": "Marketing",
        "HH Declining": "Cohort",
        "Total Discount": "Discount",
    }
    assert rows["DISCOUNT Y1"]["format_string"] == "" and rows["Flat Shoppers"]["format_string"] == "0"


def test_hierarchy_levels_numbered_from_one(spark):
    rows = [r for r in catalog.catalog_hierarchies.over(specs_model(spark)).collect() if r["spec_id"] == 1]
    assert [(r["level_order"], r["level_column"]) for r in sorted(rows, key=lambda r: r["level_order"])] == [
        (1, "year"), (2, "week"), (3, "day"),
    ]
    assert {(r["Table_Order"], r["Hierarchy_Order"], r["hierarchy_name"]) for r in rows} == {(1, 1, "Path")}


def test_catalog_build_writes_quarantine(spark, tmp_path):
    m = specs_model(spark)
    written, quarantine = builds._catalog_tables(m.model_specs)
    assert quarantine.count() == 4
    counts = builds.write_tables(spark, {**written, "quarantine": quarantine}, str(tmp_path))
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {
        "catalog_tables": 4,
        "catalog_columns": 6,
        "catalog_relationships": 4,
        "catalog_measures": 12,
        "catalog_hierarchies": 6,
        "quarantine": 4,
    }


def test_text_around_the_object_is_quarantined_and_odd_entries_leave_the_others(spark):
    t = dt.datetime(2021, 1, 1)
    odd = {"name": "m", "tables": [3, {"name": "t", "columns": ["x", {"name": "c"}], "hierarchies": [1, {"name": "h", "levels": ["a"]}]}], "relationships": [None, {"from": "t"}], "measures": [[], {"name": "n"}]}
    texts = [json.dumps(odd), '{"name":"a","tables":[]} trailing', '{"name":"a","tables":[]}]', '{"name":"a","tables":[]} {}', '{"name":"a","tables":[]},1', ' {"name":"a","tables":[]} ']
    classified = cat.classify_specs(make_model(spark, model_specs=[(i, t, x) for i, x in enumerate(texts)]).model_specs)
    specs = cat.valid_specs(classified)
    assert {r["spec_id"] for r in specs.collect()} == {0, 5}
    assert {(r["Table_Order"], r["table_name"]) for r in cat.catalog_tables(specs).collect()} == {(1, None), (2, "t")}
    assert {(r["Column_Order"], r["column_name"]) for r in cat.catalog_columns(specs).collect()} == {(1, None), (2, "c")}
    assert [r["level_column"] for r in cat.catalog_hierarchies(specs).collect()] == ["a"]
    assert {r["from_table"] for r in cat.catalog_relationships(specs).collect()} == {None, "t"}
    assert {r["measure_name"] for r in cat.catalog_measures(specs).collect()} == {None, "n"}


def test_repeated_keys_are_valid_and_the_last_counts(spark):
    text = '{"name": "a", "name": "b", "tables": [{"name": "x", "name": "y"}]}'
    specs = cat.valid_specs(cat.classify_specs(spark.createDataFrame([(1, None, text)], INPUT_SCHEMAS["model_specs"])))
    assert [(r["model_name"], r["table_name"]) for r in cat.catalog_tables(specs).collect()] == [("b", "y")]
