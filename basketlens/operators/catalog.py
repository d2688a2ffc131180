"""Semantic-model spec documents flattened into catalog tables.

A spec document is a JSON object with a model ``name``, ``tables[]`` (each
with ``columns[]`` and optional ``hierarchies[]``), ``relationships[]`` and
``measures[]``. Documents are checked first (a document
is valid when it is a JSON object whose ``name`` is a string and whose
``tables`` is an array) and then parsed with an explicit nested schema. Each
catalog table is one ``posexplode`` away from the parsed documents, so any
number of documents is flattened in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arrays are first read as arrays of texts, then entry by entry, so an entry of the wrong shape
# gives a row of nulls and leaves the others alone.
SPEC_SCHEMA = "name string, version string, tables array<string>, relationships array<string>, measures array<string>"
TABLE_SCHEMA = (
    "name string, source string, kind string, grain string, primaryKey string, rowCount bigint, "
    "isStorytellingTable boolean, `$comment` string, columns array<string>, hierarchies array<string>"
)
COLUMN_SCHEMA = "name string, type string, description string"
HIERARCHY_SCHEMA = "name string, levels array<string>"
RELATIONSHIP_SCHEMA = (
    "`from` string, fromColumn string, `to` string, toColumn string, cardinality string, crossFilter string, `$comment` string"
)
MEASURE_SCHEMA = "name string, `table` string, expression string, format string, description string"


def _entries(df: DataFrame, keep: list, array: str, schema: str, name: str) -> DataFrame:
    """One row per entry of an array of JSON texts: the parsed entry ``name`` and its place ``name_pos`` from 0."""
    texts = df.select(*keep, F.posexplode(array).alias(f"{name}_pos", "_text"))
    return texts.withColumn(name, F.from_json("_text", schema)).drop("_text")


def _is_valid(text: Column) -> Column:
    # ``broken`` gets the document if anything in it can't be parsed or has the wrong type. Of a repeated key, the last value counts.
    head = F.from_json(text, "name variant, tables array<string>, broken string", {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"})
    # Parsing ignores what follows the object. Inside an array, anything but one whole value breaks the count.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    valid = text.rlike(r"^[ \t\r\n]*\{") & alone & head["broken"].isNull() & (F.schema_of_variant(head["name"]) == "STRING") & head["tables"].isNotNull()
    return F.coalesce(valid, F.lit(False))


def classify_specs(model_specs: DataFrame) -> DataFrame:
    """Every document with a validity flag and, for valid ones, its parsed form ``spec``."""
    return model_specs.select(
        "spec_id",
        "received_at",
        "spec_json",
        _is_valid(F.col("spec_json")).alias("valid"),
    ).withColumn("spec", F.when(F.col("valid"), F.from_json("spec_json", SPEC_SCHEMA)))


def valid_specs(classified: DataFrame) -> DataFrame:
    return classified.filter("valid").select("spec_id", F.col("spec.name").alias("model_name"), "spec")


def quarantined_specs(classified: DataFrame) -> DataFrame:
    """Documents that are not a JSON object with a string name and a tables array."""
    return classified.filter(~F.col("valid")).select("spec_id", "received_at", "spec_json")


def _tables(specs: DataFrame) -> DataFrame:
    return _entries(specs, ["spec_id", "model_name"], "spec.tables", TABLE_SCHEMA, "t").withColumn("Table_Order", (F.col("t_pos") + 1).cast("int"))


def catalog_tables(specs: DataFrame) -> DataFrame:
    """One row per table entry of each valid document."""
    t = _tables(specs)
    return t.select(
        "spec_id",
        "Table_Order",
        "model_name",
        F.col("t.name").alias("table_name"),
        F.col("t.source").alias("source_file"),
        F.col("t.kind").alias("kind"),
        F.col("t.grain").alias("grain"),
        F.col("t.primaryKey").alias("primary_key"),
        F.col("t.rowCount").alias("row_count"),
        F.coalesce(F.col("t.isStorytellingTable"), F.lit(False)).alias("is_storytelling_table"),
        F.coalesce(F.col("t.`$comment`"), F.lit("")).alias("comment"),
    )


def catalog_columns(specs: DataFrame) -> DataFrame:
    """One row per column entry of every table of each valid document."""
    keep = ["spec_id", "Table_Order", "model_name", F.col("t.name").alias("table_name")]
    c = _entries(_tables(specs), keep, "t.columns", COLUMN_SCHEMA, "c")
    return c.select(
        "spec_id",
        "Table_Order",
        (F.col("c_pos") + 1).cast("int").alias("Column_Order"),
        "model_name",
        "table_name",
        F.col("c.name").alias("column_name"),
        F.col("c.type").alias("data_type"),
        F.coalesce(F.col("c.description"), F.lit("")).alias("description"),
    )


def catalog_relationships(specs: DataFrame) -> DataFrame:
    """One row per relationship entry of each valid document, repeats kept."""
    r = _entries(specs, ["spec_id", "model_name"], "spec.relationships", RELATIONSHIP_SCHEMA, "r")
    return r.select(
        "spec_id",
        (F.col("r_pos") + 1).cast("int").alias("Relationship_Order"),
        "model_name",
        F.col("r.from").alias("from_table"),
        F.col("r.fromColumn").alias("from_column"),
        F.col("r.to").alias("to_table"),
        F.col("r.toColumn").alias("to_column"),
        F.col("r.cardinality").alias("cardinality"),
        F.col("r.crossFilter").alias("cross_filter"),
        F.coalesce(F.col("r.`$comment`"), F.lit("")).alias("comment"),
    )


# Category of a measure from its lower-cased name: the first rule with a matching
# substring wins, otherwise Headline.
MEASURE_CATEGORY_RULES = (
    ("YoY", ("y1", "y2", "yoy")),
    ("Marketing", ("lift", "exposed", "redeem", "redemption")),
    ("Promotion", ("display", "mailer")),
    ("Cohort", ("growing", "declining", "trend")),
    ("Discount", ("discount",)),
)


def measure_category(name: Column) -> Column:
    """Category of a measure from its name, case ignored (full Unicode lower-casing)."""
    lowered = F.lower(name)
    rule = None
    for category, words in MEASURE_CATEGORY_RULES:
        hit = F.lit(False)
        for w in words:
            hit = hit | lowered.contains(w)
        rule = F.when(hit, F.lit(category)) if rule is None else rule.when(hit, F.lit(category))
    return rule.otherwise(F.lit("Headline"))


def catalog_measures(specs: DataFrame) -> DataFrame:
    """One row per measure entry of each valid document, with a category from its name."""
    mm = _entries(specs, ["spec_id", "model_name"], "spec.measures", MEASURE_SCHEMA, "m")
    return mm.select(
        "spec_id",
        (F.col("m_pos") + 1).cast("int").alias("Measure_Order"),
        "model_name",
        F.col("m.name").alias("measure_name"),
        F.col("m.table").alias("host_table"),
        F.col("m.expression").alias("expression"),
        F.coalesce(F.col("m.format"), F.lit("")).alias("format_string"),
        F.coalesce(F.col("m.description"), F.lit("")).alias("description"),
        measure_category(F.coalesce(F.col("m.name"), F.lit(""))).alias("category"),
    )


def catalog_hierarchies(specs: DataFrame) -> DataFrame:
    """One row per level of every hierarchy of every table of each valid document."""
    keep = ["spec_id", "Table_Order", "model_name", F.col("t.name").alias("table_name")]
    h = _entries(_tables(specs), keep, "t.hierarchies", HIERARCHY_SCHEMA, "h")
    lv = h.select(
        "spec_id", "Table_Order", (F.col("h_pos") + 1).cast("int").alias("Hierarchy_Order"),
        "model_name", "table_name", F.col("h.name").alias("hierarchy_name"),
        F.posexplode("h.levels").alias("l_pos", "level_column"),
    )
    return lv.select(
        "spec_id",
        "Table_Order",
        "Hierarchy_Order",
        (F.col("l_pos") + 1).cast("int").alias("level_order"),
        "model_name",
        "table_name",
        "hierarchy_name",
        "level_column",
    )


CATALOG_BUILDERS = {
    "catalog_tables": catalog_tables,
    "catalog_columns": catalog_columns,
    "catalog_relationships": catalog_relationships,
    "catalog_measures": catalog_measures,
    "catalog_hierarchies": catalog_hierarchies,
}
