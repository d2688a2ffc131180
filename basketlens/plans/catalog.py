"""Catalog tables of the semantic-model spec documents, as jobs over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlens.operators import catalog as cat
from basketlens.plans.base import model_query
from basketlens.plans.model import RetailModel


def _specs(m: RetailModel) -> DataFrame:
    return cat.valid_specs(cat.classify_specs(m.model_specs))


@model_query
def catalog_tables(m: RetailModel) -> DataFrame:
    """One row per table declared in each valid spec document."""
    return cat.catalog_tables(_specs(m))


@model_query
def catalog_columns(m: RetailModel) -> DataFrame:
    """One row per column of every table in each valid spec document."""
    return cat.catalog_columns(_specs(m))


@model_query
def catalog_relationships(m: RetailModel) -> DataFrame:
    """One row per relationship declared in each valid spec document."""
    return cat.catalog_relationships(_specs(m))


@model_query
def catalog_measures(m: RetailModel) -> DataFrame:
    """One row per measure of each valid spec document, with a category from its name."""
    return cat.catalog_measures(_specs(m))


@model_query
def catalog_hierarchies(m: RetailModel) -> DataFrame:
    """One row per hierarchy level of every table in each valid spec document."""
    return cat.catalog_hierarchies(_specs(m))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB over the raw spec documents).

_VALID = """
WITH valid AS (
  SELECT spec_id, spec_json AS j, json_extract_string(spec_json, '/name') AS model_name
  FROM model_specs
  WHERE json_valid(spec_json) AND json_type(spec_json) = 'OBJECT'
    AND coalesce(json_type(spec_json, '/name') = 'VARCHAR', false)
    AND coalesce(json_type(spec_json, '/tables') = 'ARRAY', false)
),
tbl AS (
  SELECT v.spec_id, v.model_name, v.j, CAST(i AS INTEGER) AS i, '/tables/' || i AS p
  FROM valid v, range(CAST(json_array_length(v.j, '/tables') AS BIGINT)) r(i)
)
"""

CATALOG_TABLES_SQL = _VALID + """
SELECT spec_id, i + 1 AS Table_Order, model_name,
       json_extract_string(j, p || '/name') AS table_name,
       json_extract_string(j, p || '/source') AS source_file,
       json_extract_string(j, p || '/kind') AS kind,
       json_extract_string(j, p || '/grain') AS grain,
       json_extract_string(j, p || '/primaryKey') AS primary_key,
       CAST(json_extract(j, p || '/rowCount') AS BIGINT) AS row_count,
       coalesce(CAST(json_extract(j, p || '/isStorytellingTable') AS BOOLEAN), false) AS is_storytelling_table,
       coalesce(json_extract_string(j, p || '/$comment'), '') AS comment
FROM tbl
"""

CATALOG_COLUMNS_SQL = _VALID + """
, col AS (
  SELECT t.*, CAST(c AS INTEGER) AS c, t.p || '/columns/' || c AS q
  FROM tbl t, range(CAST(coalesce(json_array_length(t.j, t.p || '/columns'), 0) AS BIGINT)) r(c)
)
SELECT spec_id, i + 1 AS Table_Order, c + 1 AS Column_Order, model_name,
       json_extract_string(j, p || '/name') AS table_name,
       json_extract_string(j, q || '/name') AS column_name,
       json_extract_string(j, q || '/type') AS data_type,
       coalesce(json_extract_string(j, q || '/description'), '') AS description
FROM col
"""

CATALOG_RELATIONSHIPS_SQL = _VALID + """
, rel AS (
  SELECT v.*, CAST(k AS INTEGER) AS k, '/relationships/' || k AS q
  FROM valid v, range(CAST(coalesce(json_array_length(v.j, '/relationships'), 0) AS BIGINT)) r(k)
)
SELECT spec_id, k + 1 AS Relationship_Order, model_name,
       json_extract_string(j, q || '/from') AS from_table,
       json_extract_string(j, q || '/fromColumn') AS from_column,
       json_extract_string(j, q || '/to') AS to_table,
       json_extract_string(j, q || '/toColumn') AS to_column,
       json_extract_string(j, q || '/cardinality') AS cardinality,
       json_extract_string(j, q || '/crossFilter') AS cross_filter,
       coalesce(json_extract_string(j, q || '/$comment'), '') AS comment
FROM rel
"""

CATALOG_MEASURES_SQL = _VALID + """
, mea AS (
  SELECT v.*, CAST(k AS INTEGER) AS k, '/measures/' || k AS q, lower(coalesce(json_extract_string(v.j, '/measures/' || k || '/name'), '')) AS ln
  FROM valid v, range(CAST(coalesce(json_array_length(v.j, '/measures'), 0) AS BIGINT)) r(k)
)
SELECT spec_id, k + 1 AS Measure_Order, model_name,
       json_extract_string(j, q || '/name') AS measure_name,
       json_extract_string(j, q || '/table') AS host_table,
       json_extract_string(j, q || '/expression') AS expression,
       coalesce(json_extract_string(j, q || '/format'), '') AS format_string,
       coalesce(json_extract_string(j, q || '/description'), '') AS description,
       CASE WHEN ln LIKE '%y1%' OR ln LIKE '%y2%' OR ln LIKE '%yoy%' THEN 'YoY'
            WHEN ln LIKE '%lift%' OR ln LIKE '%exposed%' OR ln LIKE '%redeem%' OR ln LIKE '%redemption%' THEN 'Marketing'
            WHEN ln LIKE '%display%' OR ln LIKE '%mailer%' THEN 'Promotion'
            WHEN ln LIKE '%growing%' OR ln LIKE '%declining%' OR ln LIKE '%trend%' THEN 'Cohort'
            WHEN ln LIKE '%discount%' THEN 'Discount'
            ELSE 'Headline' END AS category
FROM mea
"""

CATALOG_HIERARCHIES_SQL = _VALID + """
, hie AS (
  SELECT t.*, CAST(h AS INTEGER) AS h, t.p || '/hierarchies/' || h AS q
  FROM tbl t, range(CAST(coalesce(json_array_length(t.j, t.p || '/hierarchies'), 0) AS BIGINT)) r(h)
),
lev AS (
  SELECT x.*, CAST(l AS INTEGER) AS l
  FROM hie x, range(CAST(coalesce(json_array_length(x.j, x.q || '/levels'), 0) AS BIGINT)) r(l)
)
SELECT spec_id, i + 1 AS Table_Order, h + 1 AS Hierarchy_Order, l + 1 AS level_order, model_name,
       json_extract_string(j, p || '/name') AS table_name,
       json_extract_string(j, q || '/name') AS hierarchy_name,
       json_extract_string(j, q || '/levels/' || l) AS level_column
FROM lev
"""

MODEL_CATALOG_BUILD_SQL = (
    "WITH t AS (" + CATALOG_TABLES_SQL.strip() + "), c AS (" + CATALOG_COLUMNS_SQL.strip() + "), r AS ("
    + CATALOG_RELATIONSHIPS_SQL.strip() + "), m AS (" + CATALOG_MEASURES_SQL.strip() + "), h AS ("
    + CATALOG_HIERARCHIES_SQL.strip() + ")\n"
    "SELECT 'catalog_tables' AS table_name, count(*) AS row_count FROM t UNION ALL "
    "SELECT 'catalog_columns', count(*) FROM c UNION ALL SELECT 'catalog_relationships', count(*) FROM r UNION ALL "
    "SELECT 'catalog_measures', count(*) FROM m UNION ALL SELECT 'catalog_hierarchies', count(*) FROM h UNION ALL "
    "SELECT 'quarantine', count(*) FROM model_specs WHERE NOT (json_valid(spec_json) AND json_type(spec_json) = 'OBJECT' "
    "AND coalesce(json_type(spec_json, '/name') = 'VARCHAR', false) AND coalesce(json_type(spec_json, '/tables') = 'ARRAY', false))"
)
