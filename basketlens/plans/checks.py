"""Checks of the model and its inputs: counts, keys, ranges, relationships and headline KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens import config
from basketlens.operators.validation import count_profile, key_check, orphan_check, range_checks, union_all
from basketlens.plans import sql_common as sql
from basketlens.plans.base import model_query
from basketlens.plans.model import MODEL_TABLES, RetailModel
from basketlens.plans.reports import HEADLINE_KPIS_SQL, headline_kpis
from basketlens.plans.sql_common import with_ctes

# Declared primary keys and grains: model tables first, then the raw inputs that should carry them.
MODEL_KEYS = (
    ("dim_date", ("Day_Idx",)),
    ("dim_product", ("PRODUCT_ID",)),
    ("dim_store", ("STORE_ID",)),
    ("dim_campaign", ("CAMPAIGN",)),
    ("dim_coupon", ("COUPON_UPC",)),
    ("dim_household", ("household_key",)),
    ("bridge_coupon_product", ("COUPON_UPC", "PRODUCT_ID", "CAMPAIGN")),
    ("fact_causal_weekly", ("PRODUCT_ID", "WEEK_NO")),
    ("fact_campaign_received", ("household_key", "CAMPAIGN")),
)
INPUT_KEYS = (
    ("product", ("PRODUCT_ID",)),
    ("campaign_desc", ("CAMPAIGN",)),
    ("hh_demographic", ("household_key",)),
    ("campaign_table", ("household_key", "CAMPAIGN")),
    ("causal_data", ("PRODUCT_ID", "STORE_ID", "WEEK_NO")),
)

# The model's fourteen declared relationships: from table and column to table and column.
RELATIONSHIPS = (
    ("fact_transactions", "household_key", "dim_household", "household_key"),
    ("fact_transactions", "PRODUCT_ID", "dim_product", "PRODUCT_ID"),
    ("fact_transactions", "STORE_ID", "dim_store", "STORE_ID"),
    ("fact_transactions", "DAY", "dim_date", "Day_Idx"),
    ("fact_causal_weekly", "PRODUCT_ID", "dim_product", "PRODUCT_ID"),
    ("fact_causal_weekly", "WEEK_NO", "dim_date", "Week_No"),
    ("fact_coupon_redemption", "household_key", "dim_household", "household_key"),
    ("fact_coupon_redemption", "COUPON_UPC", "dim_coupon", "COUPON_UPC"),
    ("fact_coupon_redemption", "CAMPAIGN", "dim_campaign", "CAMPAIGN"),
    ("fact_coupon_redemption", "DAY", "dim_date", "Day_Idx"),
    ("fact_campaign_received", "household_key", "dim_household", "household_key"),
    ("fact_campaign_received", "CAMPAIGN", "dim_campaign", "CAMPAIGN"),
    ("bridge_coupon_product", "COUPON_UPC", "dim_coupon", "COUPON_UPC"),
    ("bridge_coupon_product", "PRODUCT_ID", "dim_product", "PRODUCT_ID"),
)

# Model tables with one row per raw input row, profiled one column at a time.
LINE_LEVEL_TABLES = ("fact_transactions",)

# Allowed ranges of the transaction fact's columns (None: unbounded on that side).
DEFAULT_RANGES = {
    "DAY": (1, config.LAST_DAY),
    "WEEK_NO": (1, 102),
    "SALES_VALUE": (0, None),
    "QUANTITY": (0, None),
    "TRANS_HOUR": (0, 23),
}


def _with_targets(checks: DataFrame, targets: DataFrame | None, keys: list[str], value: str) -> DataFrame:
    if targets is None:
        return checks.withColumn("Expected", F.lit(None).cast("long")).withColumn(
            "Passed", F.lit(None).cast("boolean")
        )
    joined = checks.join(targets, keys, "left")
    return joined.withColumn("Passed", F.when(F.col("Expected").isNotNull(), F.col(value) == F.col("Expected")))


@model_query
def validate_counts(m: RetailModel, targets: DataFrame | None = None) -> DataFrame:
    """Row counts and per-column distinct counts of the eleven model tables.

    ``targets`` may hold (Table_Name, Column_Name, Metric, Expected); a check
    passes when its observed value equals the target.
    """
    profiles = union_all(
        [count_profile(name, getattr(m, name), per_column=name in LINE_LEVEL_TABLES) for name in MODEL_TABLES]
    )
    if targets is not None:
        targets = targets.select("Table_Name", "Column_Name", "Metric", F.col("Expected").cast("long"))
        joined = profiles.join(
            targets,
            (profiles.Table_Name == targets.Table_Name)
            & profiles.Column_Name.eqNullSafe(targets.Column_Name)
            & (profiles.Metric == targets.Metric),
            "left",
        ).select(profiles["*"], targets.Expected)
        return joined.withColumn("Passed", F.when(F.col("Expected").isNotNull(), F.col("Observed") == F.col("Expected")))
    return _with_targets(profiles, None, [], "Observed")


@model_query
def validate_keys(m: RetailModel) -> DataFrame:
    """Primary keys are unique and declared grains hold, in the model and in the raw inputs."""
    checks = [key_check(name, getattr(m, name), list(keys)) for name, keys in MODEL_KEYS]
    checks += [key_check(name, m.input(name), list(keys)) for name, keys in INPUT_KEYS]
    return union_all(checks)


@model_query
def validate_ranges(m: RetailModel, ranges: dict | None = None) -> DataFrame:
    """Minimum, maximum, nulls and out-of-range counts of the transaction fact's key columns."""
    return range_checks(m.fact_transactions, ranges or DEFAULT_RANGES)


@model_query
def validate_relationships(m: RetailModel) -> DataFrame:
    """Orphan rows of each of the model's fourteen declared relationships."""
    return union_all(
        [orphan_check(f, getattr(m, f), fc, t, getattr(m, t), tc) for f, fc, t, tc in RELATIONSHIPS]
    )


@model_query
def validate_headline_kpis(m: RetailModel, targets: DataFrame | None = None) -> DataFrame:
    """Headline KPIs against expected values within a relative tolerance.

    ``targets`` may hold (KPI, Expected, Tolerance); a KPI without a target,
    or with a null observed value, is not judged.
    """
    kpis = headline_kpis.over(m)
    pairs = [F.struct(F.lit(c).alias("KPI"), F.col(c).cast("double").alias("Observed")) for c in kpis.columns]
    observed = kpis.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    if targets is None:
        return observed.select(
            "KPI",
            "Observed",
            F.lit(None).cast("double").alias("Expected"),
            F.lit(None).cast("double").alias("Tolerance"),
            F.lit(None).cast("boolean").alias("Passed"),
        )
    t = targets.select("KPI", F.col("Expected").cast("double"), F.col("Tolerance").cast("double"))
    joined = observed.join(t, "KPI", "left")
    ok = F.abs(F.col("Observed") - F.col("Expected")) <= F.col("Tolerance") * F.abs(F.col("Expected"))
    return joined.select(
        "KPI",
        "Observed",
        "Expected",
        "Tolerance",
        F.when(F.col("Expected").isNotNull() & F.col("Observed").isNotNull(), ok).alias("Passed"),
    )


# ---------------------------------------------------------------------------
# Check SQL (DuckDB over the raw inputs).

_MODEL = with_ctes(*sql.ALL_MODEL_TABLES)

VALIDATE_COUNTS_SQL = _MODEL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS Table_Name, CAST(NULL AS VARCHAR) AS Column_Name, 'rows' AS Metric, count(*) AS Observed, "
    f"CAST(NULL AS BIGINT) AS Expected, CAST(NULL AS BOOLEAN) AS Passed FROM {t}\n"
    + "".join(
        f"UNION ALL SELECT '{t}', '{c}', 'distinct', count(DISTINCT {c}), NULL, NULL FROM {t}\n" for c in cols
    )
    for t, cols in sql.MODEL_COLUMNS.items()
)

VALIDATE_KEYS_SQL = _MODEL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS Table_Name, '{','.join(k)}' AS Key_Columns, (SELECT count(*) FROM {t}) AS Rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS Distinct_Keys, "
    f"(SELECT count(*) FROM {t}) = (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS Passed"
    for t, k in MODEL_KEYS + INPUT_KEYS
)

VALIDATE_RANGES_SQL = with_ctes(sql.FACT_TRANSACTIONS) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS Column_Name, CAST(min({c}) AS DOUBLE) AS Min_Value, CAST(max({c}) AS DOUBLE) AS Max_Value, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS Nulls, "
    f"count(*) FILTER (WHERE {' OR '.join(p for p in ((f'{c} < {lo}' if lo is not None else ''), (f'{c} > {hi}' if hi is not None else '')) if p)}) AS Out_Of_Range, "
    f"count(*) FILTER (WHERE {' OR '.join(p for p in ((f'{c} < {lo}' if lo is not None else ''), (f'{c} > {hi}' if hi is not None else '')) if p)}) = 0 AS Passed "
    f"FROM fact_transactions"
    for c, (lo, hi) in DEFAULT_RANGES.items()
)

VALIDATE_RELATIONSHIPS_SQL = _MODEL + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS From_Table, '{fc}' AS From_Column, '{t}' AS To_Table, '{tc}' AS To_Column, "
    f"count(*) AS Orphan_Rows, count(*) = 0 AS Passed FROM {f} a "
    f"WHERE a.{fc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {t} b WHERE b.{tc} = a.{fc})"
    for f, fc, t, tc in RELATIONSHIPS
)

VALIDATE_HEADLINE_KPIS_SQL = (
    "WITH h AS (" + HEADLINE_KPIS_SQL.strip() + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{k}' AS KPI, CAST({k} AS DOUBLE) AS Observed, CAST(NULL AS DOUBLE) AS Expected, "
        f"CAST(NULL AS DOUBLE) AS Tolerance, CAST(NULL AS BOOLEAN) AS Passed FROM h"
        for k in (
            "Total_Sales", "Gross_Sales", "Total_Units", "Total_Baskets", "Active_Households", "Avg_Basket_Value",
            "Spend_per_Household", "Total_Discount", "Discount_Rate", "Retail_Discount", "Coupon_Discount",
            "Households_Reached", "Coupons_Redeemed", "Households_Redeeming",
        )
    )
)

# Row counts the core build reports, one per model table.
CORE_MODEL_BUILD_SQL = _MODEL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in sql.MODEL_COLUMNS
)
