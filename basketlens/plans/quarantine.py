"""Checking the raw inputs against their documented values before a build.

Each row is tagged with every rule it breaks and written once, either to the accepted or to the quarantined side of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlens import config
from basketlens.plans.model import RetailModel
from basketlens.plans.workspace import job_dir
from basketlens.sources.sinks import new_run_id, read_model_table, write_tables

LAST_WEEK = 102
#: In-store display and mailer codes in use; 0 is none.
DISPLAY_CODES = ("0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "A")
MAILER_CODES = ("0", "A", "C", "D", "F", "H", "J", "L", "P", "X", "Z")


def _known(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``rows`` with ``_known``, true where the column's value is among ``values``."""
    return rows.join(values.select(column).distinct().withColumn("_known", F.lit(True)), column, "left")


def _rules(m: RetailModel) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Per table: its rows and, by rule, what a sound row fulfils. Null doesn't."""
    time, known = F.col("TRANS_TIME"), F.col("_known")
    single = m.hh_demographic.groupBy("household_key").count().where("count = 1")
    return {
        "transaction_data": (_known(m.transaction_data, "PRODUCT_ID", m.product), {
            "day": F.col("DAY").between(1, config.LAST_DAY), "week": F.col("WEEK_NO").between(1, LAST_WEEK), "sales": F.col("SALES_VALUE") >= 0,
            "quantity": F.col("QUANTITY") >= 0, "time": time.between(0, 2359) & (time % 100 < 60), "product": known,
        }),
        "causal_data": (m.causal_data, {"display": F.col("display").isin(*DISPLAY_CODES), "mailer": F.col("mailer").isin(*MAILER_CODES)}),
        "coupon_redempt": (_known(m.coupon_redempt, "CAMPAIGN", m.campaign_desc), {"day": F.col("DAY").between(1, config.LAST_DAY), "campaign": known}),
        "hh_demographic": (_known(m.hh_demographic, "household_key", single), {"household": known}),
    }


def quarantine_inputs(m: RetailModel, out_dir: str) -> DataFrame:
    """Write the accepted and the quarantined rows of each checked table; count the rows that break each rule.

    A row that breaks any rule of its table is quarantined with the names of all it breaks (``Broken_Rules``); every other row is accepted.
    Repeated rows count each time. The result has a row per rule and, per table, one for ``any``.
    """
    tagged, seen = {}, {}
    for name, (rows, rules) in _rules(m).items():
        broken = F.array_compact(F.array(*(F.when(~F.coalesce(good, F.lit(False)), F.lit(rule)) for rule, good in rules.items())))
        columns = m.input(name).columns
        seen[name] = Observation()
        tagged[name] = rows.select(*columns, broken.alias("Broken_Rules")).withColumn("Side", F.when(F.size("Broken_Rules") == 0, "accepted").otherwise("quarantined")).observe(
            seen[name], F.count("*").alias("read"), F.count_if(F.col("Side") == "quarantined").alias("any"),
            *(F.count_if(F.array_contains("Broken_Rules", rule)).alias(f"rule_{rule}") for rule in rules),
        )
    write_tables(m.spark, tagged, out_dir, run_id=new_run_id(), partition_by=dict.fromkeys(tagged, "Side"))
    counts = [
        (name, rule.removeprefix("rule_"), o.get["read"], failed)
        for name, o in seen.items() for rule, failed in o.get.items() if rule != "read"
    ]
    return m.spark.createDataFrame(counts, "Table_Name string, Rule string, Rows_Read bigint, Failed_Rows bigint")


def accepted_rows(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The rows of a checked table that break no rule, in its own columns."""
    return read_model_table(spark, out_dir, name).where("Side = 'accepted'").drop("Side", "Broken_Rules")


def quarantined_rows(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The rows of a checked table that break a rule, with the rules that they break."""
    return read_model_table(spark, out_dir, name).where("Side = 'quarantined'").drop("Side")


def raw_input_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check the dataset's raw inputs, set bad rows aside with their reasons, and count failures per rule."""
    return quarantine_inputs(RetailModel(spark, root), out_dir or job_dir(spark, root, "quarantine"))


# ---------------------------------------------------------------------------
# Check SQL

RAW_INPUT_QUARANTINE_SQL = """
WITH checked AS (
  SELECT 'transaction_data' AS t, [
    struct_pack(r := 'day', ok := DAY BETWEEN 1 AND 711), struct_pack(r := 'week', ok := WEEK_NO BETWEEN 1 AND 102),
    struct_pack(r := 'sales', ok := SALES_VALUE >= 0), struct_pack(r := 'quantity', ok := QUANTITY >= 0),
    struct_pack(r := 'time', ok := TRANS_TIME BETWEEN 0 AND 2359 AND TRANS_TIME % 100 < 60),
    struct_pack(r := 'product', ok := PRODUCT_ID IN (SELECT PRODUCT_ID FROM product))] AS rules FROM transaction_data
  UNION ALL SELECT 'causal_data', [
    struct_pack(r := 'display', ok := display IN ('0','1','2','3','4','5','6','7','8','9','A')),
    struct_pack(r := 'mailer', ok := mailer IN ('0','A','C','D','F','H','J','L','P','X','Z'))] FROM causal_data
  UNION ALL SELECT 'coupon_redempt', [
    struct_pack(r := 'day', ok := DAY BETWEEN 1 AND 711),
    struct_pack(r := 'campaign', ok := CAMPAIGN IN (SELECT CAMPAIGN FROM campaign_desc))] FROM coupon_redempt
  UNION ALL SELECT 'hh_demographic', [struct_pack(r := 'household', ok := count(*) OVER (PARTITION BY household_key) = 1)] FROM hh_demographic
),
flat AS (
  SELECT t, unnest(list_append(rules, struct_pack(r := 'any', ok := len(list_filter(rules, lambda x: NOT coalesce(x.ok, false))) = 0))) AS rule FROM checked
)
SELECT t AS Table_Name, rule.r AS Rule, count(*) AS Rows_Read, count(*) FILTER (WHERE NOT coalesce(rule.ok, false)) AS Failed_Rows
FROM flat GROUP BY 1, 2
"""
