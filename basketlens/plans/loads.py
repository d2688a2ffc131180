"""Adding new purchases to a stored model load by load, without rebuilding it."""

from __future__ import annotations

import json
from decimal import Decimal
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import money, money_total, trend_label, zero_money
from basketlens.operators.facts import build_fact_transactions
from basketlens.operators.household_table import stored_households, touched_buckets, write_buckets
from basketlens.operators.households import yearly_spend_columns
from basketlens.plans.workspace import job_dir
from basketlens.sources.readers import read_input
from basketlens.sources.schemas import TRANSACTION_DATA
from basketlens.sources.versions import VersionedTables

FACT = "fact_transactions"
REPORT = "Load_No int, New_Lines bigint, Households bigint, New_Households bigint, Trend_Changes bigint, Stored_Sales decimal(18,2)"

#: The last week of each load but the final one.
LOAD_WEEKS = (98, 99, 100, 101)


def add_load(spark: SparkSession, out_dir: str, load_no: int, lines: DataFrame) -> None:
    """Add line items to the stored transaction fact and bring the stored household table up to date.

    ``lines`` has the columns of transaction_data. Both tables and the load's report appear at once, when all is written. A
    load is known by its number: given again, it changes nothing. Only the households of the load are computed, and only their buckets rewritten.
    """
    store = VersionedTables(spark, out_dir)
    loads = {int(k): json.loads(v) for k, v in store.notes(FACT).items()}
    if load_no in loads:
        return
    sold, met = Observation(), Observation()
    fact = build_fact_transactions(lines).observe(sold, F.count("*").alias("lines"), money_total("SALES_VALUE").cast("string").alias("sales"))
    fact_path = store.write(fact)

    added = lines.groupBy("household_key").agg(*yearly_spend_columns()).persist()
    buckets = touched_buckets(added)
    changed = {}
    if buckets:
        old = stored_households(store, buckets).withColumnsRenamed({"Spend_Y1": "old_1", "Spend_Y2": "old_2", "HH_Trend": "old_trend"})
        spend = [money(F.coalesce(f"old_{y}", zero_money()) + F.coalesce(f"Spend_Y{y}", zero_money())).alias(f"Spend_Y{y}") for y in (1, 2)]
        both = old.join(added, "household_key", "full").select("household_key", *spend, "old_trend", F.col("Spend_Y1").isNotNull().alias("bought"))
        both = both.withColumn("HH_Trend", trend_label("Spend_Y1", "Spend_Y2")).observe(
            met, F.count_if("bought").alias("all"), F.count_if(F.col("old_trend").isNull()).alias("new"),
            F.count_if(F.col("old_trend") != F.col("HH_Trend")).alias("moved"),
        )
        changed = write_buckets(store, both.drop("old_trend", "bought"), buckets)
    added.unpersist()
    households = met.get if buckets else {"all": 0, "new": 0, "moved": 0}
    stored = sum((Decimal(load["sales"]) for load in loads.values()), Decimal(sold.get["sales"] or 0))
    note = {"lines": sold.get["lines"], **households, "sales": str(sold.get["sales"] or 0), "stored": str(stored)}
    store.publish(changed | {(FACT, str(load_no)): (fact_path, json.dumps(note))})


def load_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each load changed."""
    notes = [(int(n), note) for n, note in VersionedTables(spark, out_dir).notes(FACT).items()]
    rows = spark.createDataFrame(notes, "Load_No int, note string").select("Load_No", F.from_json("note", "lines long, all long, new long, moved long, stored string").alias("n"))
    return rows.select(
        "Load_No", F.col("n.lines").alias("New_Lines"), F.col("n.all").alias("Households"), F.col("n.new").alias("New_Households"),
        F.col("n.moved").alias("Trend_Changes"), F.col("n.stored").cast("decimal(18,2)").alias("Stored_Sales"),
    )


def loaded_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The transaction fact as loaded so far."""
    schema = build_fact_transactions(spark.createDataFrame([], TRANSACTION_DATA)).schema
    return VersionedTables(spark, out_dir).read(FACT, schema)


def loaded_households(spark: SparkSession, out_dir: str) -> DataFrame:
    """Yearly spend and trend per household over the lines loaded so far."""
    return stored_households(VersionedTables(spark, out_dir))


def weekly_model_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the dataset's purchases into a new store as they came in, the last weeks one by one, and report what each load changed."""
    out = out_dir or f"{job_dir(spark, root, 'weekly_model_load')}/{uuid4().hex}"
    lines = read_input(spark, root, "transaction_data")
    last_days = [week * config.WEEK_DAYS for week in LOAD_WEEKS]
    for number, (before, last) in enumerate(zip([None, *last_days], [*last_days, None])):
        part = lines if before is None else lines.where(F.col("DAY") > before)
        add_load(spark, out, number, part if last is None else part.where(F.col("DAY") <= last))
    return load_report(spark, out)


# ---------------------------------------------------------------------------
# Check SQL

WEEKLY_MODEL_LOAD_SQL = """
WITH loads AS (SELECT CAST(range AS INTEGER) AS Load_No FROM range(5)),
lines AS (SELECT *, greatest(0, least(4, (DAY - 1) // 7 + 1 - 98)) AS own_load FROM transaction_data),
totals AS (
  SELECT l.Load_No, t.household_key, min(own_load) AS first_load, max(own_load) AS last_load,
         coalesce(sum(CASE WHEN DAY BETWEEN 1 AND 365 THEN SALES_VALUE END), 0) AS y1,
         coalesce(sum(CASE WHEN DAY BETWEEN 366 AND 730 THEN SALES_VALUE END), 0) AS y2
  FROM lines t JOIN loads l ON t.own_load <= l.Load_No GROUP BY ALL),
trends AS (
  SELECT *, CASE WHEN y1 = 0 AND y2 = 0 THEN 'Inactive' WHEN y1 = 0 THEN 'New' WHEN y2 = 0 THEN 'Lost'
                 WHEN y1 > 0 AND y2 - y1 > 0.05 * y1 THEN 'Growing' WHEN y1 > 0 AND y2 - y1 < -0.05 * y1 THEN 'Declining'
                 ELSE 'Flat' END AS trend FROM totals),
changes AS (
  SELECT b.Load_No, count(*) AS n FROM trends a JOIN trends b ON a.household_key = b.household_key AND b.Load_No = a.Load_No + 1
  WHERE a.trend <> b.trend GROUP BY 1)
SELECT Load_No, (SELECT count(*) FROM lines WHERE own_load = Load_No) AS New_Lines,
       (SELECT count(*) FROM trends t WHERE t.Load_No = l.Load_No AND last_load = l.Load_No) AS Households,
       (SELECT count(*) FROM trends t WHERE t.Load_No = l.Load_No AND first_load = l.Load_No) AS New_Households,
       coalesce(c.n, 0) AS Trend_Changes,
       CAST((SELECT coalesce(sum(SALES_VALUE), 0) FROM lines WHERE own_load <= Load_No) AS DECIMAL(18,2)) AS Stored_Sales
FROM loads l LEFT JOIN changes c USING (Load_No)
"""
