"""Data checks that return one row per check with the observed value and a pass flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_profile(name: str, df: DataFrame, per_column: bool = False) -> DataFrame:
    """Row count and per-column distinct non-null counts of one table, in long form.

    Columns: Table_Name, Column_Name (null for the row count), Metric
    (``rows`` or ``distinct``), Observed.

    By default all counts come from one aggregate, which Spark evaluates by
    expanding every row once per distinct column. ``per_column=True`` runs a
    single-column aggregate per column instead: for a line-level table each
    branch scans only its own column, so the branches together read the
    table once, spread over many more tasks, without multiplying its rows in
    one stage. For small or aggregated tables the single aggregate is cheaper.
    """
    cols = df.columns
    if per_column:
        parts = [
            df.agg(
                F.lit(name).alias("Table_Name"),
                F.lit(None).cast("string").alias("Column_Name"),
                F.lit("rows").alias("Metric"),
                F.count(F.lit(1)).alias("Observed"),
            )
        ]
        parts += [
            df.agg(
                F.lit(name).alias("Table_Name"),
                F.lit(c).alias("Column_Name"),
                F.lit("distinct").alias("Metric"),
                F.count_distinct(F.col(f"`{c}`")).alias("Observed"),
            )
            for c in cols
        ]
        return union_all(parts)
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_distinct(F.col(f"`{c}`")).alias(f"d{i}") for i, c in enumerate(cols)],
    )
    pairs = [F.struct(F.lit(None).cast("string").alias("c"), F.lit("rows").alias("m"), F.col("__rows").alias("v"))]
    pairs += [
        F.struct(F.lit(c).alias("c"), F.lit("distinct").alias("m"), F.col(f"d{i}").alias("v"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select(
        F.lit(name).alias("Table_Name"),
        F.col("p.c").alias("Column_Name"),
        F.col("p.m").alias("Metric"),
        F.col("p.v").cast("long").alias("Observed"),
    )


def key_check(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows against distinct key tuples (a null part counts as a value)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    t = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("Rows"), F.count(F.lit(1)).alias("Distinct_Keys")
    )
    return t.select(
        F.lit(name).alias("Table_Name"),
        F.lit(",".join(keys)).alias("Key_Columns"),
        "Rows",
        "Distinct_Keys",
        (F.col("Rows") == F.col("Distinct_Keys")).alias("Passed"),
    )


def range_checks(df: DataFrame, ranges: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Minimum, maximum, nulls and out-of-range values of each column, in one scan."""
    aggs, pairs = [], []
    for i, (c, (lo, hi)) in enumerate(ranges.items()):
        x = F.col(c)
        outside = F.lit(False)
        if lo is not None:
            outside = outside | (x < F.lit(lo))
        if hi is not None:
            outside = outside | (x > F.lit(hi))
        aggs += [
            F.min(x).cast("double").alias(f"mn{i}"),
            F.max(x).cast("double").alias(f"mx{i}"),
            F.count_if(x.isNull()).alias(f"nl{i}"),
            F.count_if(x.isNotNull() & outside).alias(f"oo{i}"),
        ]
        pairs.append(
            F.struct(
                F.lit(c).alias("Column_Name"),
                F.col(f"mn{i}").alias("Min_Value"),
                F.col(f"mx{i}").alias("Max_Value"),
                F.col(f"nl{i}").alias("Nulls"),
                F.col(f"oo{i}").alias("Out_Of_Range"),
            )
        )
    wide = df.agg(*aggs)
    return (
        wide.select(F.explode(F.array(*pairs)).alias("p"))
        .select("p.*")
        .withColumn("Passed", F.col("Out_Of_Range") == 0)
    )


def orphan_check(
    from_table: str, from_df: DataFrame, from_column: str, to_table: str, to_df: DataFrame, to_column: str
) -> DataFrame:
    """From-table rows whose non-null value is absent from the target column, repeats counted.

    The from side is reduced to one row per value with its row count before
    the anti join, so a fact meets the dimension once per distinct key.
    """
    values = (
        from_df.filter(F.col(from_column).isNotNull())
        .groupBy(F.col(from_column).alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    targets = to_df.select(F.col(to_column).alias("k")).distinct()
    orphans = values.join(targets, "k", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("o"))
    return orphans.select(
        F.lit(from_table).alias("From_Table"),
        F.lit(from_column).alias("From_Column"),
        F.lit(to_table).alias("To_Table"),
        F.lit(to_column).alias("To_Column"),
        F.col("o").alias("Orphan_Rows"),
        (F.col("o") == 0).alias("Passed"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
