"""Totals at every level of a hierarchy, with distinct counts that add up from level to level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.expressions import money_sum


def _new_from(by: str, levels: list[str]) -> Column:
    """The first level k at which the row is the first of its ``by`` value with its first k level values.

    It is the first at all deeper levels, too; past the last level if at none. In the order of the levels, equal beginnings follow each
    other, so a look at the row before tells.
    """
    before = F.lag(F.struct(*levels)).over(Window.partitionBy(by).orderBy(*levels))
    new = F.when(before.isNull(), 0)
    for k, level in enumerate(levels, 1):
        new = new.when(~before[level].eqNullSafe(F.col(level)), k)
    return new.otherwise(len(levels) + 1)


def numbered_nodes(nodes: DataFrame, levels: list[str]) -> DataFrame:
    """The distinct values of ``levels`` with a small number per level, ``node_0``, ``node_1`` ..., counted from 1 within its parent.

    Line items that carry the numbers are far narrower than with the names, and are counted just the same.
    """
    out = nodes.select(levels[0]).distinct().select(levels[0], F.row_number().over(Window.orderBy(levels[0])).alias("node_0"))
    for k in range(1, len(levels)):
        above = levels[:k]
        number = F.row_number().over(Window.partitionBy(*above).orderBy(levels[k])).alias(f"node_{k}")
        out = out.join(nodes.select(*above, levels[k]).distinct().select(*above, levels[k], number), above)
    return out


def lowest_totals(lines: DataFrame, levels: list[str]) -> DataFrame:
    """One row per lowest node: ``sales``, ``units`` and what it adds to the counts of itself and the nodes above.

    ``lines`` has the levels, ``BASKET_ID``, ``household_key``, ``sales`` and ``units``. Each basket and household is counted at its first
    row within a node, so the counts of a node are the sums over its lowest nodes (``b0``, ``h0`` for the total), and no row is repeated per level.
    """
    every = range(len(levels) + 1)
    sums = [money_sum("sales").alias("sales"), F.sum("units").alias("units")]
    baskets = lines.select(*levels, "household_key", "sales", "units", _new_from("BASKET_ID", levels).alias("new"))
    # One row per household and lowest node: a household is no larger than the hierarchy. Dealt out by household once, for both steps.
    households = baskets.repartition("household_key").groupBy("household_key", *levels).agg(
        *sums, *(F.count_if(F.col("new") <= k).alias(f"b{k}") for k in every)
    )
    return households.select(*levels, "sales", "units", *(f"b{k}" for k in every), _new_from("household_key", levels).alias("new")).groupBy(*levels).agg(
        *sums, *(F.sum(f"b{k}").alias(f"b{k}") for k in every), *(F.count_if(F.col("new") <= k).alias(f"h{k}") for k in every)
    )


def rolled_up(nodes: DataFrame, levels: list[str]) -> DataFrame:
    """The rows of ``lowest_totals`` added up to every level.

    Columns: ``Level`` (0 for the total), the levels (null beyond a row's own), ``Sales``, ``Units``, ``Baskets`` and ``Households``.
    """
    at = [
        F.struct(F.lit(k).alias("Level"), *(F.when(F.lit(i < k), F.col(c)).alias(c) for i, c in enumerate(levels)), F.col(f"b{k}").alias("b"), F.col(f"h{k}").alias("h"))
        for k in range(len(levels) + 1)
    ]
    return nodes.select("sales", "units", F.explode(F.array(*at)).alias("at")).select("at.*", "sales", "units").groupBy("Level", *levels).agg(
        money_sum("sales").alias("Sales"), F.sum("units").alias("Units"), F.sum("b").alias("Baskets"), F.sum("h").alias("Households")
    )


def hierarchy_totals(lines: DataFrame, levels: list[str]) -> DataFrame:
    """Sales, units, baskets and households in total and per value of the first one, two ... of ``levels``."""
    return rolled_up(lowest_totals(lines, levels), levels)
