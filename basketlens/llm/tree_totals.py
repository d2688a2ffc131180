"""Totals over every subtree of a forest, by parallel tree contraction.

Each round rakes all leaves into their parents and compresses unary chains by cutting out nodes between a parent and an only child. So
neither deep nor wide trees need many rounds: about the logarithm of their depth. The nodes cut out get their totals when the
rounds are gone through backwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and, under their own names, the sums of ``values`` (long) over each node's subtree, itself included.

    ``nodes`` needs ``id``, ``parent`` (null for a root) and ``depth`` (int or long, greater than the parent's). Every parent must be a
    node. An empty table has an empty result.
    """
    children = nodes.groupBy("parent").agg(F.count("*").alias("n")).withColumnRenamed("parent", "id")
    # ``add`` goes to the parent along with a node's own total; it stems from nodes cut out between the two.
    live = nodes.join(children, "id", "left").select(
        "id", "parent", F.col("depth").cast("long").alias("depth"), F.coalesce("n", F.lit(0)).alias("kids"), *values, *(F.lit(0).cast("long").alias(f"add_{v}") for v in values)
    )
    rounds = []
    bits = (nodes.agg(F.max("depth")).first()[0] or 1).bit_length()
    while True:
        state = stored(_contracted(live, values, len(rounds) % bits), "contracted")
        kept, cut = state.agg(F.count_if((F.col("kids") > 0) & ~F.col("cut")), F.count_if("cut")).first()
        rounds.append((state, cut))
        if not kept:
            break
        moved = state.where("cut").select(
            F.col("child").alias("id"), F.col("parent").alias("above"), *((F.col(v) + F.col(f"add_{v}")).alias(f"more_{v}") for v in values)
        )
        live = state.where("kids > 0 AND NOT cut").join(moved, "id", "left").select(
            "id", F.when(F.col("above").isNotNull(), F.col("above")).otherwise(F.col("parent")).alias("parent"), "depth", F.col("left").alias("kids"), *values,
            *((F.col(f"add_{v}") + F.coalesce(f"more_{v}", F.lit(0))).alias(f"add_{v}") for v in values),
        )

    known: list[DataFrame] = []
    for state, cut in reversed(rounds):
        if cut:
            below = reduce(DataFrame.union, known).select(F.col("id").alias("child"), *(F.col(v).alias(f"below_{v}") for v in values))
            sums = (F.col(v) + F.col(f"child_{v}") + F.col(f"below_{v}") for v in values)
            known.append(stored(state.where("cut").join(below, "child").select("id", *(s.alias(v) for s, v in zip(sums, values))), "expanded"))
        known.append(state.where("kids = 0").select("id", *values))
    return reduce(DataFrame.union, known)


def _contracted(live: DataFrame, values: list[str], bit: int) -> DataFrame:
    """The round's nodes after raking: values with those of all leaves below, and whether a node is cut out (``cut``)."""
    leaf, inner = F.col("kids") == 0, F.col("kids") > 0

    def coin(depth: Column) -> Column:
        return F.shiftright(depth, bit) % 2 == 1

    below = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(
        F.count_if(inner).alias("left"), F.min(F.when(inner, F.struct("depth", "id", *(f"add_{v}" for v in values)))).alias("child"),
        *(F.sum(F.when(leaf, F.col(v) + F.col(f"add_{v}"))).alias(f"raked_{v}") for v in values),
    )
    # Two neighbours in a chain differ in some bit of their depths; in that bit's round one of them can go.
    cut = (F.col("left") == 1) & F.col("parent").isNotNull() & coin(F.col("depth")) & ~coin(F.col("child.depth"))
    return live.join(below, "id", "left").select(
        "id", "parent", "depth", "kids", F.coalesce("left", F.lit(0)).alias("left"), F.coalesce(cut, F.lit(False)).alias("cut"),
        F.col("child.id").alias("child"), *(F.col(f"child.add_{v}").alias(f"child_{v}") for v in values),
        *((F.col(v) + F.coalesce(f"raked_{v}", F.lit(0))).alias(v) for v in values), *(f"add_{v}" for v in values),
    )
