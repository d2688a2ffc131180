"""Groups of households that spend alike across departments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The centres move until fewer than this share of households changes its segment, for at most so many steps.
SETTLED = 0.001
STEPS = 100


def department_mix(household_products: DataFrame, products: DataFrame, departments: list[str]) -> DataFrame:
    """``household_key`` and ``mix``: the share of spend per department, in the order of ``departments``, for households with positive spend.

    Products missing from the catalog form one more department, at the end. Refunds can make a share negative.
    """
    known = F.create_map(*(F.lit(x) for i, d in enumerate(departments) for x in (d, i))) if departments else F.lit(None).cast("map<string,int>")
    place = F.coalesce(F.try_element_at(known, F.col("DEPARTMENT")), F.lit(len(departments)))
    spent = (F.coalesce("sales_y1", F.lit(0)) + F.coalesce("sales_y2", F.lit(0))).cast("decimal(18,2)")
    cells = (
        household_products.select("household_key", "PRODUCT_ID", (spent * 100).cast("long").alias("spent"))
        .join(products.select("PRODUCT_ID", "DEPARTMENT"), "PRODUCT_ID", "left")
        .groupBy("household_key", place.alias("place")).agg(F.sum("spent").alias("spent"))
    )
    # A household has at most one cell per department.
    rows = cells.groupBy("household_key").agg(F.sum("spent").alias("total"), F.map_from_entries(F.collect_list(F.struct("place", "spent"))).alias("by_place"))
    share = F.transform(F.sequence(F.lit(0), F.lit(len(departments))), lambda i: F.coalesce(F.try_element_at("by_place", i), F.lit(0)) / F.col("total"))
    return rows.where("total > 0").select("household_key", share.alias("mix"))


def _nearest(centres: list[list[float]]) -> Column:
    """The closest centre's number, from 0, and its distance."""
    def distance(centre: list[float]) -> Column:
        there = F.array(*(F.lit(float(x)) for x in centre))
        return F.sqrt(F.aggregate(F.zip_with("mix", there, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b))

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("segment")) for i, c in enumerate(centres))))


def _means(mixes: DataFrame, segment: Column, size: int) -> dict[int, tuple[int, list[float]]]:
    """Households and mean mix per segment; one row per segment reaches Spark's driver."""
    found = mixes.groupBy(segment.alias("segment")).agg(F.count("*").alias("n"), F.array(*(F.avg(F.col("mix")[i]) for i in range(size))).alias("mean"))
    return {r["segment"]: (r["n"], r["mean"]) for r in found.collect()}


def household_segments(mixes: DataFrame, count: int, seed: int = 7) -> DataFrame:
    """``household_key``, ``mix``, ``Segment`` (from 1, largest first) and ``Distance`` to the segment's mean mix.

    K-means finds the first centres. If that leaves fewer than ``count`` segments, the household farthest from its centre starts
    another one, until all mixes are centres. ``mixes`` is read several times, so give it as a stored table.
    """
    first = mixes.select(F.size("mix")).head()
    if first is None:
        return mixes.select("*", F.lit(None).cast("int").alias("Segment"), F.lit(None).cast("double").alias("Distance"))
    size = first[0]
    model = KMeans(k=count, seed=seed, maxIter=STEPS, tol=1e-6).fit(mixes.select(array_to_vector("mix").alias("features")))
    centres = [list(c) for c in model.clusterCenters()]
    for _ in range(STEPS):
        before = _nearest(centres)
        means = _means(mixes, before["segment"], size)
        ordered = sorted(means.items(), key=lambda m: (-m[1][0], m[0]))
        old, centres = [i for i, _ in ordered], [mean for _, (_, mean) in ordered]
        # From a segment's old number to its place by size.
        at = F.get(F.array(*(F.lit(old.index(i) if i in old else -1) for i in range(max(old) + 1))), before["segment"])
        if len(centres) < count:
            far = mixes.select("mix", _nearest(centres)["distance"].alias("distance")).agg(F.max_by("mix", "distance"), F.max("distance")).head()
            if far[1] > 1e-9:
                centres.append(far[0])
                continue
        moved = mixes.where(at != _nearest(centres)["segment"]).count()
        if moved <= SETTLED * sum(n for n, _ in means.values()):
            break
    # Households stay with the centres that these means were taken over, so each centre is the mean of its segment.
    centre = F.get(F.array(*(F.array(*(F.lit(float(x)) for x in c)) for c in centres)), at)
    distance = F.sqrt(F.aggregate(F.zip_with("mix", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b))
    return mixes.select("household_key", "mix", (at + 1).cast("int").alias("Segment"), distance.alias("Distance"))
