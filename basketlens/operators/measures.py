"""The model's named measures, evaluated together under groupings and filters.

Each measure is an aggregate over one fact table. A filter or grouping
column belongs to a dimension, and a dimension reaches only some facts:

==========================  ==========================================
dimension                   reaches
==========================  ==========================================
household (dim_household)   transactions, redemptions, received, households
product (dim_product)       transactions, promotions
store (dim_store)           transactions
date (dim_date)             transactions and redemptions by day,
                            promotions by week (``Week_No`` only)
campaign (dim_campaign)     redemptions, received
coupon (dim_coupon)         redemptions
==========================  ==========================================

A fact is filtered by a semi join with each filtered dimension that reaches
it and ignores the others; it is grouped by the grouping columns that reach
it, and its values repeat across those that do not. A measure with its own
filter on a column (the yearly sales, the trend counts) replaces any filter
on that column. Every fact is aggregated to the grouping grain on its own and
the results are unioned and collapsed per group, so facts never meet row to
row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens import config
from basketlens.functions.expressions import money_sum, ratio


@dataclass(frozen=True)
class Measure:
    """An aggregate over one fact, optionally with filters of its own.

    ``kind`` is ``sum`` (line items only), ``count``, ``count_if`` or ``distinct``.
    """

    fact: str
    kind: str
    column: str | None = None
    own_filters: dict = field(default_factory=dict)

    def final(self, name: str) -> Column:
        if self.kind == "distinct":
            return F.count_distinct(self.column).alias(name)
        return (F.count(F.lit(1)) if self.kind == "count" else F.count_if(self.column)).alias(name)


@dataclass(frozen=True)
class Ratio:
    """A measure computed from other measures after aggregation."""

    parts: tuple[str, ...]
    combine: callable


MONEY = {"SALES_VALUE", "GROSS_SALES", "TOTAL_DISC", "RETAIL_DISC", "COUPON_DISC"}

BASE_MEASURES: dict[str, Measure] = {
    "total_sales": Measure("transactions", "sum", "SALES_VALUE"),
    "gross_sales": Measure("transactions", "sum", "GROSS_SALES"),
    "total_units": Measure("transactions", "sum", "QUANTITY"),
    "total_baskets": Measure("transactions", "distinct", "BASKET_ID"),
    "active_households": Measure("transactions", "distinct", "household_key"),
    "total_discount": Measure("transactions", "sum", "TOTAL_DISC"),
    "retail_discount": Measure("transactions", "sum", "RETAIL_DISC"),
    "coupon_discount": Measure("transactions", "sum", "COUPON_DISC"),
    "sales_y1": Measure("transactions", "sum", "SALES_VALUE", {"Year_Idx": [1]}),
    "sales_y2": Measure("transactions", "sum", "SALES_VALUE", {"Year_Idx": [2]}),
    "hh_growing": Measure("households", "count", None, {"HH_Trend": ["Growing"]}),
    "hh_declining": Measure("households", "count", None, {"HH_Trend": ["Declining"]}),
    "hh_flat": Measure("households", "count", None, {"HH_Trend": ["Flat"]}),
    "sales_exposed_hh": Measure("exposed_transactions", "sum", "SALES_VALUE"),
    "sales_unexposed_hh": Measure("unexposed_transactions", "sum", "SALES_VALUE"),
    "exposed_households": Measure("households", "count", None, {"ReceivedAnyCampaign": [True]}),
    "unexposed_households": Measure("households", "count", None, {"ReceivedAnyCampaign": [False]}),
    "coupons_redeemed": Measure("redemptions", "count"),
    "households_redeeming": Measure("redemptions", "distinct", "household_key"),
    "weeks_on_display": Measure("promotions", "count_if", "OnDisplay_AnyStore"),
    "weeks_in_mailer": Measure("promotions", "count_if", "InMailer_AnyStore"),
    "households_reached": Measure("received", "distinct", "household_key"),
}

LINE_FACTS = ("transactions", "exposed_transactions", "unexposed_transactions")


def _growth(y1: Column, y2: Column) -> Column:
    return ratio(F.coalesce(y2, F.lit(0)) - y1, y1)


def _lift(se, su, e, u) -> Column:
    exposed, unexposed = ratio(se, e), ratio(su, u)
    return ratio(exposed - unexposed, unexposed)


DERIVED_MEASURES: dict[str, Ratio] = {
    "avg_basket_value": Ratio(("total_sales", "total_baskets"), ratio),
    "spend_per_household": Ratio(("total_sales", "active_households"), ratio),
    "discount_rate": Ratio(("gross_sales", "total_sales"), lambda g, s: ratio(g - s, g)),
    "yoy_growth_pct": Ratio(("sales_y1", "sales_y2"), _growth),
    "marketing_lift_pct": Ratio(
        ("sales_exposed_hh", "sales_unexposed_hh", "exposed_households", "unexposed_households"), _lift
    ),
    "redemption_rate": Ratio(("households_redeeming", "exposed_households"), ratio),
}

MEASURE_NAMES = tuple(BASE_MEASURES) + tuple(DERIVED_MEASURES)

# Which dimension each filter or grouping column belongs to.
DIMENSION_COLUMNS = {
    "household": (
        "household_key", "HH_Trend", "HasDemographics", "ReceivedAnyCampaign", "RedeemedAnyCoupon",
    ) + config.DEMOGRAPHIC_COLUMNS,
    "product": (
        "PRODUCT_ID", "DEPARTMENT", "BRAND", "COMMODITY_DESC", "SUB_COMMODITY_DESC", "MANUFACTURER",
        "Has_Real_Category", "Is_Private_Brand",
    ),
    "store": ("STORE_ID",),
    "date": ("Day_Idx", "Week_No", "Year_Idx", "Half_Idx", "Quarter_Idx", "Month_Idx", "DayOfWeek", "YearMonth"),
    "campaign": ("CAMPAIGN", "CAMPAIGN_TYPE", "Extends_Past_Observation"),
    "coupon": ("COUPON_UPC", "Was_Redeemed"),
}
COLUMN_DIMENSION = {c: d for d, cols in DIMENSION_COLUMNS.items() for c in cols}

# The key each fact uses for each dimension it relates to, and the dimension's key column.
FACT_LINKS = {
    "transactions": {"household": "household_key", "product": "PRODUCT_ID", "store": "STORE_ID", "date": "DAY"},
    "exposed_transactions": {"household": "household_key", "product": "PRODUCT_ID", "store": "STORE_ID", "date": "DAY"},
    "unexposed_transactions": {"household": "household_key", "product": "PRODUCT_ID", "store": "STORE_ID", "date": "DAY"},
    "households": {"household": "household_key"},
    "redemptions": {"household": "household_key", "campaign": "CAMPAIGN", "coupon": "COUPON_UPC", "date": "DAY"},
    "received": {"household": "household_key", "campaign": "CAMPAIGN"},
    "promotions": {"product": "PRODUCT_ID", "date": "WEEK_NO"},
}
DIMENSION_KEYS = {
    "household": "household_key",
    "product": "PRODUCT_ID",
    "store": "STORE_ID",
    "date": "Day_Idx",
    "campaign": "CAMPAIGN",
    "coupon": "COUPON_UPC",
}


def _dimension(model, name: str) -> DataFrame:
    return {
        "household": model.dim_household,
        "product": model.dim_product,
        "store": model.dim_store,
        "date": model.dim_date,
        "campaign": model.dim_campaign,
        "coupon": model.dim_coupon,
    }[name]


def _filtered_dimension(model, name: str, where: dict) -> DataFrame:
    dim = _dimension(model, name)
    for column, values in where.items():
        if COLUMN_DIMENSION[column] == name:
            dim = dim.filter(F.col(column).isin(list(values)))
    return dim


def _fact(model, fact: str, where: dict, reduce=None) -> DataFrame:
    """The fact's rows in the slice, before grouping; ``reduce`` pre-aggregates line items first."""
    if fact in LINE_FACTS:
        df = reduce(model.fact_transactions)
    elif fact == "households":
        df = model.dim_household
    elif fact == "redemptions":
        df = model.fact_coupon_redemption
    elif fact == "received":
        df = model.fact_campaign_received
    else:
        df = model.fact_causal_weekly
    links = FACT_LINKS[fact]
    for dim in {COLUMN_DIMENSION[c] for c in where}:
        if dim not in links or (fact == "households" and dim == "household"):
            continue
        keys = _filtered_dimension(model, dim, where)
        if fact == "promotions" and dim == "date":
            keys = keys.select(F.col("Week_No").alias("WEEK_NO")).distinct()
            df = df.join(keys, "WEEK_NO", "left_semi")
            continue
        key = DIMENSION_KEYS[dim]
        df = df.join(keys.select(F.col(key).alias(links[dim])).distinct(), links[dim], "left_semi")
    if fact == "households":
        for column, values in where.items():
            if COLUMN_DIMENSION[column] == "household":
                df = df.filter(F.col(column).isin(list(values)))
    return df


def _line_measures(model, names: list[str], keys: list[str], where: dict) -> DataFrame:
    """Measures of the line items, grouped by ``keys``, in one pass over the lines.

    Filters that all measures share remove lines. Where a measure has a filter of its own, or counts only exposed or unexposed
    households, its sums are conditional. A group without a matching line for any measure has no row.
    """
    specs = {n: BASE_MEASURES[n] for n in names}
    own = sorted({c for s in specs.values() for c in s.own_filters})
    shared = {c: v for c, v in where.items() if c not in own}
    links = FACT_LINKS["transactions"]
    exposure = any(s.fact != "transactions" for s in specs.values())
    group = {links[d] for d in {COLUMN_DIMENSION[c] for c in [*shared, *keys, *own]} if d in links}
    group |= {s.column for s in specs.values() if s.kind == "distinct"} | ({"household_key"} if exposure else set())
    sums = {s.column: f"_sum_{s.column}" for s in specs.values() if s.kind == "sum"}

    def reduce(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*sorted(group)).agg(*(F.sum(c).alias(a) for c, a in sums.items())) if sums else lines.select(*sorted(group)).distinct()

    df = _with_attributes(model, "transactions", _fact(model, "transactions", shared, reduce), [*keys, *(c for c in own if c not in keys)])
    if exposure:
        received = _fact(model, "received", where).select("household_key").distinct().withColumn("_exposed", F.lit(True))
        df = df.join(received, "household_key", "left")
    aggs, counted = [], F.lit(False)
    for name, s in specs.items():
        counts = F.lit(True)
        for c in own:
            values = s.own_filters.get(c, where.get(c))
            if values is not None:
                counts = counts & F.coalesce(F.col(c).isin(list(values)), F.lit(False))
        if s.fact != "transactions":
            counts = counts & (F.col("_exposed").isNotNull() if s.fact == "exposed_transactions" else F.col("_exposed").isNull())
        if s.kind == "distinct":
            aggs.append(F.when(F.count_if(counts) > 0, F.count_distinct(F.when(counts, F.col(s.column)))).alias(name))
        else:
            total = F.sum(F.when(counts, F.col(sums[s.column])))
            aggs.append((total.cast(config.MONEY_TYPE) if s.column in MONEY else total).alias(name))
        counted = counted | counts
    return df.groupBy(*keys).agg(*aggs, F.count_if(counted).alias("_n")).where(F.lit(not keys) | (F.col("_n") > 0)).drop("_n")


def _reachable(fact: str, by: list[str]) -> list[str]:
    links = FACT_LINKS[fact]
    out = []
    for c in by:
        dim = COLUMN_DIMENSION[c]
        if dim in links and not (fact == "promotions" and dim == "date" and c != "Week_No"):
            out.append(c)
    return out


def _with_attributes(model, fact: str, df: DataFrame, by: list[str]) -> DataFrame:
    links = FACT_LINKS[fact]
    for dim in dict.fromkeys(COLUMN_DIMENSION[c] for c in by):
        wanted = [c for c in by if COLUMN_DIMENSION[c] == dim and c not in df.columns]
        if not wanted or dim not in links:
            continue
        if fact == "promotions" and dim == "date":
            df = df.withColumnRenamed("WEEK_NO", "Week_No")
            continue
        # Column names are case-insensitive: drop fact columns an attribute would shadow.
        clash = [c for c in df.columns if c != links[dim] and c.lower() in {w.lower() for w in wanted}]
        df = df.drop(*clash)
        key = DIMENSION_KEYS[dim]
        attrs = _dimension(model, dim).select(F.col(key).alias(links[dim]), *[c for c in wanted if c != key])
        df = df.join(attrs, links[dim], "left")
        if key in wanted and key != links[dim]:
            df = df.withColumn(key, F.col(links[dim]))
    return df


def _join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join grouped results on ``keys``; null is a group like any other. Without keys, all groups meet."""
    if not keys:
        return left.crossJoin(right)
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(right, same, how).drop(*(f"_{k}" for k in keys))


def sliced_measures(model, measures, by=(), where=None) -> DataFrame:
    """Evaluate named measures together, grouped by ``by`` and filtered by ``where``.

    ``where`` maps dimension columns to allowed values. Returns one row per
    group present in any of the facts, with one column per measure.
    """
    by, where = list(by), dict(where or {})
    unknown = [c for c in list(by) + list(where) if c not in COLUMN_DIMENSION]
    if unknown:
        raise ValueError(f"unknown dimension columns: {unknown}")
    bad = [m for m in measures if m not in BASE_MEASURES and m not in DERIVED_MEASURES]
    if bad:
        raise ValueError(f"unknown measures: {bad}")
    base = list(dict.fromkeys(p for m in measures for p in (DERIVED_MEASURES[m].parts if m in DERIVED_MEASURES else (m,))))
    groups: dict[tuple, list[str]] = {}
    lines: dict[tuple, list[str]] = {}
    for name in base:
        spec = BASE_MEASURES[name]
        if spec.fact in LINE_FACTS:
            lines.setdefault(tuple(c for c in _reachable(spec.fact, by) if c not in spec.own_filters), []).append(name)
            continue
        slice_where = {c: v for c, v in where.items() if c not in spec.own_filters}
        slice_where.update(spec.own_filters)
        key = (spec.fact, tuple(sorted((c, tuple(v)) for c, v in slice_where.items())), tuple(sorted(spec.own_filters)))
        groups.setdefault(key, []).append(name)
    if by and not any(_reachable(BASE_MEASURES[name].fact, by) for name in base):
        raise ValueError(f"no measure's table is reached by {by}")
    grouped = [(list(keys), _line_measures(model, names, list(keys), where), names) for keys, names in lines.items()]
    for (fact, slice_key, _), names in groups.items():
        own = set().union(*(BASE_MEASURES[n].own_filters for n in names))
        keys = [c for c in _reachable(fact, by) if c not in own]
        df = _with_attributes(model, fact, _fact(model, fact, {c: list(v) for c, v in slice_key}), keys)
        grouped.append((keys, df.groupBy(*keys).agg(*(BASE_MEASURES[n].final(n) for n in names)), names))
    parts = [df for keys, df, _ in grouped if len(keys) == len(by)]
    repeated = [(keys, df, names) for keys, df, names in grouped if len(keys) != len(by)]
    if parts:
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p, allowMissingColumns=True)
        cols = [n for p in parts for n in p.columns if n not in by]
        combined = union.groupBy(*by).agg(*[F.max(c).alias(c) for c in cols]) if by else union.agg(
            *[F.max(c).alias(c) for c in cols]
        )
    else:
        # No table reaches every column: the groups are all combinations of those that each table has.
        repeated.sort(key=lambda r: -len(r[0]))
        combined = repeated[0][1].select(*repeated[0][0])
        for keys, df, _ in repeated[1:]:
            new = [c for c in keys if c not in combined.columns]
            if new:
                combined = _join_groups(combined, df.select(*keys).distinct(), [c for c in keys if c not in new], "inner")
    for keys, df, names in repeated:
        if keys:
            combined = _join_groups(combined, df, keys, "left")
        else:
            for n in names:
                combined = combined.withColumn(n, df.select(n).scalar())
    out = [F.col(c) for c in by]
    for m in measures:
        if m in DERIVED_MEASURES:
            spec = DERIVED_MEASURES[m]
            out.append(spec.combine(*[F.col(p) for p in spec.parts]).alias(m))
        else:
            out.append(F.col(m))
    return combined.select(*out)
