"""Reusable column expressions; all are built-in Spark expressions, no UDFs."""

from basketlens.functions.expressions import (
    day_in_year,
    floor_div,
    money,
    money_sum,
    money_total,
    promoted,
    ratio,
    trend_label,
    year_of_day,
    zero_money,
)

__all__ = [
    "day_in_year",
    "floor_div",
    "money",
    "money_sum",
    "money_total",
    "promoted",
    "ratio",
    "trend_label",
    "year_of_day",
    "zero_money",
]
