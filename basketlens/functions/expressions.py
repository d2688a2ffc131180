"""Column expressions shared by the model builders and reports.

Money is summed as ``decimal(18,2)`` so totals are exact to the cent; ratios
are computed in double from the exact sums and are null when the divisor is 0
or missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: str | Column, n: int) -> Column:
    """Integer division rounding toward minus infinity, exact for any sign."""
    x = col(c)
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("int")


def money(c: str | Column) -> Column:
    return col(c).cast(config.MONEY_TYPE)


def cents(c: str | Column) -> Column:
    """A money value (two decimals) as an exact whole number of cents."""
    return (col(c) * F.lit(100)).cast("long")


def money_of_cents(c: str | Column) -> Column:
    """A whole number of cents as money."""
    return (col(c).cast("decimal(20,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(config.MONEY_TYPE)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, returned as ``decimal(18,2)``; null over no rows.

    The sum runs over whole cents in a long buffer, which Spark aggregates
    far faster than a wide decimal buffer; the total is turned back into
    money once per group. Any total that would not fit a long would not fit
    ``decimal(18,2)`` either, and overflow fails loudly under ANSI mode.
    """
    return money_of_cents(F.sum(cents(c)))


def money_total(c: str | Column) -> Column:
    """Exact grand total of a money column as ``decimal(18,2)``, for aggregates without grouping.

    With a single buffer per task the decimal sum is cheaper than converting
    every row to cents; grouped sums use ``money_sum``.
    """
    return F.sum(c).cast(config.MONEY_TYPE)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in double; null when either side is null or the divisor is 0."""
    return F.try_divide(col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def year_of_day(day: str | Column = "DAY") -> Column:
    """Year index of a day: 1 for days 1..365, 2 for 366..730, otherwise null."""
    d = col(day)
    n = config.YEAR_LENGTH
    return (
        F.when((d >= 1) & (d <= n), F.lit(1))
        .when((d > n) & (d <= 2 * n), F.lit(2))
        .otherwise(F.lit(None).cast("int"))
    )


def day_in_year(year: int, day: str | Column = "DAY") -> Column:
    """True when the day lies in year 1 (days 1..365) or year 2 (days 366..730)."""
    d = col(day)
    n = config.YEAR_LENGTH
    lo, hi = (1, n) if year == 1 else (n + 1, 2 * n)
    return (d >= lo) & (d <= hi)


def trend_label(y1: str | Column, y2: str | Column) -> Column:
    """Household trend from yearly spend, first matching rule wins.

    Both years 0: Inactive; year 1 is 0: New; year 2 is 0: Lost; a change of
    more than +5% of year 1: Growing; less than -5%: Declining; otherwise Flat.
    The percentage rules need a positive year 1 and compare in exact decimals,
    so exactly +/-5% is Flat and a negative year 1 is Flat.
    """
    a, b = col(y1), col(y2)
    delta = b - a
    bound = a * F.lit(config.TREND_THRESHOLD).cast("decimal(3,2)")
    return (
        F.when((a == 0) & (b == 0), F.lit("Inactive"))
        .when(a == 0, F.lit("New"))
        .when(b == 0, F.lit("Lost"))
        .when((a > 0) & (delta > bound), F.lit("Growing"))
        .when((a > 0) & (delta < -bound), F.lit("Declining"))
        .otherwise(F.lit("Flat"))
    )


def promoted(code: str | Column) -> Column:
    """A promotion code means promoted unless it is exactly ``0``; null reads as ``""``."""
    return F.coalesce(col(code), F.lit("")) != F.lit("0")


def zero_money() -> Column:
    """The money value 0.00."""
    return F.lit(0).cast(config.MONEY_TYPE)
