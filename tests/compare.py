"""Order-insensitive comparison of a Spark result with a DuckDB result.

Money, integers, text, flags and dates must match exactly; doubles within a
relative tolerance of 1e-9, since the two engines may add in another order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

REL_TOL = 1e-9
ABS_TOL = 1e-12


def normal(value):
    """A comparable form: money as exact text, doubles as floats, the rest as text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, decimal.Decimal):
        return format(value.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(value, float):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def _key(row):
    return tuple(
        ("", "") if v is None else (("f", f"{v:.6g}") if isinstance(v, float) else ("s", v)) for v in row
    )


def _rows(raw):
    return sorted((tuple(normal(v) for v in r) for r in raw), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, _rows(df.collect())


def duck_rows(con, query: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(query)
    return [d[0] for d in cur.description], _rows(cur.fetchall())


def register_inputs(con, folder: str, names) -> None:
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    """None when the two results agree; otherwise a short description of the difference."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    if len(s_rows) != len(d_rows):
        return f"rows {len(s_rows)} vs {len(d_rows)}; first spark: {s_rows[:limit]}; first duckdb: {d_rows[:limit]}"
    bad = [(a, b) for a, b in zip(s_rows, d_rows) if not all(_same(x, y) for x, y in zip(a, b))]
    if not bad:
        return None
    return f"{len(bad)} of {len(s_rows)} rows differ; e.g. spark {bad[0][0]} vs duckdb {bad[0][1]}"
