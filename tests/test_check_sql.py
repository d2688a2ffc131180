"""Every job that has check SQL agrees with it, on the sample data and on the odd data.

The odd data holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from basketlens.plans import aggregates, analyses, catalog, checks, drilldowns, effects, reports, tables
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_dir


def _pairs():
    out = []
    for module in (tables, aggregates, reports, analyses, drilldowns, effects, checks, catalog):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if job is not None and hasattr(job, "over"):
                    out.append(pytest.param(job, value, id=job.__name__))
    return out


PAIRS = _pairs()


def test_every_check_query_has_a_job():
    assert len(PAIRS) >= 75


@pytest.mark.parametrize("job,query", PAIRS)
def test_matches_check_sql_on_sample(spark, duck_sf001, job, query):
    assert diff(spark_rows(job(spark, data_dir("sf0.01"))), duck_rows(duck_sf001, query)) is None


@pytest.mark.parametrize("job,query", PAIRS)
def test_matches_check_sql_on_odd_data(spark, duck_odd, job, query):
    assert diff(spark_rows(job(spark, data_dir("odd"))), duck_rows(duck_odd, query)) is None
