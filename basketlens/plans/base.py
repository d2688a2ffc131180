"""Turning a query written against a model into a job over a dataset folder."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketlens.plans.model import RetailModel


def model_query(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``fn(model, **params)`` as ``job(spark, root, **params)``.

    The wrapped function keeps the model form as ``job.over(model, **params)``,
    so the same query runs on a dataset folder or on DataFrames built in memory.
    """

    @functools.wraps(fn)
    def job(spark: SparkSession, root: str, **params) -> DataFrame:
        return fn(RetailModel(spark, root), **params)

    job.over = fn
    return job
