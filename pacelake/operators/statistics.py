"""Correlations and linear fits as mergeable aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_PAIRS = 3


def is_non_constant(column: str) -> Column:
    """Aggregate: whether a column has at least two distinct values. Unlike testing for variance > 0, this is exact."""
    return F.min(column) < F.max(column)


def safe_corr(x: str, y: str) -> Column:
    """Aggregate: the Pearson correlation of two non-null columns, or null where `corr` would divide by zero."""
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def correlation_per_key(
    pairs: DataFrame, keys: Sequence[str], x: str, y: str, *measures: Column
) -> DataFrame:
    """Compute `measures` and the `correlation` of `x` and `y` per key; null with too few pairs or a constant column."""
    correlation = F.when(F.count("*") >= MIN_PAIRS, F.round(safe_corr(x, y), 9))
    return pairs.groupBy(*keys).agg(*measures, correlation.alias("correlation"))
