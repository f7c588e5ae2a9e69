"""Persist the parameters of a small fitted model as a single-row table, and build Spark expressions for scoring."""

import dataclasses
import json
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacelake.sources.tables import Table

# Floating-point sums across partitions vary slightly between runs. Rounding keeps the parameters deterministic.
DECIMALS = 6


class StoredModel:
    """Base class for dataclasses that hold a model's parameters."""

    def save(self, table: Table) -> None:
        """Overwrite `table` with these parameters, serialized as JSON."""
        parameters = F.lit(json.dumps(dataclasses.asdict(self))).alias("parameters")
        table.replace(table.folder.spark.range(1, numPartitions=1).select(parameters))

    @classmethod
    def load(cls, table: Table) -> Self:
        """Load the model most recently saved to `table`."""
        return cls(**json.loads(table.read().first()["parameters"]))


def round_parameters(values: Sequence[float]) -> list[float]:
    """Convert `values` to Python floats, rounded so that they are reproducible across runs."""
    return [round(float(value), DECIMALS) for value in values]


def linear_predictor(weights: Sequence[float], feature_cols: Sequence[str]) -> Column:
    """Return the intercept (the first weight) plus the dot product of the other weights and the feature columns."""
    intercept, *coefficients = weights
    return sum(
        (
            coef * F.col(name)
            for coef, name in zip(coefficients, feature_cols, strict=True)
        ),
        F.lit(intercept),
    )


def compress_outliers(feature: Column) -> Column:
    """Apply asinh to a centred feature, imputing nulls as 0. Its logarithmic tails keep outliers from dominating."""
    return F.asinh(F.coalesce(feature, F.lit(0.0)))
