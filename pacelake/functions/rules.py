"""Column helpers for flags, bucketing and row-level rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return `condition` as a non-nullable flag, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_matching_label(
    conditions: Mapping[object, Column], default: object = None
) -> Column:
    """Return the label of the first true condition, or `default` if none matches."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def label_by_threshold(
    value: Column, thresholds: Mapping[str, float], default: str | None = None
) -> Column:
    """Return the first label where `value >= threshold`, or `default` if none matches or `value` is null."""
    return first_matching_label(
        {label: value >= threshold for label, threshold in thresholds.items()}, default
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Join the labels of all true conditions with commas, in order. Returns an empty string if none matches."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def bucketize(value: Column, boundaries: Sequence[float]) -> Column:
    """Return the 1-based bucket for ascending `boundaries`. Lower bounds are inclusive, except in the last bucket."""
    boundary_checks = [value >= boundary for boundary in boundaries[:-1]] + [
        value > boundaries[-1]
    ]
    return sum((check.cast("long") for check in boundary_checks), F.lit(1))
