"""Predict the risk of moderate or high morning soreness with logistic regression on recent training and recovery."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.models.parameters import (
    StoredModel,
    compress_outliers,
    linear_predictor,
    round_parameters,
)
from pacelake.operators import checkins as reports
from pacelake.operators.recovery import LOOKBACK_DAYS, select_vitals
from pacelake.operators.runs import daily_running_totals
from pacelake.operators.series import athlete_date_window

FEATURES = [
    "ran_yesterday",
    "ran_two_days_ago",
    "ran_earlier_in_week",
    "hrv_change",
    "rhr_change",
    "battery_level",
]

_REGULARISATION = 0.01


def _log_running_hours(start_offset: int, end_offset: int) -> Column:
    """Return log1p of the hours run between two day offsets, since each extra hour adds less soreness."""
    return F.log1p(
        F.sum("minutes").over(
            athlete_date_window().rangeBetween(start_offset, end_offset)
        )
        / 60
    )


def _change_from_baseline(column: str) -> Column:
    return (
        F.try_divide(
            column,
            F.avg(column).over(athlete_date_window().rangeBetween(-LOOKBACK_DAYS, -1)),
        )
        - 1
    )


def build_daily_features(
    checkins: DataFrame, run_totals: DataFrame, health: DataFrame
) -> DataFrame:
    """Build the `sore` label and point-in-time features for each athlete and day with a reported soreness.

    Features use only runs that started before the day and health documents dated on or before it, never check-ins.
    """
    day_key = ["athlete_id", "date"]
    labels = reports.in_force(checkins).select(
        "athlete_id",
        F.col("entry_date").alias("date"),
        (F.col("soreness") >= reports.MODERATE_SORENESS).alias("sore"),
    )
    timeline = (
        labels.unionByName(daily_running_totals(run_totals), allowMissingColumns=True)
        .unionByName(select_vitals(health), allowMissingColumns=True)
        .groupBy(day_key)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("sore", "minutes", "hrv_ms", "rhr_bpm", "body_battery")
            )
        )
    )
    feature_exprs = [
        _log_running_hours(-1, -1),
        _log_running_hours(-2, -2),
        _log_running_hours(-7, -3),
        _change_from_baseline("hrv_ms"),
        _change_from_baseline("rhr_bpm"),
        F.col("body_battery") / 50 - 1,
    ]
    return timeline.select(
        "athlete_id",
        F.col("date").alias("entry_date"),
        "sore",
        *(
            compress_outliers(expr).alias(name)
            for name, expr in zip(FEATURES, feature_exprs, strict=True)
        ),
    ).where("sore IS NOT NULL")


@dataclass(frozen=True)
class SorenessRiskModel(StoredModel):
    """Logistic regression coefficients in log odds: the intercept, then one weight per feature."""

    weights: list[float]

    def score(self, daily_features: DataFrame) -> DataFrame:
        """Add `risk`, a probability from 0 to 1, to the output of `build_daily_features`."""
        return daily_features.withColumn(
            "risk", 1 / (1 + F.exp(-linear_predictor(self.weights, FEATURES)))
        )


def fit(daily_features: DataFrame) -> SorenessRiskModel:
    """Train on the output of `build_daily_features`. Fall back to the smoothed base rate if a class is missing."""
    num_positive, num_negative = daily_features.agg(
        F.count_if("sore"), F.count_if(~F.col("sore"))
    ).first()
    if not num_positive or not num_negative:
        return SorenessRiskModel(
            [math.log((num_positive + 1) / (num_negative + 1))] + [0.0] * len(FEATURES)
        )
    training_data = daily_features.select(
        F.col("sore").cast("double").alias("label"),
        array_to_vector(F.array(*FEATURES)).alias("features"),
    )
    model = LogisticRegression(regParam=_REGULARISATION, maxIter=50, tol=1e-4).fit(
        training_data
    )
    return SorenessRiskModel(round_parameters([model.intercept, *model.coefficients]))
