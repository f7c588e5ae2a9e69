"""Estimate half-marathon times from training runs, using the watch's race predictions as labels.

Log race time is modelled as linear in the logs of training speed, heart rate and lactate threshold heart rate, and is
fitted with a Cauchy loss to limit the influence of outlier labels. A shrinkage factor is learned per speed band: where
athletes are sparse, or their labels do not follow the linear model, the estimate shrinks toward the median time.

Athletes are hashed into folds and scored out-of-fold. Two aggregations reduce all athletes to sufficient statistics
per grid cell, first for an initial fit and then for the final one. These are reused for every fold and IRLS iteration.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.rounding import coalesce_zero
from pacelake.models.parameters import StoredModel, round_parameters
from pacelake.operators.joins import thresholds
from pacelake.operators.planning import RACE_METRES
from pacelake.operators.runs import is_moving_with_heart_rate
from pacelake.schemas import ATHLETE_KEY

NUM_FOLDS = 10

# Reference values used to centre the features.
TYPICAL_SPEED_M_S = 3.0
TYPICAL_HR_BPM = 150
TYPICAL_LTHR_BPM = 168

# Prior weight of each feature: race speed is proportional to training speed and threshold heart rate,
# and inversely proportional to training heart rate.
PRIOR_WEIGHTS = {
    "constant": math.log(RACE_METRES["half_marathon"] / TYPICAL_SPEED_M_S),
    "log_speed": -1.0,
    "log_hr": 1.0,
    "log_lthr": -1.0,
}
FEATURES = list(PRIOR_WEIGHTS)

_RIDGE_PENALTY = 0.1
_IRLS_ITERATIONS = 3

# Cauchy loss scale: a label with this log residual gets half weight.
_LOSS_SCALE = 0.15

# Width of a speed band in log space, and the bandwidth (in bands) of the Gaussian kernel that smooths across bands.
_BAND_WIDTH = 0.05
_BAND_RADIUS = 3

# Speed and residual buckets on each side of zero. Values beyond the grid are clamped to the outermost buckets.
_MAX_BAND_INDEX = 40
_MISS_STEP, _MISS_STEPS = 0.05, 25

# The kernel-weighted athlete count at which a band's shrinkage factor is halved.
_SHRINKAGE_PENALTY = 0.05


def features(samples: DataFrame, athletes: DataFrame) -> DataFrame:
    """Build one feature row per athlete who has a moving sample with a heart rate.

    Means are distance-weighted, so walking breaks count less.
    """
    speed = F.col("enhanced_speed")
    weighted_means = (
        samples.where(is_moving_with_heart_rate())
        .groupBy(ATHLETE_KEY)
        .agg(
            (F.sum(speed * speed) / F.sum(speed)).alias("speed"),
            (F.sum(speed * F.col("heart_rate")) / F.sum(speed)).alias("hr"),
        )
    )
    typical = {
        "speed": TYPICAL_SPEED_M_S,
        "hr": TYPICAL_HR_BPM,
        "lthr": TYPICAL_LTHR_BPM,
    }
    return weighted_means.join(thresholds(athletes), ATHLETE_KEY, "left").select(
        "athlete_id",
        F.lit(1.0).alias("constant"),
        *(
            coalesce_zero(F.ln(F.col(name) / centre)).alias(f"log_{name}")
            for name, centre in typical.items()
        ),
    )


def _athlete_fold() -> Column:
    return F.pmod(F.hash("athlete_id"), F.lit(NUM_FOLDS))


def _bucketize(value: Column, width: float, max_index: int) -> Column:
    return F.greatest(
        F.least(F.floor(F.round(value / width, 6)), F.lit(max_index)), F.lit(-max_index)
    )


def _speed_band() -> Column:
    return _bucketize(F.col("log_speed"), _BAND_WIDTH, _MAX_BAND_INDEX)


def _array_literal(values: list, data_type: str) -> Column:
    """Build an array literal from a single JSON string, since `lit` makes one JVM call per element."""
    return F.from_json(F.lit(str(values)), f"array<{data_type}>")


def _value_for_fold(values_by_fold: list[list[float]], fold: Column) -> Column:
    return F.get(_array_literal(values_by_fold, "array<double>"), fold)


def _linear_prediction(weights: list[list[float]], fold: Column) -> Column:
    fold_weights = _value_for_fold(weights, fold)
    return sum(fold_weights[index] * F.col(name) for index, name in enumerate(FEATURES))


@dataclass(frozen=True)
class RaceTimeModel(StoredModel):
    """Per-fold regression `weights`, median log time (`typical`) and shrinkage factors (`trust`) for speed `bands`."""

    weights: list[list[float]]
    typical: list[float]
    bands: list[int]
    trust: list[list[float]]

    def score(self, athlete_features: DataFrame) -> DataFrame:
        """Add `estimated_seconds` to the output of `features`, including athletes not seen in training."""
        band_index = (
            F.array_position(_array_literal(self.bands, "long"), _speed_band()) - 1
        )
        shrinkage = coalesce_zero(
            F.get(_value_for_fold(self.trust, _athlete_fold()), band_index.cast("int"))
        )
        baseline = F.get(_array_literal(self.typical, "double"), _athlete_fold())
        log_seconds = baseline + shrinkage * (
            _linear_prediction(self.weights, _athlete_fold()) - baseline
        )
        return athlete_features.withColumn(
            "estimated_seconds", F.exp(F.round(log_seconds, 6))
        )


def fit(athlete_features: DataFrame) -> RaceTimeModel:
    """Train on all rows of `features` that have a positive `label_seconds`."""
    labelled = athlete_features.where("label_seconds > 0").withColumn(
        "target", F.ln("label_seconds")
    )
    prior_cells = _CellStats.of(
        labelled, _athlete_fold(), [list(PRIOR_WEIGHTS.values())] * NUM_FOLDS
    )
    initial_weights = [
        _fit_robust_ridge(prior_cells.where(prior_cells.folds != fold))
        for fold in range(NUM_FOLDS)
    ]

    # Athletes in a cell share one IRLS weight, which biases the fit toward the model used to bucket the residuals.
    other_folds = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)), _athlete_fold())
    )
    cells = _CellStats.of(labelled, other_folds, initial_weights)
    bands = np.unique(
        cells.bands[:, None] + np.arange(-4 * _BAND_RADIUS, 4 * _BAND_RADIUS + 1)
    )
    weights, baselines, shrinkage_factors = [], [], []
    for fold in range(NUM_FOLDS):
        fold_cells = cells.where(cells.folds == fold)
        weights.append(_fit_robust_ridge(fold_cells))
        baselines.append(
            fold_cells.median(fold_cells.means[:, -1], PRIOR_WEIGHTS["constant"])
        )
        shrinkage_factors.append(
            _fit_shrinkage_factors(fold_cells, weights[-1], baselines[-1], bands)
        )
    return RaceTimeModel(weights, baselines, bands.tolist(), shrinkage_factors)


class _CellStats(NamedTuple):
    """Sufficient statistics grouped by fold, speed band, residual bucket, and the signs of `log_hr` and `log_lthr`.

    A cell's `moments` matrix is X'X with X'y appended as the last column, where y is the log time. The first
    feature is the constant 1, so the first row holds the count and the column sums.
    """

    folds: np.ndarray
    bands: np.ndarray
    moments: np.ndarray

    @classmethod
    def of(cls, labelled: DataFrame, fold: Column, weights: list[list[float]]) -> Self:
        """Aggregate athletes into cells. The grid is fixed, so the collected result is bounded for any input size."""
        # asinh widens the buckets for large residuals, which only outliers have.
        residual_bucket = _bucketize(
            F.asinh(F.col("target") - _linear_prediction(weights, F.col("fold"))),
            _MISS_STEP,
            _MISS_STEPS,
        )
        products = ", ".join(
            f"sum({left} * {right})"
            for left in FEATURES
            for right in (*FEATURES, "target")
        )
        sign_flags = F.col("log_hr") > 0, F.col("log_lthr") > 0
        by_cell = labelled.withColumn("fold", fold).groupBy(
            "fold", _speed_band(), residual_bucket, *sign_flags
        )
        rows = sorted(by_cell.agg(F.expr(f"array({products})")).collect())
        folds, bands = (np.array([row[index] for row in rows], int) for index in (0, 1))
        return cls(
            folds,
            bands,
            np.reshape(
                [row[-1] for row in rows], (-1, len(FEATURES), len(FEATURES) + 1)
            ),
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the cells by a boolean mask."""
        return self._make(values[mask] for values in self)

    @property
    def counts(self) -> np.ndarray:
        """The number of athletes in each cell."""
        return self.moments[:, 0, 0]

    @property
    def means(self) -> np.ndarray:
        """The feature means of each cell, with the mean log time as the last column."""
        return self.moments[:, 0] / self.counts[:, None]

    def misses(self, weights: np.ndarray) -> np.ndarray:
        """Return each cell's mean residual (label minus prediction) for the given weights."""
        return self.means @ np.append(-weights, 1)

    def median(self, values: np.ndarray, default: float) -> float:
        """Return the median of per-cell values weighted by athlete count, or `default` if there are none."""
        if not len(values):
            return default
        order = np.argsort(values)
        cum_counts = np.cumsum(self.counts[order])
        median_indices = [
            np.searchsorted(cum_counts, cum_counts[-1] / 2, side)
            for side in ("left", "right")
        ]
        return round_parameters([values[order[median_indices]].mean()])[0]


def _cauchy_weights(residuals: np.ndarray) -> np.ndarray:
    return 1 / (1 + (residuals / _LOSS_SCALE) ** 2)


def _fit_robust_ridge(cells: _CellStats) -> list[float]:
    """Fit a ridge regression centred on the prior, using IRLS to downweight cells with large residuals."""
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    prior[0] += cells.median(cells.misses(prior), 0)
    ridge = _RIDGE_PENALTY * np.column_stack([np.eye(len(FEATURES)), prior])
    for _ in range(_IRLS_ITERATIONS):
        normal_equations = ridge + np.tensordot(
            _cauchy_weights(cells.misses(weights)), cells.moments, 1
        )
        weights = np.linalg.solve(normal_equations[:, :-1], normal_equations[:, -1])
    return round_parameters(weights)


def _fit_shrinkage_factors(
    cells: _CellStats, weights: list[float], baseline: float, bands: np.ndarray
) -> list[float]:
    """Fit a shrinkage factor per speed band by regressing observed on predicted deviations from the baseline."""
    centred_weights = np.array([weights[0] - baseline, *weights[1:]])
    observed_deviations = cells.means[:, -1] - baseline
    cell_weights = _cauchy_weights(
        np.minimum(np.abs(observed_deviations), np.abs(cells.misses(np.array(weights))))
    )
    # Per-cell sums of the predicted deviation multiplied by each feature and by the log time.
    cross_sums = centred_weights @ cells.moments
    cell_sums = (
        cells.counts,
        cell_weights * (cross_sums[:, -1] - baseline * cross_sums[:, 0]),
        cell_weights * (cross_sums[:, :-1] @ centred_weights),
    )
    observed_bands, band_indices = np.unique(cells.bands, return_inverse=True)
    kernel = np.exp(-0.5 * ((bands[:, None] - observed_bands) / _BAND_RADIUS) ** 2)
    counts, sum_xy, sum_xx = (
        kernel @ np.bincount(band_indices, values, len(observed_bands))
        for values in cell_sums
    )
    slope = np.clip((sum_xy + _LOSS_SCALE**2) / (sum_xx + _LOSS_SCALE**2), 0, 1)
    return round_parameters(slope * counts / (counts + _SHRINKAGE_PENALTY))
