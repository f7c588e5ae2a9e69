"""Fit per-athlete time constants for Banister's impulse-response model.

    efficiency = baseline + fitness_gain * fitness - fatigue_gain * fatigue

Efficiency is metres per heartbeat. Fitness and fatigue are exponentially weighted moving averages (EWMAs) of previous
days' training stress, and the fit estimates their time constants. Spark aggregates the samples to one row per athlete
and day, which bounds the size of each history. The model is linear for fixed time constants, so each task solves a
whole grid of pairs at once, then searches successively finer grids around the best pair.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pacelake.functions.dates import to_calendar_date
from pacelake.operators import load
from pacelake.operators.runs import is_moving_with_heart_rate, aggregate_per_run
from pacelake.schemas import ATHLETE_KEY, RUN_KEY
from pacelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Fitness and fatigue time constants, in days, used unless the data support different values.
DEFAULT_TIME_CONSTANTS = (42.0, 7.0)

# Initial search grid. Daily data cannot resolve shorter time constants, and even years of it cannot resolve longer ones.
INITIAL_GRID = np.geomspace(0.25, 2048, 40)

# A time constant is identified if its 95% likelihood interval (chi-squared cutoff below) spans at most this ratio.
MAX_INTERVAL_RATIO = 4
_CHI_SQUARED_95 = 3.84

_REFINEMENT_STEPS = 12
_LINEAR_TERMS = 3

_FIT_SCHEMA = """
    fitness_days double, fatigue_days double, is_personal boolean, fitness_identified boolean,
    fatigue_identified boolean, baseline_m_per_beat double, fitness_gain double, fatigue_gain double,
    r_squared double, standard_r_squared double, best_fitness_days double, best_fatigue_days double,
    best_r_squared double"""


def aggregate_training_days(
    samples_df: DataFrame, athletes_df: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate `tss`, `efficiency` and its weight in `minutes` per athlete and run date, for athletes with an LTHR."""
    moving_df = samples_df.where(
        is_moving_with_heart_rate() & (to_calendar_date("ts") <= as_of)
    )
    efficiency_df = aggregate_per_run(
        moving_df,
        efficiency=F.try_divide(60 * F.sum("enhanced_speed"), F.sum("heart_rate")),
    )
    minutes = F.sum(F.when(F.col("efficiency").isNotNull(), F.col("minutes")))
    efficiency = F.try_divide(F.sum(F.col("efficiency") * F.col("minutes")), minutes)
    return (
        load.run_stress(samples_df, athletes_df, as_of, days=None)
        .where("tss IS NOT NULL")
        .join(efficiency_df, RUN_KEY, "left")
        .groupBy("athlete_id", F.col("run_date").alias("date"))
        .agg(
            F.sum("tss").alias("tss"),
            F.round(efficiency, 9).alias("efficiency"),
            minutes.alias("minutes"),
        )
    )


def fit(days: DataFrame) -> DataFrame:
    """Fit each athlete in the output of `aggregate_training_days`, returning time constants, gains and R-squared.

    Days are weighted by their minutes. Most histories fit many time constants about equally well; in that case the
    constant's `_identified` flag is false, its `best_` value is null, and the default is used. Identified constants
    are used, and flagged `is_personal`, if they improve the Akaike information criterion (AIC). Metrics are null when
    an athlete has too few days to estimate them.
    """
    schema = StructType.fromDDL(_FIT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def fit_histories(histories: pa.Array) -> pa.Array:
        history_columns = (
            [field.to_numpy(zero_copy_only=False) for field in history.values.flatten()]
            for history in histories
        )
        return pa.array(
            [_fit_athlete(_TrainingHistory(*columns)) for columns in history_columns],
            arrow_type,
        )

    day_struct = F.struct(
        F.unix_date("date").alias("day"), "tss", "efficiency", "minutes"
    )
    histories_df = days.groupBy(ATHLETE_KEY).agg(
        F.count("efficiency").alias("observed_days"),
        F.sort_array(F.collect_list(day_struct)).alias("days"),
    )
    fitted_df = histories_df.withColumn(
        "fit", F.arrow_udf(fit_histories, schema)("days")
    )
    return fitted_df.select("athlete_id", "observed_days", "fit.*")


class _GridSolutions(NamedTuple):
    """Least-squares results as matrices, with a row per fitness time constant and a column per fatigue time constant."""

    r_squared: np.ndarray
    baseline_m_per_beat: np.ndarray
    fitness_gain: np.ndarray
    fatigue_gain: np.ndarray


class _TrainingHistory:
    def __init__(
        self,
        days: np.ndarray,
        stress: np.ndarray,
        efficiency: np.ndarray,
        minutes: np.ndarray,
    ):
        self._gaps = np.diff(days)
        self._stress = stress
        self._observed = ~np.isnan(efficiency)
        self.efficiency = efficiency[self._observed]
        self._weights = minutes[self._observed] / minutes[self._observed].sum()

    def _responses(self, taus: np.ndarray) -> np.ndarray:
        """Return the EWMA of previous days' stress for each observed day and each time constant in `taus`."""
        decay_factors = np.exp(-self._gaps[:, None] / taus)
        impulses = -np.expm1(-1 / taus) * self._stress[:, None]
        ewma = np.zeros_like(impulses)
        for day, decay in enumerate(decay_factors):
            ewma[day + 1] = (ewma[day] + impulses[day]) * decay
        return ewma[self._observed]

    def solve(
        self, fitness_taus: np.ndarray, fatigue_taus: np.ndarray
    ) -> _GridSolutions:
        """Solve weighted least squares with non-negative gains, taking the best fit with both, one or neither term."""
        terms = np.column_stack(
            [self._responses(np.append(fitness_taus, fatigue_taus)), self.efficiency]
        )
        means = self._weights @ terms
        cov = (terms - means).T @ (self._weights[:, None] * (terms - means))
        fitness_idx, fatigue_idx = np.ix_(
            np.arange(len(fitness_taus)),
            len(fitness_taus) + np.arange(len(fatigue_taus)),
        )
        fitness_var = cov[fitness_idx, fitness_idx]
        fatigue_var = cov[fatigue_idx, fatigue_idx]
        cross_cov = cov[fitness_idx, fatigue_idx]
        fitness_rhs = cov[fitness_idx, -1]
        fatigue_rhs = -cov[fatigue_idx, -1]
        zeros = np.zeros_like(cross_cov)

        determinant = fitness_var * fatigue_var - cross_cov**2
        is_valid_pair = (determinant > 1e-9 * fitness_var * fatigue_var) & (
            fitness_taus[:, None] > fatigue_taus
        )
        joint_numerators = np.array(
            [
                fitness_rhs * fatigue_var + fatigue_rhs * cross_cov,
                fatigue_rhs * fitness_var + fitness_rhs * cross_cov,
            ]
        )
        with np.errstate(all="ignore"):
            single_term_gains = [
                (zeros + fitness_rhs / fitness_var, zeros),
                (zeros, zeros + fatigue_rhs / fatigue_var),
            ]
            gains = np.array(
                [joint_numerators * is_valid_pair / determinant, *single_term_gains]
            )
        gains = np.where(
            (np.isfinite(gains) & (gains >= 0)).all(axis=1, keepdims=True), gains, 0
        )
        r_squared = (gains[:, 0] * fitness_rhs + gains[:, 1] * fatigue_rhs) / cov[
            -1, -1
        ]
        fitness_gain, fatigue_gain = np.take_along_axis(
            gains, r_squared.argmax(axis=0)[None, None], axis=0
        )[0]
        baseline = (
            means[-1]
            - fitness_gain * means[fitness_idx]
            + fatigue_gain * means[fatigue_idx]
        )
        return _GridSolutions(
            r_squared.max(axis=0), baseline, fitness_gain, fatigue_gain
        )

    def at(self, taus: np.ndarray | tuple[float, float]) -> dict[str, float]:
        """Return the solution for one (fitness, fatigue) pair of time constants."""
        solution = self.solve(*np.reshape(taus, (2, 1)))
        return {
            name: round(float(value[0, 0]), 9)
            for name, value in solution._asdict().items()
        }


def _grid_search(history: _TrainingHistory) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the best pair of time constants, its R-squared, and whether each constant is identified."""
    grids, log_step, trials = (
        (INITIAL_GRID, INITIAL_GRID),
        np.log(INITIAL_GRID[1] / INITIAL_GRID[0]),
        [],
    )
    for _ in range(1 + _REFINEMENT_STEPS):
        r_squared = history.solve(*grids).r_squared
        trials.append(
            np.stack([*np.meshgrid(*grids, indexing="ij"), r_squared]).reshape(3, -1)
        )
        *best_taus, best_r_squared = trials[-1][:, r_squared.argmax()]
        log_step *= 0.6
        grids = [tau * np.exp(log_step * np.arange(-4, 5)) for tau in best_taus]

    *taus, r_squared = np.hstack(trials)
    residual_dof = len(history.efficiency) - _LINEAR_TERMS - len(DEFAULT_TIME_CONSTANTS)
    plausible_taus = np.array(taus)[
        :,
        1 - r_squared
        <= (1 - best_r_squared) * np.exp(_CHI_SQUARED_95 / residual_dof) + 1e-9,
    ]
    low = plausible_taus.min(axis=1)
    high = plausible_taus.max(axis=1)
    return (
        np.round(best_taus, 1),
        best_r_squared,
        (high <= MAX_INTERVAL_RATIO * low)
        & (INITIAL_GRID[0] < low)
        & (high < INITIAL_GRID[-1]),
    )


def _fit_athlete(history: _TrainingHistory) -> dict:
    num_days = len(history.efficiency)
    taus = DEFAULT_TIME_CONSTANTS
    identified = (False, False)
    result = {}
    if num_days > _LINEAR_TERMS and np.ptp(history.efficiency):
        result = history.at(DEFAULT_TIME_CONSTANTS)
        result["standard_r_squared"] = result["r_squared"]
    if result and num_days > _LINEAR_TERMS + len(DEFAULT_TIME_CONSTANTS):
        best_taus, best_r_squared, identified = _grid_search(history)
        result |= dict(
            zip(
                ("best_fitness_days", "best_fatigue_days"),
                np.where(identified, best_taus, None),
            )
        )
        result["best_r_squared"] = round(best_r_squared, 9)
        personal_taus = np.where(identified, best_taus, DEFAULT_TIME_CONSTANTS)
        personal_fit = history.at(personal_taus)
        if (1 - personal_fit["r_squared"]) * np.exp(
            2 * identified.sum() / num_days
        ) < 1 - result["r_squared"]:
            taus = personal_taus
            result = result | personal_fit
    return result | {
        "fitness_days": taus[0],
        "fatigue_days": taus[1],
        "is_personal": taus is not DEFAULT_TIME_CONSTANTS,
        "fitness_identified": identified[0],
        "fatigue_identified": identified[1],
    }
