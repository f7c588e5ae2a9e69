"""Aerobic efficiency: an athlete's pace at a low heart rate, and its trend over time."""

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pacelake.functions.dates import time_bucket, week_start
from pacelake.functions.rounding import coalesce_zero, remove_float_noise
from pacelake.functions.zones import easy_hr_threshold
from pacelake.operators.intensity import latest_weeks
from pacelake.operators.joins import thresholds, with_lthr
from pacelake.operators.runs import is_moving_with_heart_rate
from pacelake.operators.statistics import safe_corr
from pacelake.schemas import ATHLETE_KEY, RUN_KEY

TREND_WEEKS = 16
COMPARED_WEEKS = 4

# Energy cost of running (J/kg/m) as a fifth-degree polynomial in the gradient, highest power first, and the
# steepest gradient it was measured on (Minetti et al., J Appl Physiol 93, 2002).
ENERGY_COST_COEFFICIENTS = (155.4, -30.4, -43.3, 46.3, 19.5, 3.6)
MAX_GRADIENT = 0.45

# Minimum distance in metres for computing a gradient. Below it, altimeter noise dominates the slope.
MIN_GRADIENT_BASE_M = 20


def _group_easy_runs_by_week(runs: DataFrame, athletes: DataFrame) -> GroupedData:
    easy_runs = with_lthr(runs, athletes).where(
        F.col("moving_hr") < easy_hr_threshold(F.col("lthr"))
    )
    return easy_runs.groupBy(
        "athlete_id", week_start("moving_start_ts").alias("week_start")
    )


def _weekly_aggregates() -> list[Column]:
    return [
        (1000 / F.avg("moving_speed")).alias("avg_pace_sec_km"),
        F.avg("moving_hr").alias("avg_hr"),
        F.count("*").alias("run_count"),
        (F.sum("moving_metres") / 1000).alias("total_km"),
    ]


def weekly_trend(
    run_totals: DataFrame, athletes: DataFrame, weeks: int = TREND_WEEKS
) -> DataFrame:
    """Return easy-run pace and heart rate for each athlete's latest weeks with an easy run. Runs are weighted equally."""
    return latest_weeks(
        _group_easy_runs_by_week(run_totals, athletes).agg(*_weekly_aggregates()), weeks
    )


def change(weekly: DataFrame) -> DataFrame:
    """Compare the last weeks of a `weekly_trend` with its first weeks, for athletes with at least four weeks."""
    athlete_window = Window.partitionBy(ATHLETE_KEY)
    numbered = weekly.withColumns(
        {
            "week_no": F.row_number().over(athlete_window.orderBy("week_start")),
            "weeks": F.count("*").over(athlete_window),
        }
    )
    week_no = F.col("week_no")
    week_count = F.col("weeks")
    compared_weeks = F.least(F.floor(week_count / 2), F.lit(COMPARED_WEEKS))
    is_early = week_no <= compared_weeks
    is_late = week_no > week_count - compared_weeks
    pace_delta, hr_delta = (
        F.avg(F.when(is_late, F.col(metric))) - F.avg(F.when(is_early, F.col(metric)))
        for metric in ("avg_pace_sec_km", "avg_hr")
    )
    return (
        numbered.where(week_count >= COMPARED_WEEKS)
        .groupBy("athlete_id", "weeks")
        .agg(
            compared_weeks.alias("compared_weeks"),
            pace_delta.alias("pace_delta_sec_km"),
            hr_delta.alias("hr_delta_bpm"),
            F.when(remove_float_noise(pace_delta) < 0, "faster")
            .otherwise("slower")
            .alias("pace_direction"),
            F.when(remove_float_noise(hr_delta) < 0, "lower")
            .otherwise("higher")
            .alias("hr_direction"),
            F.avg("avg_hr").alias("mean_weekly_hr"),
        )
    )


def relative_energy_cost(gradient: Column) -> Column:
    """Return the energy cost of running at `gradient` relative to flat ground."""
    clamped = F.greatest(F.least(gradient, F.lit(MAX_GRADIENT)), F.lit(-MAX_GRADIENT))
    return (
        reduce(
            lambda acc, coefficient: acc * clamped + coefficient,
            ENERGY_COST_COEFFICIENTS,
        )
        / ENERGY_COST_COEFFICIENTS[-1]
    )


def _gradient_per_minute(samples: DataFrame) -> DataFrame:
    """Aggregate to one row per run and clock minute, with the `gradient` between the adjacent rows' mean positions."""
    has_position = (
        F.col("distance").isNotNull() & F.col("enhanced_altitude").isNotNull()
    )
    per_minute = samples.groupBy(*RUN_KEY, time_bucket("ts", 60).alias("minute")).agg(
        F.min("ts").alias("start_ts"),
        F.count("*").alias("samples"),
        F.sum("enhanced_speed").alias("speed_sum"),
        F.sum("heart_rate").alias("hr_sum"),
        F.max("distance").alias("metres"),
        F.avg(F.when(has_position, F.col("distance"))).alias("along"),
        F.avg(F.when(has_position, F.col("enhanced_altitude"))).alias("height"),
    )
    run_window = Window.partitionBy(RUN_KEY).orderBy("minute")
    distance, rise = (
        F.coalesce(F.lead(axis).over(run_window), axis)
        - F.coalesce(F.lag(axis).over(run_window), axis)
        for axis in ("along", "height")
    )
    climb = F.greatest(F.col("height") - F.lag("height").over(run_window), F.lit(0))
    return per_minute.withColumns(
        {
            "gradient": F.when(distance >= MIN_GRADIENT_BASE_M, rise / distance),
            "climb": climb,
        }
    )


def grade_adjusted_trend(samples: DataFrame, athletes: DataFrame) -> DataFrame:
    """Return the `weekly_trend` metrics for all weeks, plus the equivalent pace on flat ground.

    Samples with an unknown gradient are treated as flat; `graded_pct` is the percentage with a known gradient.
    """
    sample_count = F.sum("samples")
    runs = (
        _gradient_per_minute(samples.where(is_moving_with_heart_rate()))
        .groupBy(RUN_KEY)
        .agg(
            F.min("start_ts").alias("moving_start_ts"),
            (F.sum("speed_sum") / sample_count).alias("moving_speed"),
            (
                F.sum(
                    F.col("speed_sum") * relative_energy_cost(coalesce_zero("gradient"))
                )
                / sample_count
            ).alias("flat_speed"),
            (F.sum("hr_sum") / sample_count).alias("moving_hr"),
            F.max("metres").alias("moving_metres"),
            F.sum("climb").alias("climb"),
            (
                coalesce_zero(
                    F.sum(F.when(F.col("gradient").isNotNull(), F.col("samples")))
                )
                / sample_count
            ).alias("graded"),
        )
    )
    return _group_easy_runs_by_week(runs, athletes).agg(
        *_weekly_aggregates(),
        (1000 / F.avg("flat_speed")).alias("adjusted_pace_sec_km"),
        (60 * F.try_divide(F.avg("flat_speed"), F.avg("moving_hr"))).alias(
            "adjusted_metres_per_beat"
        ),
        F.sum("climb").alias("climb_m"),
        (100 * F.avg("graded")).alias("graded_pct"),
    )


def fit_heart_rate_on_speed(samples: DataFrame, athletes: DataFrame) -> DataFrame:
    """Fit a linear regression of heart rate on speed per athlete, and estimate the speed at their LTHR."""
    fits = (
        samples.where(is_moving_with_heart_rate())
        .groupBy(ATHLETE_KEY)
        .agg(
            F.count("*").alias("sample_count"),
            F.regr_slope("heart_rate", "enhanced_speed").alias("slope"),
            F.regr_intercept("heart_rate", "enhanced_speed").alias("intercept"),
            (safe_corr("enhanced_speed", "heart_rate") ** 2).alias("r_squared"),
        )
        .where("r_squared IS NOT NULL")
    )
    lthr_speed = F.when(
        remove_float_noise(F.col("slope")) > 0,
        (F.col("lthr") - F.col("intercept")) / F.col("slope"),
    )
    return (
        fits.join(thresholds(athletes), ATHLETE_KEY, "left")
        .withColumn("threshold_speed_m_s", lthr_speed)
        .drop("lthr")
    )
