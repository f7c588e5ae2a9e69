"""Recovery metrics and their baselines: heart-rate variability (HRV), resting heart rate, body battery and sleep."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import to_calendar_date, in_trailing_days
from pacelake.functions.formats import ascii_upper
from pacelake.functions.rounding import round_half_even, round_half_up
from pacelake.functions.rules import (
    concat_matching_labels,
    first_matching_label,
    is_true,
    label_by_threshold,
)
from pacelake.functions.zones import easy_hr_threshold
from pacelake.operators import checkins as reports
from pacelake.operators.joins import with_lthr
from pacelake.operators.runs import daily_running_totals
from pacelake.operators.series import athlete_date_window, forward_fill_dates
from pacelake.operators.statistics import correlation_per_key
from pacelake.schemas import ATHLETE_KEY, DOCUMENT_DAY_KEY, RUN_KEY

TREND_DAYS = 30

# A day's baseline is the latest seven recorded days within the preceding eight calendar days.
BASELINE_DAYS = 7
LOOKBACK_DAYS = BASELINE_DAYS + 1

# Breaching any of these thresholds means a hard session should be replaced with rest.
HRV_DROP_MS = -10
RHR_RISE_BPM = 5
LOW_BATTERY = 40

# Watch HRV statuses grouped by dashboard colour, and sleep qualifiers ordered from best to worst.
HRV_COLORS = {"green": ["BALANCED"], "orange": ["UNBALANCED"], "red": ["LOW", "POOR"]}
SLEEP_BANDS = ["EXCELLENT", "GOOD", "FAIR_PLUS", "FAIR", "FAIR_MINUS", "POOR"]

# Maps the silver columns used by the rest rules to their shorter report aliases.
VITALS = {
    "hrv_last_night_avg": "hrv_ms",
    "resting_heart_rate": "rhr_bpm",
    "body_battery_end": "body_battery",
}
RECOVERY_METRICS = [*VITALS, "avg_stress_level"]


def health_trend(
    health: DataFrame, sleep: DataFrame, as_of: date, days: int = TREND_DAYS
) -> DataFrame:
    """Return daily health metrics in the trailing window, with status bands and that night's sleep, if recorded."""
    recent_health = health.where(in_trailing_days(F.col("doc_date"), as_of, days))
    hrv_status = ascii_upper("hrv_status")
    sleep_qualifier = F.trim(ascii_upper("sleep_score_qualifier"))
    return recent_health.join(sleep, DOCUMENT_DAY_KEY, "left").select(
        "athlete_id",
        F.col("doc_date").alias("date"),
        "resting_heart_rate",
        "hrv_last_night_avg",
        "hrv_status",
        "body_battery_end",
        "avg_stress_level",
        "vo2_max",
        "sleep_score",
        "sleep_score_qualifier",
        round_half_up(F.col("sleep_time_seconds") / 3600, 2).alias("sleep_hours"),
        first_matching_label(
            {
                color: hrv_status.isin(statuses)
                for color, statuses in HRV_COLORS.items()
            },
            "gray",
        ).alias("hrv_color"),
        F.when(sleep_qualifier.isin(SLEEP_BANDS), sleep_qualifier)
        .otherwise("OTHER")
        .alias("sleep_band"),
    )


def daily_readiness(
    sleep: DataFrame, health: DataFrame, checkins: DataFrame, on: date | None = None
) -> DataFrame:
    """Join dated sleep records to the day's health metrics and morning check-in, optionally for the date `on` only."""
    sleep_records = sleep.where("date IS NOT NULL")
    if on is not None:
        sleep_records = sleep_records.where(F.col("doc_date") == on)
    daily_checkins = reports.in_force(checkins).withColumnRenamed(
        "entry_date", "doc_date"
    )
    joined = sleep_records.join(health, DOCUMENT_DAY_KEY, "left").join(
        daily_checkins, DOCUMENT_DAY_KEY, "left"
    )
    return joined.select(
        "athlete_id",
        F.col("doc_date").alias("readiness_date"),
        "sleep_time_seconds",
        "deep_sleep_seconds",
        "rem_sleep_seconds",
        round_half_up(F.nullifzero("sleep_time_seconds") / 3600, 2).alias(
            "sleep_time_hours"
        ),
        "sleep_score",
        "sleep_score_qualifier",
        "avg_heart_rate",
        "avg_stress",
        "hrv_last_night_avg",
        "hrv_status",
        "body_battery_end",
        "vo2_max",
        "soreness",
        "mood",
        "soreness_location",
    )


def select_vitals(health: DataFrame, *extra_cols: str) -> DataFrame:
    """Project silver health rows to `athlete_id`, `date`, `hrv_ms`, `rhr_bpm`, `body_battery` and `extra_cols`."""
    return health.select(
        "athlete_id", F.col("doc_date").alias("date"), *VITALS, *extra_cols
    ).withColumnsRenamed(VITALS)


def _aggregate_over_baseline(agg_expr: Column) -> Column:
    """Evaluate `agg_expr` over the preceding seven days, or eight if any of those seven is missing."""
    week_window, lookback_window = (
        athlete_date_window().rangeBetween(-days, -1)
        for days in (BASELINE_DAYS, LOOKBACK_DAYS)
    )
    is_full_week = F.count("*").over(week_window) == BASELINE_DAYS
    return F.when(is_full_week, agg_expr.over(week_window)).otherwise(
        agg_expr.over(lookback_window)
    )


def _latest_day(trend: DataFrame, window_cols: dict[str, Column]) -> DataFrame:
    """Add `window_cols` to a `health_trend`, then keep each athlete's latest row."""
    windowed = trend.withColumnsRenamed(VITALS).withColumns(
        window_cols | {"_next": F.lead("date").over(athlete_date_window())}
    )
    return windowed.where("_next IS NULL").withColumnRenamed("date", "data_date")


def _delta_from_mean(value_col: str, mean: Column) -> Column:
    return round_half_even(F.col(value_col) - mean, 1)


def rest_reasons() -> Column:
    """Return the rest thresholds a readiness row breaches, such as 'hrv,battery', or an empty string if none."""
    return concat_matching_labels(
        {
            "hrv": F.col("hrv_delta_ms") < HRV_DROP_MS,
            "rhr": F.col("rhr_delta_bpm") > RHR_RISE_BPM,
            "battery": F.col("body_battery") < LOW_BATTERY,
        }
    )


def readiness_history(health: DataFrame, *extra_cols: str) -> DataFrame:
    """Compare each day's vitals with their rolling baseline and flag `needs_rest`. Passes `extra_cols` through."""
    with_deltas = select_vitals(health, *extra_cols).withColumns(
        {
            "baseline_days": _aggregate_over_baseline(F.count("*")),
            "hrv_delta_ms": _delta_from_mean(
                "hrv_ms", round_half_even(_aggregate_over_baseline(F.avg("hrv_ms")), 1)
            ),
            "rhr_delta_bpm": _delta_from_mean(
                "rhr_bpm",
                round_half_even(_aggregate_over_baseline(F.avg("rhr_bpm")), 1),
            ),
        }
    )
    return with_deltas.withColumn("needs_rest", rest_reasons() != "")


def readiness_snapshot(health: DataFrame, sleep: DataFrame, as_of: date) -> DataFrame:
    """Compare each athlete's latest health record with up to seven preceding ones, all within the last nine days."""
    baseline_window = athlete_date_window().rowsBetween(-BASELINE_DAYS, -1)
    metrics = {
        "hrv_7d_avg_ms": "hrv_ms",
        "rhr_7d_avg_bpm": "rhr_bpm",
        "body_battery_7d_avg": "body_battery",
        "sleep_score_7d_avg": "sleep_score",
    }
    baseline_means = {
        name: round_half_even(F.avg(metric).over(baseline_window), 1)
        for name, metric in metrics.items()
    }
    return _latest_day(
        health_trend(health, sleep, as_of, LOOKBACK_DAYS), baseline_means
    ).select(
        "athlete_id",
        "data_date",
        F.when(F.col("data_date") == as_of, "current")
        .otherwise("latest_available")
        .alias("data_freshness"),
        "hrv_ms",
        "hrv_7d_avg_ms",
        _delta_from_mean("hrv_ms", F.col("hrv_7d_avg_ms")).alias("hrv_delta_ms"),
        "hrv_status",
        "rhr_bpm",
        "rhr_7d_avg_bpm",
        _delta_from_mean("rhr_bpm", F.col("rhr_7d_avg_bpm")).alias("rhr_delta_bpm"),
        "body_battery",
        "body_battery_7d_avg",
        "sleep_score",
        "sleep_score_7d_avg",
        _delta_from_mean("sleep_score", F.col("sleep_score_7d_avg")).alias(
            "sleep_delta"
        ),
    )


def readiness_card(trend: DataFrame, checkins: DataFrame, as_of: date) -> DataFrame:
    """Compare the latest `health_trend` values with a seven-row mean that includes them, and add today's soreness."""
    rolling_window = athlete_date_window().rowsBetween(1 - BASELINE_DAYS, 0)
    metrics = {
        "hrv_delta": "hrv_ms",
        "rhr_delta": "rhr_bpm",
        "battery_delta": "body_battery",
        "sleep_delta": "sleep_score",
    }
    deltas = {
        name: _delta_from_mean(metric, F.avg(metric).over(rolling_window))
        for name, metric in metrics.items()
    }
    latest_health = _latest_day(trend, deltas)
    return latest_health.join(
        reports.soreness_for_date(checkins, as_of), ATHLETE_KEY, "left"
    ).select(
        "athlete_id",
        "data_date",
        *(column for name, metric in metrics.items() for column in (metric, name)),
        F.coalesce("soreness", F.lit(reports.MIN_SORENESS)).alias("soreness"),
        label_by_threshold(F.col("soreness"), reports.SORENESS_FLAGS).alias(
            "soreness_flag"
        ),
    )


def recovery_override(
    snapshot: DataFrame, checkins: DataFrame, as_of: date
) -> DataFrame:
    """Flag athletes who must rest today under the physiologist's rules and the planner's more conservative rules."""
    planner_rest = (
        (F.col("hrv_delta_ms") < 0)
        | (F.col("body_battery") < LOW_BATTERY)
        | (F.col("soreness") > reports.MODERATE_SORENESS)
    )
    return snapshot.join(
        reports.soreness_for_date(checkins, as_of), ATHLETE_KEY, "full"
    ).select(
        "athlete_id",
        "data_date",
        "hrv_delta_ms",
        "rhr_delta_bpm",
        "body_battery",
        "soreness",
        (rest_reasons() != "").alias("physiologist_rest"),
        is_true(planner_rest).alias("planner_rest"),
    )


def runs_with_recovery(
    run_totals: DataFrame, health: DataFrame, athletes: DataFrame
) -> DataFrame:
    """Join each run to the latest readiness row up to eight days old, and flag non-easy runs when rest was advised."""
    filled_readiness = forward_fill_dates(
        readiness_history(health), F.date_add("date", LOOKBACK_DAYS), "data_date"
    )
    runs = run_totals.select(
        *RUN_KEY,
        to_calendar_date("start_ts").alias("date"),
        F.col("avg_heart_rate").alias("avg_hr"),
    )
    is_above_easy_zone = F.col("avg_hr") >= easy_hr_threshold(F.col("lthr"))
    return (
        with_lthr(runs, athletes)
        .join(filled_readiness, ["athlete_id", "date"], "left")
        .select(
            *RUN_KEY,
            F.col("date").alias("run_date"),
            "avg_hr",
            "data_date",
            "hrv_delta_ms",
            "body_battery",
            "needs_rest",
            is_true(F.col("needs_rest") & is_above_easy_zone).alias("against_advice"),
        )
    )


def sleep_correlations(sleep: DataFrame, health: DataFrame) -> DataFrame:
    """Correlate sleep score with each recovery metric per athlete. Negative metric values are treated as missing."""
    joined = sleep.where("sleep_score IS NOT NULL").join(health, DOCUMENT_DAY_KEY)
    pairs = joined.unpivot(
        ["athlete_id", "sleep_score"], RECOVERY_METRICS, "metric", "value"
    ).where("value >= 0")
    return correlation_per_key(
        pairs,
        ["athlete_id", "metric"],
        "sleep_score",
        "value",
        F.count("*").alias("day_count"),
        F.avg("sleep_score").alias("avg_sleep_score"),
        F.avg("value").alias("avg_value"),
    )


def load_correlations(
    run_totals: DataFrame, health: DataFrame, max_lag_days: int = 3
) -> DataFrame:
    """Correlate daily running minutes with HRV 1 to `max_lag_days` days later, per athlete and lag."""
    lags = F.explode(F.sequence(F.lit(1), F.lit(max_lag_days))).alias("lag")
    hrv_by_lag = (
        select_vitals(health)
        .where("hrv_ms IS NOT NULL")
        .select("athlete_id", "date", "hrv_ms", lags)
    )
    lagged = hrv_by_lag.withColumns(
        {"date": F.date_sub("date", "lag"), "lag_days": F.col("lag").cast("long")}
    )
    pairs = lagged.join(
        daily_running_totals(run_totals), ["athlete_id", "date"], "left"
    ).fillna({"minutes": 0.0})
    return correlation_per_key(
        pairs,
        ["athlete_id", "lag_days"],
        "minutes",
        "hrv_ms",
        F.count("*").alias("pair_count"),
        F.count_if(F.col("minutes") > 0).alias("loaded_days"),
    )
