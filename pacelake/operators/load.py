"""Training load: the stress score of a run (TSS), and daily fatigue (ATL), fitness (CTL) and form (TSB).

The series are computed in tenths of a point, so sums and halves are exact in binary floating point. Rounded
results therefore match decimal arithmetic regardless of partitioning.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.dates import (
    to_calendar_date,
    interval_to_seconds,
    in_trailing_days,
    week_start,
)
from pacelake.functions.rounding import round_half_even, round_half_up, coalesce_zero
from pacelake.functions.rules import first_matching_label
from pacelake.operators.joins import with_lthr
from pacelake.operators.runs import has_heart_rate, aggregate_per_run
from pacelake.operators.series import (
    athlete_date_window,
    forward_fill_dates,
    scan_array,
)
from pacelake.schemas import ATHLETE_KEY, RUN_KEY

FITNESS_DAYS = 42

# Fatigue is an exponential moving average with a seven-day span. This is the weight of the previous day's value.
FATIGUE_DECAY_FACTOR = 0.75

# Floor for decayed fatigue, which never reaches zero: any residual makes a tie round up. A smaller value would be
# lost to double precision.
FATIGUE_EPSILON = 1e-9

# Threshold power is not recorded, so this percentile of the run's power is used as a proxy.
THRESHOLD_POWER_PERCENTILE = 0.95

HIGH_FATIGUE_TSB = -10
CRITICAL_TSB = -25

# Exclusive lower TSB bound for each (label, injury risk) pair, and the fallback for lower values.
FORM_BANDS = {
    10: ("Fresh / Race-ready", "low"),
    0: ("Neutral / Maintaining", "low"),
    HIGH_FATIGUE_TSB: ("Productive Overreach", "moderate"),
    CRITICAL_TSB: ("High Fatigue", "high"),
}
LOWEST_FORM_BAND = ("Overtraining Risk", "critical")

# Exclusive lower bound of the acute-to-chronic ratio (ATL / CTL) for each status, and the fallback for lower ratios.
HIGH_RISK_RATIO = 1.5
RATIO_STATUS = {
    "red — injury risk elevated": HIGH_RISK_RATIO,
    "amber — monitor closely": 1.3,
}
SAFE_RATIO_STATUS = "green — safe range"

ACUTE_DAYS = 7
CHRONIC_DAYS = 28


def run_stress(
    samples: DataFrame,
    athletes: DataFrame,
    as_of: date,
    days: int | None = FITNESS_DAYS,
) -> DataFrame:
    """Compute TSS for each run in the trailing `days`, or for all runs up to `as_of` if `days` is None.

    One hour at threshold scores 100. The score uses power if recorded, falls back to heart rate, and is null without
    an LTHR. Only samples with a heart rate are used, and runs crossing a window boundary are truncated. The
    percentile is exact but stores only one count per distinct reading.
    """
    runs = aggregate_per_run(
        samples.where(
            has_heart_rate() & in_trailing_days(to_calendar_date("ts"), as_of, days)
        ),
        avg_hr=F.avg("heart_rate"),
        avg_power_w=F.avg("power"),
        ftp_proxy_w=F.percentile("power", THRESHOLD_POWER_PERCENTILE),
    )
    return _score_runs(runs, athletes)


def run_stress_from_sums(
    daily_run_sums: DataFrame,
    athletes: DataFrame,
    as_of: date,
    days: int | None = FITNESS_DAYS,
) -> DataFrame:
    """Compute `run_stress` from sums and value counts pre-aggregated per run and date, without reading raw samples."""
    in_window = daily_run_sums.where("avg_heart_rate_count > 0").where(
        in_trailing_days(F.col("date"), as_of, days)
    )
    power_counts = in_window.select(
        "*", F.posexplode_outer("power_counts").alias("place", "watts", "samples")
    )
    hr_sum, hr_count = (
        F.when(coalesce_zero("place") == 0, F.col(f"avg_heart_rate_{suffix}"))
        for suffix in ("sum", "count")
    )
    runs = power_counts.groupBy(RUN_KEY).agg(
        F.min("pulse_start_ts").alias("start_ts"),
        interval_to_seconds(F.max("pulse_end_ts") - F.min("pulse_start_ts")).alias(
            "seconds"
        ),
        (F.sum(hr_sum) / F.sum(hr_count)).alias("avg_hr"),
        (F.sum(F.col("watts") * F.col("samples")) / F.sum("samples")).alias(
            "avg_power_w"
        ),
        F.percentile("watts", THRESHOLD_POWER_PERCENTILE, F.col("samples")).alias(
            "ftp_proxy_w"
        ),
    )
    return _score_runs(runs, athletes)


def _score_runs(runs: DataFrame, athletes: DataFrame) -> DataFrame:
    seconds, mean_power, threshold_power, lthr = map(
        F.col, ["seconds", "avg_power_w", "ftp_proxy_w", "lthr"]
    )
    hr_tss_numerator = round_half_up(seconds * F.col("avg_hr") ** 2)
    power_based_seconds = F.when(
        (mean_power > 0) & (threshold_power > 0),
        seconds * (mean_power / threshold_power) ** 2,
    )
    seconds_at_threshold = F.coalesce(power_based_seconds, hr_tss_numerator / lthr**2)
    return with_lthr(runs, athletes).select(
        *RUN_KEY,
        to_calendar_date("start_ts").alias("run_date"),
        seconds.alias("duration_sec"),
        "avg_hr",
        "avg_power_w",
        "ftp_proxy_w",
        hr_tss_numerator.alias("hr_tss_numerator"),
        F.when(
            lthr.isNotNull(), round_half_even(100 * seconds_at_threshold / 3600, 1)
        ).alias("tss"),
    )


def _to_tenths(column_name: str) -> Column:
    return F.rint(F.col(column_name) * 10)


def _initial_fatigue(day: Column) -> Column:
    return day.withField("fatigue", day["stress"])


def _next_fatigue(previous: Column, day: Column) -> Column:
    decayed = previous["fatigue"] * F.pow(
        FATIGUE_DECAY_FACTOR, F.datediff(day["date"], previous["date"])
    )
    residual = F.greatest(decayed, F.least(previous["fatigue"], F.lit(FATIGUE_EPSILON)))
    return day.withField(
        "fatigue", residual + (1 - FATIGUE_DECAY_FACTOR) * day["stress"]
    )


def daily_load_series(scores: DataFrame, as_of: date) -> DataFrame:
    """Compute `tss`, `atl`, `ctl` and `tsb` for every date from each athlete's first scored run through `as_of`.

    Fatigue is computed recursively over training days and decays exponentially over the rest days in between.
    Fitness is a simple moving average of up to 42 days, so the start of a series is not diluted by zero padding.
    """
    scored_runs = scores.where(F.col("tss").isNotNull() & (F.col("run_date") <= as_of))
    training_days = scored_runs.groupBy(
        "athlete_id", F.col("run_date").alias("date")
    ).agg(F.sum(_to_tenths("tss")).alias("stress"))
    histories = training_days.groupBy(ATHLETE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("date", "stress"))).alias("days")
    )
    with_fatigue = histories.select(
        "athlete_id",
        F.inline(scan_array(F.col("days"), _initial_fatigue, _next_fatigue)),
    )

    days_since_training = F.datediff("date", "trained_on")
    stress = F.when(days_since_training == 0, F.col("stress")).otherwise(0)
    fatigue = F.rint(
        F.col("fatigue") * F.pow(FATIGUE_DECAY_FACTOR, days_since_training)
    )
    fitness = F.rint(
        F.avg(stress).over(athlete_date_window().rowsBetween(1 - FITNESS_DAYS, 0))
    )
    metrics = {"tss": stress, "atl": fatigue, "ctl": fitness, "tsb": fitness - fatigue}
    return forward_fill_dates(with_fatigue, F.lit(as_of), "trained_on").select(
        "athlete_id",
        "date",
        *((tenths / 10).alias(name) for name, tenths in metrics.items()),
    )


def training_load_snapshot(series: DataFrame, as_of: date) -> DataFrame:
    """Return each athlete's `daily_load_series` row for `as_of`, with form label, injury risk and ratio status."""
    snapshot = series.where(F.col("date") == as_of).withColumn(
        "acr_ratio", round_half_even(F.try_divide("atl", "ctl"), 2)
    )
    bands = [
        F.when(F.col("tsb") > threshold, F.lit(list(labels)))
        for threshold, labels in FORM_BANDS.items()
    ]
    form = F.coalesce(*bands, F.lit(list(LOWEST_FORM_BAND)))
    ratio = F.col("acr_ratio")
    status_rules = {label: ratio > limit for label, limit in RATIO_STATUS.items()} | {
        SAFE_RATIO_STATUS: ratio.isNotNull()
    }
    return snapshot.select(
        "athlete_id",
        F.col("tss").alias("tss_today"),
        F.col("atl").alias("atl_fatigue"),
        F.col("ctl").alias("ctl_fitness"),
        F.col("tsb").alias("tsb_form"),
        form[0].alias("form_label"),
        form[1].alias("injury_risk"),
        "acr_ratio",
        first_matching_label(status_rules, "unknown").alias("acr_status"),
    )


def overreach_episodes(series: DataFrame, as_of: date) -> DataFrame:
    """Return one row per streak of consecutive days in a `daily_load_series` with TSB at or below `HIGH_FATIGUE_TSB`."""
    high_fatigue_days = series.where(F.col("tsb") <= HIGH_FATIGUE_TSB)
    # Gaps and islands: date minus row number is constant across consecutive dates, so it identifies the episode.
    episode_days = high_fatigue_days.withColumn(
        "stretch", F.date_sub("date", F.row_number().over(athlete_date_window()))
    )
    return (
        episode_days.groupBy("athlete_id", "stretch")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            F.min("tsb").alias("min_tsb"),
            F.min_by("date", F.struct("tsb", "date")).alias("worst_date"),
            F.count_if(F.col("tsb") <= CRITICAL_TSB).alias("critical_days"),
            (F.sum(_to_tenths("tss")) / 10).alias("total_tss"),
            (F.max("date") == as_of).alias("ongoing"),
        )
        .drop("stretch")
    )


def acute_chronic_ratio(activities: DataFrame, as_of: date) -> DataFrame:
    """Compute the daily ratio of 7-day to 28-day average vendor load. The ratio is null until there are 28 days of history."""
    by_date = activities.where(F.col("date") <= as_of).groupBy("athlete_id", "date")
    daily_loads = by_date.agg(F.sum("activity_training_load").alias("load"))
    gap_filled = forward_fill_dates(daily_loads, F.lit(as_of), "trained_on").select(
        "athlete_id",
        "date",
        coalesce_zero(
            F.when(F.col("date") == F.col("trained_on"), F.col("load"))
        ).alias("day_load"),
    )
    acute, chronic = (
        F.sum("day_load").over(athlete_date_window().rowsBetween(1 - days, 0)) / days
        for days in (ACUTE_DAYS, CHRONIC_DAYS)
    )
    ratio = F.when(
        F.row_number().over(athlete_date_window()) >= CHRONIC_DAYS,
        F.try_divide(acute, chronic),
    )
    return gap_filled.withColumns(
        {"acute_load": acute, "chronic_load": chronic, "ratio": ratio}
    )


def weekly_volume(run_totals: DataFrame, strength_sessions: DataFrame) -> DataFrame:
    """Aggregate running and strength volume per athlete and week, with the previous calendar week's distance."""
    runs = run_totals.select(
        "athlete_id",
        week_start("start_ts").alias("week_start"),
        "seconds",
        "total_distance_meters",
    )
    sessions = strength_sessions.select(
        "athlete_id", week_start("date").alias("week_start"), "duration_min"
    )
    weekly = (
        runs.unionByName(sessions, allowMissingColumns=True)
        .groupBy("athlete_id", "week_start")
        .agg(
            F.count("seconds").alias("run_count"),
            (coalesce_zero(F.sum("total_distance_meters")) / 1000).alias("run_km"),
            (coalesce_zero(F.sum("seconds")) / 60).alias("run_min"),
            F.count("duration_min").alias("strength_count"),
            coalesce_zero(F.sum("duration_min")).alias("strength_min"),
        )
    )
    previous_week_window = (
        Window.partitionBy(ATHLETE_KEY)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_previous_km = weekly.withColumn(
        "previous_km", coalesce_zero(F.sum("run_km").over(previous_week_window))
    )
    return with_previous_km.withColumn(
        "km_ratio", F.try_divide("run_km", "previous_km")
    )
