"""Running form metrics and their drift between the first and last third of a run.

Only striding samples are included. Standing at a crossing would otherwise skew cadence and ground contact time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.dates import to_calendar_date, time_bucket
from pacelake.functions.formats import pace_text
from pacelake.functions.rounding import round_half_up, coalesce_zero
from pacelake.functions.rules import bucketize, first_matching_label, is_true
from pacelake.functions.zones import SHARE_COLUMNS, heart_rate_zone
from pacelake.operators import zones
from pacelake.operators.joins import with_lthr
from pacelake.operators.ranking import with_distributed_row_number
from pacelake.operators.runs import (
    is_striding,
    recency_order,
    aggregate_per_run,
    steps_per_minute,
)
from pacelake.schemas import ATHLETE_KEY, RUN_KEY

SECONDS_PER_HOUR = 3600

# Signal columns break ties on timestamp. Samples that tie on all of these are interchangeable in the per-third metrics.
SAMPLE_ORDER = [
    "ts",
    "distance",
    "heart_rate",
    "cadence",
    "enhanced_speed",
    "power",
    "stance_time",
]

# Boundaries between coaching bands, in ascending order.
CADENCE_CUTS_SPM = (160, 166, 170, 180)
OSCILLATION_CUTS_MM = (60, 70, 80, 90)
VERTICAL_RATIO_CUTS_PCT = (7, 8, 9, 10)
GROUND_CONTACT_CUTS_MS = (230, 260, 280)
HEART_RATE_DRIFT_CUTS_BPM = (5, 10, 15)
GROUND_CONTACT_DRIFT_CUTS_MS = (5, 15)

# Warn when the standard deviation of ground contact time is above, or cadence drift is below, these thresholds.
INCONSISTENT_CONTACT_STD_MS = 20
CADENCE_COLLAPSE_SPM = -5


def _mechanics_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the running dynamics of a run's striding samples."""
    cadence = steps_per_minute()
    return {
        "total_distance_m": F.max("distance"),
        "avg_speed_m_s": F.avg("enhanced_speed"),
        "avg_cadence_spm": round_half_up(F.avg(cadence), 1),
        "std_cadence_spm": round_half_up(F.stddev(cadence), 1),
        "min_cadence_spm": round_half_up(F.min(cadence), 1),
        "max_cadence_spm": round_half_up(F.max(cadence), 1),
        "avg_vo_mm": F.avg("vertical_oscillation"),
        "std_vo_mm": F.stddev("vertical_oscillation"),
        "avg_vr_pct": F.avg("vertical_ratio"),
        "avg_gct_ms": round_half_up(F.avg("stance_time")),
        "std_gct_ms": round_half_up(F.stddev("stance_time")),
        "min_gct_ms": round_half_up(F.min("stance_time")),
        "max_gct_ms": round_half_up(F.max("stance_time")),
        "avg_step_length_mm": round_half_up(F.avg("step_length")),
        "std_step_length_mm": round_half_up(F.stddev("step_length")),
        "avg_power_w": round_half_up(F.avg("power"), 1),
        "max_power_w": round_half_up(F.max("power"), 1),
        "std_power_w": round_half_up(F.stddev("power"), 1),
        "avg_hr": round_half_up(F.avg("heart_rate"), 1),
        "max_hr": round_half_up(F.max("heart_rate"), 1),
        "elevation_range_m": round_half_up(
            F.max("enhanced_altitude") - F.min("enhanced_altitude"), 1
        ),
    }


def _thirds_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the first and last third of a run's numbered samples.

    Unlike `ntile`, ten samples give a first third of three and a last third of four.
    """
    position = F.col("position")
    run_length = F.col("run_length")
    in_first_third = position * 3 <= run_length
    in_last_third = position * 3 > run_length * 2
    speed = F.col("enhanced_speed")
    heart_rate = F.col("heart_rate")
    stance_time = F.col("stance_time")
    cadence = steps_per_minute()
    return {
        "speed_first_third_m_s": F.avg(F.when(in_first_third, speed)),
        "speed_last_third_m_s": F.avg(F.when(in_last_third, speed)),
        "hr_first_third": round_half_up(F.avg(F.when(in_first_third, heart_rate)), 1),
        "hr_last_third": round_half_up(F.avg(F.when(in_last_third, heart_rate)), 1),
        "cadence_first_third_spm": round_half_up(
            F.avg(F.when(in_first_third, cadence)), 1
        ),
        "cadence_last_third_spm": round_half_up(
            F.avg(F.when(in_last_third, cadence)), 1
        ),
        "gct_first_third_ms": round_half_up(F.avg(F.when(in_first_third, stance_time))),
        "gct_last_third_ms": round_half_up(F.avg(F.when(in_last_third, stance_time))),
    }


def _hour_bucket(timestamp_col: str) -> Column:
    """Bucket a timestamp by hour. Recordings may lack timestamps, so nulls map to a sentinel that sorts first."""
    return F.coalesce(time_bucket(timestamp_col, SECONDS_PER_HOUR), F.lit(-(2**62)))


def _number_striding_samples(samples: DataFrame) -> DataFrame:
    """Keep striding samples and add their row number (`position`) and count (`run_length`) within the run."""
    striding = samples.where(is_striding())
    return with_distributed_row_number(
        striding,
        RUN_KEY,
        _hour_bucket("ts"),
        SAMPLE_ORDER,
        "position",
        total="run_length",
    )


def _thirds_pace_columns() -> list[Column]:
    return [
        pace_text(F.col(f"speed_{third}_third_m_s")).alias(f"pace_{third}_third")
        for third in ("first", "last")
    ]


def _drift(first: Column | str, last: Column | str) -> Column:
    return F.round(F.try_subtract(last, first), 1)


def run_mechanics(samples: DataFrame) -> DataFrame:
    """Compute summary statistics of each run's running dynamics, with the run's `recency` rank per athlete."""
    aggregates = _mechanics_aggregates()
    runs = aggregate_per_run(samples.where(is_striding()), **aggregates)
    distance_col, *other_cols = aggregates
    return with_distributed_row_number(
        runs, ATHLETE_KEY, -_hour_bucket("start_ts"), recency_order(), "recency"
    ).select(
        *RUN_KEY,
        "recency",
        F.col("start_ts").alias("run_date"),
        distance_col,
        F.col("minutes").alias("duration_min"),
        *other_cols,
    )


def fatigue_thirds(samples: DataFrame) -> DataFrame:
    """Compute speed, pace, heart rate, cadence and ground contact time for the first and last third of each run."""
    aggregates = {"moving_samples": F.count("*")} | _thirds_aggregates()
    return aggregate_per_run(_number_striding_samples(samples), **aggregates).select(
        *RUN_KEY, *aggregates, *_thirds_pace_columns()
    )


def run_form(samples: DataFrame) -> DataFrame:
    """Compute the metrics of `run_mechanics` and `fatigue_thirds` in a single aggregation."""
    return aggregate_per_run(
        _number_striding_samples(samples),
        **_mechanics_aggregates(),
        **_thirds_aggregates(),
    )


def _latest_run_hours(striding: DataFrame, limit: int) -> DataFrame:
    """Return one row per hour bucket of each athlete's latest `limit` runs.

    Each row has the run's `recency` and `run_length`, and `before`, the run's sample count in earlier buckets.
    """
    run_window = Window.partitionBy(RUN_KEY)
    hourly_counts = striding.groupBy(*RUN_KEY, "hour").agg(
        F.count("*").alias("samples"), F.min("ts").alias("first_ts")
    )
    hourly_offsets = hourly_counts.select(
        *RUN_KEY,
        "hour",
        (F.sum("samples").over(run_window.orderBy("hour")) - F.col("samples")).alias(
            "before"
        ),
        F.sum("samples").over(run_window).alias("run_length"),
        F.min("first_ts").over(run_window).alias("start_ts"),
    )
    recency = F.dense_rank().over(
        Window.partitionBy(ATHLETE_KEY).orderBy(*recency_order())
    )
    return (
        hourly_offsets.withColumn("recency", recency)
        .where(F.col("recency") <= limit)
        .drop("start_ts")
    )


def _latest_run_form(samples: DataFrame, athletes: DataFrame, limit: int) -> DataFrame:
    """Compute form metrics for each athlete's latest runs, selecting them first to avoid sorting older samples."""
    striding = samples.where(is_striding()).withColumn("hour", _hour_bucket("ts"))
    latest_hours = with_lthr(_latest_run_hours(striding, limit), athletes).hint(
        "shuffle_hash"
    )
    hour_window = Window.partitionBy(*RUN_KEY, "hour").orderBy(*SAMPLE_ORDER)
    position = F.col("before") + F.row_number().over(hour_window)
    zone = heart_rate_zone(F.col("heart_rate"), F.col("lthr"))
    numbered = striding.join(latest_hours, [*RUN_KEY, "hour"]).withColumns(
        {"position": position, "zone": zone}
    )
    aggregates = (
        _mechanics_aggregates()
        | _thirds_aggregates()
        | zones.zone_count_aggregates(F.lit(1))
    )
    form = aggregate_per_run(
        numbered,
        **aggregates,
        sample_count=F.count("*"),
        recency=F.max("recency").cast("long"),
    )
    return form.withColumns(zones.zone_shares_from_counts())


def _summary_columns() -> list[Column | str]:
    return [
        *RUN_KEY,
        "recency",
        to_calendar_date("start_ts").alias("run_date"),
        (coalesce_zero("total_distance_m") / 1000).alias("distance_km"),
        F.col("minutes").alias("duration_min"),
        pace_text(F.col("avg_speed_m_s")).alias("avg_pace"),
    ]


def form_snapshot(
    samples: DataFrame, hr_zones: DataFrame, athletes: DataFrame, limit: int = 3
) -> DataFrame:
    """Summarize each athlete's latest runs for the coach. A mean of 0 indicates a failed sensor, so drift is null."""
    return zones.prefer_device_shares(
        _latest_run_form(samples, athletes, limit), hr_zones
    ).select(
        *_summary_columns(),
        "avg_cadence_spm",
        "avg_vo_mm",
        "avg_vr_pct",
        "avg_gct_ms",
        "avg_step_length_mm",
        "avg_power_w",
        "avg_hr",
        *SHARE_COLUMNS,
        "source",
        _drift(
            *map(F.nullifzero, ["cadence_first_third_spm", "cadence_last_third_spm"])
        ).alias("cadence_drift_spm"),
        _drift(*map(F.nullifzero, ["hr_first_third", "hr_last_third"])).alias(
            "hr_drift_bpm"
        ),
        *_thirds_pace_columns(),
    )


def form_report(samples: DataFrame, athletes: DataFrame, limit: int = 3) -> DataFrame:
    """Build the specialist's report of each athlete's latest runs: variability, both thirds and computed zones."""
    _, *mechanics_cols = _mechanics_aggregates()
    return _latest_run_form(samples, athletes, limit).select(
        *_summary_columns(),
        *mechanics_cols,
        *SHARE_COLUMNS,
        *_thirds_aggregates(),
        *_thirds_pace_columns(),
    )


def grade_form(form: DataFrame) -> DataFrame:
    """Bucket `run_form` metrics into coaching bands, and flag inconsistent ground contact and dropping cadence."""
    band_specs = {
        "cadence_band": (F.col("avg_cadence_spm"), CADENCE_CUTS_SPM),
        "vo_band": (F.col("avg_vo_mm"), OSCILLATION_CUTS_MM),
        "vr_band": (F.col("avg_vr_pct"), VERTICAL_RATIO_CUTS_PCT),
        "gct_band": (F.col("avg_gct_ms"), GROUND_CONTACT_CUTS_MS),
        "hr_drift_band": (
            _drift("hr_first_third", "hr_last_third"),
            HEART_RATE_DRIFT_CUTS_BPM,
        ),
    }
    return form.select(
        *RUN_KEY,
        *(
            bucketize(F.round(metric, 6), cuts).alias(name)
            for name, (metric, cuts) in band_specs.items()
        ),
        is_true(F.col("std_gct_ms") > INCONSISTENT_CONTACT_STD_MS).alias(
            "gct_inconsistent"
        ),
        is_true(
            F.col("cadence_last_third_spm") < F.col("cadence_first_third_spm")
        ).alias("cadence_dropping"),
    )


def flag_form_fatigue(thirds: DataFrame) -> DataFrame:
    """Flag runs from `fatigue_thirds` whose ground contact time or cadence drifted enough to need drills."""
    drifts = thirds.select(
        *RUN_KEY,
        _drift("gct_first_third_ms", "gct_last_third_ms").alias("gct_drift_ms"),
        _drift("cadence_first_third_spm", "cadence_last_third_spm").alias(
            "cadence_drift_spm"
        ),
    )
    band = bucketize(F.col("gct_drift_ms"), GROUND_CONTACT_DRIFT_CUTS_MS)
    return drifts.withColumns(
        {
            "gct_state": first_matching_label(
                {"stable": band == 1, "moderate": band == 2, "cns_fatigue": band == 3}
            ),
            "needs_drills": is_true(
                (band == 3) | (F.col("cadence_drift_spm") < CADENCE_COLLAPSE_SPM)
            ),
        }
    )
