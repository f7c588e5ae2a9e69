"""Run-level aggregations. Samples are partially aggregated map-side, so only run totals are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.dates import to_calendar_date, interval_to_seconds
from pacelake.functions.formats import pace_text, seconds_per_km
from pacelake.functions.rounding import round_half_even, round_half_up, coalesce_zero
from pacelake.functions.zones import COUNT_COLUMNS, SHARE_COLUMNS
from pacelake.operators import zones
from pacelake.operators.ranking import top_n_per_key
from pacelake.schemas import ATHLETE_KEY, RUN_KEY

# At or below this speed, in metres per second, the athlete is considered stationary.
MOVING_SPEED_THRESHOLD = 0.5

EFFORT_COLUMNS = ["avg_power_w", "max_power_w", "avg_heart_rate", "max_heart_rate"]
DYNAMICS_COLUMNS = [
    "avg_cadence_spm",
    "avg_step_length_mm",
    "avg_vertical_oscillation_mm",
    "avg_vertical_ratio_pct",
    "avg_stance_time_ms",
    "avg_temperature_c",
]

RUN_DAY_KEYS = (*RUN_KEY, "date")

_MOVING_CONDITION = (
    f"enhanced_speed > {MOVING_SPEED_THRESHOLD} AND heart_rate IS NOT NULL"
)
_STRIDING_CONDITION = f"enhanced_speed > {MOVING_SPEED_THRESHOLD} AND cadence > 0"

# Signals for which `counted_sums` builds a histogram.
_HISTOGRAM_SIGNALS = ("heart_rate", "power")

# Per-run averages: output column -> per-sample SQL expression.
_AVERAGED_SIGNALS = {
    "avg_power_w": "power",
    "avg_heart_rate": "heart_rate",
    "avg_speed_m_s": "enhanced_speed",
    "avg_cadence_spm": "cadence * 2",
    "avg_step_length_mm": "step_length",
    "avg_vertical_oscillation_mm": "vertical_oscillation",
    "avg_vertical_ratio_pct": "vertical_ratio",
    "avg_stance_time_ms": "stance_time",
    "avg_temperature_c": "temperature",
    "avg_altitude_m": "enhanced_altitude",
    "moving_speed": f"if({_MOVING_CONDITION}, enhanced_speed, NULL)",
    "moving_hr": f"if({_MOVING_CONDITION}, heart_rate, NULL)",
}

# Mergeable partial aggregates: output column -> (aggregate function, per-sample SQL expression).
_PARTIAL_AGGREGATES = {
    "sample_count": ("sum", "1"),
    "start_ts": ("min", "ts"),
    "end_ts": ("max", "ts"),
    "pulse_start_ts": ("min", "nvl2(heart_rate, ts, NULL)"),
    "pulse_end_ts": ("max", "nvl2(heart_rate, ts, NULL)"),
    "moving_start_ts": ("min", f"if({_MOVING_CONDITION}, ts, NULL)"),
    "striding_start_ts": ("min", f"if({_STRIDING_CONDITION}, ts, NULL)"),
    "striding_count": ("sum", f"if({_STRIDING_CONDITION}, 1, 0)"),
    "total_distance_meters": ("max", "distance"),
    "moving_metres": ("max", f"if({_MOVING_CONDITION}, distance, NULL)"),
    "max_power_w": ("max", "power"),
    "max_heart_rate": ("max", "heart_rate"),
    **{f"{name}_sum": ("sum", expr) for name, expr in _AVERAGED_SIGNALS.items()},
    **{
        f"{name}_count": ("sum", f"int({expr} IS NOT NULL)")
        for name, expr in _AVERAGED_SIGNALS.items()
    },
}


def has_heart_rate() -> Column:
    """Return whether a sample has a non-null heart rate."""
    return F.col("heart_rate").isNotNull()


def is_moving_with_heart_rate() -> Column:
    """Return whether a sample is above the moving speed threshold and has a heart rate."""
    return (F.col("enhanced_speed") > MOVING_SPEED_THRESHOLD) & has_heart_rate()


def is_striding() -> Column:
    """Return whether a sample is above the moving speed threshold and has a positive cadence."""
    return F.expr(_STRIDING_CONDITION)


def steps_per_minute() -> Column:
    """Return the cadence for both feet; watches record single-foot cadence."""
    return F.col("cadence") * 2


def aggregate_per_run(samples: DataFrame, **measures: Column) -> DataFrame:
    """Return one row per run with `start_ts`, `end_ts`, its duration in `seconds` and `minutes`, and `measures`."""
    aggregates = {"start_ts": F.min("ts"), "end_ts": F.max("ts")} | measures
    return _with_duration(
        samples.groupBy(RUN_KEY).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
    )


def _with_duration(runs: DataFrame) -> DataFrame:
    seconds = interval_to_seconds(F.col("end_ts") - F.col("start_ts"))
    return runs.withColumns({"seconds": seconds, "minutes": seconds / 60})


def sums(
    samples: DataFrame, keys: Sequence[Column | str] = RUN_DAY_KEYS, **measures: Column
) -> DataFrame:
    """Compute partial aggregates (time bounds, maxima, sums and counts) by `keys`, per run and `date` by default.

    Rows with the same keys are mergeable, so separate batches of samples can be aggregated and stored independently.
    """
    dated_samples = samples.withColumn("date", to_calendar_date("ts"))
    return dated_samples.groupBy(*keys).agg(
        *(
            F.expr(f"{agg_func}({expr}) AS {name}")
            for name, (agg_func, expr) in _PARTIAL_AGGREGATES.items()
        ),
        *(expr.alias(name) for name, expr in measures.items()),
    )


def _merge_partial_aggregates() -> list[Column]:
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in _PARTIAL_AGGREGATES.items()
    ]


def counted_sums(
    samples: DataFrame, keys: Sequence[str] = RUN_DAY_KEYS, **measures: Column
) -> DataFrame:
    """Compute `sums` plus the histogram maps `heart_rate_counts` and `power_counts` over samples with a heart rate.

    Unlike zones and percentiles, histograms are mergeable and independent of any threshold, yet both can be derived
    from them exactly. A sensor has a few hundred distinct values, which bounds the map size regardless of run length.
    The maps are null if no sample in the group has a heart rate.
    """
    signal_values = F.posexplode(F.array(*_HISTOGRAM_SIGNALS)).alias("place", "value")
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*keys).alias("group")
    hr_readings = (
        samples.where(has_heart_rate())
        .withColumn("date", to_calendar_date("ts"))
        .select(*keys, signal_values)
    )
    # Counting spreads a group's values across all partitions. Repartition so each task doesn't build partial lists for it.
    counts = (
        hr_readings.where("value IS NOT NULL")
        .groupBy(*keys, "place", "value")
        .count()
        .repartition(*keys)
    )
    entry = F.struct("value", "count")
    entries_by_signal = {
        name: F.collect_list(F.when(F.col("place") == index, entry))
        for index, name in enumerate(_HISTOGRAM_SIGNALS)
    }
    histogram_cols = [
        F.map_from_entries(F.sort_array(entries)).alias(f"{name}_counts")
        for name, entries in entries_by_signal.items()
    ]
    histograms = counts.groupBy(*keys).agg(join_key, *histogram_cols).drop(*keys)
    return (
        sums(samples, keys, **measures)
        .withColumn("group", join_key)
        .join(histograms, "group", "left")
        .drop("group")
    )


def sums_with_value_counts(
    samples: DataFrame, signal: str, keys: Sequence[str] = RUN_DAY_KEYS
) -> DataFrame:
    """Compute `counted_sums` with the histogram of just one `signal`, using a single scan and no join.

    Partial aggregates are shuffled for every distinct signal value, so this suits callers that select few of them.
    """
    sums_by_value = sums(
        samples, [*keys, F.when(has_heart_rate(), F.col(signal)).alias("value")]
    )
    entries = F.collect_list(
        F.when(F.col("value").isNotNull(), F.struct("value", "sample_count"))
    )
    histogram = F.when(
        F.sum("avg_heart_rate_count") > 0, F.map_from_entries(F.sort_array(entries))
    )
    return sums_by_value.groupBy(*keys).agg(
        histogram.alias(f"{signal}_counts"), *_merge_partial_aggregates()
    )


def readings(samples: DataFrame) -> DataFrame:
    """Unpivot heart rate and power into `signal` and `value` rows with a `date`, for samples with a heart rate."""
    signal_map = F.create_map(
        *(col for name in _HISTOGRAM_SIGNALS for col in (F.lit(name), F.col(name)))
    )
    hr_samples = samples.where(has_heart_rate()).withColumns(
        {"date": to_calendar_date("ts"), "samples": F.lit(1).cast("long")}
    )
    return hr_samples.select(
        *RUN_DAY_KEYS, F.explode(signal_map).alias("signal", "value"), "samples"
    ).where("value IS NOT NULL")


def explode_value_counts(histograms: DataFrame) -> DataFrame:
    """Explode `counted_sums` histograms into the `readings` schema, with each value's frequency in `samples`."""
    histogram_map = F.create_map(
        *(
            col
            for name in _HISTOGRAM_SIGNALS
            for col in (F.lit(name), F.col(f"{name}_counts"))
        )
    )
    by_signal = histograms.select(
        *RUN_DAY_KEYS, F.explode(histogram_map).alias("signal", "counts")
    )
    return by_signal.select(
        *RUN_DAY_KEYS, "signal", F.explode("counts").alias("value", "samples")
    )


def zoned_sums(
    samples: DataFrame, athletes: DataFrame | None, keys: Sequence[str] = RUN_DAY_KEYS
) -> DataFrame:
    """Compute `sums` plus the sample count per zone, using the default zones if `athletes` is None.

    When the profiles are too large to broadcast, samples are pre-aggregated by integer heart rate so that the join
    does not shuffle raw samples. Zone boundaries are integers, so this is lossless.
    """
    if not zones.needs_shuffle(athletes):
        return sums(
            zones.with_zone(samples, athletes),
            keys,
            **zones.zone_count_aggregates(F.lit(1)),
        )
    sums_by_bpm = zones.with_zone(
        sums(samples, [*keys, F.floor("heart_rate").alias("heart_rate")]), athletes
    )
    zone_counts = (
        count.alias(name)
        for name, count in zones.zone_count_aggregates(F.col("sample_count")).items()
    )
    return sums_by_bpm.groupBy(*keys).agg(*_merge_partial_aggregates(), *zone_counts)


def compute_run_totals(run_sums: DataFrame, **measures: Column) -> DataFrame:
    """Merge `sums` into the run totals that most reports use, adding zone shares if the input has zone counts.

    Stationary samples are included, except in the `moving_` columns, which cover only moving samples with a heart
    rate. Spark prunes the columns that a report does not use.
    """
    has_zone_counts = COUNT_COLUMNS[0] in run_sums.columns
    runs = run_sums.groupBy(RUN_KEY).agg(
        *_merge_partial_aggregates(),
        *(
            F.expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}")
            for name in _AVERAGED_SIGNALS
        ),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS if has_zone_counts),
        *(expr.alias(name) for name, expr in measures.items()),
    )
    return _with_duration(
        runs.withColumns(zones.zone_shares_from_counts()) if has_zone_counts else runs
    )


def recency_order() -> list[Column]:
    """Return the sort order that ranks an athlete's `aggregate_per_run` rows from newest to oldest."""
    return [F.desc("start_ts"), F.asc("activity_id")]


def latest_runs(runs: DataFrame, limit: int) -> DataFrame:
    """Return each athlete's latest `limit` rows of `aggregate_per_run`, with a 1-based `recency` rank."""
    return top_n_per_key(runs, ATHLETE_KEY, recency_order(), limit, "recency")


def latest_striding_runs(run_sums: DataFrame, limit: int) -> DataFrame:
    """Return the keys of each athlete's latest `limit` runs in `sums`, considering only striding samples."""
    run_starts = (
        run_sums.where("striding_count > 0")
        .groupBy(RUN_KEY)
        .agg(F.min("striding_start_ts").alias("start_ts"))
    )
    return latest_runs(run_starts, limit).select(RUN_KEY)


def daily_running_totals(run_totals: DataFrame) -> DataFrame:
    """Return the number of `runs` and their total `minutes` per athlete and start `date`."""
    by_day = run_totals.groupBy(
        "athlete_id", to_calendar_date("start_ts").alias("date")
    )
    return by_day.agg(
        F.count("*").alias("runs"), (F.sum("seconds") / 60).alias("minutes")
    )


def summarize_runs(run_totals: DataFrame, activity_id: str | None = None) -> DataFrame:
    """Return each run's start, distance, heart rate, single-foot cadence and pace, optionally filtered by id."""
    if activity_id is not None:
        run_totals = run_totals.where(F.col("activity_id") == activity_id)
    return run_totals.select(
        *RUN_KEY,
        F.col("start_ts").alias("run_date"),
        "total_distance_meters",
        "avg_heart_rate",
        "max_heart_rate",
        (F.col("avg_cadence_spm") / 2).alias("avg_cadence"),
        "avg_speed_m_s",
        (round_half_up(coalesce_zero("total_distance_meters")) / 1000).alias(
            "total_distance_km"
        ),
        pace_text(F.col("avg_speed_m_s"), unit="", missing="0:00").alias(
            "avg_pace_per_km"
        ),
    )


def recent_runs(zoned_totals: DataFrame, limit: int = 20) -> DataFrame:
    """Return effort, zone shares and running dynamics for each athlete's latest rows of zoned `compute_run_totals`."""
    return latest_runs(zoned_totals, limit).select(
        *RUN_KEY,
        "recency",
        F.col("start_ts").alias("run_date"),
        F.col("minutes").alias("duration_minutes"),
        "total_distance_meters",
        *EFFORT_COLUMNS,
        *SHARE_COLUMNS,
        "avg_speed_m_s",
        *DYNAMICS_COLUMNS,
        "avg_altitude_m",
    )


def with_km_and_pace(runs: DataFrame) -> DataFrame:
    """Add the chart columns `distance_km` and `pace_sec_km` to `recent_runs`."""
    return runs.withColumns(
        {
            "distance_km": round_half_even(F.col("total_distance_meters") / 1000, 2),
            "pace_sec_km": round_half_even(seconds_per_km(F.col("avg_speed_m_s")), 1),
        }
    )


def format_for_planner(runs: DataFrame) -> DataFrame:
    """Format `recent_runs` for the planner: distance in kilometres, pace as text and numeric nulls as 0."""
    return runs.select(
        *RUN_KEY,
        "recency",
        to_calendar_date("run_date").alias("run_date"),
        "duration_minutes",
        (F.col("total_distance_meters") / 1000).alias("total_distance_km"),
        pace_text(F.col("avg_speed_m_s")).alias("avg_pace"),
        *EFFORT_COLUMNS,
        *SHARE_COLUMNS,
        *DYNAMICS_COLUMNS,
    ).fillna(0)


def summarize_by_start_hour(run_totals: DataFrame) -> DataFrame:
    """Return pace, heart rate and speed relative to the athlete's overall average, per athlete and start hour."""
    hourly_stats = run_totals.groupBy(
        "athlete_id", F.hour("start_ts").cast("long").alias("start_hour")
    ).agg(
        F.count("*").alias("run_count"),
        (coalesce_zero(F.sum("total_distance_meters")) / 1000).alias("total_km"),
        F.avg("avg_speed_m_s").alias("avg_speed_m_s"),
        F.avg("avg_heart_rate").alias("avg_hr"),
        F.sum("avg_speed_m_s").alias("speed_sum"),
        F.count("avg_speed_m_s").alias("timed_runs"),
    )
    athlete_window = Window.partitionBy("athlete_id")
    overall_avg_speed = F.try_divide(
        F.sum("speed_sum").over(athlete_window),
        F.sum("timed_runs").over(athlete_window),
    )
    return hourly_stats.withColumns(
        {
            "avg_pace_sec_km": seconds_per_km(F.col("avg_speed_m_s")),
            "relative_speed": F.try_divide("avg_speed_m_s", overall_avg_speed),
        }
    ).drop("speed_sum", "timed_runs")
