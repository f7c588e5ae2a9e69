"""Kilometre splits.

A run's progress is the running maximum of its recorded distance, linearly interpolated between samples. A backward
GPS glitch therefore loses no distance, and a split boundary between two samples gets an interpolated crossing time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import (
    EPOCH,
    interval_to_seconds,
    time_bucket,
    timestamp_literal,
)
from pacelake.operators.ranking import with_distributed_row_number
from pacelake.schemas import RUN_KEY

METRES_PER_KM = 1000
_SECONDS_PER_HOUR = 3600

# Per-split averages: output column -> per-sample SQL expression.
_AVERAGED_SIGNALS = {"avg_hr": "heart_rate", "avg_cadence_spm": "cadence * 2"}


def _steps(samples: DataFrame) -> DataFrame:
    """Return one row per run and timestamp with `progress`, elapsed `seconds` and the previous row's value of each.

    Rows are sorted within hourly buckets, so no task has to hold a whole run.
    """
    valid_samples = samples.where("distance >= 0 AND ts IS NOT NULL")
    by_timestamp = valid_samples.groupBy(*RUN_KEY, "ts").agg(
        F.max("distance").alias("distance"),
        F.count("*").alias("samples"),
        *(
            F.expr(f"{agg_func}({expr}) AS {name}_{agg_func}")
            for name, expr in _AVERAGED_SIGNALS.items()
            for agg_func in ("sum", "count")
        ),
    )
    # The leading field negates the timestamp, so the maximum of these structs is the run's earliest row.
    origin = F.struct(
        (timestamp_literal(EPOCH) - F.col("ts")).alias("earliness"), "ts", "distance"
    )
    preceding_max_cols = {
        "progress_before": "distance",
        "ts_before": "ts",
        "first": "origin",
    }
    hour_bucket = time_bucket("ts", _SECONDS_PER_HOUR)
    ordered = with_distributed_row_number(
        by_timestamp.withColumn("origin", origin),
        RUN_KEY,
        hour_bucket,
        ["ts"],
        "position",
        greatest_before=preceding_max_cols,
    )
    run_start = F.coalesce("first", "origin")
    return ordered.withColumns(
        {
            "progress": F.greatest("distance", "progress_before"),
            "first_progress": run_start["distance"],
            "seconds": interval_to_seconds(F.col("ts") - run_start["ts"]),
            "seconds_before": interval_to_seconds(F.col("ts_before") - run_start["ts"]),
        }
    )


def _interpolate_crossing_time(boundary: Column) -> Column:
    """Linearly interpolate the elapsed seconds at which a step crosses the distance `boundary`."""
    fraction = (boundary - F.col("progress_before")) / (
        F.col("progress") - F.col("progress_before")
    )
    return F.col("seconds_before") + fraction * (
        F.col("seconds") - F.col("seconds_before")
    )


def kilometre_splits(samples: DataFrame) -> DataFrame:
    """Return one row per kilometre in which a run makes progress, clipped to the run's first and last distance.

    A split is timed from first reaching its start to first reaching its end, so a pause on a boundary counts toward
    the next split. It contains the samples in (start, end]. Samples with a null or negative distance are ignored.
    """
    prev_progress = F.col("progress_before")
    progress = F.col("progress")
    km_no = F.col("km_no")
    spanned_kms = F.sequence(
        *(
            F.floor(metres / METRES_PER_KM) + 1
            for metres in (F.coalesce(prev_progress, progress), progress)
        )
    )
    sample_km = F.ceil(progress / METRES_PER_KM)
    segments = _steps(samples).withColumn(
        "km_no",
        F.explode(
            F.when(prev_progress == progress, F.array(sample_km)).otherwise(spanned_kms)
        ),
    )

    start = F.greatest((km_no - 1) * METRES_PER_KM, "first_progress")
    end = F.least(km_no * METRES_PER_KM, progress)
    is_in_split = (km_no == sample_km) & (progress > start)

    def sum_in_split(name: str) -> Column:
        return F.sum(F.when(is_in_split, F.col(name)).otherwise(0))

    start_seconds = F.min(
        F.when(prev_progress.isNull(), 0.0).when(
            prev_progress < start, _interpolate_crossing_time(start)
        )
    )
    end_seconds = F.max(F.when(prev_progress < end, _interpolate_crossing_time(end)))
    splits = segments.groupBy(*RUN_KEY, "km_no").agg(
        F.max(end - start).alias("distance_m"),
        (end_seconds - start_seconds).alias("seconds"),
        F.try_divide(
            METRES_PER_KM * (end_seconds - start_seconds), F.max(end - start)
        ).alias("pace_sec_km"),
        sum_in_split("samples").alias("sample_count"),
        *(
            F.try_divide(
                sum_in_split(f"{name}_sum"), sum_in_split(f"{name}_count")
            ).alias(name)
            for name in _AVERAGED_SIGNALS
        ),
    )
    return splits.where("distance_m > 0")
