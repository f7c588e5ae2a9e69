"""Data quality checks for recorded samples."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.dates import (
    to_calendar_date,
    explode_date_range,
    interval_to_seconds,
    time_bucket,
)
from pacelake.functions.rules import is_true
from pacelake.schemas import ATHLETE_KEY, RUN_KEY, SIGNALS

LONG_GAP_SECONDS = 60


def _audit_hours(samples: DataFrame) -> DataFrame:
    """Compute quality metrics per run and hourly bucket, deduplicating rows map-side before the shuffle.

    Signals are compared by 64-bit hash, which only needs to distinguish the few rows sharing a run and timestamp.
    """
    # xxhash64 skips nulls, so substitute NaN to preserve which signal was missing.
    reading = F.struct(
        "ts", F.xxhash64(*(F.coalesce(signal, F.lit(math.nan)) for signal in SIGNALS))
    )
    # The explode stops Spark from collapsing this projection into the aggregation, which does not use codegen.
    readings = samples.withColumn("hour", time_bucket("ts", 3600)).withColumn(
        "reading", F.explode(F.array(reading))
    )
    hourly_stats = readings.groupBy(*RUN_KEY, "hour").agg(
        F.count("*").alias("sample_count"),
        F.count_if(F.col("heart_rate").isNull()).alias("missing_hr_rows"),
        F.collect_set("reading").alias("readings"),
    )
    timestamps = F.col("instants")
    gap_threshold = F.make_dt_interval(secs=F.lit(LONG_GAP_SECONDS))
    gaps = F.transform(
        F.slice(timestamps, 2, F.size(timestamps)),
        lambda ts, index: ts - timestamps[index],
    )
    return (
        hourly_stats.withColumn(
            "instants", F.sort_array(F.array_distinct("readings.ts"))
        )
        .withColumn("gaps", gaps)
        .select(
            *RUN_KEY,
            "hour",
            F.element_at(timestamps, 1).alias("start_ts"),
            F.element_at(timestamps, -1).alias("end_ts"),
            "sample_count",
            (F.col("sample_count") - F.size("readings")).alias("repeated_rows"),
            (F.size("readings") - F.size(timestamps)).alias("clashing_rows"),
            interval_to_seconds(F.array_max("gaps")).alias("longest_gap_sec"),
            F.size(F.filter("gaps", lambda gap: gap > gap_threshold)).alias(
                "long_gaps"
            ),
            "missing_hr_rows",
        )
    )


def _audit_runs(hourly_stats: DataFrame) -> DataFrame:
    """Roll up hourly quality metrics per run, including gaps that cross bucket boundaries."""
    prev_end_ts = F.lag("end_ts").over(Window.partitionBy(RUN_KEY).orderBy("hour"))
    with_gaps = hourly_stats.withColumn(
        "gap", interval_to_seconds(F.col("start_ts") - prev_end_ts)
    )
    return with_gaps.groupBy(RUN_KEY).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *(
            F.sum(name).alias(name)
            for name in ("sample_count", "repeated_rows", "clashing_rows")
        ),
        F.max(F.greatest("longest_gap_sec", "gap")).alias("longest_gap_sec"),
        (F.sum("long_gaps") + F.count_if(F.col("gap") > LONG_GAP_SECONDS)).alias(
            "long_gaps"
        ),
        F.sum("missing_hr_rows").alias("missing_hr_rows"),
    )


def _flag_overlaps(runs: DataFrame) -> DataFrame:
    """Flag overlapping runs. They always share a date, so a window per athlete and date avoids a self-join."""
    day_window = Window.partitionBy("athlete_id", "date").orderBy(
        "start_ts", "activity_id"
    )
    overlaps_previous = F.col("start_ts") <= F.max("end_ts").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps_next = F.lead("start_ts").over(day_window) <= F.col("end_ts")
    return (
        runs.withColumn(
            "date",
            explode_date_range(
                to_calendar_date("start_ts"), to_calendar_date("end_ts")
            ),
        )
        .withColumn("overlaps", is_true(overlaps_previous | overlaps_next))
        .groupBy(runs.columns)
        .agg(F.bool_or("overlaps").alias("overlaps_other_run"))
    )


def audit_samples(samples: DataFrame) -> DataFrame:
    """Report each run's duplicate and conflicting rows, long gaps, missing heart rate and overlap with other runs."""
    return _flag_overlaps(_audit_runs(_audit_hours(samples))).drop("start_ts", "end_ts")


def sensor_coverage(samples: DataFrame) -> DataFrame:
    """Count the runs and samples that recorded each signal per athlete, along with its min and max values."""
    run_stats = samples.groupBy(RUN_KEY).agg(
        F.count("*").alias("samples"),
        *(
            F.struct(
                F.count(name).alias("values"),
                F.min(name).alias("low"),
                F.max(name).alias("high"),
            ).alias(name)
            for name in SIGNALS
        ),
    )
    signal_stats = (
        F.struct(
            F.lit(name).alias("signal"),
            F.count("*").alias("run_count"),
            F.sum("samples").alias("sample_count"),
            F.count(f"{name}.low").alias("runs_with_signal"),
            F.sum(f"{name}.values").alias("value_count"),
            F.min(f"{name}.low").alias("min_value"),
            F.max(f"{name}.high").alias("max_value"),
        )
        for name in SIGNALS
    )
    return (
        run_stats.groupBy(ATHLETE_KEY)
        .agg(F.array(*signal_stats).alias("signals"))
        .select("athlete_id", F.inline("signals"))
    )
