"""Approximate aggregations over very large groups, using fixed-size mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import to_calendar_date
from pacelake.operators.runs import has_heart_rate, is_striding, steps_per_minute
from pacelake.schemas import ATHLETE_KEY

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2**14 HyperLogLog (HLL) registers keep the standard error of distinct counts below 1%.
SKETCH_LG_CONFIG_K = 14

SPEED_BAND_M_S = 0.5
ACTIVE_WINDOWS_DAYS = (1, 7, 42)


def power_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate each athlete's median and 95th-percentile power over samples that also have a heart rate."""
    quantiles = F.percentile_approx("power", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        samples.where(has_heart_rate() & F.col("power").isNotNull())
        .groupBy(ATHLETE_KEY)
        .agg(
            F.count("*").alias("sample_count"),
            F.max("power").alias("max_power_w"),
            quantiles[0].alias("p50_power_w"),
            quantiles[1].alias("p95_power_w"),
        )
    )


def form_benchmarks(samples: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of four running-form metrics per speed band, across athletes."""
    percentiles = (10, 50, 90)
    metrics = {"cadence_spm": steps_per_minute()} | {
        name: F.col(name)
        for name in ("stance_time", "vertical_oscillation", "vertical_ratio")
    }
    metric_stats = (
        F.struct(
            F.lit(name).alias("metric"),
            F.count(value).alias("sample_count"),
            F.percentile_approx(
                value,
                [percentile / 100 for percentile in percentiles],
                QUANTILE_ACCURACY,
            ).alias("quantiles"),
        )
        for name, value in metrics.items()
    )
    speed_band = (
        F.floor(F.col("enhanced_speed") / SPEED_BAND_M_S) * SPEED_BAND_M_S
    ).alias("speed_band_m_s")
    return (
        samples.where(is_striding())
        .groupBy(speed_band)
        .agg(F.array(*metric_stats).alias("metrics"))
        .select("speed_band_m_s", F.inline("metrics"))
        .where("sample_count > 0")
        .withColumns(
            {
                f"p{percentile}": F.get("quantiles", index)
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def active_athletes(samples: DataFrame) -> DataFrame:
    """Estimate distinct active athletes over trailing 1-, 7- and 42-day windows for each date with samples.

    Builds one HLL sketch per date and unions the sketches in each window, so athlete rows are never exploded.
    """
    athlete_days = samples.groupBy(
        to_calendar_date("ts").alias("day"), "athlete_id"
    ).agg(F.count("*").alias("samples"))
    daily_sketches = athlete_days.groupBy("day").agg(
        F.sum("samples").alias("samples"),
        F.hll_sketch_agg("athlete_id", SKETCH_LG_CONFIG_K).alias("sketch"),
    )
    age_days = F.col("age")
    distinct_counts = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < window_days, F.col("sketch")))
        ).alias(f"athletes_{window_days}d")
        for window_days in ACTIVE_WINDOWS_DAYS
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOWS_DAYS) - 1)))
        )
        .groupBy(F.date_add("day", age_days).alias("date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("samples"))).alias("sample_count"),
            *distinct_counts,
        )
        .where("sample_count IS NOT NULL")
    )
