"""Training intensity and running efficiency reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.dates import in_trailing_days
from pacelake.operators import efficiency, intensity, profiles, zones
from pacelake.plans import DEFAULT_AS_OF
from pacelake.plans.feeds import Feeds
from pacelake.schemas import ATHLETE_KEY


def heart_rate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each athlete's maximum observed heart rate, aerobic ceiling and personal zone ranges."""
    feeds = Feeds(spark, source_dir)
    return zones.heart_rate_profile(feeds.sums(ATHLETE_KEY), feeds.athletes)


def weekly_zones_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly minutes per zone, based on the device-reported zone shares."""
    feeds = Feeds(spark, source_dir)
    return intensity.weekly_device_minutes(feeds.run_totals, feeds.silver("hr_zones"))


def weekly_zones_computed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly minutes per zone, computed from the samples and each athlete's threshold."""
    return intensity.weekly_computed_minutes(Feeds(spark, source_dir).zoned_day_sums)


def weekly_zones_as_trained(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly sample counts per zone by point-in-time threshold, plus the easy share by the latest threshold."""
    feeds = Feeds(spark, source_dir)
    history = profiles.threshold_history(feeds.snapshots("lactate_threshold"))
    # Use the source threshold for dates before the first estimate; the stored profile already has the latest one.
    baseline = feeds.profiles.select("athlete_id", "delivered.lthr")
    return intensity.weekly_zones_point_in_time(
        profiles.with_point_in_time_thresholds(feeds.pulse_counts, history, baseline)
    )


def effort_percentiles(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int | None = None,
) -> DataFrame:
    """Return exact heart rate and power percentiles per athlete over the trailing `days`, or all dates to `as_of`."""
    return intensity.exact_percentiles(
        Feeds(spark, source_dir).readings.where(
            in_trailing_days(F.col("date"), as_of, days)
        )
    )


def weekly_intensity(spark: SparkSession, source_dir: str, weeks: int = 2) -> DataFrame:
    """Return minutes per zone for each athlete's latest training weeks, using device zones if the athlete has any."""
    feeds = Feeds(spark, source_dir)
    return intensity.weekly_intensity(
        feeds.zoned_day_sums, feeds.silver("hr_zones"), weeks
    )


def intensity_balance(
    spark: SparkSession, source_dir: str, weeks: int = 2
) -> DataFrame:
    """Compare each athlete's latest weeks with the 80/20 rule of easy and hard running."""
    return intensity.weekly_balance(weekly_intensity(spark, source_dir, weeks))


def efficiency_trend(
    spark: SparkSession, source_dir: str, weeks: int = efficiency.TREND_WEEKS
) -> DataFrame:
    """Return the weekly pace and heart rate of easy runs, to track aerobic progress."""
    feeds = Feeds(spark, source_dir)
    return efficiency.weekly_trend(feeds.run_totals, feeds.athletes, weeks)


def efficiency_change(
    spark: SparkSession, source_dir: str, weeks: int = efficiency.TREND_WEEKS
) -> DataFrame:
    """Report whether each athlete's easy-run pace has improved and their heart rate has dropped."""
    return efficiency.change(efficiency_trend(spark, source_dir, weeks))


def grade_adjusted_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the weekly grade-adjusted pace of easy runs, so that hilly and flat weeks are comparable."""
    feeds = Feeds(spark, source_dir)
    return efficiency.grade_adjusted_trend(feeds.samples, feeds.athletes)
