"""Training load and overtraining risk jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pacelake.operators import activities, load
from pacelake.plans import DEFAULT_AS_OF
from pacelake.plans.feeds import Feeds
from pacelake.plans.reports import Reports
from pacelake.sources.lake import Lake


def run_training_stress(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the stress score of each run in the last 42 days from power, falling back to heart rate."""
    return Feeds(spark, source_dir).run_stress(as_of)


def training_load_daily(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily stress, fatigue, fitness and form over the last 42 days, including rest days."""
    return Reports(Feeds(spark, source_dir), as_of).load_series()


def training_load_snapshot(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each athlete's form, injury risk and acute-to-chronic status on `as_of`."""
    return Reports(Feeds(spark, source_dir), as_of).training_load()


def training_load_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the daily load series for each athlete's full history to the gold table."""
    series = Reports(Feeds(spark, source_dir), as_of).load_series(days=None)
    return Lake(spark, output_dir).gold("training_load").replace(series)


def overreach_episodes(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find each athlete's periods of consecutive days in high fatigue or at risk of overtraining."""
    return load.overreach_episodes(
        Reports(Feeds(spark, source_dir), as_of).load_series(days=None), as_of
    )


def acute_chronic_ratio(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the daily ratio of acute (one-week) to chronic (four-week) running and strength load."""
    activities_df = activities.select(
        Feeds(spark, source_dir).raw("activity_list"), until=as_of
    )
    return load.acute_chronic_ratio(activities_df, as_of)


def weekly_training_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly running and strength volume, with the week-over-week change in distance."""
    feeds = Feeds(spark, source_dir)
    return load.weekly_volume(feeds.run_totals, feeds.silver("strength_sessions"))
