"""Recovery, hydration and body weight jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pacelake.operators import body, recovery
from pacelake.plans import DEFAULT_AS_OF
from pacelake.plans.feeds import Feeds
from pacelake.plans.reports import Reports


def health_trend(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = recovery.TREND_DAYS,
) -> DataFrame:
    """Join health and sleep data into daily recovery metrics with status bands over the trailing window."""
    return Reports(Feeds(spark, source_dir), as_of).health_trend(days)


def daily_readiness(
    spark: SparkSession, source_dir: str, on: date | None = None
) -> DataFrame:
    """Join each sleep record with that day's health metrics and morning check-in, optionally for a single date."""
    feeds = Feeds(spark, source_dir)
    return recovery.daily_readiness(
        feeds.silver("sleep"), feeds.silver("health"), feeds.checkins, on
    )


def readiness_snapshot(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each athlete's latest recovery metrics with the previous seven recorded days and flag stale values."""
    return Reports(Feeds(spark, source_dir), as_of).recovery_snapshot()


def readiness_sidebar(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the dashboard's readiness card: latest metrics, their deviation from the recent mean, and soreness."""
    feeds = Feeds(spark, source_dir)
    return recovery.readiness_card(
        Reports(feeds, as_of).health_trend(recovery.TREND_DAYS), feeds.checkins, as_of
    )


def recovery_override(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag athletes who should rest instead of doing a hard session, under the physiologist and planner rules."""
    feeds = Feeds(spark, source_dir)
    return recovery.recovery_override(
        Reports(feeds, as_of).recovery_snapshot(), feeds.checkins, as_of
    )


def readiness_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the recovery baseline and evaluate the rest rule for every recorded day."""
    return recovery.readiness_history(Feeds(spark, source_dir).silver("health"))


def run_recovery_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each run to the recovery state as of its date, to find runs done when rest was recommended."""
    feeds = Feeds(spark, source_dir)
    return recovery.runs_with_recovery(
        feeds.run_totals, feeds.silver("health"), feeds.athletes
    )


def sleep_recovery_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate each athlete's sleep score with their HRV, resting heart rate, body battery and stress."""
    feeds = Feeds(spark, source_dir)
    return recovery.sleep_correlations(feeds.silver("sleep"), feeds.silver("health"))


def load_recovery_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate each athlete's running time with their HRV at lags of one, two and three days."""
    feeds = Feeds(spark, source_dir)
    return recovery.load_correlations(feeds.run_totals, feeds.silver("health"))


def hydration_trend(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = body.TREND_DAYS,
) -> DataFrame:
    """Return water intake versus goal over the trailing window, with sweat days and a traffic-light status."""
    return body.hydration_trend(
        Feeds(spark, source_dir).silver("hydration"), as_of, days
    )


def weight_snapshot(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = body.TREND_DAYS,
) -> DataFrame:
    """Return each athlete's latest weight and its change over the trailing window."""
    return Reports(Feeds(spark, source_dir), as_of).weight(days).drop("entries")


def weight_trend(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = body.TREND_DAYS,
) -> DataFrame:
    """Return the weigh-ins in the trailing window with a linear trend per athlete."""
    return body.weight_trend(Feeds(spark, source_dir).silver("weight"), as_of, days)
