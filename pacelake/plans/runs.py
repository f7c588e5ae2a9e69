"""Per-run jobs: summaries, running form and recording data quality."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.functions.zones import SHARE_COLUMNS
from pacelake.operators import (
    biomechanics,
    drift,
    efforts,
    quality,
    runs,
    splits,
    zones,
)
from pacelake.plans.feeds import Feeds
from pacelake.schemas import RUN_KEY, SILVER_SCHEMAS
from pacelake.sources.run_files import read_run_files
from pacelake.views import publish_views

# A typical downstream query, which uses only the documented columns of the gold views.
RUN_LOG_QUERY = """
WITH runs AS (
    SELECT athlete_id, activity_id, source_file, min(timestamp) AS run_date,
        bigint(hour(min(timestamp))) AS start_hour, count(*) AS sample_count, avg(enhanced_speed) AS avg_speed_m_s
    FROM gold_runs
    GROUP BY source_file, athlete_id, activity_id
),
nights AS (SELECT athlete_id, date, max(sleep_score) AS sleep_score FROM gold_sleep GROUP BY ALL),
days AS (SELECT athlete_id, date, max(hrv_last_night_avg) AS hrv_last_night_avg FROM gold_health GROUP BY ALL)
SELECT runs.*, sleep_score, hrv_last_night_avg
FROM runs
LEFT JOIN nights ON nights.athlete_id = runs.athlete_id AND nights.date = date(run_date)
LEFT JOIN days ON days.athlete_id = runs.athlete_id AND days.date = date(run_date)
"""


def run_summary(
    spark: SparkSession, source_dir: str, activity_id: str | None = None
) -> DataFrame:
    """Return start time, distance, heart rate, cadence and pace per run, optionally filtered to `activity_id`."""
    return runs.summarize_runs(Feeds(spark, source_dir).run_totals, activity_id)


def recent_runs(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    """Return each athlete's latest runs with power, heart-rate zones and running dynamics."""
    return runs.recent_runs(Feeds(spark, source_dir).zoned_run_totals, limit)


def planner_run_list(spark: SparkSession, source_dir: str, limit: int = 4) -> DataFrame:
    """Format each athlete's latest runs for the planner: distance in kilometres, pace as text and no nulls."""
    with_default_zones = runs.compute_run_totals(
        Feeds(spark, source_dir).zoned_sums(athletes=None, keys=RUN_KEY)
    )
    return runs.format_for_planner(runs.recent_runs(with_default_zones, limit))


def run_zone_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return zone shares per run, using device-reported values and falling back to computed ones."""
    feeds = Feeds(spark, source_dir)
    computed_shares = feeds.zoned_run_totals.select(*RUN_KEY, *SHARE_COLUMNS)
    return zones.prefer_device_shares(computed_shares, feeds.silver("hr_zones"))


def run_biomechanics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-run mean, spread and range of cadence, vertical oscillation, ground contact, step length and power."""
    return biomechanics.run_mechanics(Feeds(spark, source_dir).samples)


def run_fatigue_thirds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the first and last thirds of each run."""
    return biomechanics.fatigue_thirds(Feeds(spark, source_dir).samples)


def biomechanics_snapshot(
    spark: SparkSession, source_dir: str, limit: int = 3
) -> DataFrame:
    """Summarise each athlete's latest runs for the coach, using the best available zone data."""
    feeds = Feeds(spark, source_dir)
    return biomechanics.form_snapshot(
        feeds.newest_samples(limit), feeds.silver("hr_zones"), feeds.athletes, limit
    )


def run_form_report(
    spark: SparkSession, source_dir: str, limit: int = 3, athlete_id: int | None = None
) -> DataFrame:
    """Build the specialist report on each athlete's latest runs: spreads, first and last thirds, zones while moving."""
    feeds = Feeds(spark, source_dir)
    return biomechanics.form_report(
        feeds.newest_samples(limit, athlete_id), feeds.athletes, limit
    )


def form_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade the running form of each run against fixed coaching bands."""
    return biomechanics.grade_form(
        biomechanics.run_form(Feeds(spark, source_dir).samples)
    )


def fatigue_trigger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag runs where ground contact or cadence degraded enough to warrant strength work and drills."""
    return biomechanics.flag_form_fatigue(run_fatigue_thirds(spark, source_dir))


def best_efforts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each athlete's fastest 5 km, 10 km, half marathon and marathon segment within any run."""
    return efforts.best_efforts(Feeds(spark, source_dir).samples)


def run_km_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return time, pace, heart rate and cadence for each kilometre split of each run."""
    return splits.kilometre_splits(Feeds(spark, source_dir).samples)


def time_of_day_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each athlete's pace and heart rate by start hour."""
    return runs.summarize_by_start_hour(Feeds(spark, source_dir).run_totals)


def gold_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the gold views and query them for each run with its start hour and that day's sleep score and HRV."""
    feeds = Feeds(spark, source_dir)
    tables = {
        name: feeds.lake.read_silver(name)
        for name in SILVER_SCHEMAS
        if feeds.lake.has_silver(name)
    }
    publish_views(
        spark,
        tables
        | {"runs": feeds.samples}
        | {name: feeds.silver(name) for name in ("sleep", "health")},
    )
    return spark.sql(RUN_LOG_QUERY)


def aerobic_decoupling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each run's rate of heart-rate increase, controlling for speed to isolate cardiac drift."""
    return drift.cardiac_drift(Feeds(spark, source_dir).samples)


def sample_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit recordings for issues that distort load and mileage: duplicates, gaps, dropouts and double recordings."""
    return quality.audit_samples(Feeds(spark, source_dir).samples)


def sensor_coverage(spark: SparkSession, run_files_dir: str) -> DataFrame:
    """Report which signals each athlete has recorded, from a directory of run files with differing schemas."""
    return quality.sensor_coverage(read_run_files(spark, run_files_dir))
