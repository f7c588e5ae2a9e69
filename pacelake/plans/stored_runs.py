"""Jobs that ingest the delivered samples into a lake, then query its aggregates instead of all samples."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pacelake.functions.zones import SHARE_COLUMNS
from pacelake.operators import archives, biomechanics
from pacelake.plans import DEFAULT_AS_OF, syncing
from pacelake.plans.feeds import Feeds
from pacelake.schemas import RUN_KEY
from pacelake.sources.lake import Lake


def _sync_runs(spark: SparkSession, source_dir: str, output_dir: str | None) -> Feeds:
    feeds = Feeds(spark, source_dir, Lake(spark, output_dir).root.path)
    syncing.append_new_samples(feeds, feeds.lake)
    feeds.lake.runs.tidy()
    return feeds


def stored_run_intensity(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute per-run zone shares, threshold power and stress up to `as_of` from value counts and current thresholds."""
    feeds = _sync_runs(spark, source_dir, output_dir)
    scores = feeds.run_stress(as_of, days=None).select(*RUN_KEY, "ftp_proxy_w", "tss")
    return feeds.zoned_run_totals.select(*RUN_KEY, "sample_count", *SHARE_COLUMNS).join(
        scores, RUN_KEY, "left"
    )


def stored_form_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    limit: int = 3,
    athlete_id: int | None = None,
) -> DataFrame:
    """Build the form report for the latest runs, using stored aggregates to filter out other runs at scan time."""
    feeds = _sync_runs(spark, source_dir, output_dir)
    return biomechanics.form_report(
        feeds.newest_samples(limit, athlete_id), feeds.athletes, limit
    )


def recordings_to_decode(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the downloads of runs missing from the lake's run key index, without opening any archive."""
    feeds = _sync_runs(spark, source_dir, output_dir)
    downloads = (
        archives.filter_run_archives(feeds.raw("run_archives"))
        .select("archive_id", *RUN_KEY, "fetched_at")
        .distinct()
    )
    return downloads.join(
        feeds.lake.runs.known_runs(downloads), RUN_KEY, "left_anti"
    ).select(downloads.columns)
