"""Streaming jobs for samples, recordings, zone reports and threshold estimates.

A run's samples can span several batches and arrive out of order or weeks late; late data is never dropped. A job
restarted with different thresholds first recomputes the stored rows of the affected athletes.
"""

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import week_start
from pacelake.functions.zones import COUNT_COLUMNS
from pacelake.operators import documents, profiles
from pacelake.schemas import ATHLETE_KEY, RUN_KEY
from pacelake.session import cached, run_concurrently
from pacelake.sources import ingest
from pacelake.sources.lake import Lake
from pacelake.sources.tables import KeyedTable
from pacelake.streaming import live
from pacelake.streaming.runner import (
    MAX_UNAGGREGATED_BATCHES,
    StreamingJob,
    multiplex_streams,
    demultiplex_batch,
)

_WEEK_KEY = ["athlete_id", "week_start"]
_ESTIMATE_SCHEMA = "athlete_id bigint, estimate bigint, doc_date date, fetched_at timestamp_ntz, doc_id bigint"


def archive_ingest(
    downloads: DataFrame, lake: Lake, external_runs: DataFrame | None = None
) -> StreamingJob:
    """Decode incoming recordings and append each new run to the run table exactly once."""

    def append_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            ingest.store_recordings(lake, batch_df, external_runs)
        lake.runs.tidy(above=MAX_UNAGGREGATED_BATCHES)

    return StreamingJob(
        downloads,
        append_batch,
        lake.runs.read,
        lake.stream_folder("archive_ingest") / "checkpoint",
    )


def run_summaries(samples: DataFrame, lake: Lake) -> StreamingJob:
    """Maintain one summary row per run."""
    return _build_view_job(live.RUN_SUMMARIES, lake, None, samples)


def weekly_zones(samples: DataFrame, athletes: DataFrame, lake: Lake) -> StreamingJob:
    """Maintain heart rate sample counts per athlete, zone and week (starting on Monday)."""
    return _build_view_job(live.WEEKLY_ZONES, lake, athletes, samples)


def late_zones(
    samples: DataFrame, zone_reports: DataFrame, athletes: DataFrame, lake: Lake
) -> StreamingJob:
    """Maintain zone shares per run, computed from samples and overwritten when the watch's zone report arrives.

    A stream-stream join would buffer samples and require a watermark. Here either side can be arbitrarily late.
    """
    return _build_view_job(live.ZONE_SHARES, lake, athletes, samples, zone_reports)


def training_load(
    samples: DataFrame, athletes: DataFrame, lake: Lake, as_of: date
) -> StreamingJob:
    """Maintain each athlete's daily load series up to `as_of`, scoring runs on all samples received so far."""
    return _build_view_job(live.load_series(as_of), lake, athletes, samples)


def _build_view_job(
    view: live.View,
    lake: Lake,
    athletes: DataFrame | None,
    samples: DataFrame,
    zone_reports: DataFrame | None = None,
) -> StreamingJob:
    job_dir = lake.stream_folder(f"{view.name}/{view.as_of or ''}")
    tables = live.LiveTables(lake, job_dir, view)

    @cache
    def apply_threshold_changes() -> None:
        if athletes is not None:
            with tables.threshold_changes(athletes) as changed_athletes:
                tables.refresh(athletes, changed=changed_athletes)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables.refresh(
            athletes,
            tables.store(
                batch_id,
                *(demultiplex_batch(batch_df, name) for name in batch_df.columns),
            ),
        )

    stream_df = (
        multiplex_streams(samples=samples)
        if zone_reports is None
        else multiplex_streams(samples=samples, reports=zone_reports)
    )
    return StreamingJob(
        stream_df,
        process_batch,
        partial(tables.read, view),
        job_dir / "checkpoint",
        apply_threshold_changes,
    )


def threshold_changes(
    samples: DataFrame,
    zone_reports: DataFrame,
    snapshot_docs: DataFrame,
    athletes: DataFrame,
    lake: Lake,
    as_of: date,
) -> StreamingJob:
    """Maintain weekly zones, zone shares and daily load, applying each athlete's latest threshold retroactively.

    `athletes` overwrites the stored profiles. The latest valid estimate in the snapshots is upserted as the profile's
    `lthr`, creating the profile if it is missing. The result joins the three tables by athlete and week.
    """
    job_dir = lake.stream_folder(f"threshold_changes/{as_of}")
    load_view = live.load_series(as_of)
    views = (live.WEEKLY_ZONES, live.ZONE_SHARES, load_view)
    tables = live.LiveTables(lake, job_dir, *views)
    estimates_table = KeyedTable(
        job_dir / "estimates",
        ATHLETE_KEY,
        _ESTIMATE_SCHEMA,
        version=profiles.ESTIMATE_ORDER,
    )

    @cache
    def initialize_profiles() -> None:
        stored_profiles = lake.profiles.replace(
            profiles.upsert_estimates(athletes, estimates_table.read())
        )
        with tables.threshold_changes(stored_profiles) as changed_athletes:
            tables.refresh(stored_profiles, changed=changed_athletes)

    def store_estimates(snapshots: DataFrame) -> DataFrame:
        new_estimates = estimates_table.upsert(
            profiles.latest_valid_estimates(
                documents.read(snapshots, "lactate_threshold")
            )
        )
        if not new_estimates.isEmpty():
            affected_profiles, latest_estimates = (
                table.read().join(new_estimates, ATHLETE_KEY, "left_semi")
                for table in (lake.profiles, estimates_table)
            )
            lake.profiles.replace_keys(
                new_estimates.select(ATHLETE_KEY),
                profiles.upsert_estimates(affected_profiles, latest_estimates),
            )
        for table in (lake.profiles, estimates_table):
            table.compact()
        return lake.profiles.read()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_profiles, batch_updates = run_concurrently(
            lake.spark,
            partial(store_estimates, demultiplex_batch(batch_df, "snapshots")),
            partial(
                tables.store,
                batch_id,
                demultiplex_batch(batch_df, "samples"),
                demultiplex_batch(batch_df, "reports"),
            ),
        )
        with tables.threshold_changes(current_profiles) as changed_athletes:
            tables.refresh(current_profiles, batch_updates, changed_athletes)

    def read_weekly_metrics() -> DataFrame:
        return _join_weekly_metrics(
            *map(tables.read, views), tables.run_starts(), lake.profiles.read()
        )

    stream_df = multiplex_streams(
        samples=samples,
        reports=zone_reports,
        snapshots=snapshot_docs.where("kind = 'lactate_threshold'"),
    )
    return StreamingJob(
        stream_df,
        process_batch,
        read_weekly_metrics,
        job_dir / "checkpoint",
        initialize_profiles,
    )


def _join_weekly_metrics(
    zone_counts: DataFrame,
    zone_shares: DataFrame,
    daily_load: DataFrame,
    run_starts: DataFrame,
    athletes: DataFrame,
) -> DataFrame:
    runs_by_week = zone_shares.join(run_starts, RUN_KEY).groupBy(
        "athlete_id", week_start("start_ts").alias("week_start")
    )
    days_by_week = daily_load.groupBy(
        "athlete_id", week_start("date").alias("week_start")
    )
    weekly_load = days_by_week.agg(
        (F.sum(F.rint(F.col("tss") * 10)) / 10).alias("tss"),
        F.max_by("tsb", "date").alias("tsb"),
    )
    weekly_df = zone_counts.join(
        runs_by_week.agg(F.avg("pct_z2").alias("avg_pct_z2")), _WEEK_KEY, "full"
    ).join(weekly_load, _WEEK_KEY, "full")
    return weekly_df.join(athletes, ATHLETE_KEY, "left").select(
        *_WEEK_KEY, "lthr", *COUNT_COLUMNS, "avg_pct_z2", "tss", "tsb"
    )
