"""Backfills for the streaming jobs: each replays raw tables in arrival order and returns the stored result.

On a rerun against the same lake, a job reads only the source files added since its last run. If any files were
modified, it compares the source with the data already streamed. To process live data without copying it, pass a
stream from `read_landing_stream` to the jobs in `pacelake.streaming`.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.plans import DEFAULT_AS_OF
from pacelake.plans.arrivals import RawTableChanges
from pacelake.plans.feeds import Feeds
from pacelake.schemas import DOCUMENT_KINDS, RUN_KEY
from pacelake.session import run_concurrently
from pacelake.sources.lake import Lake
from pacelake.streaming import runs, weeks, wellness
from pacelake.streaming.replay import Replay, play
from pacelake.streaming.runner import StreamingJob


class _Backfill:
    """Manages the replayed input streams of one streaming job."""

    def __init__(
        self, spark: SparkSession, source_dir: str, output_dir: str | None, job: str
    ):
        self.feeds = Feeds(spark, source_dir)
        self.lake = Lake(spark, output_dir)
        # Apply threshold updates stored in the output lake, regardless of the source location.
        self.profiles = Feeds(
            spark, source_dir, output_dir if self.lake.has_silver("profiles") else None
        ).profiles
        self._folder = self.lake.stream_folder(f"{job}/replay")
        self._replays: list[tuple[Replay, Callable[[], None]]] = []

    def stream(
        self,
        table: str,
        arrival_column: str,
        columns: Sequence[str] = ("*",),
        condition: str = "true",
    ) -> DataFrame:
        """Replay a raw table as a stream, copying only the selected columns and the rows matching `condition`."""
        document_commits = (
            [commit.name for commit in self.feeds.lake.documents.commits()]
            if table in DOCUMENT_KINDS
            else []
        )
        changes = RawTableChanges(
            self.feeds, self._folder / f"{table}/ledger", [table], document_commits
        )
        source_df = self.feeds.raw(table).where(condition).select(*columns)
        added_df = changes.added(table)
        if added_df is not None:
            added_df = added_df.where(condition).select(*columns)
        replay = Replay(source_df, arrival_column, self._folder / table, added_df)
        if added_df is None:
            changes.holds_more = replay.holds_more
        self._replays.append((replay, partial(changes.finish, document_commits)))
        return replay.stream

    def samples(self, *signals: str) -> DataFrame:
        """Replay the run samples as a stream with the given signal columns."""
        return self.stream(
            "run_samples", "synced_at", [*RUN_KEY, "ts", *signals, "synced_at"]
        )

    def play(self, job: StreamingJob) -> DataFrame:
        """Run the job on the replayed streams and return its stored result."""
        result = play(job, *(replay for replay, _ in self._replays))
        for _, commit_ledger in self._replays:
            commit_ledger()
        return result


def stream_daily_sync(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily documents into the silver sleep, health and hydration tables, and return their rows."""
    backfill = _Backfill(spark, source_dir, output_dir, "daily_sync")
    return backfill.play(
        wellness.daily_sync(backfill.stream("daily_docs", "doc_id"), backfill.lake)
    )


def stream_recovery_alerts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the health documents into the table of rest alerts."""
    backfill = _Backfill(spark, source_dir, output_dir, "recovery_alerts")
    return backfill.play(
        wellness.recovery_alerts(backfill.stream("daily_docs", "doc_id"), backfill.lake)
    )


def stream_archive_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the downloaded recordings into the run table, and summarise each appended run.

    A decoded run whose samples were delivered later is excluded from the result, but stays stored until a sync
    replaces it.
    """
    backfill = _Backfill(spark, source_dir, output_dir, "archive_ingest")
    lake = backfill.lake
    downloads = backfill.stream("run_archives", "fetched_at")
    delivered_keys = lake.silver("delivered_runs").replace(
        backfill.feeds.raw("run_samples").select(RUN_KEY).distinct()
    )
    samples = backfill.play(runs.archive_ingest(downloads, lake, delivered_keys))
    return (
        samples.where("archive_id IS NOT NULL")
        .groupBy(*RUN_KEY, "archive_id")
        .agg(
            F.count("*").alias("sample_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("distance").alias("total_distance_meters"),
            F.avg("heart_rate").alias("avg_heart_rate"),
        )
        .join(delivered_keys, RUN_KEY, "left_anti")
    )


def stream_run_summaries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the samples into the table of run summaries."""
    backfill = _Backfill(spark, source_dir, output_dir, "run_summaries")
    samples = backfill.samples("distance", "heart_rate", "enhanced_speed")
    return backfill.play(runs.run_summaries(samples, backfill.lake))


def stream_weekly_zones(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the samples into weekly counts per heart-rate zone."""
    backfill = _Backfill(spark, source_dir, output_dir, "weekly_zone_samples")
    return backfill.play(
        runs.weekly_zones(
            backfill.samples("heart_rate"), backfill.profiles, backfill.lake
        )
    )


def stream_weekly_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    lateness: str = "2 days",
) -> DataFrame:
    """Stream the samples into weekly totals, evicting each week from state `lateness` after it ends."""
    backfill = _Backfill(spark, source_dir, output_dir, "weekly_totals")
    samples = backfill.samples("heart_rate", "enhanced_speed", "power")
    return backfill.play(weeks.weekly_totals(samples, backfill.lake, lateness))


def stream_late_zones(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the samples and device zone reports into the table of zone shares per run."""
    backfill = _Backfill(spark, source_dir, output_dir, "run_zone_shares")
    samples = backfill.samples("heart_rate")
    reports = backfill.stream("zone_reports", "fetched_at")
    return backfill.play(
        runs.late_zones(samples, reports, backfill.profiles, backfill.lake)
    )


def stream_training_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Stream the samples into the daily load series up to `as_of`."""
    backfill = _Backfill(spark, source_dir, output_dir, f"training_load/{as_of}")
    samples = backfill.samples("heart_rate", "power")
    return backfill.play(
        runs.training_load(samples, backfill.profiles, backfill.lake, as_of)
    )


def stream_threshold_changes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Stream samples, zone reports and threshold estimates, updating zones and load on each threshold change."""
    backfill = _Backfill(spark, source_dir, output_dir, f"threshold_changes/{as_of}")
    streams = run_concurrently(
        spark,
        partial(backfill.samples, "heart_rate", "power"),
        partial(backfill.stream, "zone_reports", "fetched_at"),
        partial(
            backfill.stream,
            "snapshot_docs",
            "fetched_at",
            condition="kind = 'lactate_threshold'",
        ),
    )
    return backfill.play(
        runs.threshold_changes(*streams, backfill.profiles, backfill.lake, as_of)
    )
