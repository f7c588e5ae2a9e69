"""Daily jobs that serve downstream applications: the lake refresh, dashboard panels and coaching context."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.dates import in_trailing_days
from pacelake.operators import (
    body,
    documents,
    efficiency,
    intensity,
    overview,
    planning,
    profiles,
    recovery,
    runs,
    shoes,
)
from pacelake.plans import DEFAULT_AS_OF, syncing
from pacelake.plans.feeds import Feeds
from pacelake.plans.reports import Reports
from pacelake.schemas import ATHLETE_KEY
from pacelake.session import cached, run_concurrently
from pacelake.sources.lake import Lake

LOAD_PANEL_DAYS = 30


def refresh_lake(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Sync new data, update thresholds, and write each athlete's running, load and recovery report for `as_of`.

    Works on an empty or existing lake, and produces the same silver tables as a full sync. `arrived_before` applies
    a single cutoff to all feeds, so a day can be rerun reproducibly while new data keeps arriving.
    Apart from the profiles, only new source files are read, unless one of a table's files was deleted or modified.
    The report is built from the stored aggregates.
    """
    lake = Lake(spark, output_dir)
    feeds = Feeds(spark, source_dir, lake.root.path, arrived_before)
    syncing.sync_silver_tables(feeds, lake)
    estimates = documents.read(
        lake.deciding_rows("snapshot_docs").read(), "lactate_threshold"
    )
    lake.profiles.replace(profiles.update_thresholds(feeds.profiles, estimates))
    lake_feeds = Feeds(spark, lake.root.path)
    reports = Reports(lake_feeds, as_of)
    athletes = lake_feeds.athletes.join(feeds.raw("athletes"), ATHLETE_KEY, "left_semi")
    report = overview.daily_report(
        athletes,
        lake_feeds.run_totals,
        reports.training_load(),
        reports.recovery_snapshot(),
    )
    return lake.gold(f"daily_report/{as_of}").replace(report)


def _panel_builders(
    feeds: Feeds, zoned_day_sums: DataFrame, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per panel, sharing `zoned_day_sums`. Before a sync, the load panel scans 42 days of samples."""
    reports = Reports(feeds, as_of)
    run_totals = runs.compute_run_totals(zoned_day_sums)
    return {
        "runs": lambda: runs.with_km_and_pace(runs.recent_runs(run_totals)),
        "load": lambda: reports.load_series().where(
            in_trailing_days(F.col("date"), as_of, LOAD_PANEL_DAYS - 1)
        ),
        "intensity": lambda: intensity.weekly_balance(
            intensity.weekly_intensity(zoned_day_sums, feeds.silver("hr_zones"))
        ),
        "efficiency": lambda: efficiency.weekly_trend(run_totals, feeds.athletes),
        "health": lambda: reports.health_trend(recovery.TREND_DAYS),
        "hydration": lambda: body.hydration_trend(feeds.silver("hydration"), as_of),
        "weight": lambda: body.weight_trend(feeds.silver("weight"), as_of),
        "race": lambda: planning.race_goals(feeds.athletes, feeds.predictions, as_of),
        "shoes": lambda: shoes.compute_wear(feeds.athletes, zoned_day_sums),
    }


def athlete_dashboard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite all dashboard panels for `as_of`, and return each athlete's headline metrics from the stored panels."""
    feeds = Feeds(spark, source_dir)
    lake = Lake(spark, output_dir)

    def write_panel(name: str, build: Callable[[], DataFrame]) -> tuple[str, DataFrame]:
        return name, lake.gold(f"dashboard/{as_of}/{name}").replace(build())

    with cached(feeds.zoned_day_sums) as zoned_day_sums:
        builders = _panel_builders(feeds, zoned_day_sums, as_of)
        panels = run_concurrently(
            spark,
            *(partial(write_panel, name, build) for name, build in builders.items()),
        )
    return overview.headline_metrics(dict(panels), feeds.checkins, as_of)


def athlete_context(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write each athlete's coaching context for `as_of` as a nested JSON record, and return it with key metrics."""
    context = Reports(Feeds(spark, source_dir), as_of).context()
    return overview.context_summary(
        Lake(spark, output_dir).gold(f"context/{as_of}", "json").replace(context)
    )
