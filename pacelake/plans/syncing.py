"""Sync steps that load feeds into a lake. An interrupted step can be completed by rerunning it.

A sync tracks source files in a ledger. If a table's only changes are new files, it reads just those files.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.operators import activities, body, documents, strength, zones
from pacelake.operators.wellness import DAILY_FEEDS, DailyFeed
from pacelake.plans.arrivals import RawTableChanges
from pacelake.plans.feeds import Feeds
from pacelake.schemas import (
    ATHLETE_KEY,
    DOCUMENT_VERSION_COLUMNS,
    RUN_KEY,
    SILVER_SCHEMAS,
)
from pacelake.session import cached, run_concurrently
from pacelake.sources import ingest
from pacelake.sources.lake import Lake
from pacelake.views import publish_views

Transform = Callable[[DataFrame], DataFrame]


class DerivedTableSpec(NamedTuple):
    """Specification of a silver table derived from the raw table `source`.

    `deciding` deduplicates the source rows for each value of `keys`, and `build` transforms the result into the
    silver table. `unusable`, if set, selects the rows to quarantine.
    """

    source: str
    keys: Sequence[str]
    deciding: Transform
    build: Transform
    unusable: Transform | None = None


def _latest_snapshots(snapshot_docs: DataFrame) -> DataFrame:
    checked_docs = documents.check(
        snapshot_docs.where("kind IN ('weight_history', 'lactate_threshold')")
    )
    return documents.latest_valid_per_key(
        checked_docs, ["athlete_id", "kind"], ["doc_date", *DOCUMENT_VERSION_COLUMNS]
    )


_DERIVED_TABLE_SPECS = {
    "weight": DerivedTableSpec(
        "snapshot_docs",
        ATHLETE_KEY,
        _latest_snapshots,
        lambda docs: body.silver_weight(documents.read(docs, "weight_history")),
        lambda docs: documents.filter_invalid(
            documents.check(docs.where("kind = 'weight_history'"))
        ),
    ),
    "hr_zones": DerivedTableSpec(
        "zone_reports", RUN_KEY, zones.first_reports, zones.silver_hr_zones
    ),
    "strength_sessions": DerivedTableSpec(
        "activity_list",
        RUN_KEY,
        partial(activities.select, types=[activities.STRENGTH]),
        strength.silver_sessions,
        partial(activities.unusable, types=[activities.STRENGTH]),
    ),
    "strength_sets": DerivedTableSpec(
        "strength_logs", RUN_KEY, strength.first_logs, strength.silver_sets
    ),
}


def rebuild_daily(feeds: Feeds, lake: Lake, feed: DailyFeed) -> DataFrame:
    """Overwrite the sleep, health or hydration table, and quarantine malformed documents."""
    ingest.store_daily(lake, feed, feeds.raw("daily_docs"), replace=True)
    return lake.read_silver(feed.table)


def rebuild_derived(feeds: Feeds, lake: Lake, name: str) -> DataFrame:
    """Recompute a silver table from the raw tables and overwrite it."""
    return lake.silver(name).replace(feeds.derive(name))


def rebuild_weight(feeds: Feeds, lake: Lake) -> DataFrame:
    """Overwrite the weight table, and quarantine malformed snapshots."""
    with cached(feeds.snapshots("weight_history")) as snapshots:
        weight_df, _ = run_concurrently(
            lake.spark,
            lambda: lake.silver("weight").replace(body.silver_weight(snapshots)),
            lambda: lake.set_aside(
                "weight", documents.filter_invalid(snapshots), "doc_id"
            ),
        )
    return weight_df


def rebuild_sessions(feeds: Feeds, lake: Lake) -> DataFrame:
    """Overwrite the table of strength sessions, and quarantine entries without an id or a start date."""
    invalid_df = activities.unusable(feeds.raw("activity_list"), [activities.STRENGTH])
    sessions_df, _ = run_concurrently(
        lake.spark,
        lambda: rebuild_derived(feeds, lake, "strength_sessions"),
        lambda: lake.set_aside("strength_sessions", invalid_df, "entry_id"),
    )
    return sessions_df


def append_new_samples(feeds: Feeds, lake: Lake) -> None:
    """Append delivered samples that are not yet stored. Their aggregates are updated separately by `tidy`."""
    changes = RawTableChanges(feeds, lake.ledger("samples"), ["run_samples"])
    samples = feeds.raw("run_samples")
    added_df = changes.added("run_samples")
    if added_df is None and lake.runs.has_delivered():
        lake.runs.add_delivered(samples)
        stored_count = (
            lake.runs.day_sums()
            .where("archive_id IS NULL")
            .agg(F.sum("sample_count"))
            .first()[0]
        )
        changes.holds_more = (stored_count or 0) > samples.count()
    elif not changes.is_unchanged("run_samples"):
        lake.runs.add_unseen(samples if added_df is None else added_df)
    changes.finish()


def _append_new_runs(feeds: Feeds, lake: Lake, arrivals: RawTableChanges) -> None:
    """Append the delivered samples, then ingest the recordings of runs that still have no samples."""
    append_new_samples(feeds, lake)
    if not arrivals.is_unchanged("run_archives"):
        added_df = arrivals.added("run_archives")
        ingest.store_recordings(
            lake, feeds.raw("run_archives") if added_df is None else added_df
        )
    lake.runs.tidy()


def _update_daily(
    feed: DailyFeed, feeds: Feeds, lake: Lake, arrivals: RawTableChanges
) -> None:
    if (added_df := arrivals.added("daily_docs")) is None:
        rebuild_daily(feeds, lake, feed)
    elif not arrivals.is_unchanged("daily_docs"):
        ingest.store_daily(lake, feed, added_df)


def _update_derived(
    name: str, feeds: Feeds, lake: Lake, arrivals: RawTableChanges
) -> None:
    """Update a derived table, storing its deduplicated input so new rows can be merged without rereading the source."""
    source, keys, deduplicate, build, filter_invalid = _DERIVED_TABLE_SPECS[name]
    if arrivals.is_unchanged(source):
        return
    staging = lake.deciding_rows(source)
    target = lake.silver(name)
    added_df = arrivals.added(source)
    input_df = feeds.raw(source) if added_df is None else added_df
    if filter_invalid:
        lake.set_aside(name, filter_invalid(input_df), input_df.columns[0])
    if added_df is None:
        target.replace(build(staging.replace(deduplicate(input_df))))
        return
    affected_keys = staging.read_commits(
        [staging.append(deduplicate(added_df))]
    ).select(*keys)
    target.replace_keys(
        affected_keys,
        build(staging.read().join(affected_keys, list(keys), "left_semi")),
    )
    for table in (staging, target):
        table.compact()


def _get_sync_state(feeds: Feeds, lake: Lake) -> list[list[str]]:
    """List commits of the landed documents and non-run silver tables, to detect new documents and other jobs' writes."""
    tables = [
        feeds.lake.documents,
        *(lake.silver(name) for name in SILVER_SCHEMAS if name != "runs"),
    ]
    return [[commit.name for commit in table.commits()] for table in tables]


def sync_silver_tables(feeds: Feeds, lake: Lake) -> dict[str, DataFrame]:
    """Sync the eight silver tables concurrently, publish them as the gold views, and return them."""
    sources = [
        "run_archives",
        "daily_docs",
        *(spec.source for spec in _DERIVED_TABLE_SPECS.values()),
    ]
    arrivals = RawTableChanges(
        feeds, lake.ledger("documents"), sources, _get_sync_state(feeds, lake)
    )
    steps = (
        _append_new_runs,
        *(partial(_update_daily, feed) for feed in DAILY_FEEDS),
        *(partial(_update_derived, name) for name in _DERIVED_TABLE_SPECS),
    )
    run_concurrently(
        lake.spark, *(partial(step, feeds, lake, arrivals) for step in steps)
    )
    arrivals.finish(_get_sync_state(feeds, lake))
    tables = lake.silver_tables()
    publish_views(lake.spark, tables)
    return tables
