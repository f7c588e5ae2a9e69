"""Idempotent steps for ingesting a batch of raw rows into the lake, shared by batch and streaming jobs."""

from pyspark.sql import DataFrame

from pacelake.functions.dates import month_start
from pacelake.operators import archives, documents
from pacelake.operators.wellness import DailyFeed
from pacelake.schemas import DOCUMENT_KEY, DOCUMENT_VERSION_COLUMNS, RUN_KEY
from pacelake.session import cached, run_concurrently
from pacelake.sources.lake import Lake


def upsert_bronze_documents(lake: Lake, fetched_docs: DataFrame) -> None:
    """Upsert fetched documents with valid payloads into bronze, and quarantine the rest.

    Files are partitioned by kind and month and sorted by date, so date filters can also skip data within a month.
    """
    with cached(documents.check(fetched_docs)) as checked_docs:
        new_docs = documents.latest_valid_per_key(checked_docs, DOCUMENT_KEY).join(
            lake.documents.read(),
            [*DOCUMENT_KEY, *DOCUMENT_VERSION_COLUMNS],
            "left_anti",
        )
        rebalanced = new_docs.withColumn("doc_month", month_start("doc_date")).hint(
            "rebalance", "kind", "doc_month"
        )
        run_concurrently(
            lake.spark,
            lambda: lake.documents.upsert(
                rebalanced.sortWithinPartitions("kind", "doc_month", "doc_date")
            ),
            lambda: lake.fetch_log.append_missing(
                checked_docs.where("fault IS NULL"), [*DOCUMENT_KEY, "doc_id"]
            ),
            lambda: lake.set_aside(
                "documents", documents.filter_invalid(checked_docs), "kind", "doc_id"
            ),
        )
    for table in (lake.documents, lake.fetch_log):
        table.compact()


def store_daily(
    lake: Lake, feed: DailyFeed, daily_docs: DataFrame, replace: bool = False
) -> None:
    """Upsert a feed's documents into its silver table (overwrite it if `replace`), and quarantine invalid ones."""
    table = lake.daily(feed)
    write = table.replace if replace else table.upsert
    with cached(feed.flatten(daily_docs)) as flattened:
        run_concurrently(
            lake.spark,
            lambda: write(feed.in_force(flattened).sortWithinPartitions("doc_date")),
            lambda: lake.set_aside(
                feed.table, documents.filter_invalid(flattened), "doc_id"
            ),
        )
    table.compact()


def store_recordings(
    lake: Lake, downloads: DataFrame, external_runs: DataFrame | None = None
) -> DataFrame:
    """Append and return the runs in `downloads` that are not already in the lake or in `external_runs`.

    Corrupt archives are quarantined first: once a run is stored, its archives are not inspected again.
    """
    existing_runs = lake.runs.known_runs(archives.filter_run_archives(downloads))
    if external_runs is not None:
        existing_runs = existing_runs.unionByName(external_runs.select(RUN_KEY))
    with cached(archives.inspect_new_archives(downloads, existing_runs)) as inspected:
        selected = archives.first_valid_per_run(inspected)
        run_concurrently(
            lake.spark,
            lambda: lake.set_aside(
                "run_archives", archives.filter_corrupt(inspected), "archive_id"
            ),
            lambda: lake.runs.add_empty(selected.where("record_count = 0")),
        )
        return lake.runs.add(archives.decode(selected))
