"""Bronze to silver: parse raw documents and recordings into typed, persisted tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.dates import timestamp_literal
from pacelake.functions.rules import first_matching_label, is_true
from pacelake.operators import archives, body
from pacelake.operators.wellness import HEALTH, HYDRATION, SLEEP
from pacelake.plans import syncing
from pacelake.plans.feeds import Feeds
from pacelake.schemas import (
    DOCUMENT_DAY_KEY,
    DOCUMENT_VERSION_COLUMNS,
    RUN_KEY,
    SIGNALS,
)
from pacelake.session import cached, run_concurrently
from pacelake.sources import ingest, raw_files
from pacelake.sources.lake import Lake

# Default cutoff: documents fetched at or after this timestamp belong to the late-arriving batch.
DEFAULT_BATCH_START = datetime(2025, 3, 10)


def silver_sleep(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the sleep table, one row per athlete and night, and quarantine malformed documents."""
    return syncing.rebuild_daily(
        Feeds(spark, source_dir), Lake(spark, output_dir), SLEEP
    )


def silver_health(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the health table, one row per athlete and day, and quarantine malformed documents."""
    return syncing.rebuild_daily(
        Feeds(spark, source_dir), Lake(spark, output_dir), HEALTH
    )


def silver_hydration(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the hydration table from the dated documents, and quarantine malformed ones."""
    return syncing.rebuild_daily(
        Feeds(spark, source_dir), Lake(spark, output_dir), HYDRATION
    )


def silver_weight(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the weight table from each athlete's latest snapshot, and quarantine malformed snapshots."""
    return syncing.rebuild_weight(Feeds(spark, source_dir), Lake(spark, output_dir))


def weight_history_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the 30-day snapshots into each athlete's full weight history and write it to the lake."""
    history = body.weight_history(Feeds(spark, source_dir).snapshots("weight_history"))
    return Lake(spark, output_dir).silver("weight_history").replace(history)


def silver_hr_zones(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of device-reported zone shares and lower bounds per run."""
    return syncing.rebuild_derived(
        Feeds(spark, source_dir), Lake(spark, output_dir), "hr_zones"
    )


def silver_strength_sessions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of strength sessions, and quarantine entries without an id or a start date."""
    return syncing.rebuild_sessions(Feeds(spark, source_dir), Lake(spark, output_dir))


def silver_strength_sets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of active sets, one row per set and distinct exercise."""
    return syncing.rebuild_derived(
        Feeds(spark, source_dir), Lake(spark, output_dir), "strength_sets"
    )


def silver_run_samples(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Decode the recordings of runs not yet stored, append them to the run table, and return the new samples.

    Recordings are read from the files under `archive_dir` if given, otherwise from the `run_archives` table.
    """
    feeds = Feeds(spark, source_dir)
    lake = Lake(spark, output_dir)
    if archive_dir:
        downloads = raw_files.read_archives(
            raw_files.read_binary_files(spark, archive_dir, "run_*.zip")
        )
    else:
        downloads = feeds.raw("run_archives")
    delivered_keys = feeds.raw("run_samples").select(RUN_KEY).distinct()
    return ingest.store_recordings(lake, downloads, delivered_keys).select(
        *RUN_KEY, "record_no", "ts", *SIGNALS
    )


def run_archive_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit every downloaded recording, and quarantine the corrupt ones so that they can be fetched again."""
    feeds = Feeds(spark, source_dir)
    lake = Lake(spark, output_dir)
    downloads = feeds.raw("run_archives")
    with cached(archives.inspect_new_archives(downloads, feeds.samples)) as inspected:
        audit_df, _ = run_concurrently(
            spark,
            lambda: lake.gold("archive_audit").replace(
                archives.audit(downloads, inspected)
            ),
            lambda: lake.set_aside(
                "run_archives", archives.filter_corrupt(inspected), "archive_id"
            ),
        )
    return audit_df


def sync_bronze_to_silver(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync all eight silver tables, publish the gold views, and return row counts per athlete and table.

    Late-arriving samples are appended to their stored runs. Each table is updated atomically, so a sync that was
    interrupted at any point can be completed by rerunning it.
    """
    lake = Lake(spark, output_dir)
    tables = syncing.sync_silver_tables(Feeds(spark, source_dir), lake)
    with_counts = {name: df.withColumn("rows", F.lit(1)) for name, df in tables.items()}
    with_counts["runs"] = lake.runs.day_sums().withColumnRenamed("sample_count", "rows")
    count_dfs = (
        df.selectExpr("athlete_id", f"'{name}' AS table_name", "date", "rows")
        for name, df in with_counts.items()
    )
    return (
        reduce(DataFrame.unionByName, count_dfs)
        .groupBy("athlete_id", "table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _upsert_health_fetches(lake: Lake, daily_docs: DataFrame) -> None:
    """Upsert health fetches that are newer than the day's stored version or older than its first known fetch."""
    fetch_key = [*DOCUMENT_DAY_KEY, *DOCUMENT_VERSION_COLUMNS]
    joined = daily_docs.where(F.col("kind") == HEALTH.kind).join(
        lake.daily(HEALTH).versions(), DOCUMENT_DAY_KEY, "left"
    )
    is_covered = (F.struct(*DOCUMENT_VERSION_COLUMNS) <= F.col("version")) & (
        F.col("fetched_at") >= F.col("first_fetched_at")
    )
    with cached(
        joined.where(~is_true(is_covered)).select(fetch_key).distinct()
    ) as new_fetches:
        if new_fetches.count():
            ingest.store_daily(
                lake, HEALTH, daily_docs.join(new_fetches, fetch_key, "left_semi")
            )


def merge_late_corrections(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    since: datetime = DEFAULT_BATCH_START,
) -> DataFrame:
    """Upsert health documents and label each day as kept, inserted or updated by those fetched from `since` onwards.

    If the table does not exist yet, the earlier documents are loaded first. The merge parses and writes only the
    fetches not yet reflected in the table, regardless of their age.
    """
    lake = Lake(spark, output_dir)
    daily_docs = Feeds(spark, source_dir).raw("daily_docs")
    table = lake.daily(HEALTH)
    cutoff = timestamp_literal(since)
    if table.commits():
        _upsert_health_fetches(lake, daily_docs)
    else:
        for batch_filter in (
            F.col("fetched_at") < cutoff,
            F.col("fetched_at") >= cutoff,
        ):
            ingest.store_daily(lake, HEALTH, daily_docs.where(batch_filter))

    action = first_matching_label(
        {
            "kept": F.col("fetched_at") < cutoff,
            "inserted": F.col("first_fetched_at") >= cutoff,
        },
        "updated",
    )
    metric_columns = [
        "resting_heart_rate",
        "steps",
        "hrv_last_night_avg",
        "body_battery_end",
    ]
    merged = table.read().join(table.versions(), DOCUMENT_DAY_KEY)
    return merged.select(
        *DOCUMENT_DAY_KEY,
        "doc_id",
        "fetched_at",
        *metric_columns,
        action.alias("action"),
    )
