"""Table definitions and storage locations under the data lake root."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.operators.wellness import DAILY_FEEDS, DailyFeed
from pacelake.schemas import (
    ATHLETE_KEY,
    DOCUMENT_KEY,
    DOCUMENT_DAY_KEY,
    DOCUMENT_VERSION_COLUMNS,
    FETCHED_DOCUMENTS_SCHEMA,
    FILE_KEY,
    RAW_SCHEMAS,
    RUN_KEY,
    SILVER_SCHEMAS,
)
from pacelake.session import new_work_dir
from pacelake.sources.folders import Folder
from pacelake.sources.run_store import RunStore
from pacelake.sources.tables import KeyedTable, Schema, Table

# Key columns and row visibility predicate for each table maintained by a streaming job.
LIVE_TABLES = {
    "run_summaries": (RUN_KEY, "true"),
    "run_zone_shares": (RUN_KEY, "true"),
    "weekly_zone_samples": (["athlete_id", "week_start"], "true"),
    "weekly_totals": (["athlete_id", "week_start"], "true"),
    "training_load": (["athlete_id", "date"], "tss IS NOT NULL"),
    "recovery_alerts": (["athlete_id", "date"], "reasons != ''"),
}


class Lake:
    """Catalog of the bronze, silver, gold and quarantine tables under `root` (default: a new work directory)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or new_work_dir(spark))

    @cached_property
    def documents(self) -> KeyedTable:
        """Bronze table of the current payload for each athlete, kind and date."""
        return KeyedTable(
            self.root / "bronze/documents",
            [*DOCUMENT_KEY, "doc_month"],
            f"{FETCHED_DOCUMENTS_SCHEMA}, doc_month date",
            version=DOCUMENT_VERSION_COLUMNS,
            partition_by=["kind", "doc_month"],
        )

    @cached_property
    def fetch_log(self) -> Table:
        """Bronze table of the IDs of all ingested, parseable fetches, including superseded ones."""
        return Table(
            self.root / "bronze/fetch_log",
            "athlete_id bigint, kind string, doc_date date, doc_id bigint",
        )

    @cached_property
    def health_answers(self) -> Table:
        """Bronze table of all valid responses for each section of the daily health data."""
        return Table(
            self.root / "bronze/health_answers", RAW_SCHEMAS["health_responses"]
        )

    @cached_property
    def health_bundles(self) -> KeyedTable:
        """Bronze table of the current health responses for each day, including incomplete days."""
        return KeyedTable(self.root / "bronze/health_bundles", DOCUMENT_DAY_KEY)

    def deciding_rows(self, name: str) -> Table:
        """Return the bronze table of raw rows that determined a silver row at sync time."""
        return Table(self.root / f"bronze/deciding/{name}", RAW_SCHEMAS[name])

    def file_findings(self, kind: str, schema: Schema | None = None) -> KeyedTable:
        """Return the bronze table with the parsed content or validation error of each exported file of this kind."""
        return KeyedTable(
            self.root / f"bronze/files/{kind}",
            FILE_KEY,
            schema,
            version=["version"],
            shown_when="present",
        )

    def ledger(self, name: str) -> Folder:
        """Return the folder that stores a sync's ledger of input files."""
        return self.root / f"ledgers/{name}"

    def documents_between(
        self, kind: str, start_date: date, end_date: date
    ) -> DataFrame:
        """Read the bronze documents of one kind in an inclusive date range, pruning partitions by kind and month."""
        month_filter = F.col("doc_month").between(start_date.replace(day=1), end_date)
        return self.documents.read().where(
            (F.col("kind") == kind)
            & month_filter
            & F.col("doc_date").between(start_date, end_date)
        )

    def daily(self, feed: DailyFeed) -> KeyedTable:
        """Return the silver sleep, health or hydration table. Rows record their source fetch and the day's first fetch time."""
        return KeyedTable(
            self.root / f"silver/{feed.table}",
            DOCUMENT_DAY_KEY,
            f"{SILVER_SCHEMAS[feed.table]}, first_fetched_at timestamp_ntz",
            version=DOCUMENT_VERSION_COLUMNS,
            shown_when=feed.shown_when,
            earliest="first_fetched_at",
        )

    @cached_property
    def runs(self) -> RunStore:
        """Silver store of all run samples."""
        return RunStore(self.root / "silver")

    @cached_property
    def profiles(self) -> Table:
        """Silver table of profiles, stored as JSON Lines for applications, with the source record in `delivered`."""
        schema = (
            f"{RAW_SCHEMAS['athletes']}, delivered struct<{RAW_SCHEMAS['athletes']}>"
        )
        return Table(self.root / "silver/profiles", schema, file_format="json")

    @cached_property
    def checkins(self) -> KeyedTable:
        """Silver table of the latest check-in per athlete and day, which determines that day's soreness."""
        keys = ["athlete_id", "entry_date"]
        version = ["saved_at", "checkin_id"]
        return KeyedTable(
            self.root / "silver/checkins",
            keys,
            RAW_SCHEMAS["checkins"],
            version=version,
        )

    @cached_property
    def soreness_maps(self) -> KeyedTable:
        """Silver table of each athlete's latest date-to-soreness map, stored as fetched."""
        version = ["doc_date", *DOCUMENT_VERSION_COLUMNS]
        return KeyedTable(
            self.root / "silver/soreness_maps",
            ATHLETE_KEY,
            FETCHED_DOCUMENTS_SCHEMA,
            version=version,
        )

    def has_silver(self, name: str) -> bool:
        """Return whether a silver table has any commits."""
        return bool(Table(self.root / f"silver/{name}").commits())

    def silver(self, name: str) -> Table:
        """Return a silver table by name."""
        feeds = {feed.table: feed for feed in DAILY_FEEDS}
        return (
            self.daily(feeds[name])
            if name in feeds
            else Table(self.root / f"silver/{name}", SILVER_SCHEMAS.get(name))
        )

    def read_silver(self, name: str) -> DataFrame:
        """Read one of the eight silver tables. An unwritten table yields an empty DataFrame with its schema."""
        return (
            self.runs.read()
            if name == "runs"
            else self.silver(name).read().drop(*DOCUMENT_VERSION_COLUMNS)
        )

    def silver_tables(self) -> dict[str, DataFrame]:
        """Return the current snapshot of all eight silver tables, keyed by name."""
        return {name: self.read_silver(name) for name in SILVER_SCHEMAS}

    def gold(self, name: str, file_format: str = "parquet") -> Table:
        """Return a gold result table by name."""
        return Table(self.root / f"gold/{name}", file_format=file_format)

    def live(
        self, name: str, schema: Schema | None = None, as_of: date | None = None
    ) -> KeyedTable:
        """Return one of the `LIVE_TABLES`. Training load has a separate table for each `as_of` date."""
        keys, shown_when = LIVE_TABLES[name]
        return KeyedTable(
            self.root / f"live/{name}/{as_of or ''}",
            keys,
            schema,
            shown_when=shown_when,
        )

    def validated(self, name: str) -> Table:
        """Return a table of validated records, partitioned into `accepted` and `rejected`."""
        return Table(self.root / f"validated/{name}", partition_by=["outcome"])

    def model(self, name: str) -> Table:
        """Return the table that stores a fitted model's parameters."""
        return Table(self.root / f"models/{name}", "parameters string")

    def stream_folder(self, name: str) -> Folder:
        """Return the folder for a streaming job's checkpoint and intermediate tables."""
        return self.root / f"streams/{name}"

    def quarantine(self, name: str, schema: Schema | None = None) -> Table:
        """Return a table of rejected input rows and their rejection reasons."""
        return Table(self.root / f"quarantine/{name}", schema)

    @cached_property
    def unsound_files(self) -> Table:
        """Quarantine table of the exported files that are currently invalid, with their validation errors."""
        return self.quarantine(
            "files", "athlete_id bigint, file_name string, fault string"
        )

    def set_aside(self, name: str, rejected_df: DataFrame, *keys: str) -> None:
        """Append rows to a quarantine table, skipping those already present."""
        table = self.quarantine(name, rejected_df.schema)
        table.append_missing(rejected_df, keys)
        table.compact()
