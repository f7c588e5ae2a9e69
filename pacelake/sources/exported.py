"""Sync the silver tables and profiles with exported files as they are added, modified or deleted.

Parse results are stored per file, in one table per kind. Silver rows affected by a changed file are rebuilt from those
results, so falling back to another file does not require parsing it again. Every step is idempotent.

The sync jobs and the stream pass changed files as rows of `raw_files.filter_known_files`, with `fetched_at`, `doc_id`,
a `present` flag and a `version`. If a file has multiple rows, the highest version takes precedence.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.operators import archives, body, strength, zones
from pacelake.operators.ranking import last_per_key
from pacelake.operators.wellness import DAILY_FEEDS, DailyFeed
from pacelake.schemas import ATHLETE_KEY, DOCUMENT_DAY_KEY, FILE_KEY, RUN_KEY
from pacelake.session import cached
from pacelake.sources import raw_files
from pacelake.sources.lake import Lake
from pacelake.sources.tables import KeyedTable

Transform = Callable[[DataFrame], DataFrame]
# Adds the `content` column to a DataFrame of files, given the file count and total size in bytes.
Reader = Callable[[DataFrame, int, int], DataFrame]

_FILE_STATE_COLUMNS = ["file_name", "present", "version"]
_RECORDING_SCHEMA = """
    athlete_id bigint, file_name string, present boolean, version struct<turn bigint, id bigint>, path string,
    size bigint, activity_id string, fetched_at timestamp_ntz, archive_id bigint, fault string, record_count bigint"""


@dataclass(frozen=True)
class DocumentSpec:
    """How to validate one kind of file and `build` a table from the valid ones. Each file affects one `keys` value."""

    table: str
    keys: Sequence[str]
    check: Transform
    build: Transform


def _make_daily_spec(feed: DailyFeed) -> DocumentSpec:
    return DocumentSpec(
        feed.table,
        DOCUMENT_DAY_KEY,
        lambda docs: feed.flatten(docs, *_FILE_STATE_COLUMNS),
        feed.in_force,
    )


def _make_athlete_spec(kind: str, table: str, build: Transform) -> DocumentSpec:
    return DocumentSpec(table, ATHLETE_KEY, partial(raw_files.check, kind=kind), build)


def _make_activity_spec(
    kind: str, table: str, to_raw: Transform, build: Transform
) -> DocumentSpec:
    def build_in_file_name_order(checked: DataFrame) -> DataFrame:
        return build(to_raw(checked.withColumn("doc_id", F.col("file_name"))))

    return DocumentSpec(
        table, RUN_KEY, partial(raw_files.check, kind=kind), build_in_file_name_order
    )


def _build_profiles(checked: DataFrame) -> DataFrame:
    return raw_files.profiles(checked).withColumn("delivered", F.struct("*"))


DOCUMENT_SPECS = {
    **{feed.kind: _make_daily_spec(feed) for feed in DAILY_FEEDS},
    "weight_history": _make_athlete_spec(
        "weight_history", "weight", body.silver_weight
    ),
    raw_files.PROFILE_KIND: _make_athlete_spec(
        raw_files.PROFILE_KIND, "profile", _build_profiles
    ),
    "hr_zones": _make_activity_spec(
        "hr_zones", "hr_zones", raw_files.zone_reports, zones.silver_hr_zones
    ),
    "strength_training": _make_activity_spec(
        "strength_training",
        "strength_sessions",
        raw_files.activity_list,
        strength.silver_sessions,
    ),
    "strength_sets": _make_activity_spec(
        "strength_sets", "strength_sets", raw_files.strength_logs, strength.silver_sets
    ),
}

# Target table for each kind of file.
TABLE_BY_KIND = {raw_files.RECORDING_KIND: "runs"} | {
    name: spec.table for name, spec in DOCUMENT_SPECS.items()
}


def version(batch_number: Column, number: Column) -> Column:
    """Build a file's `version` struct from the batch it was seen in, with `number` as the tiebreaker."""
    return F.struct(
        batch_number.cast("long").alias("turn"), number.cast("long").alias("id")
    )


def ingest_documents(lake: Lake, name: str, files: DataFrame) -> KeyedTable:
    """Ingest changed files of one `DOCUMENT_SPECS` kind (one row each, with `content`) and return the results table."""
    spec = DOCUMENT_SPECS[name]
    results_table = lake.file_findings(name)
    target_table = (
        lake.profiles if name == raw_files.PROFILE_KIND else lake.silver(spec.table)
    )
    docs = files.withColumn("payload", F.col("content").cast("string"))
    docs = docs.select(
        "doc_id",
        "athlete_id",
        "kind",
        "doc_date",
        "fetched_at",
        "payload",
        *_FILE_STATE_COLUMNS
    )
    prior_commits = results_table.commits()
    upserted = results_table.upsert(spec.check(docs).drop("payload"))
    if not prior_commits:
        target_table.replace_keys(
            upserted.select(*spec.keys),
            spec.build(upserted.where("present AND fault IS NULL")),
        )
        return results_table

    # A file may have referenced a different activity before, so read its prior versions before compaction drops them.
    prior_versions = results_table.read_commits(prior_commits).join(
        upserted, FILE_KEY, "left_semi"
    )
    with cached(
        prior_versions.unionByName(upserted).select(*spec.keys).distinct()
    ) as affected_keys:
        candidates = (
            results_table.read()
            .join(affected_keys, ATHLETE_KEY, "left_semi")
            .join(affected_keys, list(spec.keys), "left_semi")
        )
        target_table.replace_keys(
            affected_keys, spec.build(candidates.where("fault IS NULL"))
        )
    for table in (target_table, results_table):
        table.compact()
    return results_table


def ingest_listed_recordings(
    lake: Lake, files: DataFrame, read_content: Reader, check_all: bool
) -> KeyedTable:
    """Ingest changed recordings, loading them with `read_content`, and return the results table.

    Each run is decoded from its first valid file by name and is immutable once stored. Other files for a stored run
    are read only if `check_all` is set. If the first file has no records, the run is not stored, so another file can
    still supply it later.
    """
    results_table = lake.file_findings(raw_files.RECORDING_KIND, _RECORDING_SCHEMA)
    recordings = _to_archives(files).withColumn(
        "fetched_at", F.col("doc_date").cast("timestamp_ntz")
    )
    stored_keys = lake.runs.stored_runs(recordings).select(RUN_KEY).distinct()
    flagged = recordings.join(
        stored_keys.withColumn("is_stored", F.lit(True)), RUN_KEY, "left"
    )
    is_skipped = (
        F.col("present") & F.col("is_stored").isNotNull() & F.lit(not check_all)
    )
    # A resumed sync skips runs it already stored. Rank skipped rows lower so they don't overwrite the original results.
    flagged = flagged.withColumn("version", version(F.col("version.turn"), ~is_skipped))
    with cached(
        flagged.withColumn("is_due", F.col("present") & ~is_skipped)
    ) as flagged:
        inspected = archives.inspect_archives(
            read_content(
                flagged.where("is_due"), *_get_count_and_size(flagged.where("is_due"))
            )
        )
        upserted = results_table.upsert(
            inspected.unionByName(flagged.where("NOT is_due"), allowMissingColumns=True)
        )

    pending = upserted.join(stored_keys, RUN_KEY, "left_anti")
    candidates = (
        results_table.read()
        .join(upserted, ATHLETE_KEY, "left_semi")
        .join(pending, RUN_KEY, "left_semi")
    )
    with cached(
        archives.first_valid_per_run(candidates).where("record_count > 0")
    ) as selected:
        count, size = _get_count_and_size(selected)
        if count:
            lake.runs.add(archives.decode(read_content(selected, count, size)))
    lake.runs.tidy()
    results_table.compact()
    return results_table


def ingest_fetched_recordings(
    lake: Lake, fetches: DataFrame, read_content: Reader
) -> KeyedTable:
    """Ingest fetched recordings, loading them with `read_content`, and return the results table.

    Every fetch is validated. Each run is decoded from its first valid fetch, even if that fetch has no records, and is
    immutable once stored.
    """
    results_table = lake.file_findings(raw_files.RECORDING_KIND, _RECORDING_SCHEMA)
    count_and_size = _get_count_and_size(fetches)
    with cached(
        archives.inspect_archives(
            read_content(_to_archives(fetches), *count_and_size)
        ).drop("content")
    ) as inspected:
        results_table.upsert(newest(inspected))
        selected = archives.first_valid_per_run(inspected).join(
            lake.runs.known_runs(inspected), RUN_KEY, "left_anti"
        )
        lake.runs.add_empty(selected.where("record_count = 0"))
        lake.runs.add(archives.decode(read_content(selected, *count_and_size)))
    results_table.compact()
    return results_table


def newest(fetches: DataFrame) -> DataFrame:
    """Return the row with the highest version for each file."""
    return last_per_key(fetches, FILE_KEY, ["version"])


def update_quarantine(
    lake: Lake, files: DataFrame, results_tables: Sequence[KeyedTable]
) -> None:
    """Quarantine the changed `files` that are currently invalid, and remove the others from quarantine.

    All kinds share one deduplication and one inner join. Spark would push a semi join into each branch of the union
    and run all co-partitioned branches in the same task, each with its own sorted copy of the changed files.
    """
    changed_keys = files.select(FILE_KEY).distinct()
    order_cols = ["version", "commit"]
    scans = (
        table.scan(table.commits()).select(*FILE_KEY, *order_cols, "present", "fault")
        for table in results_tables
    )
    invalid = last_per_key(reduce(DataFrame.union, scans), FILE_KEY, order_cols).where(
        "present AND fault IS NOT NULL"
    )
    quarantined = invalid.select(*FILE_KEY, "fault").join(
        changed_keys.hint("merge"), FILE_KEY
    )
    # Rebalance so this join runs in a separate stage from the one that selects the existing rows to retain.
    lake.unsound_files.replace_keys(changed_keys, quarantined.hint("rebalance"))
    lake.unsound_files.compact()


def _to_archives(files: DataFrame) -> DataFrame:
    return archives.filter_run_archives(files.withColumnRenamed("doc_id", "archive_id"))


def _get_count_and_size(files: DataFrame) -> tuple[int, int]:
    count, size = files.agg(F.count("*"), F.sum("size")).first()
    return count, size or 0
