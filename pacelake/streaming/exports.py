"""Streaming ingestion of a raw export folder.

The stream reads each path only once and skips empty files. Every fetch is therefore landed under a unique name,
`athlete_id=<id>/<fetch time in microseconds>~<file id>~<file name>`, and an empty fetch as a marker file ending in
`~empty`. Files without this prefix are also ingested once, using their modification time as the fetch time.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import from_micros, to_micros
from pacelake.session import cached, run_concurrently
from pacelake.sources import exported, raw_files, task_files
from pacelake.sources.folders import Folder
from pacelake.sources.lake import Lake
from pacelake.sources.tables import KeyedTable
from pacelake.streaming.found_files import DiscoveredFiles
from pacelake.streaming.runner import MAX_UNAGGREGATED_BATCHES, StreamingJob
from pacelake.views import publish_views

_LANDED_NAME_PATTERN = r"^(?:(-?[0-9]+)~(-?[0-9]+)~)?([^/]*?)(~empty)?\z"


def land_fetches(fetches: DataFrame, raw_dir: str) -> None:
    """Idempotently write `export_files` rows as files in a streamed raw folder.

    A stored run is never overwritten, so the recordings of each run are written to reach the stream in fetch order,
    regardless of micro-batch boundaries. The caller is responsible for ordering across calls.
    """
    is_empty = F.coalesce(F.length("content") == 0, F.lit(True))
    landed_name = F.concat_ws(
        "~", to_micros("fetched_at"), "file_id", "file_name", F.when(is_empty, "empty")
    )
    run_key = F.when(
        F.col("file_name").startswith(f"{raw_files.RECORDING_KIND}_"),
        raw_files.extract_file_key("file_name"),
    )
    files = fetches.where(~F.col("file_name").contains("/")).select(
        F.concat_ws("/", "athlete_id", F.coalesce(run_key, landed_name)).alias(
            "series"
        ),
        F.struct("fetched_at", "file_id").alias("turn"),
        F.concat(F.lit("athlete_id="), "athlete_id", F.lit("/"), landed_name).alias(
            "name"
        ),
        F.when(is_empty, F.lit(b"\n")).otherwise(F.col("content")).alias("content"),
    )
    task_files.write_new_files(Folder(fetches.sparkSession, raw_dir), files)


def _to_fetches(files: DataFrame) -> DataFrame:
    """Parse fetch metadata for recognized file names. Empty-file markers get a null `path`, as there is nothing to read."""
    landed_name = F.substring_index("path", "/", -1)
    micros, file_id, file_name, empty_marker = (
        F.regexp_extract(landed_name, _LANDED_NAME_PATTERN, group)
        for group in range(1, 5)
    )
    micros = F.coalesce(micros.try_cast("long"), F.expr("modified_ns DIV 1000"))
    file_id = F.coalesce(file_id.try_cast("long"), F.xxhash64("path"))
    fetches = files.select(
        raw_files.extract_athlete_id("path").alias("athlete_id"),
        file_name.alias("file_name"),
        from_micros(micros).alias("fetched_at"),
        file_id.alias("doc_id"),
        exported.version(micros, file_id).alias("version"),
        (empty_marker == "").alias("present"),
        F.when(empty_marker == "", F.col("path")).alias("path"),
        "size",
    )
    return raw_files.filter_known_files(fetches, list(exported.TABLE_BY_KIND))


def raw_folder_sync(
    raw_dir: str, lake: Lake, files_per_batch: int | None = None
) -> StreamingJob:
    """Build a job that updates the eight silver tables, the profiles and the gold views. Its result lists invalid files.

    The latest fetch of a file takes precedence regardless of arrival order, even if it is empty or invalid. Runs are the
    exception and are never overwritten: each is decoded from the earliest valid fetch in the first batch that has one.
    Files are listed and read on the executors, at most `files_per_batch` per batch.
    """
    folder = Folder(lake.spark, raw_dir)
    state_folder = lake.stream_folder("raw_folder")
    discovered_files = DiscoveredFiles(folder, state_folder / "found", files_per_batch)
    read_content = partial(task_files.with_content, folder)

    def ingest_kind(
        batch_df: DataFrame, kind: str, file_count: int, total_bytes: int
    ) -> KeyedTable:
        kind_df = batch_df.where(F.col("kind") == kind)
        if kind != raw_files.RECORDING_KIND:
            return exported.ingest_documents(
                lake,
                kind,
                read_content(exported.newest(kind_df), file_count, total_bytes),
            )
        validation_results = exported.ingest_fetched_recordings(
            lake, kind_df, read_content
        )
        lake.runs.tidy(above=MAX_UNAGGREGATED_BATCHES)
        return validation_results

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            if (
                kind_stats := batch_df.groupBy("kind")
                .agg(F.count("*"), F.sum("size"))
                .collect()
            ):
                validation_results = run_concurrently(
                    lake.spark,
                    *(partial(ingest_kind, batch_df, *stats) for stats in kind_stats),
                )
                exported.update_quarantine(lake, batch_df, validation_results)
                publish_views(lake.spark, lake.silver_tables())

    fetches = _to_fetches(discovered_files.stream())
    return StreamingJob(
        fetches,
        process_batch,
        lake.unsound_files.read,
        state_folder / "checkpoint",
        discover=discovered_files.discover,
    )
