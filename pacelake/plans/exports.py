"""Jobs that sync a lake directly from a raw export folder. A lake tracks one folder, either in batch or streaming."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.dates import from_micros
from pacelake.functions.rules import first_matching_label
from pacelake.operators import archives
from pacelake.operators.ranking import last_per_key
from pacelake.schemas import FILE_KEY
from pacelake.session import cached, run_concurrently
from pacelake.sources import exported, raw_files, task_files
from pacelake.sources.folders import Folder
from pacelake.sources.lake import Lake
from pacelake.sources.ledger import CHANGES, LedgerSync, begin_sync
from pacelake.sources.tables import KeyedTable
from pacelake.streaming import exports as streamed
from pacelake.views import publish_views

# Table name -> (date column, column summed as the control total).
CONTROL_COLUMNS = {
    "sleep": ("date", "sleep_score"),
    "health": ("date", "steps"),
    "hydration": ("date", "intake_ml"),
    "weight": ("date", "weight_kg"),
    "hr_zones": ("date", "pct_z2"),
    "strength_sessions": ("date", "duration_min"),
    "strength_sets": ("date", "reps"),
    "runs": ("ts", "enhanced_speed"),
    "profile": ("target_race_date", "lthr"),
    "quarantine": ("NULL", "NULL"),
}

_ATHLETE_TABLE_KEYS = ["athlete_id", "table_name"]


def sync_raw_folder(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the eight silver tables and the profiles from exported files, and return control totals per athlete.

    Only files added or modified since the last sync are read, and file deletions are propagated to the tables.
    Each recording is decoded once. If an activity has several files, the first by name is used. Files that are
    currently invalid are listed in `quarantine/files` with the failure reason.
    """
    lake = Lake(spark, output_dir)
    _sync(lake, Folder(spark, raw_dir), list(exported.TABLE_BY_KIND), check_all=True)
    return _control_totals(lake)


def sync_changed_files(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally sync a lake from a raw folder, and return file change counts per athlete and table.

    Unlike `sync_raw_folder`, this skips validating the recordings of runs that are already stored. If nothing changed,
    no file is opened and no silver table is written. `row_count` and `total` describe the table after the sync.
    """
    lake = Lake(spark, output_dir)
    sync = _sync(
        lake, Folder(spark, raw_dir), list(exported.TABLE_BY_KIND), check_all=False
    )
    table_name = first_matching_label(
        {table: F.col("kind") == kind for kind, table in exported.TABLE_BY_KIND.items()}
    )
    files = sync.files.groupBy(
        raw_files.extract_athlete_id("path").alias("athlete_id"),
        table_name.alias("table_name"),
    )
    counts = files.agg(
        *(
            F.count_if(F.col("change") == change).alias(f"{change}_files")
            for change in CHANGES
        )
    )
    return counts.join(_control_totals(lake), _ATHLETE_TABLE_KEYS, "left").select(
        F.lit(sync.number).cast("long").alias("sync_no"),
        *counts.columns,
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "total",
    )


def stream_raw_folder(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that have landed since the last call into the lake, and return control totals per athlete.

    See `pacelake.streaming.exports` for how refetched files must be landed.
    """
    lake = Lake(spark, output_dir)
    streamed.raw_folder_sync(raw_dir, lake, files_per_batch).catch_up()
    publish_views(spark, lake.silver_tables())
    return _control_totals(lake)


def run_extra_fields(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a raw folder's run recordings, and return their documented fields other than the eleven signals."""
    lake = Lake(spark, output_dir)
    _sync(lake, Folder(spark, raw_dir), [raw_files.RECORDING_KIND], check_all=True)
    return archives.explode_extra_fields(spark.table("gold_runs"))


def _filter_known_files(files: DataFrame, kinds: list[str]) -> DataFrame:
    path_cols = {
        "athlete_id": raw_files.extract_athlete_id("path"),
        "file_name": F.substring_index("path", "/", -1),
    }
    return raw_files.filter_known_files(files.withColumns(path_cols), kinds)


def _sync(lake: Lake, folder: Folder, kinds: list[str], check_all: bool) -> LedgerSync:
    """Ingest changed files of the given `kinds`. The sync is marked complete only if no other kind has changes."""
    listing = _filter_known_files(
        task_files.list_files(folder).where("size > 0"), list(exported.TABLE_BY_KIND)
    )
    sync = begin_sync(lake.ledger("raw_folder"), listing)
    # A moved file appears as both deleted and new, so deduplicate and keep the new entry.
    changed_files = last_per_key(
        _filter_known_files(sync.pending, kinds), FILE_KEY, ["now", "path"]
    ).select(
        "athlete_id",
        "file_name",
        "kind",
        "doc_date",
        F.when(F.col("now").isNotNull(), F.col("path")).alias("path"),
        "now.size",
        from_micros(F.expr("now.modified_ns DIV 1000")).alias("fetched_at"),
        F.xxhash64("path", "now").alias("doc_id"),
        exported.version(F.lit(sync.number), F.lit(0)).alias("version"),
        F.col("now").isNotNull().alias("present"),
    )
    read_content = partial(task_files.with_content, folder)

    def ingest_kind(kind: str, file_count: int, total_bytes: int | None) -> KeyedTable:
        kind_files = changed_files.where(F.col("kind") == kind)
        if kind == raw_files.RECORDING_KIND:
            return exported.ingest_listed_recordings(
                lake, kind_files, read_content, check_all
            )
        return exported.ingest_documents(
            lake, kind, read_content(kind_files, file_count, total_bytes or 0)
        )

    kind_stats = (
        sync.pending.groupBy("kind").agg(F.count("*"), F.sum("now.size")).collect()
    )
    if steps := [
        partial(ingest_kind, *stats) for stats in kind_stats if stats.kind in kinds
    ]:
        with cached(changed_files):
            exported.update_quarantine(
                lake, changed_files, run_concurrently(lake.spark, *steps)
            )
    if len(steps) == len(kind_stats):
        sync.finish()
    publish_views(lake.spark, lake.silver_tables())
    return sync


def _control_totals(lake: Lake) -> DataFrame:
    """Compute control totals per athlete and table. Run totals use stored aggregates to avoid scanning samples."""
    tables = {
        "profile": lake.profiles.read(),
        "quarantine": lake.unsound_files.read(),
        "runs": lake.runs.day_sums(),
    }
    metric_exprs = {
        name: (1, date_col, date_col, sum_col)
        for name, (date_col, sum_col) in CONTROL_COLUMNS.items()
    }
    metric_exprs["runs"] = ("sample_count", "start_ts", "end_ts", "avg_speed_m_s_sum")
    metric_dfs = (
        (tables[name] if name in tables else lake.read_silver(name)).selectExpr(
            "athlete_id",
            f"'{name}' AS table_name",
            f"{count_expr}::bigint AS row_count",
            f"{first_expr}::timestamp_ntz AS first_at",
            f"{last_expr}::timestamp_ntz AS last_at",
            f"{total_expr}::double AS total",
        )
        for name, (
            count_expr,
            first_expr,
            last_expr,
            total_expr,
        ) in metric_exprs.items()
    )
    agg_funcs = {
        "row_count": F.sum,
        "first_at": F.min,
        "last_at": F.max,
        "total": F.sum,
    }
    grouped = reduce(DataFrame.union, metric_dfs).groupBy(_ATHLETE_TABLE_KEYS)
    return grouped.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
