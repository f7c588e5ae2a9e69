"""Read raw tables from folders containing one file per document or recording.

Each athlete has an `athlete_id=<id>` folder containing `<kind>_<YYYY-MM-DD>.json` for daily documents and snapshots,
`<kind>_<YYYY-MM-DD>_<activity id>.json` for activities, `run_<YYYY-MM-DD>_<activity id>.zip` for recordings,
and the undated `athlete_config.json` and `daily_inputs.json`. Empty files and other file names are ignored.
"""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacelake.functions.dates import to_calendar_date, from_micros, parse_date
from pacelake.functions.json_values import extract_identifier
from pacelake.functions.rounding import coalesce_zero
from pacelake.functions.rules import first_matching_label
from pacelake.operators import documents
from pacelake.operators.joins import MAX_PUSHED_KEYS
from pacelake.schemas import DOCUMENT_KINDS, RAW_SCHEMAS, RUN_KEY
from pacelake.session import temporary_settings
from pacelake.sources.folders import ALL_FILES_OPTIONS
from pacelake.sources.tables import to_nullable_struct

PROFILE_KIND = "athlete_config"
RECORDING_KIND = "run"
UNDATED_KINDS = (PROFILE_KIND, "daily_inputs")
ACTIVITY_KINDS = ("hr_zones", "strength_training", "strength_sets")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_PATTERN = "^[^:]*:/+"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for many small files.

    By default, Spark lists each athlete's folder in a separate task and packs only a few dozen files into a read task.
    """
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
        "spark.sql.files.openCostInBytes": "64k",
    }


def read_binary_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the `path` and `content` of each file under `folder` matching `pattern`. The result is empty if none match.

    The folder is listed once. The readers below filter that listing and open only the selected files.
    """
    reader = spark.readStream if streaming else spark.read
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    with temporary_settings(spark, small_file_settings(spark)):
        return reader.load(
            str(folder),
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            pathGlobFilter=pattern,
            **ALL_FILES_OPTIONS,
            **options,
        )


def read_input_files(df: DataFrame, folder: str) -> DataFrame:
    """Read the input files of `df` under `folder` as binary files. Large path lists stay in the JVM."""
    spark = df.sparkSession
    jvm = df.sparkSession._jvm
    input_uris = df._jdf.inputFiles()
    files = read_binary_files(spark, folder)
    normalized_path = F.regexp_replace("_metadata.file_path", _SCHEME_PATTERN, "")
    if len(input_uris) <= MAX_PUSHED_KEYS:
        return files.where(
            normalized_path.isin(
                [re.sub(_SCHEME_PATTERN, "", uri) for uri in input_uris]
            )
        )
    uri_list = jvm.scala.Predef.genericWrapArray(input_uris).toList()
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uri_list, encoder).toDF(), spark
    )
    return files.join(
        uris_df,
        normalized_path == F.regexp_replace("value", _SCHEME_PATTERN, ""),
        "left_semi",
    )


def extract_athlete_id(path: Column | str) -> Column:
    """Extract the ID from a file's `athlete_id=` parent folder, or return null if there is none."""
    return F.regexp_extract(path, r"/athlete_id=(-?[0-9]+)/[^/]*$", 1).try_cast("long")


def extract_file_key(path: Column | str) -> Column:
    """Extract the text between a file name's last underscore and its extension, or return null if there is none."""
    return F.nullif(F.regexp_extract(path, r"_([^_/]*)\.\w+$", 1), F.lit(""))


def filter_known_files(files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Keep rows with an `athlete_id` and a `file_name` matching one of `kinds`, and add `kind` and `doc_date`.

    Files with an invalid calendar date in their name are dropped.
    """
    file_name = F.col("file_name")
    date_text = F.regexp_extract(file_name, f"_({_DATE_PATTERN})[_.]", 1)
    matched_df = files.where(
        file_name.rlike(rf"^({'|'.join(map(_name_pattern, kinds))})\z")
        & F.col("athlete_id").isNotNull()
    )
    valid_df = matched_df.where((date_text == "") | parse_date(date_text).isNotNull())
    kind = F.regexp_extract(file_name, f"^({'|'.join(kinds)})", 1)
    return valid_df.withColumns({"kind": kind, "doc_date": parse_date(date_text)})


def filter_nonempty_known_files(files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Apply `filter_known_files` to the non-empty files from `read_binary_files`."""
    key_columns = {
        "athlete_id": extract_athlete_id("path"),
        "file_name": F.col("_metadata.file_name"),
    }
    return filter_known_files(
        files.where(F.col("length") > 0).withColumns(key_columns), kinds
    )


def _name_pattern(kind: str) -> str:
    if kind in UNDATED_KINDS:
        return rf"{kind}\.json"
    if kind == RECORDING_KIND:
        return rf"{kind}_{_DATE_PATTERN}_[^_]+\.zip"
    return (
        rf"{kind}_{_DATE_PATTERN}_[^_]+\.json"
        if kind in ACTIVITY_KINDS
        else rf"{kind}_{_DATE_PATTERN}\.json"
    )


def read_documents(files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Read JSON files of the given kinds as fetched documents with `file_name`. `fetched_at` is the modification time."""
    fetched_df = filter_nonempty_known_files(files, kinds).withColumn(
        "fetched_at", from_micros(F.unix_micros("modificationTime"))
    )
    return fetched_df.select(
        F.xxhash64("path", "modificationTime").alias("doc_id"),
        "athlete_id",
        "kind",
        F.coalesce("doc_date", to_calendar_date("fetched_at")).alias("doc_date"),
        "fetched_at",
        F.col("content").cast("string").alias("payload"),
        "file_name",
    )


def read_archives(files: DataFrame) -> DataFrame:
    """Read recordings as run archives. `fetched_at` is the date in the file name, and `archive_id` is content-dependent."""
    return filter_nonempty_known_files(files, [RECORDING_KIND]).select(
        F.xxhash64("athlete_id", "file_name", "content").alias("archive_id"),
        "athlete_id",
        "file_name",
        F.col("doc_date").cast("timestamp_ntz").alias("fetched_at"),
        "content",
    )


def _validate_activities(docs: DataFrame, kind: str) -> DataFrame:
    """Parse and validate documents of one of the `ACTIVITY_KINDS`, extracting `activity_id` and `date`.

    A document missing either field gets a `fault`. Invalid documents have a null date, and a missing ID falls back to
    the one in the file name. As with recordings, an activity's files are ordered by the date in their names.
    """
    required_fields = {
        "activity_id": extract_identifier("payload", "activity_id"),
        "date": parse_date(F.col("doc.date")),
    }
    missing_error = first_matching_label(
        {f"no_{name}": F.col(name).isNull() for name in required_fields}
    )
    validated_df = (
        documents.read(docs, kind)
        .withColumns(required_fields)
        .withColumn("fault", F.coalesce("fault", missing_error))
    )
    return validated_df.withColumns(
        {
            "activity_id": F.coalesce("activity_id", extract_file_key("file_name")),
            "date": F.when(F.col("fault").isNull(), F.col("date")),
            "fetched_at": F.col("doc_date").cast("timestamp_ntz"),
            "doc": F.col("doc").dropFields("date"),
        }
    )


def _to_raw_table(
    checked: DataFrame, table_name: str, *columns: Column | str
) -> DataFrame:
    """Cast activity documents to a raw table's schema: its three ID columns, then `columns` in schema order."""
    id_field, *fields = to_nullable_struct(RAW_SCHEMAS[table_name])
    row = F.struct(*RUN_KEY, *columns).cast(StructType(fields))
    return checked.select(
        F.col("doc_id").alias(id_field.name), row.alias("row")
    ).select(id_field.name, "row.*")


def _parse_zone_entry(zone: Column) -> Column:
    """Convert a zone map entry to a struct. A non-numeric key becomes zone 0, which has no share but counts toward the total."""
    zone_stats = zone["value"]
    return F.struct(
        coalesce_zero(zone["key"].try_cast("long")),
        zone_stats["seconds_in_zone"],
        zone_stats["zone_low_boundary"],
    )


def zone_reports(checked: DataFrame) -> DataFrame:
    """Convert the watch's validated heart rate zone documents to `zone_reports` rows, dropping invalid ones."""
    zones = F.transform(F.map_entries("doc.zones"), _parse_zone_entry)
    return _to_raw_table(
        checked.where("fault IS NULL"), "zone_reports", "date", "fetched_at", zones
    )


def activity_list(checked: DataFrame) -> DataFrame:
    """Convert validated session documents to `activity_list` rows. Invalid ones lack a start date and are quarantined later."""
    return _to_raw_table(
        checked, "activity_list", "fetched_at", "kind", "date", "doc.*"
    )


def strength_logs(checked: DataFrame) -> DataFrame:
    """Convert validated exercise set documents to `strength_logs` rows, dropping invalid ones."""
    return _to_raw_table(
        checked.where("fault IS NULL"),
        "strength_logs",
        "date",
        "fetched_at",
        "doc.exercise_sets",
    )


def profiles(checked: DataFrame) -> DataFrame:
    """Convert validated profile documents to `athletes` rows. An unparseable document yields an empty profile."""
    shoes = F.transform(
        "shoes",
        lambda shoe: shoe.withField("start_date", parse_date(shoe["start_date"])),
    )
    profiles_df = checked.select("athlete_id", "doc.*")
    return profiles_df.withColumns(
        {"target_race_date": parse_date(F.col("target_race_date")), "shoes": shoes}
    )


def check(docs: DataFrame, kind: str) -> DataFrame:
    """Validate documents of one kind, adding the parsed `doc` or a validation error in `fault`."""
    return (
        _validate_activities(docs, kind)
        if kind in ACTIVITY_KINDS
        else documents.read(docs, kind)
    )


def read_validated(files: DataFrame, kind: str) -> DataFrame:
    """Read and validate the files of one kind."""
    return check(read_documents(files, [kind]), kind)


# Source file kinds for each raw table.
TABLE_KINDS = DOCUMENT_KINDS | {
    "run_archives": (RECORDING_KIND,),
    "athletes": (PROFILE_KIND,),
    "zone_reports": ("hr_zones",),
    "activity_list": ("strength_training",),
    "strength_logs": ("strength_sets",),
}

# Reader function for each raw table that can be loaded from a raw folder's files.
READERS = {
    "daily_docs": partial(read_documents, kinds=DOCUMENT_KINDS["daily_docs"]),
    "snapshot_docs": partial(read_documents, kinds=DOCUMENT_KINDS["snapshot_docs"]),
    "run_archives": read_archives,
    "athletes": lambda files: profiles(read_validated(files, PROFILE_KIND)),
    "zone_reports": lambda files: zone_reports(read_validated(files, "hr_zones")),
    "activity_list": lambda files: activity_list(
        read_validated(files, "strength_training")
    ),
    "strength_logs": lambda files: strength_logs(
        read_validated(files, "strength_sets")
    ),
}
