"""Read Parquet run files, whose schemas vary with the sensors worn, as a single table.

An explicit schema handles missing columns, but a single scan cannot read a column stored as int64 in one file and
double in another, which is how pandas writes a signal without and with nulls. Executors therefore inspect the Parquet
footers. Folders with a consistent schema are read with one Spark scan per schema; the rest are cast with PyArrow on
the executors. The driver collects a bounded number of folder paths per schema and no file paths.
"""

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.dates import EPOCH, timestamp_literal
from pacelake.operators.ranking import top_n_per_key
from pacelake.schemas import SIGNALS
from pacelake.session import register_pickle_by_value
from pacelake.sources.folders import ALL_FILES_OPTIONS, to_arrow_uri
from pacelake.sources.raw_files import (
    extract_athlete_id,
    extract_file_key,
    read_binary_files,
)

register_pickle_by_value(__name__)

# Maximum number of folder paths per scan. A schema with more folders falls back to PyArrow, unless all folders share it.
MAX_NAMED_FOLDERS = 500

# Columns to read. Other tools name the `ts` column `timestamp`.
_DECLARED_TYPES = {
    "athlete_id": "bigint",
    "activity_id": "string",
    "ts": "timestamp_ntz",
    "timestamp": "timestamp_ntz",
} | dict.fromkeys(SIGNALS, "double")
_ARROW_TYPES = {
    "bigint": "int64",
    "string": "string",
    "timestamp_ntz": "timestamp[us]",
    "double": "float64",
}


def read_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the samples from all Parquet files under `folder`, adding a `source_file` column.

    Columns are matched by name. Missing columns are null, and undeclared ones, such as `unknown_*`, are dropped.
    Missing IDs are parsed from the file path, `athlete_id=<id>/<any name>_<activity id>.parquet`.
    """
    parent = F.regexp_replace("path", "/[^/]*$", "").alias("parent")
    files_df = read_binary_files(spark, folder, "*.parquet").select(
        F.col("_metadata.file_path").alias("uri"), parent
    )
    file_schemas = files_df.select(
        "parent", F.arrow_udf(_read_scan_schemas, "string")("uri").alias("types")
    )
    folder_schemas = file_schemas.groupBy("parent").agg(
        F.when(F.min("types") == F.max("types"), F.min("types")).alias("types")
    )
    folders_by_schema: dict[str | None, list[str]] = {}
    for path, schema, _ in top_n_per_key(
        folder_schemas, ["types"], ["parent"], MAX_NAMED_FOLDERS + 1, "place"
    ).collect():
        folders_by_schema.setdefault(schema, []).append(path)

    if len(folders_by_schema) <= 1 and None not in folders_by_schema:
        return _read_with_spark(
            spark,
            next(iter(folders_by_schema), _build_scan_schema(pa.schema([]))),
            [str(folder)],
        )
    scans = {
        schema: paths
        for schema, paths in folders_by_schema.items()
        if schema and len(paths) <= MAX_NAMED_FOLDERS
    }
    dfs = [
        _read_with_spark(
            spark, schema, [f"{_escape_glob(path)}/*.parquet" for path in paths]
        )
        for schema, paths in scans.items()
    ]
    if scans != folders_by_schema:
        fallback_df = files_df.where(
            ~F.col("parent").isin([path for paths in scans.values() for path in paths])
        )
        schema = f"{_build_scan_schema(pa.schema([]))}, uri string"
        dfs.append(
            _to_samples(fallback_df.mapInArrow(_read_with_arrow, schema), F.col("uri"))
        )
    return reduce(DataFrame.unionByName, dfs)


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _build_scan_schema(file_schema: pa.Schema) -> str:
    """Return the declared schema as DDL, using bigint for integers and nanosecond timestamps, which Spark's reader won't convert."""
    column_types = dict(_DECLARED_TYPES)
    for field in file_schema:
        is_nanos_timestamp = (
            pa.types.is_timestamp(field.type) and field.type.unit == "ns"
        )
        if field.name in column_types and (
            is_nanos_timestamp or pa.types.is_integer(field.type)
        ):
            column_types[field.name] = "bigint"
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def _open_parquet(uri: str) -> pq.ParquetFile:
    filesystem, path = FileSystem.from_uri(to_arrow_uri(uri))
    return pq.ParquetFile(path, filesystem=filesystem, coerce_int96_timestamp_unit="us")


def _read_scan_schemas(uris: pa.Array) -> pa.Array:
    schemas = []
    for uri in uris.to_pylist():
        with _open_parquet(uri) as file:
            schemas.append(_build_scan_schema(file.schema_arrow))
    return pa.array(schemas, pa.string())


def _read_with_arrow(listed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for uri_batch in listed for uri in uri_batch["uri"].to_pylist()):
        with _open_parquet(uri) as file:
            present_columns = [
                name for name in file.schema_arrow.names if name in _DECLARED_TYPES
            ]
            for batch in file.iter_batches(columns=present_columns):
                arrays = {
                    name: (
                        batch[name] if name in present_columns else pa.nulls(len(batch))
                    )
                    for name in _DECLARED_TYPES
                }
                columns = {
                    name: arrays[name].cast(_ARROW_TYPES[dtype], safe=False)
                    for name, dtype in _DECLARED_TYPES.items()
                }
                yield pa.record_batch(columns | {"uri": pa.repeat(uri, len(batch))})


def _read_with_spark(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    df = spark.read.load(
        paths, "parquet", schema, pathGlobFilter="*.parquet", **ALL_FILES_OPTIONS
    )
    return _to_samples(df, F.col("_metadata.file_path"))


def _to_samples(df: DataFrame, path: Column) -> DataFrame:
    column_types = dict(df.dtypes)
    timestamp_columns = (
        (
            timestamp_literal(EPOCH)
            + F.expr(f"INTERVAL 1 MICROSECOND * ({name} DIV 1000)")
            if column_types[name] == "bigint"
            else F.col(name)
        )
        for name in ("ts", "timestamp")
    )
    return df.select(
        F.coalesce("athlete_id", extract_athlete_id(path)).alias("athlete_id"),
        F.coalesce(F.col("activity_id").cast("string"), extract_file_key(path)).alias(
            "activity_id"
        ),
        F.coalesce(*timestamp_columns).alias("ts"),
        *(F.col(signal).cast("double") for signal in SIGNALS),
        path.alias("source_file"),
    )
