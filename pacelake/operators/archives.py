"""Validate, deduplicate and decode downloaded recording archives.

Archives of known runs are skipped without being opened. The rest are validated, and only the first valid archive per
run is decoded. Deduplicating before decoding means only compressed archives are shuffled, never decoded samples.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.rules import first_matching_label
from pacelake.operators.ranking import first_per_key
from pacelake.schemas import RUN_KEY, SIGNALS, SIGNAL_COLUMNS_DDL
from pacelake.session import register_pickle_by_value
from pacelake.sources.fit import (
    RECORD_FIELDS,
    CorruptArchiveError,
    count_records,
    read_records,
)

register_pickle_by_value(__name__)

DOWNLOAD_ORDER = ["fetched_at", "archive_id"]

# Documented record fields without a dedicated column. They are stored in the `extra` map.
EXTRA_FIELDS = [
    name for name, *_ in RECORD_FIELDS.values() if name not in ("ts", *SIGNALS)
]

_SAMPLE_SCHEMA = f"""
    athlete_id bigint, activity_id string, archive_id bigint, record_no bigint, ts timestamp_ntz, {SIGNAL_COLUMNS_DDL},
    extra map<string, double>"""

# Decoded samples are over ten times the size of their archive, so flush a batch once this many rows are buffered.
_DECODE_BATCH_SIZE = 50_000


def _activity_id() -> Column:
    file_name = F.col("file_name")
    is_run = file_name.startswith("run_") & file_name.endswith(".zip")
    return F.when(is_run, F.regexp_extract(file_name, r"_([^_]*)\.zip\z", 1))


def filter_run_archives(archives: DataFrame) -> DataFrame:
    """Keep archives named run_*_<activity id>.zip and extract `activity_id` from the file name."""
    return archives.withColumn("activity_id", _activity_id()).where(
        "activity_id IS NOT NULL"
    )


def _inspect_content(content: bytes | None) -> tuple[str | None, int]:
    try:
        return None, count_records(content)
    except CorruptArchiveError as error:
        return str(error), 0


def _inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [_inspect_content(content.as_py()) for content in batch["content"]]
        faults = pa.array([fault for fault, _ in results], pa.string())
        counts = pa.array([count for _, count in results], pa.int64())
        yield batch.append_column("fault", faults).append_column("record_count", counts)


def inspect_archives(run_archives: DataFrame) -> DataFrame:
    """Validate each archive, adding `fault` (null if valid) and `record_count`."""
    return run_archives.mapInArrow(
        _inspect_batches,
        f"{run_archives.schema.toDDL()}, fault string, record_count bigint",
    )


def inspect_new_archives(archives: DataFrame, known_runs: DataFrame) -> DataFrame:
    """Apply `inspect_archives` to the run archives whose run is not in `known_runs`."""
    return inspect_archives(
        filter_run_archives(archives).join(
            known_runs.select(RUN_KEY).distinct(), RUN_KEY, "left_anti"
        )
    )


def filter_corrupt(inspected: DataFrame) -> DataFrame:
    """Return the archives that failed validation, for quarantine."""
    return inspected.where("fault IS NOT NULL").drop("record_count")


def first_valid_per_run(inspected: DataFrame) -> DataFrame:
    """Return the first valid archive per run in download order, even if it has no records."""
    return first_per_key(inspected.where("fault IS NULL"), RUN_KEY, DOWNLOAD_ORDER)


def _build_extra_map(records: dict[str, np.ndarray]) -> pa.Array:
    values = np.column_stack([records[name] for name in EXTRA_FIELDS])
    row_idx, field_idx = np.nonzero(~np.isnan(values))
    offsets = pa.array(np.searchsorted(row_idx, np.arange(len(values) + 1)), pa.int32())
    return pa.MapArray.from_arrays(
        offsets,
        pa.array(EXTRA_FIELDS).take(field_idx),
        pa.array(values[row_idx, field_idx]),
    )


def _to_sample_batch(
    archive_keys: pa.RecordBatch, chunks: Sequence[dict[str, np.ndarray]]
) -> pa.RecordBatch:
    records = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
    key_columns = dict(
        zip(archive_keys.column_names, archive_keys.take(records["owner"]).columns)
    )
    record_columns = {
        name: pa.array(records[name], from_pandas=True)
        for name in ("record_no", "ts", *SIGNALS)
    }
    return pa.record_batch(
        key_columns | record_columns | {"extra": _build_extra_map(records)}
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        archive_keys = batch.drop_columns("content")
        chunks = []
        buffered_rows = 0
        for archive_idx, content in enumerate(batch["content"]):
            next_record_no = 1
            for records in read_records(content.as_py()):
                count = len(records["ts"])
                chunks.append(
                    records
                    | {
                        "owner": np.full(count, archive_idx),
                        "record_no": next_record_no + np.arange(count),
                    }
                )
                next_record_no = next_record_no + count
                buffered_rows = buffered_rows + count
                if buffered_rows >= _DECODE_BATCH_SIZE:
                    yield _to_sample_batch(archive_keys, chunks)
                    chunks, buffered_rows = [], 0
        if chunks:
            yield _to_sample_batch(archive_keys, chunks)


def decode(valid_archives: DataFrame) -> DataFrame:
    """Decode valid archives into one sample per record, with `archive_id`, 1-based `record_no` and the `extra` map."""
    return valid_archives.select(*RUN_KEY, "archive_id", "content").mapInArrow(
        _decode_batches, _SAMPLE_SCHEMA
    )


def explode_extra_fields(samples: DataFrame) -> DataFrame:
    """Explode each decoded sample's `extra` map into one row per `field` and `value`."""
    exploded = samples.select(
        *RUN_KEY, "record_no", "ts", F.explode("extra").alias("field", "value")
    )
    return exploded.select(*RUN_KEY, "record_no", "field", "ts", "value")


def audit(archives: DataFrame, inspected: DataFrame) -> DataFrame:
    """Return the ingestion `status` of every archive, given the output of `inspect_new_archives`."""
    results = inspected.select(
        *RUN_KEY, *DOWNLOAD_ORDER, "fault", "record_count"
    ).distinct()
    first_valid = first_valid_per_run(results).select(
        *RUN_KEY, F.col("archive_id").alias("standing_id")
    )
    joined_results = results.join(first_valid, RUN_KEY, "left").drop(*RUN_KEY)
    status_conditions = {
        "ignored": F.col("activity_id").isNull(),
        "already_stored": F.col("record_count").isNull(),
        "corrupt": F.col("fault").isNotNull(),
        "duplicate": F.col("archive_id") != F.col("standing_id"),
        "no_records": F.col("record_count") == 0,
    }
    status = first_matching_label(status_conditions, "decoded")
    archive_keys = archives.select(
        "archive_id", "athlete_id", _activity_id().alias("activity_id")
    ).distinct()
    return archive_keys.join(joined_results, "archive_id", "left").select(
        *archive_keys.columns,
        status.alias("status"),
        F.when(status == "decoded", F.col("record_count"))
        .otherwise(0)
        .alias("record_count"),
    )
