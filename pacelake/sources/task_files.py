"""Distributed listing, reading and writing of small files.

Spark's built-in readers hold every path in a folder on the driver, and read a file before a join can filter it out.
Here paths are DataFrame rows, so a folder can contain any number of files and only the selected ones are opened.
Tasks access the files through PyArrow.
"""

import math
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame

from pacelake.session import register_pickle_by_value
from pacelake.sources.folders import Folder

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

FILES_PER_TASK = 1000
BYTES_PER_TASK = 64 * 2**20
_MIN_FILES_PER_TASK = 250
_BYTES_PER_BATCH = 16 * 2**20
_FOLDERS_PER_BATCH = 16

# Retry delays while waiting for the file system clock to advance. Object store timestamps have one-second resolution.
_CLOCK_BACKOFF_SECONDS = (0, 0.005, 0.02, 0.2, 1, 1)

LISTING_SCHEMA = "path string, size bigint, modified_ns bigint"
_HIDDEN_PATH_PATTERN = re.compile(r"/[._]")


def list_files(folder: Folder) -> DataFrame:
    """List the `path`, `size` and `modified_ns` of all files under an existing folder, without opening them.

    A single task lists the top level, then subfolders are listed recursively in parallel. As in Spark, names that start
    with a dot or an underscore are ignored.
    """
    spark, uri = folder.spark, folder.uri()
    if not folder.exists():
        raise FileNotFoundError(f"The folder {folder.path} does not exist")
    entries = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_top_level, uri), LISTING_SCHEMA
    )
    return entries.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).mapInArrow(partial(_walk, uri), LISTING_SCHEMA)


def with_content(folder: Folder, files: DataFrame, count: int, size: int) -> DataFrame:
    """Add a `content` column to a file listing, which is null if `path` is null or the file no longer exists.

    The approximate file `count` and total `size` in bytes determine the number of partitions.
    """
    min_partitions = min(
        count / _MIN_FILES_PER_TASK, folder.spark.sparkContext.defaultParallelism
    )
    num_partitions = math.ceil(
        max(count / FILES_PER_TASK, size / BYTES_PER_TASK, min_partitions, 1)
    )
    schema = f"{files.schema.toNullable().toDDL()}, content binary"
    return files.repartition(num_partitions, *files.columns).mapInArrow(
        partial(_read_file_batches, folder.uri()), schema
    )


def write_new_files(folder: Folder, files: DataFrame) -> None:
    """Atomically write each row's `content` to the file `name` under a folder, skipping existing files.

    Within a `series`, modification times increase with `turn`, so a file stream reads the files in that order.
    """
    folder.create()
    partitioned_df = files.repartition(
        folder.spark.sparkContext.defaultParallelism, "series"
    )
    sorted_df = partitioned_df.sortWithinPartitions("series", "turn").select(
        "series", "name", "content"
    )
    sorted_df.mapInArrow(partial(_write, folder.uri()), "files bigint").write.save(
        format="noop", mode="append"
    )


def _to_listing_batch(file_infos: Sequence[FileInfo], root: str) -> pa.RecordBatch:
    """Convert non-hidden entries to a record batch. Folders have a null `size`."""
    visible_entries = [
        entry
        for entry in file_infos
        if not _HIDDEN_PATH_PATTERN.search(entry.path, len(root))
    ]
    return pa.record_batch(
        {
            "path": pa.array([entry.path for entry in visible_entries], pa.string()),
            "size": pa.array(
                [entry.size if entry.is_file else None for entry in visible_entries],
                pa.int64(),
            ),
            "modified_ns": pa.array(
                [entry.mtime_ns for entry in visible_entries], pa.int64()
            ),
        }
    )


def _list_top_level(uri: str, seed: Batches) -> Batches:
    fs, root = FileSystem.from_uri(uri)
    for _ in seed:
        yield from (
            _to_listing_batch(chunk, root)
            for chunk in batched(fs.get_file_info(FileSelector(root)), 10_000)
        )


def _walk(uri: str, entries: Batches) -> Batches:
    fs, root = FileSystem.from_uri(uri)
    for batch in entries:
        yield batch.filter(batch["size"].is_valid())
        for folders in batched(
            batch["path"].filter(batch["size"].is_null()).to_pylist(),
            _FOLDERS_PER_BATCH,
        ):
            listings = (
                fs.get_file_info(
                    FileSelector(path, allow_not_found=True, recursive=True)
                )
                for path in folders
            )
            yield _to_listing_batch(
                [entry for listing in listings for entry in listing if entry.is_file],
                root,
            )


def _read_content(files: FileSystem, path: str) -> bytes | None:
    try:
        with files.open_input_stream(path, compression=None) as file:
            return file.read()
    except FileNotFoundError:
        return None


def _read_file_batches(uri: str, listed: Batches) -> Batches:
    fs, _ = FileSystem.from_uri(uri)
    for batch in listed:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            contents.append(path and _read_content(fs, path))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _get_modified_ms(files: FileSystem, path: str) -> int:
    return files.get_file_info(path).mtime_ns // 1_000_000


def _publish(
    files: FileSystem, path: str, content: pa.Buffer, previous_path: str | None
) -> None:
    """Write a file atomically, retrying until it is newer than `previous_path` at Spark's millisecond precision."""
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/_{uuid.uuid4().hex}"
    files.create_dir(parent)
    for seconds in _CLOCK_BACKOFF_SECONDS:
        time.sleep(seconds)
        with files.open_output_stream(temp_path) as file:
            file.write(content)
        if previous_path is None or _get_modified_ms(
            files, temp_path
        ) > _get_modified_ms(files, previous_path):
            break
    files.move(temp_path, path)


def _write(uri: str, named: Batches) -> Batches:
    fs, root = FileSystem.from_uri(uri)
    last_series = last_path = None
    for batch in named:
        for series, name, content in zip(
            batch["series"].to_pylist(), batch["name"].to_pylist(), batch["content"]
        ):
            path = f"{root}/{name}"
            if fs.get_file_info(path).type == FileType.NotFound:
                _publish(
                    fs,
                    path,
                    content.as_buffer(),
                    last_path if series == last_series else None,
                )
            last_series, last_path = series, path
        yield pa.record_batch({"files": [len(batch)]})
