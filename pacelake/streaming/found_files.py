"""Scalable file discovery that exposes a folder's new files as a stream of rows.

Spark's file source fetches the status of every file to the driver on each trigger, and retains every path it has
seen. Here executors list the folder, an anti join finds the new files, and those are recorded in Parquet listings. The
file source streams the listings, so the driver tracks one path per listing instead of one per file.
"""

import math
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.operators.ranking import with_distributed_row_number
from pacelake.sources.folders import ALL_FILES_OPTIONS, Folder
from pacelake.sources.tables import Table
from pacelake.sources.task_files import LISTING_SCHEMA, list_files

FILES_PER_LIST = 100_000


class DiscoveredFiles:
    """Tracks the non-empty files under `source_folder`, recording each path once in the `state` folder."""

    def __init__(
        self, source_folder: Folder, state: Folder, files_per_batch: int | None = None
    ):
        self._watched = source_folder
        self._lists = state / "lists"
        self._drafts = state / "drafts"
        self._files_per_list = min(files_per_batch or FILES_PER_LIST, FILES_PER_LIST)
        self._limit = (
            {"maxFilesPerTrigger": files_per_batch // self._files_per_list}
            if files_per_batch
            else {}
        )
        self._lists.create()

    def stream(self) -> DataFrame:
        """Stream each file's `path`, `size` and `modified_ns`, oldest first and at most `files_per_batch` per batch."""
        return self._lists.spark.readStream.load(
            self._lists.path,
            "parquet",
            LISTING_SCHEMA,
            **ALL_FILES_OPTIONS,
            **self._limit,
        )

    def discover(self) -> None:
        """Publish new files to the stream. Files missed by an interrupted call are picked up by the next one."""
        staging_folder = self._drafts / uuid.uuid4().hex
        # Force a sort-merge join: paths compress so well that Spark would broadcast them even when they are too large.
        seen_files = (
            self._lists.spark.read.schema(LISTING_SCHEMA)
            .parquet(self._lists.path)
            .hint("merge")
        )
        # Materialize the inputs: range partitioning and row numbering each scan twice and need the same rows both times.
        new_files = Table(staging_folder / "new").replace(
            list_files(self._watched)
            .where("size > 0")
            .join(seen_files, "path", "left_anti")
        )
        if not (num_listings := math.ceil(new_files.count() / self._files_per_list)):
            return
        order_by = ["modified_ns", F.xxhash64("path")]
        partitioned_df = new_files.repartitionByRange(*order_by).withColumn(
            "range", F.spark_partition_id()
        )
        numbered_df = with_distributed_row_number(
            Table(staging_folder / "ranged").replace(partitioned_df),
            [],
            F.col("range"),
            order_by,
            "place",
        )
        listings_df = numbered_df.select(
            *new_files.columns,
            F.expr(f"(place - 1) DIV {self._files_per_list} AS list"),
        )
        listings_df.repartition("list").write.option("maxRecordsPerFile", 0).parquet(
            f"{staging_folder.path}/cut", partitionBy="list"
        )
        for index in range(num_listings):
            self._publish(staging_folder / f"cut/list={index}")

    def _publish(self, staging_folder: Folder) -> None:
        """Publish a listing with a newer modification time than the last, as the file source orders by milliseconds."""
        (name,) = (name for name in staging_folder.names() if name.endswith(".parquet"))
        time.sleep(0.002)
        now_ms = time.time_ns() // 1_000_000
        (staging_folder / name).set_modified(now_ms)
        (staging_folder / name).move_to(self._lists / f"{now_ms}-{name}")
