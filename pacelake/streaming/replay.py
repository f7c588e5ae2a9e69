"""Backfill a streaming job by replaying a stored table in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.operators.deliveries import find_new_rows
from pacelake.operators.joins import estimate_size_bytes
from pacelake.session import temporary_settings
from pacelake.sources.folders import ALL_FILES_OPTIONS, Folder
from pacelake.sources.tables import Table
from pacelake.streaming.runner import StreamingJob, read_landing_stream

DEFAULT_NUM_DELIVERIES = 3
INPUT_BYTES_PER_PARTITION = 32 * 2**20


class Replay:
    """Stages the `rows` of a raw table that have not landed yet as similarly sized deliveries, split by `arrival_col`.

    Each delivery lands atomically, so a later replay picks up what an interrupted one left, plus any new rows. These
    are found by diffing against the landing folder, unless the caller passes them as `added_rows`. The diff also sets
    `holds_more`, which indicates that the landing folder contains rows missing from the table.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_col: str,
        folder: Folder,
        added_rows: DataFrame | None = None,
    ):
        spark = folder.spark
        self.size_in_bytes = estimate_size_bytes(rows)
        self._landing = folder / "landed"
        self._landing.create()
        self.stream = read_landing_stream(spark, self._landing.path, rows.schema)
        self.holds_more = False
        if added_rows is not None:
            rows = added_rows
        elif self._landing.names():
            landed_df = spark.read.load(
                self._landing.path, "parquet", rows.schema, **ALL_FILES_OPTIONS
            )
            new_df = Table(folder / "unseen").replace(
                find_new_rows(rows, landed_df, [arrival_col])
            )
            self.holds_more = landed_df.count() + new_df.count() > rows.count()
            rows = new_df
        staging_table = Table(folder / "staged", partition_by=["delivery"])
        self._commit = staging_table.rewrite(
            staging_table.commits(), with_delivery_number(rows, arrival_col)
        )
        self._waiting = Folder(spark, staging_table.location(self._commit))

    def waiting(self) -> list[str]:
        """Return the partition names of the pending deliveries, earliest first."""
        names = [name for name in self._waiting.names() if name.startswith("delivery=")]
        return sorted(names, key=lambda name: int(name.partition("=")[2]))

    def land_next(self) -> None:
        """Move the earliest pending delivery, if any, to the landing folder."""
        for name in self.waiting()[:1]:
            (self._waiting / name).move_to(
                self._landing / f"{self._commit.name}-{name}"
            )


def with_delivery_number(
    rows: DataFrame, arrival_col: str, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Add a zero-based `delivery` column that buckets rows by approximate quantiles of `arrival_col`."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    boundaries = (
        rows.select(
            F.percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    arrival_type = rows.schema[arrival_col].dataType
    above_boundary_flags = (
        (F.col(arrival_col) > F.lit(boundary).cast(arrival_type)).cast("int")
        for boundary in boundaries
    )
    return rows.withColumn("delivery", sum(above_boundary_flags, F.lit(0)))


def play(job: StreamingJob, *replays: Replay) -> DataFrame:
    """Land the deliveries in order, letting `job` catch up after each, and return its stored result.

    Streaming state is never coalesced, and every state partition writes files in every batch. Small inputs
    therefore use fewer shuffle partitions than the session setting, but are not reduced below the core count.
    """
    spark = job.rows.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    estimated_partitions = (
        sum(replay.size_in_bytes for replay in replays) // INPUT_BYTES_PER_PARTITION
    )
    num_partitions = min(
        int(spark.conf.get(conf_key)),
        max(estimated_partitions, spark.sparkContext.defaultParallelism),
    )
    for _ in range(max(1, *(len(replay.waiting()) for replay in replays))):
        for replay in replays:
            replay.land_next()
        with temporary_settings(spark, {conf_key: str(num_partitions)}):
            query = job.start()
        query.awaitTermination()
    return job.read()
