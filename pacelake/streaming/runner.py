"""Helpers for reading a landing folder as a stream and running streaming jobs."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pacelake.sources.folders import ALL_FILES_OPTIONS, Folder
from pacelake.sources.tables import Schema

# Samples from up to this many batches are aggregated on read before a stream materializes their aggregates.
MAX_UNAGGREGATED_BATCHES = 8


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a landing folder with an explicit schema, such as one from `RAW_SCHEMAS`."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.load(
        str(landing_dir), "parquet", schema, **ALL_FILES_OPTIONS, **rate_limit_options
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so that they share micro-batches. Each row becomes a struct in a column named after its stream."""
    struct_dfs = (df.select(F.struct("*").alias(name)) for name, df in streams.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a micro-batch of `multiplex_streams` output."""
    return batch_df.where(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")


@dataclass(frozen=True)
class StreamingJob:
    """A streaming source, its micro-batch handler and a function to `read` the stored result.

    Spark replays the last batch after a failure, so `handle` must be idempotent. So must `prepare`, which runs before
    each start, and `discover`, which feeds the stream before each start and at every polling interval.
    """

    rows: DataFrame
    handle: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    checkpoint: Folder
    prepare: Callable[[], None] | None = None
    discover: Callable[[], None] | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Poll at the interval `every`, such as '1 minute', or stop once caught up if unset."""
        for hook in filter(None, (self.prepare, self.discover)):
            hook()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.foreachBatch(self.handle)
            .outputMode("update")
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=self.checkpoint.path)
        if every and self.discover:
            Thread(
                target=self._keep_discovering, args=(query, every), daemon=True
            ).start()
        return query

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def _keep_discovering(self, query: StreamingQuery, every: str) -> None:
        """Run `discover` at each interval. Stop the query if it fails, as the query would otherwise appear up to date."""
        trigger = self.rows.sparkSession._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            every
        )
        try:
            with suppress(StreamingQueryException):
                while not query.awaitTermination(max(trigger.intervalMs() / 1000, 1)):
                    self.discover()
        finally:
            query.stop()
