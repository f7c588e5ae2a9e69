"""Helpers for running NumPy code on Spark: Arrow text UDFs, broadcast models and tree aggregation."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pacelake.llm.words import BLOCK_BYTES, iter_blocks
from pacelake.session import new_work_dir, temporary_settings

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | list | pa.Array]

# Approximate maximum number of partial aggregates merged by a single process.
FAN_IN = 16

# Makes Spark delete a write's shuffle files as soon as the write finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class BroadcastModel(Generic[T]):
    """A broadcast model of bounded size that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> T:
        """Return this worker's copy of the model, deserializing it on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]


def clean_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def iter_text_blocks(batches: Batches, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield the first column of a partition in blocks of about `size` bytes."""
    for batch in batches:
        yield from iter_blocks(batch.column(0), size)


def apply_text_udf(
    func: Callable[[pa.Array], Columns], fields: str, column: str = "text"
) -> Column:
    """Apply `func` to blocks of texts and return a struct with the DDL schema `fields`. Other columns stay in the JVM."""
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(columns: Columns) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(columns[f.name], f.type) for f in arrow_fields],
            fields=arrow_fields,
        )

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(func(block)) for block in iter_blocks(texts)]
        )

    # Mark as nondeterministic, or a filter on one field is pushed below the projection and the UDF runs twice per row.
    return F.arrow_udf(process_texts, schema).asNondeterministic()(clean_text(column))


def select_document_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Select `doc_id` and the fields of `struct` as top-level columns."""
    return docs.select("doc_id", struct.alias("fields")).select("doc_id", "fields.*")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the maximum number of partitions that a shuffle of `rows` produces."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def reduce_partitions(
    rows: DataFrame,
    aggregate: Callable[[Batches], T],
    merge: Callable[[T, T], T],
    partitions: int | None = None,
) -> T:
    """Aggregate each partition and tree-reduce the results. Partial aggregates must be plain data of bounded size.

    The final merge also runs on an executor, because an aggregate can be as large as a model and the driver holds
    several copies of whatever it collects. If `rows` comes from a shuffle, pass an estimate of `partitions`; otherwise
    Spark runs the shuffle just to count them.
    """

    def serialize(partial: T) -> Batches:
        yield pa.record_batch({"summary": [pickle.dumps(partial)]})

    def merge_serialized(payloads: Iterator[bytes]) -> T:
        return reduce(merge, map(pickle.loads, payloads), aggregate(iter(())))

    def merge_partition(batches: Batches) -> Batches:
        return serialize(
            merge_serialized(
                payload.as_py() for batch in batches for payload in batch.column(0)
            )
        )

    num_partitions = partitions or rows.rdd.getNumPartitions()
    partials = rows.mapInArrow(
        lambda batches: serialize(aggregate(batches)), "summary binary"
    )
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        indexed = partials.withColumn("place", F.spark_partition_id())
        # Sort by source partition: floating-point sums depend on order, which a shuffle does not preserve.
        ordered = indexed.repartitionById(
            num_partitions, F.col("place") % num_partitions
        ).sortWithinPartitions("place")
        partials = ordered.mapInArrow(merge_partition, "summary binary")
    return merge_serialized(row.summary for row in partials.collect())


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to a new `path` or the shared work directory and read them back, so they survive executor loss."""
    path = path or new_work_dir(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize `dfs` one at a time and return their union. Each one's shuffle files are freed before the next."""
    materialized = []
    for df in dfs:
        with temporary_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
            materialized.append(stored(df))
    return reduce(DataFrame.union, materialized)


def with_row_position(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add `position`, the zero-based row number within each `key` sorted by `order_by`, and `width`, the group size.

    Rows are range-partitioned evenly, so a skewed key is spread across many tasks even if its rows are identical. They
    are materialized before and after partitioning, so task retries cannot change the numbering. Keys must not be null.
    """
    with_row_id = stored(rows.withColumn("_row", F.monotonically_increasing_id()))
    ordered = with_row_id.repartitionByRange(
        key, *order_by, "_row"
    ).sortWithinPartitions(key, *order_by)
    indexed = stored(
        ordered.withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    range_stats = indexed.groupBy(key, "_range").agg(
        F.count("*").alias("size"), F.min("_row").alias("first")
    )
    key_window = Window.partitionBy(key)
    offset = (
        F.sum("size").over(key_window.orderBy("_range"))
        - F.col("size")
        - F.col("first")
    )
    offsets = range_stats.select(
        key,
        "_range",
        offset.alias("_shift"),
        F.sum("size").over(key_window).alias("width"),
    )
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return indexed.join(offsets, [key, "_range"]).select(
        *rows.columns, position, "width"
    )
