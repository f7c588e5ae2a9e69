"""Write token sequences to pre-shuffled shards so that a trainer can read them sequentially.

Output directory layout:

    shards/000000.bin ...   little-endian token IDs, with every sequence padded to the same number of bytes
    index/                  Parquet, one row per sequence: its slot, shard offset and source documents
    manifest.json           the format and sequence count; written last as the commit marker

A slot is a sequence's position in the training order. Its offset is computed from the stride, so a training run can
resume from its step count alone.
"""

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacelake.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_binary_array,
    concat_ranges,
)
from pacelake.llm.feistel import FeistelPermutation
from pacelake.llm.packing import hash_partition_into_pools
from pacelake.llm.tasks import (
    SHUFFLE_CLEANUP_CONF,
    Batches,
    BroadcastModel,
    materialize_sequentially,
)
from pacelake.llm.tokens import TOKEN_ID_DTYPE, Encoder
from pacelake.llm.words import iter_blocks
from pacelake.session import temporary_settings
from pacelake.sources.folders import Folder, to_arrow_uri

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33
_ROW_BATCH_SIZE = 512

# Capped because the driver collects one count per partition. Above this limit, pools share partitions.
_MAX_PARTITIONS = 1 << 17


@dataclass(frozen=True)
class ShardFormat:
    """The binary layout of shard files. Set `id_bytes` to 2 for vocabularies of up to 65,536 IDs, otherwise to 4."""

    sequence_length: int = 2048
    id_bytes: int = 2
    sequences_per_shard: int = 8192
    pad_id: int = 0

    @property
    def id_type(self) -> np.dtype:
        """The dtype of a stored token ID."""
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def stride(self) -> int:
        """The size of one padded sequence in bytes."""
        return self.sequence_length * self.id_bytes


def chunk_into_sequences(
    docs: DataFrame, encoder: Encoder, length: int = 2048, pool_bytes: int = 16 << 20
) -> DataFrame:
    """Tokenize and concatenate documents, then chunk the tokens into sequences of `length`.

    Documents are hash-partitioned into pools of about `pool_bytes` and sorted by ID and text within each pool. The
    sequences, their partitions and their order are therefore deterministic, regardless of input partitioning.

    `ids` holds `n_tokens` little-endian integers, two bytes each if the vocabulary fits and four otherwise.
    `doc_offsets` gives the offset where each of the `doc_ids` starts or continues. Only the last sequence in a
    partition can be shorter than `length`. Null or empty text is encoded as just the end token.

    Texts are never truncated, and duplicate rows and rows with a null ID are included. Other columns are ignored, and
    empty input returns an empty result.
    """
    broadcast_encoder = BroadcastModel(docs.sparkSession, encoder)
    token_dtype = (
        np.dtype("<u2") if encoder.vocabulary_size <= 1 << 16 else TOKEN_ID_DTYPE
    )

    def chunk_partition(batches: Batches) -> Batches:
        ids = np.zeros(0, token_dtype)
        starts = np.zeros(0, np.int64)
        doc_ids = []
        for batch in batches:
            doc_ids += batch["doc_id"].to_pylist()
            doc_id_type = batch["doc_id"].type
            for block in iter_blocks(batch["text"]):
                new_ids, offsets = broadcast_encoder.get().encode(block)
                ids, starts = np.append(ids, new_ids.astype(token_dtype)), np.append(
                    starts, len(ids) + offsets[:-1]
                )
                # Keep at least one token buffered so that the document where the remainder starts is always known.
                if end := (len(ids) - 1) // length * length:
                    yield _build_sequence_batch(
                        ids[:end],
                        starts,
                        pa.array(doc_ids[: len(starts)], doc_id_type),
                        length,
                    )
                    num_flushed = np.searchsorted(starts, end, "right") - 1
                    ids = ids[end:]
                    starts = starts[num_flushed:] - end
                    doc_ids = doc_ids[num_flushed:]
        if len(ids):
            yield _build_sequence_batch(
                ids, starts, pa.array(doc_ids, doc_id_type), length
            )

    pooled, num_pools = hash_partition_into_pools(docs, pool_bytes)
    num_partitions = min(num_pools, _MAX_PARTITIONS)
    partitioned = pooled.repartitionById(
        num_partitions, (F.col("pool") % num_partitions).cast("int")
    )
    ordered = partitioned.sortWithinPartitions("pool", "doc_id", "text")
    texts = ordered.select("doc_id", "text", F.explode(F.sequence(F.lit(1), "copies")))
    doc_id_ddl = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{doc_id_ddl}>, doc_offsets array<long>, n_tokens long, ids binary"
    return texts.mapInArrow(chunk_partition, schema)


def write_shards(
    sequences: DataFrame,
    output_dir: str,
    shuffle_key: str,
    fmt: ShardFormat = ShardFormat(),
    passes: int = 3,
) -> DataFrame:
    """Write `sequences` to a new `output_dir` in the order determined by `shuffle_key`, and return the index.

    The input has the schema of `chunk_into_sequences`; an all-null row is written as padding. The index has `slot`,
    `shard`, `byte_offset`, `n_tokens`, the `crc32` of the stored bytes, `doc_ids` and `doc_offsets`. Duplicate rows
    each get a slot. The same key and input partitions produce identical files. Other columns are ignored, and empty
    input produces a manifest with no shards.

    The sequences are materialized first, so their numbering is stable even if an executor is lost. Each shard is a
    range of slots written by a single task. The shuffle is split into `passes`, so only that fraction of the tokens is
    on executor disks at any time.
    """
    spark = sequences.sparkSession
    root = Folder(spark, output_dir)
    if (root / "manifest.json").exists():
        raise FileExistsError(
            f"{output_dir} already holds shards, which a training run may be reading."
        )
    (root / "shards").create()
    uri = root.uri()

    slotted, num_sequences = _assign_slots(
        sequences.select("doc_ids", "doc_offsets", "n_tokens", "ids"), shuffle_key
    )
    sharded = slotted.withColumn(
        "shard", F.expr(f"slot DIV {fmt.sequences_per_shard:d}")
    )
    base_schema = StructType.fromDDL(
        "slot long, shard long, byte_offset long, n_tokens long, crc32 long"
    )
    schema = StructType(
        [*base_schema, *sharded.select("doc_ids", "doc_offsets").schema]
    )
    index_dir = f"index/{uuid.uuid4().hex}"
    (root / index_dir).create()

    bounds = np.unique(
        np.linspace(
            0, math.ceil(num_sequences / fmt.sequences_per_shard), passes + 1
        ).astype(int)
    ).tolist()
    with temporary_settings(spark, SHUFFLE_CLEANUP_CONF):
        for start, end in pairwise(bounds):
            pass_df = sharded.where(F.col("shard").between(start, end - 1))
            by_shard = pass_df.repartitionById(
                end - start, (F.col("shard") - start).cast("int")
            )
            index_df = by_shard.sortWithinPartitions("slot").mapInArrow(
                lambda batches: _write(batches, uri, fmt), schema
            )
            index_df.write.parquet((root / index_dir).path, mode="append")

    with _atomic_write(f"{uri}/manifest.json") as file:
        file.write(
            json.dumps(
                {
                    "sequences": num_sequences,
                    "key": shuffle_key,
                    "index": index_dir,
                    "format": asdict(fmt),
                }
            ).encode()
        )
    return spark.read.schema(schema).parquet((root / index_dir).path)


def read_shards(
    input_dir: str, first_slot: int = 0, rank: int = 0, world_size: int = 1
) -> Iterator[np.ndarray]:
    """Yield padded sequences in training order from `first_slot`. `input_dir` must be absolute; Spark is not required.

    Slots are assigned round-robin to `world_size` readers by zero-based `rank`, and each reads only its own bytes. The
    global order is independent of `world_size`, so a run can resume on a different number of machines.
    """
    if first_slot < 0 or not 0 <= rank < world_size:
        raise ValueError(
            "first_slot must not be negative, and reader must be at least 0 and below readers."
        )
    fs, root = FileSystem.from_uri(to_arrow_uri(str(input_dir)))
    with fs.open_input_stream(f"{root}/manifest.json") as file:
        manifest = json.loads(file.read())
    fmt = ShardFormat(**manifest["format"])
    assigned_slots = range(first_slot + rank, manifest["sequences"], world_size)
    for shard, slots in groupby(
        assigned_slots, lambda slot: slot // fmt.sequences_per_shard
    ):
        with fs.open_input_file(_shard_path(root, shard)) as file:
            for slot in slots:
                record = file.read_at(
                    fmt.stride, slot % fmt.sequences_per_shard * fmt.stride
                )
                yield np.frombuffer(record, fmt.id_type, fmt.sequence_length)


def _build_sequence_batch(
    ids: np.ndarray, doc_starts: np.ndarray, doc_ids: pa.Array, length: int
) -> pa.RecordBatch:
    sequence_offsets = np.append(np.arange(0, len(ids), length), len(ids))
    first_doc = np.searchsorted(doc_starts, sequence_offsets[:-1], "right") - 1
    doc_counts = np.searchsorted(doc_starts, sequence_offsets[1:]) - first_doc
    doc_indices = concat_ranges(first_doc, doc_counts)
    list_offsets = pa.array(lengths_to_offsets(doc_counts), pa.int32())
    doc_offsets = np.maximum(
        doc_starts[doc_indices] - np.repeat(sequence_offsets[:-1], doc_counts), 0
    )
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, doc_ids.take(doc_indices)
            ),
            "doc_offsets": pa.ListArray.from_arrays(list_offsets, doc_offsets),
            "n_tokens": np.diff(sequence_offsets),
            "ids": to_binary_array(ids, sequence_offsets),
        }
    )


def _assign_slots(sequences: DataFrame, shuffle_key: str) -> tuple[DataFrame, int]:
    """Return the rows with a shuffled `slot` column, and the row count. Only one count per partition is collected."""
    indexed = materialize_sequentially(
        [sequences.withColumn("row", F.monotonically_increasing_id())]
    )
    partition_counts = (
        indexed.groupBy(F.shiftright("row", _ROW_INDEX_BITS)).count().collect()
    )
    partition_ids, sizes = np.array(sorted(partition_counts), np.int64).reshape(-1, 2).T
    offsets = lengths_to_offsets(sizes)
    permutation = FeistelPermutation(int(offsets[-1]), shuffle_key)

    def to_slots(row_ids: pa.Array) -> pa.Array:
        partition_id, row_index = np.divmod(row_ids.to_numpy(), 1 << _ROW_INDEX_BITS)
        return pa.array(
            permutation.forward(
                offsets[np.searchsorted(partition_ids, partition_id)] + row_index
            )
        )

    return (
        indexed.withColumn(
            "slot", F.arrow_udf(to_slots, "long").asNondeterministic()("row")
        ).drop("row"),
        permutation.size,
    )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shards/{shard:06d}.bin"


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. Task retries are safe because they write identical bytes."""
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)


def _write(batches: Batches, root: str, fmt: ShardFormat) -> Batches:
    chunks = (
        batch.slice(start, _ROW_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _ROW_BATCH_SIZE)
    )
    for shard, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
        with _atomic_write(_shard_path(root, shard)) as file:
            for chunk in shard_chunks:
                lengths = chunk["n_tokens"].fill_null(0).to_numpy()
                records = _pad_sequences(chunk["ids"], lengths, fmt)
                file.write(records.tobytes())
                yield pa.record_batch(
                    {
                        "slot": chunk["slot"],
                        "shard": chunk["shard"],
                        "byte_offset": chunk["slot"].to_numpy()
                        % fmt.sequences_per_shard
                        * fmt.stride,
                        "n_tokens": lengths,
                        "crc32": np.array(
                            [zlib.crc32(record) for record in records], np.int64
                        ),
                        "doc_ids": chunk["doc_ids"],
                        "doc_offsets": chunk["doc_offsets"],
                    }
                )


def _pad_sequences(
    sequences: pa.Array, lengths: np.ndarray, fmt: ShardFormat
) -> np.ndarray:
    data, _ = to_byte_buffer(sequences.fill_null(b"").cast(pa.binary()))
    ids = data.view("<u2" if len(data) == 2 * lengths.sum() else TOKEN_ID_DTYPE)
    if (
        lengths.max() > fmt.sequence_length
        or ids.max(initial=0) > np.iinfo(fmt.id_type).max
    ):
        raise ValueError(f"A sequence is too long, or an id too great, for {fmt}.")
    records = np.full((len(lengths), fmt.sequence_length), fmt.pad_id, fmt.id_type)
    records[np.arange(fmt.sequence_length) < lengths[:, None]] = ids
    return records
