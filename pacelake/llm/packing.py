"""Pack documents into full sequences with balanced training cost.

Attention is restricted to each piece, so a sequence with one long piece costs more than one with many short pieces,
and a training step is bound by its most expensive sequence. Pieces are placed greedily, longest first, into the
lowest-cost sequence with enough remaining capacity.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.llm.arrays import lengths_to_offsets, to_binary_array, concat_ranges
from pacelake.llm.tasks import BroadcastModel, clean_text, stored
from pacelake.llm.tokens import TOKEN_ID_DTYPE, Encoder

_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"

# The copies of a heavily duplicated row are divided into splits, sized so that this many fit in one pool.
_SPLITS_PER_POOL = 4


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity and cost model for packing.

    The default `attention_weight` corresponds to a transformer of width 1024, where each token takes 24 * width^2
    operations plus 4 * width per attended token. `spare` is the fraction of extra sequences allocated beyond the
    minimum: higher values split fewer documents at the cost of more padding.
    """

    capacity: int = 2048
    attention_weight: float = 1 / (6 * 1024)
    spare: float = 0.0

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Return the linear plus quadratic cost of a piece, in units of one token's linear cost."""
        return length + self.attention_weight * length**2


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    config: PackingConfig = PackingConfig(),
    pool_bytes: int = 2 << 20,
) -> DataFrame:
    """Return one row per document piece, with its sequence position and its `ids` as little-endian 32-bit integers.

    A piece covers `length` of its document's `doc_tokens`, beginning at `start`, and is placed at `offset` in
    `sequence_id`. Documents are hash-partitioned into pools of about `pool_bytes` of text, which are encoded and
    packed independently after one shuffle. Without `spare`, each pool has less than one sequence of padding. Null or
    empty text encodes to just the end token. Length ties are broken by id and text, so the result does not depend on
    the input partitioning. Duplicates of a row are spread over as many pools as they fill.

    Text is never truncated, and duplicate rows and rows with a null id are all packed. Other columns are ignored, and
    empty input gives an empty result.
    """
    pooled_df, num_pools = hash_partition_into_pools(docs, pool_bytes)
    encoder_bc = BroadcastModel(docs.sparkSession, encoder)

    def pack_pool(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        pieces = _pack_pool(
            rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]),
            encoder_bc.get(),
            config,
        )
        return pa.table(
            pieces | {"sequence_id": pieces["sequence_id"] * num_pools + key[0].as_py()}
        )

    id_type = pooled_df.schema["doc_id"].dataType.simpleString()
    return pooled_df.groupBy("pool").applyInArrow(
        pack_pool, f"doc_id {id_type}, {_PIECE_SCHEMA}"
    )


def hash_partition_into_pools(
    docs: DataFrame, pool_bytes: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of `doc_id`, `text`, `pool` and the row's `copies` in that pool, and the number of pools.

    Duplicate rows hash to the same key. Hot keys that would overflow a pool are collapsed to a count, which is then
    split across pools. Unlike random salting, this gives the same assignment when a failed task is retried.
    """
    df = docs.select("doc_id", clean_text(), F.lit(1).cast("long").alias("copies"))
    df = df.withColumn("key", F.xxhash64("doc_id", "text"))
    row_bytes = F.octet_length("text") + TOKEN_ID_DTYPE.itemsize
    is_hot = (F.count("*") > 1) & (F.sum(row_bytes) > pool_bytes)
    per_key_df = df.groupBy("key").agg(
        F.when(is_hot, F.col("key")).alias("hot"), F.sum(row_bytes).alias("size")
    )
    sizes_df = stored(
        per_key_df.groupBy(F.col("hot").alias("key")).agg(F.sum("size").alias("size"))
    )
    total_bytes, num_hot_keys = sizes_df.agg(F.sum("size"), F.count("key")).first()
    num_pools = math.ceil((total_bytes or 1) / pool_bytes)

    if num_hot_keys:
        hot_df = (
            df.join(sizes_df, "key", "left_semi")
            .groupBy("key", "doc_id", "text")
            .agg(F.count("*").alias("copies"))
        )
        copies_per_split = F.ceil(pool_bytes / (_SPLITS_PER_POOL * row_bytes))
        # Split the count in two stages so that no single task writes all the splits of a row.
        coarse_df = _split_copies(
            hot_df, F.ceil(F.sqrt(copies_per_split * F.col("copies")))
        ).repartition("key")
        df = df.join(sizes_df, "key", "left_anti").unionByName(
            _split_copies(coarse_df, copies_per_split)
        )
    return (
        df.select(
            "doc_id", "text", F.pmod("key", F.lit(num_pools)).alias("pool"), "copies"
        ),
        num_pools,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with unpadded `ids`, `doc_ids` and `doc_offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences_df = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    return sequences_df.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("doc_offsets"),
        "n_tokens",
        ids.alias("ids"),
    )


def place_pieces(
    lengths: list[int], config: PackingConfig
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack documents of the given `lengths`, returning (sequence, offset, document, start, length) per piece.

    Each document is split into full-capacity pieces and a remainder. A piece is split again only if it fits in no
    sequence; it then fills the sequence with the most free space, and the rest is requeued.
    """
    capacity = config.capacity
    pending = [
        (-min(capacity, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(pending)
    num_sequences = math.ceil(sum(lengths) * (1 + config.spare) / capacity)
    # Pieces only get shorter, so a sequence stays in the free-space heap until they fit, then moves to the cost heap.
    space_heap = [(-capacity, 0.0, sequence_id) for sequence_id in range(num_sequences)]
    cost_heap: list[tuple[float, int, int]] = []
    placements = []
    while pending:
        neg_size, doc_index, start = heapq.heappop(pending)
        length = -neg_size
        while space_heap and (-space_heap[0][0] >= length or not cost_heap):
            neg_size, cost, sequence_id = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence_id, -neg_size))
        cost, sequence_id, free_space = heapq.heappop(cost_heap)
        placed_length = min(length, free_space)
        placements.append(
            (sequence_id, capacity - free_space, doc_index, start, placed_length)
        )
        if placed_length < length:
            heapq.heappush(
                pending, (placed_length - length, doc_index, start + placed_length)
            )
        if placed_length < free_space:
            heapq.heappush(
                space_heap,
                (
                    placed_length - free_space,
                    cost + config.cost(placed_length),
                    sequence_id,
                ),
            )
    return sorted(placements)


def _split_copies(df: DataFrame, max_copies: Column) -> DataFrame:
    """Split each row into rows of at most `max_copies` copies, each with its own deterministically salted key."""
    splits_df = df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, max_copies))
    )
    copies = F.least(max_copies, F.col("copies") - F.col("first"))
    return splits_df.withColumns(
        {"key": F.xxhash64("key", "first"), "copies": copies}
    ).drop("first")


def _pack_pool(docs: pa.Table, encoder: Encoder, config: PackingConfig) -> dict:
    ids, doc_offsets = encoder.encode(docs["text"].combine_chunks().cast(pa.string()))
    doc_lengths = np.diff(doc_offsets)
    copy_to_doc = np.repeat(np.arange(len(docs)), docs["copies"].to_numpy())
    sequence_ids, offsets, copy_indices, starts, lengths = np.array(
        place_pieces(doc_lengths[copy_to_doc].tolist(), config)
    ).T
    doc_indices = copy_to_doc[copy_indices]
    return {
        "doc_id": docs["doc_id"].combine_chunks().take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "sequence_id": sequence_ids,
        "offset": offsets,
        "cost": config.cost(lengths.astype(float)),
        "ids": to_binary_array(
            ids[concat_ranges(doc_offsets[doc_indices] + starts, lengths)],
            lengths_to_offsets(lengths),
        ),
    }
