"""SimHash near-duplicate detection, using per-segment popcounts to generate candidate pairs.

The popcounts map each fingerprint to a point on a grid with one axis per segment. Flipping a bit moves the point one
step, so the Manhattan distance between two points is a lower bound on the Hamming distance of their fingerprints. A
range join on the grid therefore has no false negatives, and candidates are then verified by exact Hamming distance.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pacelake.llm.arrays import concat_ranges
from pacelake.llm.components import connected_components, salt_column, with_min_per_key
from pacelake.llm.tasks import Columns, apply_text_udf, stored
from pacelake.llm.words import split_words
from pacelake.operators.joins import bloom_filtered

FINGERPRINT_BITS = 64
SEED = 42


def simhash_fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of `text`. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Every occurrence of a shingle counts. A text
    with fewer than `shingle_words` words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bits long"
    )["bits"]


def find_hamming_pairs(
    fingerprints: DataFrame, max_bits: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return all pairs `low` < `high` of `fingerprint` values with a Hamming distance of at most `max_bits`.

    Each side of the join is exploded to the grid cells within half the distance, so two points share a cell if and only
    if they are in range. The defaults average 49 cells per point, and one in 10^10 unrelated pairs shares a cell. Wider
    segments produce fewer cells but more false positives, which is worthwhile for a larger `max_bits`.
    """
    if max_bits < 0 or segment_bits not in (2, 4, 8, 16):
        raise ValueError(
            "max_bits must not be negative, and segment_bits must be 2, 4, 8 or 16."
        )
    distinct_fingerprints = fingerprints.select("fingerprint").dropna().distinct()
    points = distinct_fingerprints.withColumn(
        "cell", _grid_point(F.col("fingerprint"), segment_bits)
    )
    lows = _explode_neighbour_cells(points, (max_bits + 1) // 2, segment_bits).alias(
        "lows"
    )
    highs = _explode_neighbour_cells(points, max_bits // 2, segment_bits).alias("highs")
    candidates = lows.join(highs.hint("merge"), "cell").selectExpr(
        "lows.fingerprint low", "highs.fingerprint high"
    )
    return candidates.where(
        f"low < high AND bit_count(low ^ high) <= {max_bits:d}"
    ).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`, the minimum ID in its connected component.

    Texts are read once and never shuffled, and identical fingerprints are deduplicated before the pair join. Null and
    empty texts form an ordinary group. A row with a null ID is assigned to a group but does not determine its
    `component_id`. Rows that share an ID are grouped independently, each by its own text.

    Texts are never truncated. Every input row produces an output row, including duplicates and rows with a null ID.
    Other columns are ignored, and empty input returns an empty result.
    """
    # Salt by row ID to spread duplicate and null doc IDs too. The salt is materialized, so retries cannot change it.
    salt = salt_column(docs, F.monotonically_increasing_id()).alias("salt")
    fingerprints = stored(
        docs.select(
            "doc_id", simhash_fingerprint(shingle_words).alias("fingerprint"), salt
        )
    )
    partial_mins = fingerprints.groupBy("fingerprint", "salt").agg(
        F.min("doc_id").alias("first_id")
    )
    component_ids = with_min_per_key(
        _with_component_root(partial_mins, fingerprints, max_bits), "root", "first_id"
    )
    return fingerprints.join(component_ids, ["fingerprint", "salt"]).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), FINGERPRINT_BITS // 4, "0").alias(
            "fingerprint"
        ),
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the minimum ID is kept, with nulls last. Rows with the same ID and text are deduplicated. A Bloom
    filter on the keys of dropped or repeated rows lets almost all other rows bypass the shuffle.
    """
    key = F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("key")
    rank = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", key).alias("rank")
    fingerprints = stored(
        docs.select(rank, simhash_fingerprint(shingle_words).alias("fingerprint"))
    )
    min_ranks = fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    survivors = stored(
        _with_component_root(min_ranks, fingerprints, max_bits)
        .groupBy("root")
        .agg(F.min("rank")["key"].alias("key"))
    )
    dup_keys = (
        fingerprints.groupBy("rank.key")
        .count()
        .join(survivors, "key", "left")
        .where("count > 1 OR root IS NULL")
    )

    keyed_docs, dup_keys = docs.select(key, F.struct("*").alias("row")), stored(
        dup_keys.select("key")
    )
    candidates, passthrough = (
        bloom_filtered(keyed_docs, dup_keys, how) for how in ("left_semi", "left_anti")
    )
    deduped = candidates.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).where("copy = 1")
    return (
        deduped.join(survivors, "key", "left_semi")
        .drop("copy")
        .union(passthrough)
        .select("row.*")
    )


def _with_component_root(
    df: DataFrame, fingerprints: DataFrame, max_bits: int
) -> DataFrame:
    roots = connected_components(
        find_hamming_pairs(fingerprints, max_bits)
    ).withColumnRenamed("node", "fingerprint")
    return df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words, offsets = split_words(pc.ascii_lower(texts))
    joined = (
        pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    word_lengths = pc.binary_length(words).to_numpy()
    word_ends = np.cumsum(word_lengths + 1) - 1

    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word = concat_ranges(offsets[:-1], shingle_counts)
    last_word = np.minimum(first_word + shingle_words, offsets[1:][text_indices]) - 1
    spans = zip(
        memoryview((word_ends - word_lengths)[first_word]),
        memoryview(word_ends[last_word]),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(joined[start:end], SEED) for start, end in spans),
        np.uint64,
        len(first_word),
    )

    non_empty = np.flatnonzero(shingle_counts)
    shingle_offsets = np.searchsorted(text_indices, non_empty)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in map(np.uint64, range(FINGERPRINT_BITS)):
        votes = np.add.reduceat((hashes >> bit) & np.uint64(1), shingle_offsets)
        fingerprints[non_empty] |= (2 * votes > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return {"bits": fingerprints.view(np.int64)}


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)).cast(
        "long"
    )


def _grid_point(fingerprint: Column, segment_bits: int) -> Column:
    """Pack the per-segment popcounts into one long, in unary: a count of n sets the segment's n lowest bits."""
    segment_mask = (1 << segment_bits) - 1
    coordinates = []
    for shift in range(0, FINGERPRINT_BITS, segment_bits):
        num_zeros = F.bit_count(
            F.bitwise_not(fingerprint).bitwiseAND(
                _signed_long_literal(segment_mask << shift)
            )
        )
        coordinates.append(
            F.shiftleft(
                F.call_function(
                    "shiftright", _signed_long_literal(segment_mask), num_zeros
                ),
                shift,
            )
        )
    return reduce(lambda acc, coordinate: acc.bitwiseOR(coordinate), coordinates)


def _explode_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each point into one row per `cell` within Manhattan distance `radius`.

    A step along an axis sets the segment's lowest unset bit or clears its highest set bit.
    """
    lsb_mask = sum(1 << shift for shift in range(0, FINGERPRINT_BITS, segment_bits))
    cell = F.col("cell")
    inverted = F.bitwise_not("cell")
    up_mask = inverted.bitwiseAND(
        F.shiftleft(cell, 1).bitwiseOR(_signed_long_literal(lsb_mask))
    )
    down_mask = cell.bitwiseAND(
        F.shiftrightunsigned(inverted, 1).bitwiseOR(
            _signed_long_literal(lsb_mask << (segment_bits - 1))
        )
    )
    flips = F.explode(
        F.array(
            _signed_long_literal(0),
            *(_signed_long_literal(1 << bit) for bit in range(FINGERPRINT_BITS)),
        )
    )
    for step in range(radius):
        candidates = points.select(
            "fingerprint",
            "cell",
            up_mask.bitwiseOR(down_mask).alias("free"),
            flips.alias("flip"),
        )
        points = candidates.where("flip & free = flip").selectExpr(
            "fingerprint", "cell ^ flip AS cell"
        )
        points = points.distinct() if step else points
    return points
