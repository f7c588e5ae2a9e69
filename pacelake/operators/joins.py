"""Many-to-one joins, and key filters that avoid a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.schemas import ATHLETE_KEY

SALT_BUCKETS = 32

# Maximum number of keys to push down to a scan as an IN list.
MAX_PUSHED_KEYS = 1000

# Broadcast size of one Bloom filter word including its index, and the number of bits each key sets in its word.
_BYTES_PER_WORD = 16
_BITS_PER_KEY = 4


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, based on file sizes. Does not trigger a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast threshold."""
    return estimate_size_bytes(rows) <= _broadcast_threshold(rows)


def bloom_filtered(
    rows: DataFrame, wanted: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter `rows` by a Bloom filter of the `wanted` keys, allowing false positives. `left_anti` returns the complement.

    `rows` is not shuffled. The filter size is capped at the session's broadcast threshold, so more keys only raise
    the false-positive rate. If broadcasting is disabled, every row is treated as a match.
    """
    num_words = _broadcast_threshold(rows) // _BYTES_PER_WORD
    if num_words < 1:
        return rows.where(F.lit(how == "left_semi"))
    hash_sql = f"xxhash64({', '.join(wanted.columns)})"
    word_index = F.expr(
        f"pmod(shiftright({hash_sql}, {6 * _BITS_PER_KEY}), {num_words})"
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    bloom = wanted.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return rows.join(
        F.broadcast(bloom),
        (word_index == bloom["_word"]) & (mask.bitwiseAND(bloom["_bits"]) == mask),
        how,
    )


def narrowed(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prefilter a stored table to a superset of the `rows` matching the `wanted` keys, which must be non-null.

    Small key sets are pushed down to the scan to skip row groups; large ones use a Bloom filter. Triggers a Spark job.
    """
    # Pushdown takes one IN list per column. The hash then excludes value combinations that are not actual keys.
    filter_columns = [*map(F.col, wanted.columns), F.xxhash64(*wanted.columns)]
    keys = wanted.distinct().select(filter_columns).limit(MAX_PUSHED_KEYS + 1).collect()
    if len(keys) > MAX_PUSHED_KEYS:
        return bloom_filtered(rows, wanted)
    for i, column in enumerate(filter_columns):
        rows = rows.where(column.isin(sorted({key[i] for key in keys})))
    return rows


def filter_by_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return exactly the `rows` matching the `wanted` keys, shuffling few non-matching rows."""
    candidates = rows if can_broadcast(wanted) else bloom_filtered(rows, wanted)
    return candidates.join(wanted, wanted.columns, "left_semi")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join batch or streaming `facts` to a `dimension` that has one row per key.

    A small dimension is broadcast. For a large one, adaptive query execution (AQE) handles skewed keys. Streaming
    queries cannot use AQE, so they pass `spread_by` columns to salt the join, which replicates the dimension per salt.
    """
    if can_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), "left")
    if not spread_by:
        return facts.join(dimension, list(keys), "left")
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(*spread_by), F.lit(SALT_BUCKETS))
    )
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_facts.join(salted_dimension, [*keys, "_salt"], "left").drop("_salt")


def thresholds(athletes: DataFrame) -> DataFrame:
    """Return the lactate-threshold heart rate (`lthr`) of each athlete who has a positive value."""
    return athletes.where("lthr > 0").select("athlete_id", "lthr")


def with_lthr(
    facts: DataFrame, athletes: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add each athlete's `lthr`, or null if the profile has no positive value."""
    return join_dimension(facts, thresholds(athletes), ATHLETE_KEY, spread_by)


def join_on_athlete(athletes: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Left-join `athletes` to each of `dfs`, which must have at most one row per athlete."""
    return reduce(lambda acc, df: acc.join(df, ATHLETE_KEY, "left"), dfs, athletes)
