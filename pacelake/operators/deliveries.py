"""Detect new rows in deliveries that have no row id and may contain legitimate duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digest(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of a group's rows that is independent of row order and partitioning."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    # Summing wide decimals is slow. Sum the hash as three long parts instead, which is safe for 2^41 rows per group.
    parts = {
        shift: F.shiftright(row_hash, shift).bitwiseAND(2**22 - 1) for shift in (0, 22)
    } | {44: F.shiftright(row_hash, 44)}
    return sum(
        F.sum(part).cast("decimal(19, 0)") * 2**shift for shift, part in parts.items()
    ).cast("decimal(30, 0)")


def find_new_rows(
    delivered: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute `delivered.exceptAll(stored)`, comparing individual rows only for the `keys` whose digests differ."""
    source, target = (
        df.groupBy(*keys).agg(digest(delivered.columns).alias("digest"))
        for df in (delivered, stored)
    )
    changed_keys = source.subtract(target).select(F.struct(*keys).alias("changed"))
    join_condition = F.struct(*keys) == F.col("changed")
    source, target = (
        df.join(changed_keys, join_condition, "left_semi") for df in (delivered, stored)
    )
    return source.exceptAll(target.select(delivered.columns))
