"""Per-key ranking and row numbering that tolerate heavily skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based rank in `rank_col`.

    Spark applies the limit before and after the shuffle, so each task shuffles at most `limit` rows per key.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key. As in `top_n_per_key`, each task drops its other rows before the shuffle."""
    ranked = df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where("_rank = 1").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key."""
    return first_per_key(df, keys, [F.desc(column) for column in order_by])


def with_distributed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Order,
    row_number_col: str,
    total: str | None = None,
    greatest_before: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number per key without shuffling all of a key's rows into one partition.

    Rows are sorted only within a `block`, such as an hour, which must be non-decreasing in `order_by` order.
    Offsets from preceding blocks come from a summary with one row per block. Keys and block must not be null.

    `row_number_col` and `total` name the output columns for the row number and the key's row count.
    `greatest_before` maps output names to input columns, adding each one's maximum over the key's preceding rows.
    """
    greatest_before = greatest_before or {}
    block_keys = [*keys, "_block"]
    with_block = df.withColumn("_block", block)

    key_window = Window.partitionBy(*keys)
    preceding_blocks = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_stats = with_block.groupBy(block_keys).agg(
        F.count("*").alias("_rows"),
        *(F.max(column).alias(name) for name, column in greatest_before.items()),
    )
    block_offsets = block_stats.select(
        *block_keys,
        F.coalesce(F.sum("_rows").over(preceding_blocks), F.lit(0)).alias(
            f"_carried_{row_number_col}"
        ),
        *(
            F.max(name).over(preceding_blocks).alias(f"_carried_{name}")
            for name in greatest_before
        ),
        *([F.sum("_rows").over(key_window).alias(total)] if total else []),
    )

    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {row_number_col: F.row_number().over(block_window)}
    global_cols = {
        row_number_col: F.col(f"_carried_{row_number_col}") + F.col(row_number_col)
    }
    for name, column in greatest_before.items():
        local_cols[name] = F.max(column).over(preceding_rows)
        global_cols[name] = F.greatest(f"_carried_{name}", name)
    joined = with_block.withColumns(local_cols).join(block_offsets, block_keys)
    return joined.withColumns(global_cols).drop(
        "_block", *(f"_carried_{name}" for name in global_cols)
    )
