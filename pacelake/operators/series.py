"""Daily time series helpers. With one row per athlete and date, the date range bounds each athlete's partition size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pacelake.functions.dates import explode_date_range

_BLOCK_SIZE = 32


def athlete_date_window() -> WindowSpec:
    """Return a window partitioned by athlete and ordered by date. Range frames are measured in calendar days."""
    return Window.partitionBy("athlete_id").orderBy(F.unix_date("date"))


def is_latest(column: str) -> Column:
    """Return whether a row has the athlete's maximum value of a date column."""
    return F.col(column) == F.max(column).over(Window.partitionBy("athlete_id"))


def scan_array(
    items: Column,
    init_fn: Callable[[Column], Column],
    step_fn: Callable[[Column, Column], Column],
) -> Column:
    """Return every state of a prefix scan over a non-empty array: `init_fn(item)`, then `step_fn(state, item)`.

    Appending to an array copies it, so the scan works in blocks: one fold computes each block's initial state, and
    each short block is then scanned from that state. This keeps the cost per item nearly independent of array length.
    """

    def scan(
        elements: Column,
        initial_state: Column,
        update_fn: Callable[[Column, Column], Column],
    ) -> Column:
        return F.aggregate(
            elements,
            F.array(initial_state),
            lambda states, element: F.concat(
                states, F.array(update_fn(F.element_at(states, -1), element))
            ),
        )

    block_starts = F.sequence(F.lit(2), F.size(items) + 1, F.lit(_BLOCK_SIZE))
    blocks = F.transform(block_starts, lambda start: F.slice(items, start, _BLOCK_SIZE))
    all_but_last = F.slice(blocks, 1, F.size(block_starts) - 1)
    initial_states = scan(
        all_but_last,
        init_fn(items[0]),
        lambda state, block: F.aggregate(block, state, step_fn),
    )
    return F.flatten(
        F.zip_with(
            blocks,
            initial_states,
            lambda block, state: scan(
                F.slice(block, 1, _BLOCK_SIZE - 1), state, step_fn
            ),
        )
    )


def forward_fill_dates(
    daily_rows: DataFrame, end_date: Column, source_date_col: str
) -> DataFrame:
    """Forward-fill each row to every `date` before the athlete's next row, up to and including `end_date`.

    The row's original date is kept in `source_date_col`. This fills date gaps and turns an as-of join
    into an equi-join on date.
    """
    valid_until = F.least(
        F.date_sub(F.lead("date").over(athlete_date_window()), 1), end_date
    )
    date_ranges = daily_rows.withColumn("_until", valid_until).withColumnRenamed(
        "date", source_date_col
    )
    return date_ranges.withColumn(
        "date", explode_date_range(source_date_col, "_until")
    ).drop("_until")
