"""Filter and deduplicate the vendor's activity list, which repeats each activity on every later sync."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import leading_date
from pacelake.functions.rules import concat_matching_labels
from pacelake.operators.ranking import first_per_key
from pacelake.schemas import RUN_KEY

RUNNING = "running"
STRENGTH = "strength_training"
TRAINING_TYPES = (RUNNING, STRENGTH)


def _filter_by_type(entries: DataFrame, types: Sequence[str]) -> DataFrame:
    return entries.where(F.col("type_key").isin(*types)).withColumn(
        "date", leading_date("start_time_local")
    )


def select(
    entries: DataFrame,
    types: Sequence[str] = TRAINING_TYPES,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Filter entries by type and inclusive local start `date` range, keeping the first fetched entry per activity."""
    valid_entries = _filter_by_type(entries, types).dropna(
        subset=["activity_id", "date"]
    )
    if since is not None:
        valid_entries = valid_entries.where(F.col("date") >= since)
    if until is not None:
        valid_entries = valid_entries.where(F.col("date") <= until)
    return first_per_key(valid_entries, RUN_KEY, ["fetched_at", "entry_id"])


def unusable(entries: DataFrame, types: Sequence[str] = TRAINING_TYPES) -> DataFrame:
    """Return entries of the given types that lack an activity id or a start date, with the reason in `fault`."""
    fault = concat_matching_labels(
        {
            "no_activity_id": F.col("activity_id").isNull(),
            "no_start_date": F.col("date").isNull(),
        }
    )
    return (
        _filter_by_type(entries, types)
        .withColumn("fault", fault)
        .where("fault != ''")
        .drop("date")
    )
