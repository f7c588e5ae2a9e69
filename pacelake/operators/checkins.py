"""Validate morning check-ins and maintain the soreness history derived from them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import parse_date
from pacelake.functions.rules import first_matching_label, is_true
from pacelake.operators.ranking import last_per_key

# Bounds of the soreness scale, and the thresholds for moderate and high soreness.
MIN_SORENESS = 1
MODERATE_SORENESS = 5
HIGH_SORENESS = 7
MAX_SORENESS = 10

SORENESS_FLAGS = {"high": HIGH_SORENESS, "moderate": MODERATE_SORENESS}


def is_valid_soreness() -> Column:
    """Return whether `soreness` is non-null and in range."""
    return is_true(F.col("soreness").between(MIN_SORENESS, MAX_SORENESS))


def in_force(checkins: DataFrame) -> DataFrame:
    """Return the latest saved check-in with a valid soreness for each athlete and day."""
    return last_per_key(
        checkins.where(is_valid_soreness()),
        ["athlete_id", "entry_date"],
        ["saved_at", "checkin_id"],
    )


def soreness_for_date(checkins: DataFrame, day: date) -> DataFrame:
    """Return the `soreness` of each athlete who reported one for `day`."""
    return in_force(checkins.where(F.col("entry_date") == day)).select(
        "athlete_id", "soreness"
    )


def validate(checkins: DataFrame) -> DataFrame:
    """Deduplicate and validate check-ins. All answers are optional, so only an out-of-range value is a violation."""
    deduplicated = checkins.groupBy(checkins.columns).agg(
        F.count("*").alias("deliveries")
    )
    is_valid = F.col("soreness").isNull() | is_valid_soreness()
    validated = deduplicated.withColumns(
        {"valid": is_valid, "violation": F.when(~is_valid, "soreness_out_of_range")}
    )
    latest_valid = in_force(checkins).select(
        "checkin_id", F.lit(True).alias("in_force")
    )
    return validated.join(latest_valid, "checkin_id", "left").fillna(
        {"in_force": False}
    )


def explode_soreness_maps(soreness_maps: DataFrame) -> DataFrame:
    """Explode date-to-soreness documents into one row per entry. `date` is null if `key` is not a valid date."""
    entries = soreness_maps.select("athlete_id", "doc_id", F.explode("doc"))
    return entries.select(
        "athlete_id",
        "doc_id",
        "key",
        parse_date(F.col("key")).alias("date"),
        "value.soreness",
    )


def is_valid_entry() -> Column:
    """Return whether a row from `explode_soreness_maps` has a valid date and soreness."""
    return F.col("date").isNotNull() & is_valid_soreness()


def upsert_soreness(stored: DataFrame, checkins: DataFrame) -> DataFrame:
    """Upsert check-ins into the `stored` soreness by athlete and date. Dates without a check-in are unchanged."""
    existing = stored.select(
        "athlete_id", "date", F.col("soreness").alias("previous_soreness")
    )
    updates = in_force(checkins).select(
        "athlete_id", F.col("entry_date").alias("date"), "soreness"
    )
    action_conditions = {
        "kept": F.col("soreness").isNull(),
        "inserted": F.col("previous_soreness").isNull(),
    }
    return existing.join(updates, ["athlete_id", "date"], "full").select(
        "athlete_id",
        "date",
        F.coalesce("soreness", "previous_soreness").alias("soreness"),
        "previous_soreness",
        first_matching_label(action_conditions, "updated").alias("action"),
    )
