"""Athlete profile updates from watch threshold estimates and profile form edits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.rounding import round_half_even
from pacelake.functions.rules import is_true
from pacelake.operators import documents, shoes
from pacelake.operators.joins import join_dimension, with_lthr
from pacelake.operators.ranking import last_per_key
from pacelake.schemas import ATHLETE_KEY, DOCUMENT_DAY_KEY, DOCUMENT_VERSION_COLUMNS

# Fastest and slowest target pace accepted by the profile form, in minutes per kilometre.
PACE_RANGE = (3, 10)

ESTIMATE_ORDER = ["doc_date", *DOCUMENT_VERSION_COLUMNS]


def merge_profiles(
    stored_profiles: DataFrame, incoming_profiles: DataFrame
) -> DataFrame:
    """Merge stored and incoming profiles into one row per athlete, saving the incoming record as `delivered`.

    A field keeps its stored value until its incoming value changes, so neither source masks the other's updates.
    """
    fields = incoming_profiles.drop("athlete_id").columns
    joined = stored_profiles.join(
        incoming_profiles.select("athlete_id", F.struct("*").alias("now")),
        ATHLETE_KEY,
        "full",
    )
    is_unchanged = {
        name: F.expr(f"now IS NULL OR now.{name} <=> delivered.{name}")
        for name in fields
    }
    return joined.select(
        "athlete_id",
        *(
            F.when(is_unchanged[name], F.col(name))
            .otherwise(F.col(f"now.{name}"))
            .alias(name)
            for name in fields
        ),
        F.coalesce("now", "delivered").alias("delivered"),
    )


def update_thresholds(athletes: DataFrame, threshold_fetches: DataFrame) -> DataFrame:
    """Update `lthr` from each athlete's latest estimate, if it is valid, and add `old_lthr` and `changed`.

    Inserts a profile for any athlete who has an estimate but no profile.
    """
    estimates = (
        documents.latest_per_athlete(threshold_fetches)
        .select("athlete_id", _lthr_estimate())
        .dropna()
    )
    updated = upsert_estimates(
        athletes.withColumn("old_lthr", F.col("lthr")), estimates
    )
    return updated.withColumn("changed", ~F.col("lthr").eqNullSafe(F.col("old_lthr")))


def latest_valid_estimates(threshold_fetches: DataFrame) -> DataFrame:
    """Return each athlete's latest valid `estimate` and its `ESTIMATE_ORDER` columns, skipping invalid estimates."""
    return last_per_key(
        _valid_estimates(threshold_fetches), ATHLETE_KEY, ESTIMATE_ORDER
    )


def threshold_history(threshold_fetches: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of `lthr`, with inclusive `valid_from` and `valid_to` dates and `old_lthr`.

    Uses the last valid fetch per date and collapses consecutive equal values. The current record has a null
    `valid_to` and matches `latest_valid_estimates`. The window functions process one row per athlete and date.
    """
    daily_estimates = last_per_key(
        _valid_estimates(threshold_fetches), DOCUMENT_DAY_KEY, DOCUMENT_VERSION_COLUMNS
    )
    date_window = Window.partitionBy(ATHLETE_KEY).orderBy("doc_date")
    changes = daily_estimates.withColumn(
        "old_lthr", F.lag("estimate").over(date_window)
    ).where("NOT estimate <=> old_lthr")
    return changes.select(
        "athlete_id",
        F.col("doc_date").alias("valid_from"),
        F.date_sub(F.lead("doc_date").over(date_window), 1).alias("valid_to"),
        F.col("estimate").alias("lthr"),
        "old_lthr",
    )


def with_point_in_time_thresholds(
    df: DataFrame, history: DataFrame, athletes: DataFrame
) -> DataFrame:
    """Add `lthr` as of each row's `date`, plus `newest_lthr`, from a `threshold_history`.

    Falls back to the profile value before the first estimate. Joins one history array per athlete to avoid fan-out.
    """
    changes = F.sort_array(F.collect_list(F.struct("valid_from", "lthr"))).alias(
        "changes"
    )
    joined = join_dimension(
        with_lthr(df, athletes), history.groupBy(ATHLETE_KEY).agg(changes), ATHLETE_KEY
    )
    changes_to_date = F.filter(
        "changes", lambda change: change["valid_from"] <= F.col("date")
    )
    as_of_lthr, latest_lthr = (
        F.coalesce(F.try_element_at(versions, F.lit(-1))["lthr"], "lthr")
        for versions in (changes_to_date, "changes")
    )
    return joined.withColumns({"lthr": as_of_lthr, "newest_lthr": latest_lthr}).drop(
        "changes"
    )


def upsert_estimates(athletes: DataFrame, estimates: DataFrame) -> DataFrame:
    """Upsert each `estimate` into the profiles as `lthr`, inserting a row for athletes without a profile."""
    joined = athletes.join(
        estimates.select("athlete_id", "estimate"), ATHLETE_KEY, "full"
    )
    return joined.withColumn("lthr", F.coalesce("estimate", "lthr")).drop("estimate")


def _valid_estimates(threshold_fetches: DataFrame) -> DataFrame:
    return threshold_fetches.select(
        "athlete_id", _lthr_estimate(), *ESTIMATE_ORDER
    ).where("estimate IS NOT NULL")


def _lthr_estimate() -> Column:
    return (
        F.nullifzero("doc.speed_and_heart_rate.heartRate")
        .try_cast("long")
        .alias("estimate")
    )


def is_valid_edit() -> Column:
    """Return whether a profile edit's target pace is within `PACE_RANGE`."""
    return is_true(F.col("target_pace_min_per_km").between(*PACE_RANGE))


def latest_valid_edits(profile_edits: DataFrame) -> DataFrame:
    """Return the latest valid profile edit for each athlete."""
    return last_per_key(
        profile_edits.where(is_valid_edit()), ATHLETE_KEY, ["saved_at", "edit_id"]
    )


def apply_edits(athletes: DataFrame, profile_edits: DataFrame) -> DataFrame:
    """Update each profile's race date, target pace and shoes from the athlete's latest valid edit.

    Null or empty values also overwrite these fields. All other fields, including the synced `lthr`, are preserved.
    """
    updates = {
        "target_race_date": F.col("target_race_date"),
        "target_pace_min_per_km": round_half_even(F.col("target_pace_min_per_km"), 3),
        "shoes": F.filter(shoes.parse_shoe_list("shoes_text"), shoes.is_complete),
    }
    edit_struct = F.struct(*(value.alias(name) for name, value in updates.items()))
    latest_edits = latest_valid_edits(profile_edits).select(
        "athlete_id", edit_struct.alias("form")
    )
    has_edit = F.col("form").isNotNull()
    merged_cols = {
        name: F.when(has_edit, F.col(f"form.{name}")).otherwise(F.col(name))
        for name in updates
    }
    return (
        athletes.join(latest_edits, ATHLETE_KEY, "full")
        .withColumns(merged_cols)
        .drop("form")
    )
