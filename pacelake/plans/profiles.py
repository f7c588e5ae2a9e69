"""Jobs that update and validate data submitted by athletes and external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.operators import checkins, documents, profiles, shoes, validation
from pacelake.plans.feeds import Feeds
from pacelake.schemas import ATHLETE_KEY
from pacelake.session import cached, run_concurrently
from pacelake.sources.lake import Lake


def lthr_update(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored profiles with the device's latest threshold estimates, and return the old and new values."""
    feeds = Feeds(spark, source_dir, output_dir)
    lake = Lake(spark, output_dir)
    updated = profiles.update_thresholds(
        feeds.profiles, feeds.snapshots("lactate_threshold")
    )
    stored_updates = lake.gold("threshold_updates").replace(updated)
    lake.profiles.replace(stored_updates)
    return stored_updates.select("athlete_id", "old_lthr", "lthr", "changed")


def threshold_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the change history of the device's threshold estimate, with the effective date range of each value."""
    return profiles.threshold_history(
        Feeds(spark, source_dir).snapshots("lactate_threshold")
    )


def profile_edit_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each athlete's latest valid edit into the stored profiles, and return them formatted for the edit form."""
    feeds = Feeds(spark, source_dir, output_dir)
    lake = Lake(spark, output_dir)
    edits = feeds.raw("profile_edits")
    stored, _ = run_concurrently(
        spark,
        lambda: lake.profiles.replace(profiles.apply_edits(feeds.profiles, edits)),
        lambda: lake.set_aside(
            "profile_edits", edits.where(~profiles.is_valid_edit()), "edit_id"
        ),
    )
    return stored.join(
        profiles.latest_valid_edits(edits).select("athlete_id", "edit_id"),
        ATHLETE_KEY,
        "left",
    ).select(
        "athlete_id",
        "edit_id",
        "lthr",
        "target_race_date",
        "target_pace_min_per_km",
        F.size(shoes.non_null_shoes("shoes")).cast("long").alias("shoe_count"),
        shoes.format_shoe_list("shoes").alias("shoes_text"),
    )


def shoe_list_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the free-text shoe list of each profile edit into typed rows."""
    return shoes.explode_shoe_lines(Feeds(spark, source_dir).raw("profile_edits"))


def soreness_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each athlete's daily soreness by upserting their check-ins into their saved soreness map.

    The current maps and check-ins are persisted, so the source may hold either the full history or only new records.
    """
    feeds = Feeds(spark, source_dir)
    lake = Lake(spark, output_dir)
    run_concurrently(
        spark,
        lambda: lake.soreness_maps.upsert(
            documents.latest_per_athlete(feeds.snapshots("daily_inputs"))
        ),
        lambda: lake.checkins.upsert(checkins.in_force(feeds.checkins)),
    )
    for table in (lake.soreness_maps, lake.checkins):
        table.compact()
    with cached(
        checkins.explode_soreness_maps(
            documents.read(lake.soreness_maps.read(), "daily_inputs")
        )
    ) as entries:
        merged = checkins.upsert_soreness(
            entries.where(checkins.is_valid_entry()), lake.checkins.read()
        )
        stored, *_ = run_concurrently(
            spark,
            lambda: lake.silver("soreness").replace(merged),
            lambda: lake.set_aside(
                "soreness_entries",
                entries.where(~checkins.is_valid_entry()),
                "doc_id",
                "key",
            ),
            lambda: lake.set_aside(
                "soreness_checkins",
                feeds.checkins.where(~checkins.is_valid_soreness()),
                "checkin_id",
            ),
        )
    return stored


def _write_accepted_and_rejected(
    lake: Lake, name: str, validated: DataFrame
) -> DataFrame:
    """Write accepted and rejected records separately, in a single pass and commit, and read both back."""
    outcome = F.when(F.col("valid"), "accepted").otherwise("rejected")
    return lake.validated(name).replace(validated.withColumn("outcome", outcome))


def validate_checkins(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split check-ins into accepted and rejected, and flag the one that determines each day's soreness."""
    validated = checkins.validate(Feeds(spark, source_dir).checkins)
    return _write_accepted_and_rejected(
        Lake(spark, output_dir), "checkins", validated
    ).drop("saved_at", "outcome")


def validate_profiles(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill in default values, and split profiles into accepted (complete) and rejected (incomplete)."""
    validated = validation.check_profiles(Feeds(spark, source_dir).athletes)
    stored = _write_accepted_and_rejected(
        Lake(spark, output_dir), "profiles", validated
    )
    return stored.select(
        "athlete_id",
        "valid",
        "violations",
        "primary_goal",
        "shoe_count",
        "total_max_km",
    )


def validate_action_plans(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split model-generated daily plans into accepted (may be shown to athletes) and rejected (violate a rule)."""
    validated = validation.check_action_plans(
        Feeds(spark, source_dir).raw("action_plans")
    )
    stored = _write_accepted_and_rejected(
        Lake(spark, output_dir), "action_plans", validated
    )
    return stored.select(
        "plan_id", "athlete_id", "plan_date", "valid", "violations", "block_count"
    )
