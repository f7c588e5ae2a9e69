"""Strength training transforms: sessions, sets and per-exercise progression."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import in_trailing_days, parse_timestamp
from pacelake.functions.rounding import round_half_even, coalesce_zero
from pacelake.functions.rules import is_true
from pacelake.functions.zones import SHARE_COLUMNS, ZONES
from pacelake.operators import activities
from pacelake.operators.documents import explode_with_position
from pacelake.operators.ranking import first_per_key, with_distributed_row_number
from pacelake.schemas import ATHLETE_KEY, RUN_KEY

SNAPSHOT_DAYS = 14
EXERCISE_KEYS = ["exercise_category", "exercise_name"]


def silver_sessions(activity_list: DataFrame) -> DataFrame:
    """Return deduplicated strength sessions with minutes and zone shares. Shares are null without zone times."""
    zone_seconds = [coalesce_zero(f"hr_time_in_zone_{zone}") for zone in ZONES]
    total_seconds = sum(zone_seconds)
    shares = [
        round_half_even(F.try_divide(100 * seconds, total_seconds), 1)
        for seconds in zone_seconds
    ]
    return activities.select(activity_list, [activities.STRENGTH]).select(
        *RUN_KEY,
        "date",
        F.col("activity_name").alias("name"),
        round_half_even(coalesce_zero("duration") / 60, 1).alias("duration_min"),
        round_half_even(coalesce_zero("moving_duration") / 60, 1).alias("active_min"),
        "calories",
        F.col("average_hr").alias("avg_hr"),
        "max_hr",
        "total_sets",
        "active_sets",
        "total_reps",
        F.col("activity_training_load").alias("training_load"),
        F.col("difference_body_battery").alias("body_battery_drain"),
        F.col("aerobic_training_effect").alias("aerobic_te"),
        F.col("anaerobic_training_effect").alias("anaerobic_te"),
        "training_effect_label",
        *(share.alias(name) for name, share in zip(SHARE_COLUMNS, shares)),
    )


def first_logs(strength_logs: DataFrame) -> DataFrame:
    """Deduplicate logs, keeping the earliest fetch for each session."""
    return first_per_key(strength_logs, RUN_KEY, ["fetched_at", "log_id"])


def silver_sets(strength_logs: DataFrame) -> DataFrame:
    """Explode each session's first log into one row per active set and distinct exercise, repeating the set's metrics."""
    active_sets = explode_with_position(
        first_logs(strength_logs), "exercise_sets", "set_no", "set"
    ).where("set.set_type = 'ACTIVE'")
    return explode_with_position(
        active_sets,
        F.array_distinct(F.array_compact("set.exercises")),
        "exercise_no",
        "exercise",
    ).select(
        *RUN_KEY,
        "set_no",
        "exercise_no",
        F.col("activity_date").alias("date"),
        parse_timestamp(F.col("set.start_time")).alias("set_start_time"),
        F.col("exercise.category").alias("exercise_category"),
        F.col("exercise.name").alias("exercise_name"),
        F.col("set.repetition_count").alias("reps"),
        F.col("set.weight").alias("weight_kg"),
        F.col("set.duration").alias("duration_sec"),
    )


def _collect_exercises(sets: DataFrame) -> DataFrame:
    """Collect each session's exercises by descending set count. Each array comes from one log, which bounds its size."""
    by_exercise = sets.where("exercise_category IS NOT NULL").groupBy(
        *RUN_KEY, *EXERCISE_KEYS
    )
    exercise = F.struct(
        (-F.count("*")).alias("order"),
        F.col("exercise_category").alias("category"),
        F.col("exercise_name").alias("name"),
        F.count("*").alias("sets"),
        F.nullifzero(F.sum("reps")).alias("total_reps"),
        F.max("weight_kg").alias("max_weight_kg"),
    )
    sorted_exercises = F.transform(
        F.sort_array(F.collect_list("exercise")), lambda item: item.dropFields("order")
    )
    return (
        by_exercise.agg(exercise.alias("exercise"))
        .groupBy(RUN_KEY)
        .agg(sorted_exercises.alias("exercises"))
    )


def recent_sessions(
    sessions: DataFrame, sets: DataFrame, as_of: date, days: int = SNAPSHOT_DAYS
) -> DataFrame:
    """Return one row per session in the trailing `days`, with a `recency` rank and a possibly empty `exercises` array."""
    is_recent = in_trailing_days(F.col("date"), as_of, days)
    ranked = with_distributed_row_number(
        sessions.where(is_recent),
        ATHLETE_KEY,
        -F.unix_date("date"),
        ["activity_id"],
        "recency",
    )
    return ranked.join(
        _collect_exercises(sets.where(is_recent)), RUN_KEY, "left"
    ).select(
        *RUN_KEY,
        "recency",
        "date",
        "name",
        "duration_min",
        "active_min",
        "calories",
        "avg_hr",
        "max_hr",
        "total_sets",
        "total_reps",
        "training_load",
        "body_battery_drain",
        "aerobic_te",
        "training_effect_label",
        F.coalesce("exercises", F.array()).alias("exercises"),
    )


def explode_exercises(sessions: DataFrame) -> DataFrame:
    """Explode `recent_sessions` into one row per exercise. A session without any gets one row with `exercise_no` 0."""
    session_columns = [
        name for name in sessions.columns if name not in (*RUN_KEY, "exercises")
    ]
    return sessions.select(
        "*", F.posexplode_outer("exercises").alias("index", "exercise")
    ).select(
        *RUN_KEY,
        coalesce_zero(F.col("index").cast("long") + 1).alias("exercise_no"),
        *session_columns,
        F.col("exercise.category").alias("exercise_category"),
        F.col("exercise.name").alias("exercise_name"),
        F.col("exercise.sets").alias("exercise_sets"),
        F.col("exercise.total_reps").alias("exercise_reps"),
        "exercise.max_weight_kg",
    )


def exercise_progression(sets: DataFrame) -> DataFrame:
    """Compute volume and maximum weight per session and exercise, flagging weights above the athlete's previous best."""
    exercise_totals = (
        sets.where("exercise_category IS NOT NULL")
        .fillna({"exercise_name": ""})
        .groupBy(*RUN_KEY, *EXERCISE_KEYS, "date")
        .agg(
            F.count("*").alias("sets"),
            coalesce_zero(F.sum(F.col("reps") * F.col("weight_kg"))).alias("volume_kg"),
            F.max("weight_kg").alias("max_weight_kg"),
        )
    )
    history = with_distributed_row_number(
        exercise_totals,
        ["athlete_id", *EXERCISE_KEYS],
        F.unix_date("date"),
        ["activity_id"],
        "session_no",
        greatest_before={"previous_best_kg": "max_weight_kg"},
    )
    return history.select(
        *RUN_KEY,
        *EXERCISE_KEYS,
        "date",
        "session_no",
        "sets",
        "volume_kg",
        "max_weight_kg",
        "previous_best_kg",
        is_true(F.col("max_weight_kg") > F.col("previous_best_kg")).alias("is_record"),
    )
