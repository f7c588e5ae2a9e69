"""Training plans, race predictions and race goals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import leading_date, parse_date
from pacelake.functions.formats import clock_text, gap_text, format_minutes_seconds
from pacelake.functions.rounding import round_half_even, coalesce_zero
from pacelake.functions.rules import first_matching_label, is_true
from pacelake.operators import documents
from pacelake.operators.load import HIGH_RISK_RATIO
from pacelake.operators.ranking import last_per_key
from pacelake.operators.runs import daily_running_totals
from pacelake.schemas import ATHLETE_KEY

RACE_METRES = {
    "5k": 5000.0,
    "10k": 10000.0,
    "half_marathon": 21097.5,
    "marathon": 42195.0,
}

# Maps each race distance to its predicted-time field in a race_predictions document.
PREDICTION_FIELDS = {
    "5k": "time5K",
    "10k": "time10K",
    "half_marathon": "timeHalfMarathon",
    "marathon": "timeMarathon",
}

# Workouts longer than this require carbohydrate intake during the session.
MAX_UNFUELLED_MINUTES = 60


def active_plan(plan_list_fetches: DataFrame) -> DataFrame:
    """Return each athlete's most recently created scheduled plan. Ties go to the first plan in the list."""
    scheduled_plans = F.filter(
        "doc.trainingPlanList",
        lambda plan: plan["trainingStatus"]["statusKey"] == "Scheduled",
    )
    candidates = (
        documents.latest_per_athlete(plan_list_fetches)
        .withColumn("plans", scheduled_plans)
        .where(F.size("plans") > 0)
    )
    create_dates = F.transform(
        "plans", lambda plan: F.coalesce(plan["createDate"], F.lit(""))
    )
    latest_plan = F.element_at(
        "plans", F.array_position(create_dates, F.array_max(create_dates)).cast("int")
    )
    return candidates.select(
        "athlete_id",
        latest_plan["trainingPlanId"].alias("training_plan_id"),
        latest_plan["createDate"].alias("create_date"),
        F.size("plans").cast("long").alias("scheduled_plans"),
    )


def _dated_tasks(plans: DataFrame) -> DataFrame:
    tasks = documents.explode_with_position(plans, "doc.taskList", "task_no", "task")
    return tasks.withColumns(
        {
            "date": F.coalesce(
                parse_date(F.col("task.calendarDate")),
                leading_date("task.taskWorkout.scheduledDate"),
            ),
            "workout": F.col("task.taskWorkout"),
            "is_rest": is_true(F.col("task.taskWorkout.restDay")),
            "seconds": coalesce_zero("task.taskWorkout.estimatedDurationInSecs"),
        }
    ).where("date IS NOT NULL")


def workouts(plan_fetches: DataFrame, as_of: date) -> DataFrame:
    """Return the dated non-rest tasks in each athlete's latest plan. Rows per athlete are bounded by one document."""
    return (
        _dated_tasks(documents.latest_per_athlete(plan_fetches))
        .where("NOT is_rest")
        .select(
            "athlete_id",
            "task_no",
            "date",
            F.col("workout.workoutName").alias("name"),
            F.col("workout.workoutDescription").alias("description"),
            round_half_even(F.col("seconds") / 60)
            .try_cast("long")
            .alias("duration_min"),
            F.col("workout.trainingEffectLabel").alias("type"),
            F.col("workout.sportType.sportTypeKey").alias("sport"),
            F.col("workout.adaptiveCoachingWorkoutStatus").alias("status"),
            F.col("workout.priorityType").alias("priority"),
            F.col("doc.name").alias("plan_name"),
            F.coalesce(F.substring("doc.endDate", 1, 10), F.lit("")).alias(
                "plan_end_date"
            ),
            F.col("date")
            .between(as_of, as_of + timedelta(days=1))
            .alias("today_or_tomorrow"),
        )
    )


def daily_adherence(
    plan_fetches: DataFrame, run_totals: DataFrame, as_of: date
) -> DataFrame:
    """Compare planned and actual runs for each planned day through `as_of`, using the latest plan for that day."""
    is_run = (F.col("workout.sportType.sportTypeKey") == "running") & ~F.col("is_rest")
    planned_totals = (
        _dated_tasks(documents.latest_per_day(plan_fetches))
        .where(F.col("date") <= as_of)
        .groupBy("athlete_id", "date", F.col("doc_date").alias("plan_date"))
        .agg(
            F.count_if(is_run).alias("planned_runs"),
            (coalesce_zero(F.sum(F.when(is_run, F.col("seconds")))) / 60).alias(
                "planned_min"
            ),
        )
    )
    day_key = ["athlete_id", "date"]
    has_planned_run = F.col("planned_runs") > 0
    has_actual_run = F.col("runs").isNotNull()
    return (
        last_per_key(planned_totals, day_key, ["plan_date"])
        .join(daily_running_totals(run_totals), day_key, "left")
        .select(
            *planned_totals.columns,
            coalesce_zero("runs").alias("actual_runs"),
            coalesce_zero("minutes").alias("actual_min"),
            first_matching_label(
                {
                    "done": has_planned_run & has_actual_run,
                    "missed": has_planned_run,
                    "extra": has_actual_run,
                },
                "rested",
            ).alias("outcome"),
        )
    )


def fuelling_flags(
    planned_workouts: DataFrame, load_snapshot: DataFrame, as_of: date
) -> DataFrame:
    """Flag upcoming `workouts` that need carbohydrates, and those where high load makes recovery food a priority."""
    return (
        planned_workouts.where(F.col("date") >= as_of)
        .join(load_snapshot, ATHLETE_KEY, "left")
        .select(
            "athlete_id",
            "task_no",
            "date",
            "name",
            "duration_min",
            (F.col("duration_min") > MAX_UNFUELLED_MINUTES).alias("needs_carbs"),
            "acr_ratio",
            is_true(F.col("acr_ratio") > HIGH_RISK_RATIO).alias("recovery_priority"),
        )
    )


def race_predictions(prediction_fetches: DataFrame) -> DataFrame:
    """Return each athlete's latest predicted time per race distance, in whole seconds and as a formatted string."""
    prediction_structs = (
        F.struct(
            F.lit(distance).alias("distance"),
            F.col(f"doc.{field}").try_cast("long").alias("seconds"),
        )
        for distance, field in PREDICTION_FIELDS.items()
    )
    return (
        documents.latest_per_athlete(prediction_fetches)
        .select(
            "athlete_id",
            parse_date(F.col("doc.calendarDate")).alias("as_of_date"),
            F.inline(F.array(*prediction_structs)),
        )
        .select(
            "athlete_id",
            "distance",
            "as_of_date",
            "seconds",
            clock_text(F.col("seconds")).alias("formatted"),
        )
    )


def predicted_half_marathon(predictions: DataFrame) -> DataFrame:
    """Return `predicted_seconds` for each athlete with a positive half-marathon time in `race_predictions`."""
    valid_predictions = predictions.where("distance = 'half_marathon' AND seconds > 0")
    return valid_predictions.select(
        "athlete_id", F.col("seconds").alias("predicted_seconds")
    )


def race_goals(athletes: DataFrame, predictions: DataFrame, as_of: date) -> DataFrame:
    """Return each athlete's days until race day and the gap between predicted and target half-marathon times."""
    target_pace = F.col("target_pace_min_per_km")
    seconds_per_km = F.when(target_pace > 0, target_pace * 60)
    target_seconds = round_half_even(
        seconds_per_km * RACE_METRES["half_marathon"] / 1000
    ).cast("long")
    gap_seconds = F.col("predicted_seconds") - target_seconds
    return athletes.join(
        predicted_half_marathon(predictions), ATHLETE_KEY, "left"
    ).select(
        "athlete_id",
        F.datediff("target_race_date", F.lit(as_of)).cast("long").alias("days_to_race"),
        F.concat(
            format_minutes_seconds(round_half_even(seconds_per_km).cast("long")),
            F.lit(" min/km"),
        ).alias("target_pace"),
        target_seconds.alias("target_seconds"),
        "predicted_seconds",
        gap_seconds.alias("gap_seconds"),
        gap_text(gap_seconds).alias("gap_text"),
    )
