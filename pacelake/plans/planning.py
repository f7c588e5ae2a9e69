"""Reports on training plans, races, shoes and strength training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pacelake.operators import planning, shoes, strength
from pacelake.plans import DEFAULT_AS_OF
from pacelake.plans.feeds import Feeds
from pacelake.plans.reports import Reports


def active_training_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each athlete's active plan: the most recently created one that is scheduled."""
    return planning.active_plan(Feeds(spark, source_dir).snapshots("plan_list"))


def plan_workouts(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the workouts in each athlete's latest plan, flagging those due on `as_of` or the next day."""
    return Reports(Feeds(spark, source_dir), as_of).workouts()


def plan_adherence(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the recorded runs on each past day with the plan version in effect for that day."""
    feeds = Feeds(spark, source_dir)
    return planning.daily_adherence(
        feeds.snapshots("training_plan"), feeds.run_totals, as_of
    )


def fuelling_flags(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag upcoming workouts that need carbohydrates, and athletes whose load makes recovery nutrition a priority."""
    reports = Reports(Feeds(spark, source_dir), as_of)
    return planning.fuelling_flags(reports.workouts(), reports.training_load(), as_of)


def race_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each athlete's latest predicted times for four race distances."""
    return Feeds(spark, source_dir).predictions


def race_goal_status(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each athlete's race countdown, and their predicted half marathon time compared with their target."""
    feeds = Feeds(spark, source_dir)
    return planning.race_goals(feeds.athletes, feeds.predictions, as_of)


def shoe_wear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each shoe's total kilometres, the share of its lifespan used, and whether it needs replacing."""
    feeds = Feeds(spark, source_dir)
    return shoes.compute_wear(feeds.athletes, feeds.day_sums)


def distance_since(
    spark: SparkSession,
    source_dir: str,
    since: date = DEFAULT_AS_OF.replace(month=1, day=1),
) -> DataFrame:
    """Return each athlete's kilometres from `since` on (year to date by default), or 0 if they have no runs."""
    feeds = Feeds(spark, source_dir)
    return shoes.distance_since(feeds.day_sums, feeds.athletes, since)


def strength_snapshot(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = strength.SNAPSHOT_DAYS,
) -> DataFrame:
    """Return the strength sessions in the trailing `days`, with sets, repetitions and top weight per exercise."""
    return strength.explode_exercises(
        Reports(Feeds(spark, source_dir), as_of).strength_sessions(days)
    )


def strength_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return volume, top weight and personal bests per athlete, exercise and session."""
    return strength.exercise_progression(
        Feeds(spark, source_dir).silver("strength_sets")
    )
