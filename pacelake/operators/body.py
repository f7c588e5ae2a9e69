"""Body weight and hydration transforms."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.dates import in_trailing_days, parse_date
from pacelake.functions.rounding import round_half_even, round_half_up
from pacelake.functions.rules import is_true, label_by_threshold
from pacelake.operators import documents
from pacelake.operators.ranking import last_per_key
from pacelake.operators.series import is_latest

TREND_DAYS = 30

# Minimum percentage of the daily water goal for each status. Anything lower is red.
HYDRATION_STATUS = {"green": 80, "orange": 50}


def _grams_to_kg(grams_col: str) -> Column:
    return round_half_even(F.nullifzero(grams_col) / 1000, 2)


def _explode_weigh_ins(snapshots: DataFrame) -> DataFrame:
    return documents.explode_with_position(
        snapshots, "doc.dailyWeightSummaries", "entry_no", "entry"
    ).select(
        "athlete_id",
        "entry_no",
        parse_date(F.col("entry.summaryDate")).alias("date"),
        _grams_to_kg("entry.latestWeight.weight").alias("weight_kg"),
        F.col("entry.latestWeight.bmi").alias("bmi"),
        F.col("entry.latestWeight.bodyFat").alias("body_fat_pct"),
        _grams_to_kg("entry.latestWeight.muscleMass").alias("muscle_mass_kg"),
        F.col("entry.latestWeight.sourceType").alias("source_type"),
        F.col("doc_date").alias("snapshot_date"),
    )


def silver_weight(weight_fetches: DataFrame) -> DataFrame:
    """Explode each athlete's latest weight snapshot into entries, so rows per athlete are bounded by one document."""
    return _explode_weigh_ins(documents.latest_per_athlete(weight_fetches)).drop(
        "snapshot_date"
    )


def weight_history(weight_fetches: DataFrame) -> DataFrame:
    """Merge overlapping snapshots, keeping per athlete and date the last entry of the latest snapshot that has it."""
    weigh_ins = _explode_weigh_ins(documents.latest_per_day(weight_fetches)).where(
        "date IS NOT NULL"
    )
    deduplicated = last_per_key(
        weigh_ins, ["athlete_id", "snapshot_date", "date"], ["entry_no"]
    )
    latest = F.max_by(
        F.struct("snapshot_date", "weight_kg", "source_type"), "snapshot_date"
    )
    daily = deduplicated.groupBy("athlete_id", "date").agg(
        latest.alias("newest"), F.count("*").alias("snapshots")
    )
    return daily.select("athlete_id", "date", "newest.*", "snapshots")


def recent_weights(weight: DataFrame, as_of: date, days: int = TREND_DAYS) -> DataFrame:
    """Return the silver rows in the trailing window that have a non-null weight."""
    return weight.where(
        F.col("weight_kg").isNotNull() & in_trailing_days(F.col("date"), as_of, days)
    )


def weight_snapshot(
    weight: DataFrame, as_of: date, days: int = TREND_DAYS
) -> DataFrame:
    """Return each athlete's latest weight, its change over the trailing window, and the `entries` sorted by date."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("date", "entry_no", "weight_kg"))
    )
    per_athlete = (
        recent_weights(weight, as_of, days)
        .groupBy("athlete_id")
        .agg(sorted_entries.alias("entries"))
    )
    first = F.element_at("entries", 1)
    last = F.element_at("entries", -1)
    count = F.size("entries")
    return per_athlete.select(
        "athlete_id",
        count.cast("long").alias("entry_count"),
        first["date"].alias("first_date"),
        last["date"].alias("latest_date"),
        last["weight_kg"].alias("latest_kg"),
        F.when(count > 1, F.round(last["weight_kg"] - first["weight_kg"], 2)).alias(
            "delta_kg_over_period"
        ),
        F.transform("entries", lambda entry: entry.dropFields("entry_no")).alias(
            "entries"
        ),
    )


def weight_trend(weight: DataFrame, as_of: date, days: int = TREND_DAYS) -> DataFrame:
    """Return recent weigh-ins with a least-squares fit per athlete, which is null with under two distinct dates."""
    athlete_window = Window.partitionBy("athlete_id")
    day_no = F.datediff("date", F.min("date").over(athlete_window)).cast("long")
    slope = F.regr_slope("weight_kg", "day_no").over(athlete_window)
    intercept = F.regr_intercept("weight_kg", "day_no").over(athlete_window)
    return (
        recent_weights(weight, as_of, days)
        .select("athlete_id", "entry_no", "date", "weight_kg", day_no.alias("day_no"))
        .withColumns(
            {
                "slope_kg_per_day": F.round(slope, 9),
                "fitted_kg": intercept + slope * F.col("day_no"),
            }
        )
    )


def hydration_trend(
    hydration: DataFrame, as_of: date, days: int = TREND_DAYS
) -> DataFrame:
    """Compare water intake with the daily goal for each logged day in the trailing window."""
    logged = hydration.where(
        F.col("intake_ml").isNotNull()
        & in_trailing_days(F.col("doc_date"), as_of, days)
    )
    metrics = logged.select(
        "athlete_id",
        F.col("doc_date").alias("date"),
        round_half_up(F.col("intake_ml")).alias("intake_ml"),
        round_half_up(F.col("goal_ml")).alias("goal_ml"),
        "sweat_loss_ml",
        is_true(F.col("sweat_loss_ml") > 0).alias("is_sweat_day"),
        round_half_up(F.try_divide(100 * F.col("intake_ml"), "goal_ml"), 1).alias(
            "pct_of_goal"
        ),
    )
    status = label_by_threshold(F.col("pct_of_goal"), HYDRATION_STATUS, "red")
    return metrics.withColumns({"status": status, "is_latest": is_latest("date")})
