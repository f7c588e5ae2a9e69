"""Cross-domain summaries with one row per athlete: the daily report, dashboard headline metrics and coaching context."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.rules import label_by_threshold
from pacelake.operators import body, efficiency, load, recovery
from pacelake.operators.checkins import HIGH_SORENESS, MODERATE_SORENESS
from pacelake.operators.joins import join_on_athlete
from pacelake.operators.shoes import REPLACE_SOON
from pacelake.schemas import ATHLETE_KEY

# Minimum soreness score for each coaching recommendation.
SORENESS_ADVICE = {
    "high — cancel high-intensity sessions": HIGH_SORENESS,
    "moderate — monitor load": MODERATE_SORENESS,
}


def daily_report(
    athletes: DataFrame,
    run_totals: DataFrame,
    load_snapshot: DataFrame,
    readiness: DataFrame,
) -> DataFrame:
    """Return each athlete's LTHR, lifetime running totals, and key training load and readiness metrics."""
    lifetime_totals = run_totals.groupBy(ATHLETE_KEY).agg(
        F.count("*").alias("run_count"),
        F.sum("sample_count").alias("sample_count"),
        (F.sum("total_distance_meters") / 1000).alias("total_km"),
    )
    return join_on_athlete(
        athletes.select("athlete_id", "lthr"),
        lifetime_totals,
        load_snapshot.select(
            "athlete_id", "atl_fatigue", "ctl_fitness", "tsb_form", "injury_risk"
        ),
        readiness.select("athlete_id", "data_date", "hrv_delta_ms"),
    ).fillna(0, ["run_count", "sample_count", "total_km"])


def headline_metrics(
    panels: Mapping[str, DataFrame], checkins: DataFrame, as_of: date
) -> DataFrame:
    """Return the headline metrics of the dashboard panels for each athlete in the race panel."""
    race_panel = panels["race"]
    readiness = recovery.readiness_card(panels["health"], checkins, as_of)
    joined = join_on_athlete(
        race_panel.select(ATHLETE_KEY),
        readiness.select("athlete_id", "data_date", "hrv_ms", "hrv_delta", "soreness"),
        load.training_load_snapshot(panels["load"], as_of).select(
            "athlete_id", "tsb_form", "form_label"
        ),
        panels["intensity"]
        .where("is_latest")
        .select("athlete_id", "easy_pct", "balance_status"),
        efficiency.change(panels["efficiency"]).select(
            "athlete_id", "pace_delta_sec_km"
        ),
        panels["hydration"].where("is_latest").select("athlete_id", "pct_of_goal"),
        body.weight_snapshot(panels["weight"], as_of).select("athlete_id", "latest_kg"),
        race_panel.select("athlete_id", "days_to_race"),
        panels["runs"]
        .groupBy(ATHLETE_KEY)
        .agg(F.max("run_date").alias("last_run_date")),
        panels["shoes"]
        .groupBy(ATHLETE_KEY)
        .agg(F.count_if(F.col("color") == "red").alias("red_shoes")),
    )
    return joined.fillna({"red_shoes": 0})


def _nest_as_struct(df: DataFrame, name: str) -> DataFrame:
    return df.select("athlete_id", F.struct(*df.drop("athlete_id").columns).alias(name))


def _collect_as_array(df: DataFrame, name: str, order_by: list[str]) -> DataFrame:
    element = F.struct(*order_by, *df.drop("athlete_id", *order_by).columns)
    return df.groupBy(ATHLETE_KEY).agg(
        F.sort_array(F.collect_list(element)).alias(name)
    )


def coaching_context(
    athletes: DataFrame,
    as_of: date,
    *,
    readiness: DataFrame,
    soreness: DataFrame,
    shoe_wear: DataFrame,
    weight: DataFrame,
    workouts: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    """Build one nested record per athlete. Each collected array comes from a single profile or document."""
    joined = join_on_athlete(
        athletes.drop("shoes"),
        _nest_as_struct(readiness, "recovery"),
        soreness,
        _collect_as_array(shoe_wear, "shoes", ["shoe_no"]),
        _nest_as_struct(weight.drop("entries"), "weight"),
        _collect_as_array(
            workouts.where("today_or_tomorrow").drop("today_or_tomorrow"),
            "workouts",
            ["date", "task_no"],
        ),
        _collect_as_array(predictions, "predictions", ["distance"]),
    )
    advice = label_by_threshold(F.col("soreness"), SORENESS_ADVICE)
    profile = F.struct(
        "primary_goal",
        "target_race_date",
        F.datediff("target_race_date", F.lit(as_of)).cast("long").alias("days_to_race"),
        "target_pace_min_per_km",
        F.nullifzero("lthr").alias("lthr_bpm"),
        F.coalesce("shoes", F.array()).alias("shoes"),
    )
    predicted_times = F.transform(
        "predictions", lambda prediction: prediction.dropFields("distance")
    )
    return joined.select(
        "athlete_id",
        F.lit(as_of).alias("date"),
        "recovery",
        F.struct(
            F.col("soreness").alias("soreness_today"), advice.alias("soreness_flag")
        ).alias("checkin"),
        profile.alias("profile"),
        "weight",
        F.coalesce("workouts", F.array()).alias("workouts"),
        F.map_from_arrays("predictions.distance", predicted_times).alias(
            "race_predictions"
        ),
    )


def context_summary(context: DataFrame) -> DataFrame:
    """Flatten the key metrics of each `coaching_context` record into columns, and serialize the full record as JSON."""
    shoes_to_replace = F.filter(
        "profile.shoes", lambda shoe: shoe["status"] == REPLACE_SOON
    )
    predicted_seconds = F.try_element_at("race_predictions", F.lit("half_marathon"))[
        "seconds"
    ]
    return context.select(
        "athlete_id",
        "recovery.data_date",
        "recovery.data_freshness",
        "recovery.hrv_delta_ms",
        "recovery.rhr_delta_bpm",
        "recovery.body_battery",
        "checkin.soreness_today",
        "checkin.soreness_flag",
        "profile.lthr_bpm",
        "profile.days_to_race",
        F.size(shoes_to_replace).cast("long").alias("shoes_to_replace"),
        "weight.latest_kg",
        "weight.delta_kg_over_period",
        F.size("workouts").cast("long").alias("next_workouts"),
        F.when(predicted_seconds > 0, predicted_seconds).alias("predicted_seconds"),
        F.to_json(F.struct(*context.columns), {"ignoreNullFields": "false"}).alias(
            "context_json"
        ),
    )
