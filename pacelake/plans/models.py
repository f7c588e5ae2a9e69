"""Model training jobs. Jobs that make multiple passes over their features materialize them first."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.models import fitness_fatigue, race_time, run_types, soreness
from pacelake.operators import efficiency, planning
from pacelake.plans import DEFAULT_AS_OF
from pacelake.plans.feeds import Feeds
from pacelake.schemas import ATHLETE_KEY
from pacelake.sources.lake import Lake


def heart_rate_speed_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a linear regression of heart rate on speed per athlete, and estimate their speed at threshold."""
    feeds = Feeds(spark, source_dir)
    return efficiency.fit_heart_rate_on_speed(feeds.samples, feeds.athletes)


def fitness_fatigue_fit(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit each athlete's fitness and fatigue time constants from their daily load and running efficiency."""
    feeds = Feeds(spark, source_dir)
    return fitness_fatigue.fit(
        fitness_fatigue.aggregate_training_days(feeds.samples, feeds.athletes, as_of)
    )


def run_type_clusters(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster runs into four session types, and save the centroids and feature scaling for assigning new runs."""
    lake = Lake(spark, output_dir)
    features = lake.gold("features/run_types").replace(
        run_types.features(Feeds(spark, source_dir).samples)
    )
    model = run_types.fit(features)
    model.save(lake.model("run_types"))
    return model.assign(features)


def soreness_risk_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    score_from: date = DEFAULT_AS_OF.replace(day=1),
) -> DataFrame:
    """Train the soreness model on days before `score_from`, and score the remaining days with the saved model."""
    feeds = Feeds(spark, source_dir)
    lake = Lake(spark, output_dir)
    daily_features = soreness.build_daily_features(
        feeds.checkins, feeds.run_totals, feeds.silver("health")
    )
    features = lake.gold("features/soreness").replace(daily_features)
    in_scoring_period = F.col("entry_date") >= score_from
    model_store = lake.model("soreness_risk")
    soreness.fit(features.where(~in_scoring_period)).save(model_store)
    scored = soreness.SorenessRiskModel.load(model_store).score(
        features.where(in_scoring_period)
    )
    return scored.select("athlete_id", "entry_date", "sore", "risk")


def race_time_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each runner's half marathon time from other athletes' device predictions, and save the model."""
    feeds = Feeds(spark, source_dir)
    lake = Lake(spark, output_dir)
    labels = planning.predicted_half_marathon(feeds.predictions).toDF(
        "athlete_id", "label_seconds"
    )
    labelled = race_time.features(feeds.samples, feeds.athletes).join(
        labels, ATHLETE_KEY, "left"
    )
    features = lake.gold("features/race_time").replace(labelled)
    model = race_time.fit(features)
    model.save(lake.model("race_time"))
    return model.score(features).select(
        "athlete_id", "label_seconds", "estimated_seconds"
    )
