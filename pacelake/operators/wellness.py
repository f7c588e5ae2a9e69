"""Flatten daily sleep, health and hydration documents into silver rows, and bundle health responses into documents."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import parse_date
from pacelake.functions.rules import first_matching_label
from pacelake.operators import documents
from pacelake.schemas import DOCUMENT_DAY_KEY, DOCUMENT_VERSION_COLUMNS

# Top-level fields of a health document that are fetched separately.
HEALTH_SECTIONS = ["summary", "body_battery", "hrv", "stress", "training_status"]


def _nested_columns(parent: str, **paths: str) -> list[Column]:
    return [F.col(f"{parent}.{path}").alias(name) for name, path in paths.items()]


def _sleep_columns() -> list[Column]:
    return _nested_columns(
        "doc.dailySleepDTO",
        date="calendarDate",
        sleep_time_seconds="sleepTimeSeconds",
        deep_sleep_seconds="deepSleepSeconds",
        light_sleep_seconds="lightSleepSeconds",
        rem_sleep_seconds="remSleepSeconds",
        awake_sleep_seconds="awakeSleepSeconds",
        sleep_score="sleepScores.overall.value",
        sleep_score_qualifier="sleepScores.overall.qualifierKey",
        avg_heart_rate="avgHeartRate",
        avg_respiration="averageRespirationValue",
        avg_spo2="averageSpO2Value",
        avg_stress="avgSleepStress",
        sleep_score_feedback="sleepScoreFeedback",
    )


def _health_columns() -> list[Column]:
    last_battery_reading = F.try_element_at(
        F.get("doc.body_battery", 0)["bodyBatteryValuesArray"], F.lit(-1)
    )
    return [
        *_nested_columns(
            "doc",
            date="date",
            resting_heart_rate="summary.restingHeartRate",
            avg_stress_level="summary.averageStressLevel",
            steps="summary.totalSteps",
            active_calories="summary.activeKilocalories",
            total_distance_meters="summary.totalDistanceMeters",
            hrv_weekly_avg="hrv.hrvSummary.weeklyAvg",
            hrv_last_night_avg="hrv.hrvSummary.lastNightAvg",
            hrv_status="hrv.hrvSummary.status",
        ),
        F.get(last_battery_reading, 1).alias("body_battery_end"),
        *_nested_columns(
            "doc.training_status",
            training_status_phrase="trainingStatusPhrase",
            vo2_max="mostRecentVO2Max.generic.vo2MaxPreciseValue",
        ),
    ]


def _hydration_columns() -> list[Column]:
    return _nested_columns(
        "doc",
        date="calendarDate",
        intake_ml="valueInML",
        goal_ml="goalInML",
        sweat_loss_ml="sweatLossInML",
        activity_intake_ml="activityIntakeInML",
        last_entry_local="lastEntryTimestampLocal",
    )


@dataclass(frozen=True)
class DailyFeed:
    """A daily document type and the silver table derived from it.

    A day is omitted from the table if its latest valid document fails the SQL predicate `shown_when`.
    """

    table: str
    kind: str
    columns: Callable[[], list[Column]]
    shown_when: str = "true"

    def flatten(self, daily_docs: DataFrame, *extra_columns: str) -> DataFrame:
        """Flatten every fetch of this kind, with its `fault` and `extra_columns`. Only invalid rows keep `payload`."""
        flattened = documents.read(daily_docs, self.kind).select(
            *DOCUMENT_DAY_KEY,
            *self.columns(),
            *DOCUMENT_VERSION_COLUMNS,
            "kind",
            "fault",
            *extra_columns,
            F.when(F.col("fault").isNotNull(), F.col("payload")).alias("payload"),
        )
        return flattened.withColumn("date", parse_date(F.col("date")))

    def in_force(self, fetches: DataFrame) -> DataFrame:
        """Return each day's latest valid flattened fetch and `first_fetched_at`, without applying `shown_when`."""
        valid_fetches = fetches.where("fault IS NULL").drop("kind", "fault", "payload")
        latest = F.max_by(
            F.struct(*valid_fetches.drop(*DOCUMENT_DAY_KEY).columns),
            F.struct(*DOCUMENT_VERSION_COLUMNS),
        ).alias("last")
        by_day = valid_fetches.groupBy(DOCUMENT_DAY_KEY).agg(
            latest, F.min("fetched_at").alias("first_fetched_at")
        )
        return by_day.select(*DOCUMENT_DAY_KEY, "last.*", "first_fetched_at")

    def silver(self, daily_docs: DataFrame) -> DataFrame:
        """Build the silver table, with one row per athlete and `doc_date`."""
        latest_docs = documents.latest_per_day(self.flatten(daily_docs))
        return latest_docs.where(self.shown_when).drop(
            "kind", "payload", *DOCUMENT_VERSION_COLUMNS
        )


SLEEP = DailyFeed("sleep", "sleep_data", _sleep_columns)
HEALTH = DailyFeed("health", "health_telemetry", _health_columns)
HYDRATION = DailyFeed(
    "hydration", "hydration", _hydration_columns, shown_when="date IS NOT NULL"
)
DAILY_FEEDS = (SLEEP, HEALTH, HYDRATION)


def check_health_responses(responses: DataFrame) -> DataFrame:
    """Add `fault`, which is null if the section is known and the payload is a single valid JSON value of any type."""
    error_conditions = {
        "unknown_section": ~F.col("section").isin(HEALTH_SECTIONS)
    } | documents.payload_error_conditions()
    documents.allow_duplicate_keys(responses.sparkSession)
    return responses.withColumn("fault", first_matching_label(error_conditions))


def health_bundles(responses: DataFrame) -> DataFrame:
    """Pivot valid, deduplicated `responses` into the latest payload per section for each athlete and day.

    A bundle is `complete` when all five sections are present. `doc_id` increases with every additional response, so a
    corrected bundle supersedes the previous version even if `fetched_at` is unchanged.
    """
    version = F.struct("fetched_at", "response_id")
    bundles = responses.groupBy(DOCUMENT_DAY_KEY).agg(
        *(
            F.max_by("payload", F.when(F.col("section") == name, version)).alias(name)
            for name in HEALTH_SECTIONS
        ),
        F.max("fetched_at").alias("fetched_at"),
        (F.max("response_id") + F.count("*") - len(HEALTH_SECTIONS)).alias("doc_id"),
    )
    return bundles.withColumn("complete", F.concat(*HEALTH_SECTIONS).isNotNull())


def bundles_to_documents(bundles: DataFrame) -> DataFrame:
    """Convert complete bundles to raw health documents. Response payloads are embedded verbatim, not re-encoded."""
    template = (
        '{"date":"%s"'
        + "".join(f',"{section}":%s' for section in HEALTH_SECTIONS)
        + "}"
    )
    payload = F.format_string(
        template, F.col("doc_date").cast("string"), *HEALTH_SECTIONS
    )
    return bundles.where("complete").select(
        "doc_id",
        "athlete_id",
        F.lit(HEALTH.kind).alias("kind"),
        "doc_date",
        "fetched_at",
        payload.alias("payload"),
    )
