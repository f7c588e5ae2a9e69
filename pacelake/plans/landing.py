"""Jobs that plan vendor fetches and land the fetched data. None of them calls the vendor API."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.operators import activities, fetching, wellness
from pacelake.operators.planning import PREDICTION_FIELDS
from pacelake.operators.series import is_latest
from pacelake.plans import DEFAULT_AS_OF
from pacelake.plans.feeds import Feeds
from pacelake.schemas import DOCUMENT_KEY, DOCUMENT_DAY_KEY
from pacelake.session import cached, run_concurrently
from pacelake.sources import ingest, raw_files
from pacelake.sources.lake import Lake


def sync_due_days(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the list of daily documents to fetch: those that are missing or that the vendor may still update."""
    feeds = Feeds(spark, source_dir)
    pending_days = fetching.find_pending_days(
        feeds.athletes, feeds.raw("daily_docs"), as_of
    )
    return Lake(spark, output_dir).gold("due_days").replace(pending_days)


def sync_due_activities(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    since: date | None = None,
) -> DataFrame:
    """Write the list of recordings, zone reports and set logs that are still missing for listed activities."""
    feeds = Feeds(spark, source_dir)
    lake = Lake(spark, output_dir)
    activity_list = feeds.raw("activity_list")
    pending_downloads = fetching.find_pending_downloads(
        activities.select(activity_list, since=since, until=as_of),
        feeds.samples,
        feeds.raw("run_archives"),
        feeds.raw("zone_reports"),
        feeds.raw("strength_logs"),
    )
    stored, _ = run_concurrently(
        spark,
        lambda: lake.gold("due_activities").replace(pending_downloads),
        lambda: lake.set_aside(
            "activity_list", activities.unusable(activity_list), "entry_id"
        ),
    )
    return stored


def land_documents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all fetched payloads into bronze, keeping the latest fetch, and return the stored documents."""
    feeds = Feeds(spark, source_dir)
    lake = Lake(spark, output_dir)
    ingest.upsert_bronze_documents(
        lake, feeds.raw("daily_docs").unionByName(feeds.raw("snapshot_docs"))
    )
    file_name = F.concat(
        "kind", F.lit("_"), F.col("doc_date").cast("string"), F.lit(".json")
    ).alias("file_name")
    version_counts = (
        lake.fetch_log.read().groupBy(DOCUMENT_KEY).agg(F.count("*").alias("versions"))
    )
    bronze_docs = lake.documents.read().select(
        *DOCUMENT_KEY, "doc_id", "fetched_at", file_name, "payload"
    )
    return bronze_docs.join(version_counts, DOCUMENT_KEY)


def land_health_bundles(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bundle each day's five health responses, and land the complete days as health documents.

    Responses are persisted, so a day's sections and their corrections may arrive in different calls. Only the days
    affected by a call are rebuilt. The silver jobs read the documents when the lake is their source folder.
    """
    lake = Lake(spark, output_dir)
    with cached(
        wellness.check_health_responses(
            Feeds(spark, source_dir).raw("health_responses")
        )
    ) as responses:
        run_concurrently(
            spark,
            lambda: lake.health_answers.append_missing(
                responses.where("fault IS NULL"), [*DOCUMENT_DAY_KEY, "response_id"]
            ),
            lambda: lake.set_aside(
                "health_responses", responses.where("fault IS NOT NULL"), "response_id"
            ),
        )
        affected = lake.health_answers.read().join(
            responses.select(DOCUMENT_DAY_KEY).distinct(), DOCUMENT_DAY_KEY, "left_semi"
        )
        bundles = lake.health_bundles.upsert(wellness.health_bundles(affected))
    ingest.upsert_bronze_documents(lake, wellness.bundles_to_documents(bundles))
    for table in (lake.health_answers, lake.health_bundles):
        table.compact()
    return lake.health_bundles.read().drop("doc_id")


def prediction_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the race times from each `athlete_id=<id>/race_predictions_<date>.json` file, and flag the latest."""
    kind = "race_predictions"
    return raw_files.read_validated(
        raw_files.read_binary_files(spark, raw_dir, f"{kind}_*.json"), kind
    ).select(
        *DOCUMENT_DAY_KEY,
        "file_name",
        *(
            F.col(f"doc.{field}").alias(f"time_{distance}")
            for distance, field in PREDICTION_FIELDS.items()
        ),
        is_latest("file_name").alias("is_latest"),
    )
