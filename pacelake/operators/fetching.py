"""Determine what the next incremental sync needs to fetch from the vendor."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import explode_date_range
from pacelake.functions.rules import first_matching_label
from pacelake.operators import activities, archives, zones
from pacelake.operators.wellness import HEALTH, HYDRATION, SLEEP
from pacelake.schemas import ATHLETE_KEY, RUN_KEY

# Lookback window per document kind: the number of days during which the vendor may still update a document.
REFRESH_DAYS = {SLEEP.kind: 1, HEALTH.kind: 1, HYDRATION.kind: 7}


def last_extracted_dates(
    athletes: DataFrame, daily_docs: DataFrame, as_of: date
) -> DataFrame:
    """Return each athlete's latest sleep document date up to `as_of`, defaulting to the day before `as_of`."""
    sleep_date = F.when(
        (F.col("kind") == SLEEP.kind) & (F.col("doc_date") <= as_of), F.col("doc_date")
    )
    athlete_docs = daily_docs.unionByName(
        athletes.select(ATHLETE_KEY), allowMissingColumns=True
    )
    yesterday = F.lit(as_of - timedelta(days=1))
    return athlete_docs.groupBy(ATHLETE_KEY).agg(
        F.coalesce(F.max(sleep_date), yesterday).alias("last_extracted")
    )


def find_pending_days(
    athletes: DataFrame, daily_docs: DataFrame, as_of: date
) -> DataFrame:
    """Return the daily documents that are `missing` since the last extraction, or recent enough to `refresh`."""
    refresh_windows = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(as_of - timedelta(days=days)).alias("refresh_from"),
        )
        for kind, days in REFRESH_DAYS.items()
    )
    candidates = (
        last_extracted_dates(athletes, daily_docs, as_of)
        .select("*", F.inline(F.array(*refresh_windows)))
        .withColumn(
            "date",
            explode_date_range(F.least("last_extracted", "refresh_from"), F.lit(as_of)),
        )
    )
    ingested = daily_docs.groupBy(
        "athlete_id", "kind", F.col("doc_date").alias("date")
    ).count()
    reason = first_matching_label(
        {
            "missing": F.col("count").isNull(),
            "refresh": F.col("date") >= F.col("refresh_from"),
        }
    )
    join_keys = ["athlete_id", "kind", "date"]
    labeled = candidates.join(ingested, join_keys, "left").select(
        *join_keys, reason.alias("reason"), "last_extracted"
    )
    return labeled.where("reason IS NOT NULL")


def find_pending_downloads(
    activity_list: DataFrame,
    samples: DataFrame,
    run_archives: DataFrame,
    zone_reports: DataFrame,
    strength_logs: DataFrame,
) -> DataFrame:
    """Return one row per activity in `activity_list` and `item` that has not been ingested yet."""
    recordings = samples.select(RUN_KEY).unionByName(
        archives.filter_run_archives(run_archives).select(RUN_KEY)
    )
    ingested = (
        recordings.withColumn("item", F.lit("run_archive"))
        .union(
            zones.filter_non_empty_reports(zone_reports).select(
                *RUN_KEY, F.lit("hr_zones")
            )
        )
        .union(strength_logs.select(*RUN_KEY, F.lit("strength_sets")))
        .distinct()
    )
    is_run = F.col("type_key") == activities.RUNNING
    items = F.when(is_run, F.lit(["run_archive", "hr_zones"])).otherwise(
        F.lit(["strength_sets"])
    )
    return activity_list.select(*RUN_KEY, F.explode(items).alias("item"), "date").join(
        ingested, [*RUN_KEY, "item"], "left_anti"
    )
