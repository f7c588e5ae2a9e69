"""Streaming jobs for daily documents, where a correction can arrive before or long after the original."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import month_start
from pacelake.operators import documents, recovery
from pacelake.operators.wellness import DAILY_FEEDS, HEALTH, HYDRATION, SLEEP, DailyFeed
from pacelake.schemas import ATHLETE_KEY, DOCUMENT_DAY_KEY, DOCUMENT_VERSION_COLUMNS
from pacelake.session import run_concurrently
from pacelake.sources import ingest
from pacelake.sources.lake import Lake
from pacelake.sources.tables import KeyedTable
from pacelake.streaming.runner import StreamingJob

# The column of each daily table that is reported as `value` in the sync result.
KEY_METRICS = {SLEEP: "sleep_score", HEALTH: "steps", HYDRATION: "intake_ml"}


def daily_sync(daily_docs: DataFrame, lake: Lake) -> StreamingJob:
    """Upsert daily documents into the silver sleep, health and hydration tables. The result lists every stored row.

    The tables order versions by fetch time rather than arrival time, so the job is stateless and reads no table.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            lake.spark,
            *(partial(ingest.store_daily, lake, feed, batch_df) for feed in DAILY_FEEDS)
        )

    def read_feed(feed: DailyFeed) -> DataFrame:
        kind = F.lit(feed.kind).alias("kind")
        value = F.col(KEY_METRICS[feed]).cast("double").alias("value")
        return (
            lake.daily(feed)
            .read()
            .select("athlete_id", kind, "doc_date", "doc_id", "fetched_at", value)
        )

    return StreamingJob(
        daily_docs,
        upsert_batch,
        lambda: reduce(DataFrame.unionByName, map(read_feed, DAILY_FEEDS)),
        lake.stream_folder("daily_sync") / "checkpoint",
    )


def recovery_alerts(daily_docs: DataFrame, lake: Lake) -> StreamingJob:
    """Maintain one alert per athlete and day that requires rest, and retract alerts that no longer apply.

    Each day contributes to the baseline of the next eight days. For each athlete in a batch, the job therefore
    recomputes from their first date to eight days after their last, reading health data from eight days earlier.
    Month partitions outside that range are pruned.
    """
    job_dir = lake.stream_folder("recovery_alerts")
    health_table = KeyedTable(
        job_dir / "health",
        [*DOCUMENT_DAY_KEY, "month"],
        version=DOCUMENT_VERSION_COLUMNS,
        partition_by=["month"],
    )
    alerts_table = lake.live(
        "recovery_alerts",
        "athlete_id bigint, date date, hrv_delta_ms double, rhr_delta_bpm double, body_battery bigint, reasons string",
    )
    lookback_days = recovery.LOOKBACK_DAYS

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upserted_df = health_table.upsert(
            documents.latest_per_day(batch_df).withColumn(
                "month", month_start("doc_date")
            )
        )
        date_ranges = upserted_df.groupBy(ATHLETE_KEY).agg(
            F.min("doc_date").alias("first"),
            F.date_add(F.max("doc_date"), lookback_days).alias("last"),
        )
        lookback_start = F.date_sub("first", lookback_days)
        month_bounds = date_ranges.agg(
            F.trunc(F.min(lookback_start), "month"), F.max("last")
        ).first()
        pruned_df = (
            health_table.read()
            .where(F.col("month").between(*month_bounds))
            .join(date_ranges, ATHLETE_KEY)
        )
        history_df = pruned_df.where(
            F.col("doc_date").between(lookback_start, F.col("last"))
        )
        readiness_df = recovery.readiness_history(history_df, "first")
        alerts_table.upsert(
            readiness_df.where("date >= first").withColumn(
                "reasons", recovery.rest_reasons()
            )
        )
        for table in (health_table, alerts_table):
            table.compact()

    stream_df = HEALTH.flatten(daily_docs).select(
        *DOCUMENT_DAY_KEY, *recovery.VITALS, *DOCUMENT_VERSION_COLUMNS, "fault"
    )
    return StreamingJob(
        stream_df, process_batch, alerts_table.read, job_dir / "checkpoint"
    )
