"""Weekly totals from a watermarked tumbling window, without dropping late samples.

An open week is aggregated in streaming state and written without reading any table. Once the watermark passes it,
Spark evicts the state and ignores its samples. Every sample therefore also bypasses the window: a week with samples
in a batch but no window update is closed, and those samples are merged into its stored row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.dates import from_micros, to_micros, week_start
from pacelake.operators.joins import narrowed
from pacelake.operators.ranking import last_per_key
from pacelake.session import cached
from pacelake.sources.lake import Lake
from pacelake.streaming.runner import StreamingJob

_WEEK_KEY = ["athlete_id", "week_start"]
_MEAN_COLUMNS = {
    "avg_heart_rate": "heart_rate",
    "avg_speed_m_s": "enhanced_speed",
    "avg_power_w": "power",
}

# Weekly metric -> (aggregate function, per-sample input expression).
_AGGREGATIONS = {
    "sample_count": ("sum", "1L"),
    "first_ts": ("min", "ts"),
    "last_ts": ("max", "ts"),
    "max_heart_rate": ("max", "heart_rate"),
    **{f"{name}_sum": ("sum", signal) for name, signal in _MEAN_COLUMNS.items()},
    **{
        f"{name}_count": ("sum", f"bigint({signal} IS NOT NULL)")
        for name, signal in _MEAN_COLUMNS.items()
    },
}


def _build_merge_exprs() -> list[Column]:
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in _AGGREGATIONS.items()
    ]


def weekly_totals(
    samples: DataFrame, lake: Lake, watermark_delay: str = "14 days"
) -> StreamingJob:
    """Maintain sample count, time range, heart rate, speed and power per athlete and week (starting on Monday).

    A week stays in state until the latest sample is `watermark_delay` past its end. The delay affects the cost of
    processing late samples, never the result. Samples with a null timestamp are excluded.
    """
    sample_metrics = samples.where("ts IS NOT NULL").select(
        "athlete_id",
        week_start("ts").alias("week_start"),
        F.timestamp_micros(to_micros("ts")).alias("instant"),
        *(
            F.expr(input_expr).alias(name)
            for name, (_, input_expr) in _AGGREGATIONS.items()
        ),
    )
    # Windows are aligned to 1970-01-01, a Thursday, so offset them by 4 days to start on Monday.
    week_window = F.window("instant", "7 days", startTime="4 days")
    windowed_df = (
        sample_metrics.withWatermark("instant", watermark_delay)
        .groupBy("athlete_id", week_window)
        .agg(*_build_merge_exprs())
    )
    open_weeks = windowed_df.withColumn(
        "week_start", from_micros(F.unix_micros("window.start")).cast("date")
    )
    stream_df = open_weeks.select(
        *_WEEK_KEY, *_AGGREGATIONS, F.lit(True).alias("is_open")
    )
    stream_df = stream_df.union(
        sample_metrics.select(*_WEEK_KEY, *_AGGREGATIONS, F.lit(False))
    )
    table = lake.live(
        "weekly_totals",
        stream_df.drop("is_open").withColumn("batch_id", F.lit(0).cast("long")).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            last_per_key(
                batch_df.groupBy(*_WEEK_KEY, "is_open").agg(*_build_merge_exprs()),
                _WEEK_KEY,
                ["is_open"],
            )
        ) as weekly_df:
            week_count, closed_count = weekly_df.agg(
                F.count("*"), F.count_if(~F.col("is_open"))
            ).first()
            updates_df, late_df = weekly_df.where("is_open").drop(
                "is_open"
            ), weekly_df.where("NOT is_open").drop("is_open")
            if closed_count:
                stored_df = narrowed(table.read(), late_df.select(_WEEK_KEY)).join(
                    late_df, _WEEK_KEY, "left_semi"
                )
                grouped = stored_df.unionByName(
                    late_df, allowMissingColumns=True
                ).groupBy(_WEEK_KEY)
                # Keep replays idempotent: skip weeks whose stored row already has this batch ID.
                is_applied = F.max("batch_id").eqNullSafe(batch_id).alias("is_done")
                updates_df = updates_df.unionByName(
                    grouped.agg(*_build_merge_exprs(), is_applied)
                    .where("NOT is_done")
                    .drop("is_done")
                )
            if week_count:
                table.append(updates_df.withColumn("batch_id", F.lit(batch_id)))
        table.compact()

    def read_totals() -> DataFrame:
        mean_exprs = (
            F.try_divide(f"{name}_sum", f"{name}_count").alias(name)
            for name in _MEAN_COLUMNS
        )
        return table.read().select(
            *_WEEK_KEY,
            "sample_count",
            "first_ts",
            "last_ts",
            "max_heart_rate",
            *mean_exprs,
        )

    return StreamingJob(
        stream_df,
        process_batch,
        read_totals,
        lake.stream_folder("weekly_totals") / "checkpoint",
    )
