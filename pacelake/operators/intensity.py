"""Weekly minutes per heart-rate zone, and the balance of easy and hard running."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.dates import interval_to_seconds, week_start
from pacelake.functions.rules import label_by_threshold
from pacelake.functions.zones import (
    COMPUTED_SOURCE,
    COUNT_COLUMNS,
    DEVICE_SOURCE,
    MINUTE_COLUMNS,
    SHARE_COLUMNS,
)
from pacelake.operators.ranking import top_n_per_key
from pacelake.operators.series import is_latest
from pacelake.operators.zones import zone_counts_from_histogram
from pacelake.schemas import ATHLETE_KEY, RUN_KEY

# Minimum percentage of weekly minutes in zones 1 and 2 for each status. Anything lower is red.
BALANCE_STATUS = {"green": 75, "orange": 60}

PERCENTILE_LEVELS = (5, 50, 95, 99)


def _sum_by_week(
    df: DataFrame, week: Column, zone_minutes: list[Column], source: Column
) -> DataFrame:
    columns = (
        minutes.alias(name) for name, minutes in zip(MINUTE_COLUMNS, zone_minutes)
    )
    projected = df.select(
        "athlete_id", week.alias("week_start"), source.alias("source"), *columns
    )
    sums = (F.sum(name).alias(name) for name in MINUTE_COLUMNS)
    weekly = projected.groupBy("athlete_id", "week_start", "source").agg(*sums)
    total = sum(map(F.col, MINUTE_COLUMNS)).alias("total_min")
    return weekly.select("athlete_id", "week_start", *MINUTE_COLUMNS, total, "source")


def _device_minutes() -> list[Column]:
    return [F.col("minutes") * F.col(share) / 100 for share in SHARE_COLUMNS]


def _computed_minutes() -> list[Column]:
    return [F.col(count) * F.col("pulse_minutes") for count in COUNT_COLUMNS]


def _with_run_metrics(daily_zone_counts: DataFrame) -> DataFrame:
    """Add the run duration (`minutes`), minutes per heart-rate sample (`pulse_minutes`) and day number (`day_no`)."""
    run_window = Window.partitionBy(RUN_KEY)

    def minutes_between(start: str, end: str) -> Column:
        return (
            interval_to_seconds(
                F.max(end).over(run_window) - F.min(start).over(run_window)
            )
            / 60
        )

    hr_count = sum(map(F.col, COUNT_COLUMNS))
    return daily_zone_counts.withColumns(
        {
            "minutes": minutes_between("start_ts", "end_ts"),
            "pulses": hr_count,
            "pulse_minutes": F.try_divide(
                minutes_between("pulse_start_ts", "pulse_end_ts"),
                F.sum(hr_count).over(run_window),
            ),
            "day_no": F.row_number().over(run_window.orderBy(F.asc_nulls_last("date"))),
        }
    )


def latest_weeks(weekly: DataFrame, weeks: int) -> DataFrame:
    """Return each athlete's latest `weeks` weeks with data, regardless of gaps or age."""
    return top_n_per_key(
        weekly, ATHLETE_KEY, [F.desc("week_start")], weeks, "_recency"
    ).drop("_recency")


def weekly_device_minutes(run_totals: DataFrame, hr_zones: DataFrame) -> DataFrame:
    """Sum weekly zone minutes from device-reported zone percentages, assigning each run to its start week."""
    runs = run_totals.select(*RUN_KEY, "minutes", "start_ts").join(hr_zones, RUN_KEY)
    return _sum_by_week(
        runs, week_start("start_ts"), _device_minutes(), F.lit(DEVICE_SOURCE)
    )


def weekly_computed_minutes(daily_zone_counts: DataFrame) -> DataFrame:
    """Sum weekly zone minutes from the output of `zoned_sums`.

    Each run's duration is split evenly across its heart-rate samples, and each sample counts in its own zone and week.
    """
    run_days = _with_run_metrics(daily_zone_counts).where("pulses > 0")
    return _sum_by_week(
        run_days, week_start("date"), _computed_minutes(), F.lit(COMPUTED_SOURCE)
    )


def weekly_intensity(
    daily_zone_counts: DataFrame, hr_zones: DataFrame, weeks: int = 2
) -> DataFrame:
    """Return zone minutes for each athlete's latest weeks.

    Matches `weekly_device_minutes` for athletes with any device-reported zones, and `weekly_computed_minutes` otherwise.
    """
    device_athletes = (
        hr_zones.select(ATHLETE_KEY).distinct().withColumn("reports", F.lit(True))
    )
    run_days = _with_run_metrics(daily_zone_counts).join(
        hr_zones.select(*RUN_KEY, *SHARE_COLUMNS), RUN_KEY, "left"
    )
    eligible = run_days.join(device_athletes, ATHLETE_KEY, "left").where(
        "if(reports, day_no = 1 AND pct_z1 IS NOT NULL, pulses > 0)"
    )
    use_device = F.col("reports")
    minutes = [
        F.when(use_device, device).otherwise(computed)
        for device, computed in zip(_device_minutes(), _computed_minutes())
    ]
    source = F.when(use_device, DEVICE_SOURCE).otherwise(COMPUTED_SOURCE)
    return latest_weeks(
        _sum_by_week(eligible, week_start("date"), minutes, source), weeks
    )


def weekly_zones_point_in_time(daily_histograms: DataFrame) -> DataFrame:
    """Count heart-rate samples per week and zone, using the `lthr` in effect on each sample's date.

    Expects value counts enriched by `with_point_in_time_thresholds`. The output `lthr` comes from the week's last day
    with heart-rate data. `restated_easy_pct` is the easy percentage under the latest threshold, as in the live tables.
    It differs from `easy_pct` only if the threshold has since changed.
    """
    restated = zone_counts_from_histogram(F.col("newest_lthr"))
    counts = zone_counts_from_histogram(F.col("lthr")) | {
        "restated": restated["z1_samples"] + restated["z2_samples"]
    }
    daily = daily_histograms.where("avg_heart_rate_count > 0").withColumns(counts)
    weekly = daily.groupBy("athlete_id", week_start("date").alias("week_start")).agg(
        F.max_by("lthr", "date").alias("lthr"),
        *(F.sum(name).alias(name) for name in counts),
        F.sum("avg_heart_rate_count").alias("sample_count"),
    )
    easy_counts = {
        "easy_pct": F.col("z1_samples") + F.col("z2_samples"),
        "restated_easy_pct": F.col("restated"),
    }
    return weekly.withColumns(
        {
            name: 100 * count / F.col("sample_count")
            for name, count in easy_counts.items()
        }
    ).drop("restated")


def exact_percentiles(value_counts: DataFrame) -> DataFrame:
    """Compute exact percentiles per athlete and `signal`, weighting each `value` by its `samples` count.

    A sensor has only a few hundred distinct values, which bounds the aggregation state even for the largest account.
    Unlike `max_value`, the 99th percentile is robust to a single outlier.
    """
    percentiles = F.percentile(
        "value", [percent / 100 for percent in PERCENTILE_LEVELS], F.col("samples")
    )
    return value_counts.groupBy("athlete_id", "signal").agg(
        F.sum("samples").alias("sample_count"),
        *(
            percentiles[i].alias(f"p{percent}")
            for i, percent in enumerate(PERCENTILE_LEVELS)
        ),
        F.max("value").alias("max_value"),
    )


def weekly_balance(weekly: DataFrame) -> DataFrame:
    """Convert weekly zone minutes to percentages and rate them against the 80/20 rule (80% easy running)."""
    z1, z2, _, z4, z5 = zone_minutes = [F.col(name) for name in MINUTE_COLUMNS]
    numerators = dict(zip(SHARE_COLUMNS, zone_minutes)) | {
        "easy_pct": z1 + z2,
        "hard_pct": z4 + z5,
    }
    percentages = weekly.select(
        "athlete_id",
        "week_start",
        "total_min",
        *(
            F.try_divide(100 * minutes, "total_min").alias(name)
            for name, minutes in numerators.items()
        ),
    )
    easy_pct = F.round("easy_pct", 6)
    status = F.when(
        easy_pct.isNotNull(), label_by_threshold(easy_pct, BALANCE_STATUS, "red")
    )
    return percentages.withColumns(
        {"balance_status": status, "is_latest": is_latest("week_start")}
    )
