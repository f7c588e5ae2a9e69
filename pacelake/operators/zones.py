"""Time in heart-rate zones, both device-reported and computed from samples."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.rounding import round_half_even, round_half_up, coalesce_zero
from pacelake.functions.zones import (
    COMPUTED_SOURCE,
    COUNT_COLUMNS,
    DEVICE_SOURCE,
    SHARE_COLUMNS,
    ZONES,
    heart_rate_zone,
    format_zone_ranges,
    zone_lower_bound,
)
from pacelake.operators.joins import can_broadcast, thresholds, with_lthr
from pacelake.operators.ranking import first_per_key
from pacelake.schemas import ATHLETE_KEY, RUN_KEY

# Deduplication order: the earliest non-empty report is kept, and later ones never overwrite it.
REPORT_ORDER = ["fetched_at", "report_id"]

AEROBIC_CEILING_SHARE = 0.8


def filter_non_empty_reports(zone_reports: DataFrame) -> DataFrame:
    """Keep reports that have at least one entry with a non-null zone number."""
    return zone_reports.where(F.array_max("zones.zone_number").isNotNull())


def _zone_entry(zone: Column | int) -> Column:
    """Return a report's last entry for `zone` by searching its reversed zone array, or null if there is none."""
    return F.get(
        "last_first", (F.array_position("last_first.zone_number", zone) - 1).cast("int")
    )


def _seconds_in_zone(zone: Column | int) -> Column:
    return coalesce_zero(_zone_entry(zone)["secs_in_zone"])


def compute_report_shares(reports: DataFrame) -> DataFrame:
    """Convert each non-empty report's zone array to shares and lower bounds. Shares are null if the total time is 0.

    If a zone has duplicate entries, the last is used. Zones outside 1 to 5 get no column but count toward the total.
    """
    total_seconds = F.aggregate(
        F.array_distinct("zones.zone_number"),
        F.lit(0.0),
        lambda acc, zone: acc + _seconds_in_zone(zone),
    )
    reports_with_total = reports.withColumn(
        "last_first", F.reverse("zones")
    ).withColumn("total", total_seconds)
    return reports_with_total.select(
        *RUN_KEY,
        F.col("activity_date").alias("date"),
        *(
            round_half_even(
                F.try_divide(100 * _seconds_in_zone(zone), "total"), 1
            ).alias(f"pct_z{zone}")
            for zone in ZONES
        ),
        *(
            _zone_entry(zone)["zone_low_boundary"].alias(f"z{zone}_low_bpm")
            for zone in ZONES
        ),
        F.col("total").alias("total_seconds_in_zones"),
        *REPORT_ORDER,
    )


def first_reports(zone_reports: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the earliest non-empty one for each activity."""
    return first_per_key(filter_non_empty_reports(zone_reports), RUN_KEY, REPORT_ORDER)


def silver_hr_zones(zone_reports: DataFrame) -> DataFrame:
    """Return device zone shares from each activity's first non-empty report, dropping those with zero total time."""
    return (
        compute_report_shares(first_reports(zone_reports))
        .where("total_seconds_in_zones != 0")
        .drop(*REPORT_ORDER)
    )


def needs_shuffle(athletes: DataFrame | None) -> bool:
    """Return whether the profiles are too large to broadcast, so that `with_zone` needs a shuffle join."""
    return athletes is not None and not can_broadcast(thresholds(athletes))


def with_zone(readings: DataFrame, athletes: DataFrame | None) -> DataFrame:
    """Add each row's heart-rate `zone`, using the athlete's LTHR, or the default zones if `athletes` is None."""
    if athletes is None:
        return readings.withColumn(
            "zone", heart_rate_zone(F.col("heart_rate"), F.lit(None))
        )
    readings_with_lthr = with_lthr(
        readings,
        athletes,
        spread_by=["activity_id", "heart_rate"] if readings.isStreaming else (),
    )
    return readings_with_lthr.withColumn(
        "zone", heart_rate_zone(F.col("heart_rate"), F.col("lthr"))
    )


def zone_count_aggregates(sample_count: Column) -> dict[str, Column]:
    """Return aggregate expressions that count the samples in each `zone`, weighting each row by `sample_count`."""
    zone_counts = (
        F.sum(F.when(F.col("zone") == zone, sample_count).otherwise(0))
        for zone in ZONES
    )
    return dict(zip(COUNT_COLUMNS, zone_counts))


def zone_counts_from_histogram(lthr: Column) -> dict[str, Column]:
    """Derive per-zone sample counts for any `lthr` from the `heart_rate_counts` histogram of a `counted_sums` row."""

    def count_below(upper_bound: Column | float) -> Column:
        counts = F.map_values(
            F.map_filter("heart_rate_counts", lambda bpm, _: bpm < upper_bound)
        )
        return F.coalesce(
            F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count),
            F.lit(0),
        )

    cumulative_counts = [
        0,
        *(count_below(zone_lower_bound(lthr, zone)) for zone in ZONES[1:]),
        F.col("avg_heart_rate_count"),
    ]
    return dict(
        zip(
            COUNT_COLUMNS,
            (upper - lower for lower, upper in pairwise(cumulative_counts)),
        )
    )


def with_zone_counts(counted_sums: DataFrame, athletes: DataFrame | None) -> DataFrame:
    """Add per-zone sample counts from `heart_rate_counts`, using the default zones if `athletes` is None."""
    sums_with_lthr = (
        counted_sums.withColumn("lthr", F.lit(None))
        if athletes is None
        else with_lthr(counted_sums, athletes)
    )
    return sums_with_lthr.withColumns(zone_counts_from_histogram(F.col("lthr"))).drop(
        "lthr"
    )


def zone_shares_from_counts() -> dict[str, Column]:
    """Return each zone's percentage of `sample_count`. Samples without a heart rate have no zone, so the sum can be below 100."""
    percentages = (
        round_half_up(100 * F.col(count_col) / F.col("sample_count"), 1)
        for count_col in COUNT_COLUMNS
    )
    return dict(zip(SHARE_COLUMNS, percentages))


def resolve_zone_shares(runs: DataFrame) -> DataFrame:
    """Override a run's computed shares with those in its `device` struct, if present, and record the `source`."""
    has_device_shares = F.col("device.pct_z1").isNotNull()
    resolved_shares = {
        share: F.when(has_device_shares, F.col(f"device.{share}")).otherwise(
            F.col(share)
        )
        for share in SHARE_COLUMNS
    }
    source = F.when(has_device_shares, DEVICE_SOURCE).otherwise(COMPUTED_SOURCE)
    return runs.withColumns(resolved_shares | {"source": source}).drop("device")


def prefer_device_shares(runs: DataFrame, hr_zones: DataFrame) -> DataFrame:
    """Replace the computed shares in `runs` with device-reported shares from silver `hr_zones` where available."""
    return resolve_zone_shares(
        runs.join(
            hr_zones.select(*RUN_KEY, F.struct(*SHARE_COLUMNS).alias("device")),
            RUN_KEY,
            "left",
        )
    )


def heart_rate_profile(run_sums: DataFrame, athletes: DataFrame) -> DataFrame:
    """Return each athlete's maximum observed heart rate, the aerobic ceiling derived from it, and personal zone ranges."""
    max_hr = F.nullifzero(F.max("max_heart_rate").try_cast("long"))
    max_hr_by_athlete = run_sums.groupBy(ATHLETE_KEY).agg(
        max_hr.alias("max_hr_observed_bpm")
    )
    lthr = F.col("lthr")
    return max_hr_by_athlete.join(athletes, ATHLETE_KEY, "full").select(
        "athlete_id",
        "max_hr_observed_bpm",
        F.round(F.col("max_hr_observed_bpm") * AEROBIC_CEILING_SHARE)
        .cast("long")
        .alias("aerobic_ceiling_80pct_bpm"),
        F.when(lthr > 0, lthr).alias("lthr_bpm"),
        *(
            range_text.alias(name)
            for name, range_text in format_zone_ranges(lthr).items()
        ),
    )
