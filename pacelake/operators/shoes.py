"""Shoe list parsing and formatting, and shoe mileage tracking."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.dates import parse_date
from pacelake.functions.rounding import coalesce_zero, remove_float_noise
from pacelake.functions.rules import label_by_threshold
from pacelake.operators.documents import explode_with_position
from pacelake.schemas import ATHLETE_KEY, RUN_KEY

# Defaults for a shoe whose lifespan or start date is missing from the profile.
DEFAULT_MAX_KM = 600
DEFAULT_START_DATE = date(2000, 1, 1)

# Lower thresholds, as a percentage of lifespan used, for each wear status and dashboard colour.
REPLACE_SOON = "replace soon"
WEAR_STATUS = {REPLACE_SOON: 90, "monitor": 75}
WEAR_COLORS = {"red": 90, "orange": 70}


def _parse_line(pieces: Column) -> Column:
    max_km_text = F.coalesce(F.get(pieces, 2), F.lit(str(DEFAULT_MAX_KM)))
    shoe = F.struct(
        pieces[0].alias("name"),
        parse_date(F.get(pieces, 1)).alias("start_date"),
        F.when(max_km_text.rlike(r"^[0-9]{1,9}\z"), max_km_text.try_cast("long")).alias(
            "max_km"
        ),
    )
    return F.when(F.size(pieces) >= 2, shoe)


def _split_fields(line: Column) -> Column:
    return F.transform(
        F.split(line, r"\|"), lambda field: F.btrim(field, F.lit(" \t\r"))
    )


def parse_shoe_list(text: Column | str) -> Column:
    """Parse each `name | YYYY-MM-DD | max km` line into a shoe struct, or null if the line has no separator."""
    return F.transform(F.transform(F.split(text, "\n"), _split_fields), _parse_line)


def is_complete(shoe: Column) -> Column:
    """Return whether a shoe's start date and maximum distance were both parsed successfully."""
    return shoe["start_date"].isNotNull() & shoe["max_km"].isNotNull()


def max_km(shoe: Column) -> Column:
    """Return a shoe's lifespan in kilometres, defaulting to `DEFAULT_MAX_KM`."""
    return F.coalesce(shoe["max_km"], F.lit(DEFAULT_MAX_KM))


def _format_line(shoe: Column) -> Column:
    fields = shoe["name"], shoe["start_date"], max_km(shoe)
    return F.array_join(F.array(*(field.cast("string") for field in fields)), " | ", "")


def non_null_shoes(shoes: Column | str) -> Column:
    """Return a profile's non-null shoes, or an empty array if it has none."""
    return F.coalesce(F.array_compact(shoes), F.array())


def format_shoe_list(shoes: Column | str) -> Column:
    """Serialize a profile's shoes to the text format that `parse_shoe_list` reads."""
    return F.array_join(F.transform(non_null_shoes(shoes), _format_line), "\n")


def explode_shoe_lines(profile_edits: DataFrame) -> DataFrame:
    """Return one row per shoe line of each profile edit. Line numbering includes blank lines."""
    distinct_edits = profile_edits.select(
        "edit_id", "athlete_id", "shoes_text"
    ).distinct()
    lines = explode_with_position(
        distinct_edits, parse_shoe_list("shoes_text"), "line_no", "shoe"
    )
    return lines.where("shoe IS NOT NULL").select(
        "edit_id",
        "line_no",
        "athlete_id",
        "shoe.*",
        is_complete(F.col("shoe")).alias("valid"),
    )


def distance_since(day_sums: DataFrame, athletes: DataFrame, since: date) -> DataFrame:
    """Return each athlete's `km` on or after `since`, or 0 without runs. A run spanning the cutoff counts in full."""
    runs = (
        day_sums.where(F.col("date") >= since)
        .groupBy(RUN_KEY)
        .agg(F.max("total_distance_meters").alias("metres"))
    )
    runs_and_athletes = runs.unionByName(
        athletes.select(ATHLETE_KEY), allowMissingColumns=True
    )
    return runs_and_athletes.groupBy(ATHLETE_KEY).agg(
        (coalesce_zero(F.sum("metres")) / 1000).alias("km")
    )


def _metres_by_day(day_sums: DataFrame) -> DataFrame:
    """Return the metres that each date adds to an athlete's reverse-chronological cumulative distance."""
    run_days = day_sums.select(
        *RUN_KEY, "date", F.col("total_distance_meters").alias("metres")
    )
    date_desc_window = Window.partitionBy(RUN_KEY).orderBy(F.desc("date"))
    running_max, previous_max = (
        coalesce_zero(
            F.max("metres").over(
                date_desc_window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
        )
        for frame_end in (0, -1)
    )
    increments = run_days.withColumn("gain", running_max - previous_max)
    return increments.groupBy("athlete_id", "date").agg(F.sum("gain").alias("metres"))


def compute_wear(athletes: DataFrame, day_sums: DataFrame) -> DataFrame:
    """Compute the kilometres run since each shoe's start date and the percentage of its lifespan used.

    Runs do not record which shoe was worn, so each counts toward every shoe already in use. Shoes and daily distances
    are unioned into one timeline per athlete, so a single cumulative sum avoids joining shoes to runs.
    """
    shoe = F.col("shoe")
    shoes = (
        explode_with_position(athletes, "shoes", "shoe_no", "shoe")
        .where(shoe.isNotNull())
        .select(
            "athlete_id",
            "shoe_no",
            "shoe",
            F.coalesce(shoe["start_date"], F.lit(DEFAULT_START_DATE)).alias("date"),
        )
    )
    date_desc_window = Window.partitionBy(ATHLETE_KEY).orderBy(F.desc("date"))
    timeline = shoes.unionByName(
        _metres_by_day(day_sums), allowMissingColumns=True
    ).withColumn(
        "km_used", coalesce_zero(F.sum("metres").over(date_desc_window)) / 1000
    )
    pct_life_used = coalesce_zero(F.try_divide(100 * F.col("km_used"), max_km(shoe)))
    return timeline.where(shoe.isNotNull()).select(
        "athlete_id",
        "shoe_no",
        "shoe.name",
        F.col("date").alias("start_date"),
        max_km(shoe).alias("max_km"),
        "km_used",
        pct_life_used.alias("pct_life_used"),
        label_by_threshold(remove_float_noise(pct_life_used), WEAR_STATUS, "ok").alias(
            "status"
        ),
        label_by_threshold(
            remove_float_noise(pct_life_used), WEAR_COLORS, "green"
        ).alias("color"),
    )
