"""String formatting for paces and durations, and case normalization for status values."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacelake.functions.rounding import remove_float_noise


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only. Avoids `upper`, which takes seconds to load Unicode tables on each executor."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def format_minutes_seconds(seconds: Column) -> Column:
    """Format non-negative integer seconds as M:SS, where minutes may exceed 59. Nulls are preserved."""
    return F.when(
        seconds.isNotNull(),
        F.format_string("%d:%02d", F.floor(seconds / 60), seconds % 60),
    )


def clock_text(seconds: Column) -> Column:
    """Format integer seconds as H:MM:SS, or M:SS if under an hour; null unless positive."""
    hms = F.format_string(
        "%d:%02d:%02d",
        F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )
    return F.when(seconds >= 3600, hms).when(
        seconds > 0, format_minutes_seconds(seconds)
    )


def gap_text(seconds: Column) -> Column:
    """Format a time gap as +M:SS if positive (behind), otherwise as -M:SS (ahead or tied)."""
    return F.concat(
        F.when(seconds > 0, "+").otherwise("-"), format_minutes_seconds(F.abs(seconds))
    )


def seconds_per_km(speed: Column) -> Column:
    """Convert a speed in m/s to a pace in seconds per km; null unless the speed is positive."""
    return F.when(speed > 0, 1000 / speed)


def pace_text(speed: Column, unit: str = " min/km", missing: str = "N/A") -> Column:
    """Format a speed as an M:SS pace, truncated to whole seconds and followed by `unit`."""
    formatted_pace = format_minutes_seconds(
        F.floor(remove_float_noise(seconds_per_km(speed)))
    )
    return F.coalesce(F.concat(formatted_pace, F.lit(unit)), F.lit(missing))
