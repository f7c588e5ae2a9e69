"""The five heart-rate zones, derived from an athlete's lactate-threshold heart rate (LTHR)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacelake.functions.rules import first_matching_label

ZONES = (1, 2, 3, 4, 5)
SHARE_COLUMNS = [f"pct_z{zone}" for zone in ZONES]
MINUTE_COLUMNS = [f"z{zone}_min" for zone in ZONES]
COUNT_COLUMNS = [f"z{zone}_samples" for zone in ZONES]

# Lower bounds of zones 2 to 5: as a fraction of LTHR (Friel's running zones), and in bpm when LTHR is unknown.
LTHR_FRACTIONS = (0.85, 0.90, 0.95, 1.00)
DEFAULT_ZONE_THRESHOLDS_BPM = (125, 145, 160, 175)

# Values of the `source` column: time in zone is either reported by the device or computed from samples.
DEVICE_SOURCE = "garmin"
COMPUTED_SOURCE = "friel_fallback"


def zone_lower_bound(lthr: Column, zone: int) -> Column:
    """Return the lower bound of zone 2, 3, 4 or 5 as an integer bpm."""
    lthr_bound = F.rint(lthr * LTHR_FRACTIONS[zone - 2]).cast("long")
    return F.when(lthr > 0, lthr_bound).otherwise(DEFAULT_ZONE_THRESHOLDS_BPM[zone - 2])


def easy_hr_threshold(lthr: Column) -> Column:
    """Return the lower bound of zone 3, the average heart rate at which a run no longer counts as easy."""
    return zone_lower_bound(lthr, 3)


def heart_rate_zone(heart_rate: Column, lthr: Column) -> Column:
    """Map a heart rate to its zone (1 to 5); null if the heart rate is null."""
    upper_bound_checks = {
        zone: heart_rate < zone_lower_bound(lthr, zone + 1) for zone in ZONES[:-1]
    }
    return first_matching_label(
        upper_bound_checks | {ZONES[-1]: heart_rate.isNotNull()}
    )


def format_zone_ranges(lthr: Column) -> dict[str, Column]:
    """Format each zone's range, e.g. '140–147 bpm', keyed by zone name; null unless LTHR is positive."""
    z2, z3, z4, z5 = (zone_lower_bound(lthr, zone) for zone in ZONES[1:])
    range_labels = {
        "z1_recovery": F.format_string("< %d bpm", z2),
        "z2_aerobic_base": F.format_string("%d–%d bpm", z2, z3 - 1),
        "z3_tempo": F.format_string("%d–%d bpm", z3, z4 - 1),
        "z4_threshold": F.format_string("%d–%d bpm", z4, z5 - 1),
        "z5_vo2max": F.format_string(">= %d bpm", z5),
    }
    return {name: F.when(lthr > 0, label) for name, label in range_labels.items()}
