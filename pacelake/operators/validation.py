"""Row-level validation rules for profiles and model-generated plans. Each check adds `violations` and `valid`."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.rounding import coalesce_zero
from pacelake.functions.rules import concat_matching_labels
from pacelake.functions.zones import ZONES
from pacelake.operators import shoes

# Used when a profile has no `primary_goal`.
DEFAULT_GOAL = "Improve Half Marathon time"


def _not_null_rules(*columns: str) -> dict[str, Column]:
    return {column: F.col(column).isNull() for column in columns}


def _has_null_field(array_col: str, field: str) -> Column:
    return F.exists(array_col, lambda item: item[field].isNull())


def _apply_rules(
    records: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    return records.withColumn(
        "violations", concat_matching_labels(violation_conditions)
    ).withColumn("valid", F.col("violations") == "")


def check_profiles(athletes: DataFrame) -> DataFrame:
    """Validate profiles, fill in defaults, and add `shoe_count` and `total_max_km`."""
    rules = _not_null_rules("age", "weight_kg", "current_shoes") | {
        "shoe_name": _has_null_field("shoes", "name"),
        "shoe_start_date": _has_null_field("shoes", "start_date"),
    }
    profile_shoes = shoes.non_null_shoes("shoes")
    return _apply_rules(athletes, rules).withColumns(
        {
            "primary_goal": F.coalesce("primary_goal", F.lit(DEFAULT_GOAL)),
            "shoes": F.transform(
                "shoes", lambda shoe: shoe.withField("max_km", shoes.max_km(shoe))
            ),
            "shoe_count": F.size(profile_shoes).cast("long"),
            "total_max_km": F.aggregate(
                profile_shoes,
                F.lit(0).cast("long"),
                lambda acc, shoe: acc + shoes.max_km(shoe),
            ),
        }
    )


def check_action_plans(action_plans: DataFrame) -> DataFrame:
    """Deduplicate and validate plans, and add `block_count`. Workout blocks are validated even on rest days."""
    block_count = coalesce_zero(F.array_size("workout_blocks")).cast("long")
    rules = {
        **_not_null_rules(
            "readiness_analysis",
            "is_rest_day",
            "hydration_target_liters",
            "nutrition_advice",
        ),
        "workout_blocks": ~F.col("is_rest_day") & (block_count == 0),
        **{
            field: _has_null_field("workout_blocks", field)
            for field in ("block_type", "duration", "instructions")
        },
        "target_hr_zone": F.exists(
            "workout_blocks", lambda block: ~block["target_hr_zone"].isin(*ZONES)
        ),
    }
    return _apply_rules(action_plans.dropDuplicates(["plan_id"]), rules).withColumn(
        "block_count", block_count
    )
