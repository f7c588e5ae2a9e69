"""Tests for user-entered or model-generated profiles, check-ins and plans. All test data is synthetic."""

from datetime import date
from pathlib import Path

from pacelake.plans import profiles
from pacelake.sources.lake import Lake
from tests.builders import at, athlete, make_checkin, day, make_document, values


def make_threshold_estimate(offset: int, heart_rate: object, athlete_id: int) -> dict:
    return make_document(
        "lactate_threshold",
        offset,
        {"speed_and_heart_rate": {"heartRate": heart_rate}},
        athlete_id=athlete_id,
    )


def make_profile_edit(
    edit_id: int, pace: float | None, shoes_text: str | None = None, athlete_id: int = 1
) -> dict:
    return {
        "edit_id": edit_id,
        "athlete_id": athlete_id,
        "saved_at": at(0),
        "target_pace_min_per_km": pace,
        "shoes_text": shoes_text,
    }


def test_lthr_updates_only_when_latest_estimate_is_valid(spark, source, lake_dir):
    source_dir = source(
        athletes=[
            athlete(1, lthr=160, age=30),
            athlete(2, lthr=160),
            athlete(3, lthr=160),
        ],
        snapshot_docs=[
            make_threshold_estimate(0, 171.9, 1),
            make_threshold_estimate(0, 160.4, 2),
            make_threshold_estimate(-1, 150, 3),
            make_threshold_estimate(0, "170", 3),
            make_threshold_estimate(0, 155, 4),
            make_threshold_estimate(0, 0, 5),
        ],
    )
    assert values(
        profiles.lthr_update(spark, source_dir, lake_dir),
        "athlete_id",
        "old_lthr",
        "lthr",
        "changed",
    ) == [
        (1, 160, 171, True),
        (2, 160, 160, False),
        (3, 160, 160, False),
        (4, None, 155, True),
    ]
    assert (
        values(profiles.lthr_update(spark, source_dir, lake_dir), "changed")
        == [False] * 4
    )
    assert values(Lake(spark, lake_dir).profiles.read(), "athlete_id", "lthr", "age")[
        0
    ] == (1, 171, 30)


def test_parses_and_validates_shoe_lines(spark, source):
    shoes_text = (
        " 雲走\t| 2025-01-30 |  500 | wet days\r\n\nno separator\n|2025-01-01\n"
        "a | 2025-02-30\nb | 2025-01-01 | 600 km\nc|2025-01-01|"
    )
    parsed_df = profiles.shoe_list_parse(
        spark,
        source(
            profile_edits=[make_profile_edit(1, None, shoes_text)] * 2
            + [make_profile_edit(2, 5)]
        ),
    )
    assert values(parsed_df, "line_no", "name", "max_km", "valid") == [
        (1, "雲走", 500, True),
        (4, "", 600, True),
        (5, "a", 600, False),
        (6, "b", None, False),
        (7, "c", None, False),
    ]


def test_profile_edit_overwrites_form_fields_and_preserves_synced_lthr(
    spark, source, lake_dir
):
    source_dir = source(
        athletes=[
            athlete(lthr=160, target_race_date=day(9)),
            athlete(2, shoes=[None, {"max_km": None}]),
        ],
        snapshot_docs=[make_threshold_estimate(0, 170, 1)],
        profile_edits=[
            make_profile_edit(1, 5),
            make_profile_edit(2, 4.9165, "Tempo | 2025-01-01\nbad | soon"),
            make_profile_edit(3, 10.1),
            make_profile_edit(4, None, athlete_id=3),
        ],
    )
    profiles.lthr_update(spark, source_dir, lake_dir)
    for _ in range(2):
        merged_df = profiles.profile_edit_merge(spark, source_dir, lake_dir)
        assert values(merged_df, *merged_df.columns) == [
            (1, 2, 170, None, 4.916, 1, "Tempo | 2025-01-01 | 600"),
            (2, None, None, None, None, 1, " |  | 600"),
        ]
    assert values(
        Lake(spark, lake_dir).quarantine("profile_edits").read(), "edit_id"
    ) == [3, 4]


def test_corrupt_stored_profile_reads_as_empty(spark, source, lake_dir):
    source_dir = source(profile_edits=[make_profile_edit(1, 5, "Tempo | 2025-01-01")])
    profiles.profile_edit_merge(spark, source_dir, lake_dir)
    (commit_dir,) = Path(lake_dir, "silver/profiles").glob("commit=*")
    (commit_dir / "damaged.json").write_text('{"athlete_id": 2, "lthr": 1\nnot JSON\n')
    profiles.profile_edit_merge(spark, source_dir, lake_dir)
    populated_df = (
        Lake(spark, lake_dir)
        .profiles.read()
        .where("lthr IS NOT NULL OR shoes IS NOT NULL")
    )
    assert [
        (row.athlete_id, tuple(row.shoes[0])) for row in populated_df.collect()
    ] == [(1, ("Tempo", date(2025, 1, 1), 600))]


def test_checkins_are_upserted_into_soreness_snapshot(spark, source, lake_dir):
    entries = [(day(-3), 9), (day(-3), 2), (day(-2), 3), (day(-4), 0), ("today", 4)]
    snapshot_json = (
        "{"
        + ", ".join(f'"{key}": {{"soreness": {soreness}}}' for key, soreness in entries)
        + "}"
    )
    source_dir = source(
        snapshot_docs=[make_document("daily_inputs", 0, snapshot_json)],
        checkins=[
            make_checkin(-3, 11),
            make_checkin(-2, 8, hour=9),
            make_checkin(-2, 1, hour=8),
            make_checkin(-1, 5),
        ],
    )
    for _ in range(2):
        assert values(
            profiles.soreness_upsert(spark, source_dir, lake_dir),
            "date",
            "soreness",
            "previous_soreness",
            "action",
        ) == [
            (day(-3), 2, 2, "kept"),
            (day(-2), 8, 3, "updated"),
            (day(-1), 5, None, "inserted"),
        ]
    lake = Lake(spark, lake_dir)
    assert values(lake.quarantine("soreness_entries").read(), "key") == [
        str(day(-4)),
        "today",
    ]
    assert values(lake.quarantine("soreness_checkins").read(), "soreness") == [11]


def test_checkins_are_partitioned_by_validation_outcome(spark, source, lake_dir):
    checkins = [
        make_checkin(0, 1),
        make_checkin(0, 10),
        make_checkin(0, None),
        make_checkin(0, 0),
    ]
    validated_df = profiles.validate_checkins(
        spark, source(checkins=checkins + checkins[:1]), lake_dir
    )
    assert [
        row[1:]
        for row in values(
            validated_df, "checkin_id", "deliveries", "violation", "in_force"
        )
    ] == [
        (2, None, False),
        (1, None, True),
        (1, None, False),
        (1, "soreness_out_of_range", False),
    ]
    partition_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in Path(lake_dir).rglob("outcome=*")
    }
    assert partition_counts == {"outcome=accepted": 3, "outcome=rejected": 1}


def test_profile_validation_applies_defaults_and_lists_violations_in_order(
    spark, source
):
    complete_profile = athlete(
        age=30,
        weight_kg=60,
        current_shoes="",
        shoes=[{"name": "", "start_date": day(0)}],
    )
    incomplete_profile = athlete(
        2,
        weight_kg=60,
        primary_goal="",
        shoes=[None, {"name": "a", "start_date": day(0), "max_km": 0}],
    )
    validated_df = profiles.validate_profiles(
        spark, source(athletes=[complete_profile, incomplete_profile])
    )
    assert values(validated_df, *validated_df.columns) == [
        (1, True, "", "Improve Half Marathon time", 1, 600),
        (2, False, "age,current_shoes,shoe_name,shoe_start_date", "", 1, 0),
    ]


def test_action_plan_validation_checks_each_workout_block(spark, source):
    block = {"block_type": "", "duration": "10 min", "instructions": "jog"}
    base_plan = {
        "athlete_id": 1,
        "readiness_analysis": "",
        "hydration_target_liters": 2,
        "nutrition_advice": "eat",
    }
    cases = {
        "": {"is_rest_day": True},
        "workout_blocks": {"is_rest_day": False, "workout_blocks": []},
        "is_rest_day,nutrition_advice": {"nutrition_advice": None},
        "block_type,duration,instructions": {
            "is_rest_day": False,
            "workout_blocks": [block, None],
        },
        "target_hr_zone": {
            "is_rest_day": True,
            "workout_blocks": [block, block | {"target_hr_zone": 6}],
        },
    }
    plans = [
        base_plan | overrides | {"plan_id": plan_id}
        for plan_id, overrides in enumerate(cases.values())
    ]
    validated_df = profiles.validate_action_plans(spark, source(action_plans=plans * 2))
    assert values(validated_df, "plan_id", "violations", "valid") == [
        (plan_id, violations, not violations)
        for plan_id, violations in enumerate(cases)
    ]
