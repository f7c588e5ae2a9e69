from pacelake.plans import planning
from pacelake.plans.feeds import Feeds
from pacelake.plans.reports import Reports
from tests.builders import (
    TODAY,
    at,
    athlete,
    day,
    make_document,
    make_exercise_set,
    listing,
    make_run,
    make_strength_log,
    values,
)


def task(offset: int, seconds: float | None = 1800, **overrides) -> dict:
    workout = {
        "estimatedDurationInSecs": seconds,
        "sportType": {"sportTypeKey": "running"},
    } | overrides
    return {"calendarDate": str(day(offset)), "taskWorkout": workout}


def test_active_plan_is_latest_scheduled_plan(spark, source):
    plan_specs = [
        ("undated", None, "Scheduled"),
        ("first", "2025", "Scheduled"),
        ("tie", "2025", "Scheduled"),
        ("x", "2026", "scheduled"),
    ]
    plans = [
        {
            "trainingPlanId": plan_id,
            "createDate": create_date,
            "trainingStatus": {"statusKey": status},
        }
        for plan_id, create_date, status in plan_specs
    ]
    snapshots = [
        make_document("plan_list", 0, {"trainingPlanList": [None, *plans]}),
        make_document("plan_list", -1, {"trainingPlanList": plans}, athlete_id=2),
        make_document("plan_list", 0, {}, athlete_id=2),
    ]
    active_plans_df = planning.active_training_plan(
        spark, source(snapshot_docs=snapshots)
    )
    assert values(
        active_plans_df, "athlete_id", "training_plan_id", "scheduled_plans"
    ) == [(1, "first", 3)]


def test_workouts_preserve_task_numbers_and_exclude_rest_days(spark, source):
    tasks = [
        task(0, restDay=True),
        {
            "calendarDate": "",
            "taskWorkout": {
                "scheduledDate": f"{day(1)}T06:00:00",
                "estimatedDurationInSecs": 3630,
            },
        },
        {"taskWorkout": {}},
        task(2, 3631),
        {"calendarDate": str(day(-1))},
    ]
    source_dir = source(
        snapshot_docs=[make_document("training_plan", 0, {"taskList": tasks})]
    )
    assert values(
        planning.plan_workouts(spark, source_dir),
        "task_no",
        "duration_min",
        "plan_end_date",
        "today_or_tomorrow",
    ) == [
        (2, 60, "", True),
        (4, 61, "", False),
        (5, 0, "", False),
    ]
    flags_df = planning.fuelling_flags(spark, source_dir)
    assert values(flags_df, "task_no", "needs_carbs", "recovery_priority") == [
        (2, False, False),
        (4, True, False),
    ]


def test_adherence_uses_latest_plan_containing_each_date(spark, source):
    plans = [
        make_document(
            "training_plan",
            -9,
            {"taskList": [task(-4), task(-3), task(-2), task(-1), task(1)]},
        ),
        make_document(
            "training_plan",
            -5,
            {"taskList": [task(-2, restDay=True), task(-1, restDay=True)]},
        ),
    ]
    source_dir = source(
        snapshot_docs=plans,
        run_samples=make_run("a", at(-4), 31) + make_run("b", at(-2), 2),
    )
    assert [
        row[1:]
        for row in values(
            planning.plan_adherence(spark, source_dir),
            "date",
            "plan_date",
            "actual_min",
            "outcome",
        )
    ] == [
        (day(-9), 30, "done"),
        (day(-9), 0, "missed"),
        (day(-5), 1, "extra"),
        (day(-5), 0, "rested"),
    ]


def test_race_prediction_is_compared_with_target_pace(spark, source):
    source_dir = source(
        athletes=[
            athlete(target_pace_min_per_km=4.917, target_race_date=day(-2)),
            athlete(2, target_pace_min_per_km=0),
        ],
        snapshot_docs=[
            make_document(
                "race_predictions", 0, {"time5K": 0, "timeHalfMarathon": 6300.9}
            )
        ],
    )
    assert values(
        planning.race_predictions(spark, source_dir), "distance", "seconds", "formatted"
    ) == [
        ("10k", None, None),
        ("5k", 0, None),
        ("half_marathon", 6300, "1:45:00"),
        ("marathon", None, None),
    ]
    goals_df = planning.race_goal_status(spark, source_dir)
    assert values(
        goals_df,
        "athlete_id",
        "days_to_race",
        "target_pace",
        "target_seconds",
        "gap_text",
    ) == [
        (1, -2, "4:55 min/km", 6224, "+1:16"),
        (2, None, None, None, None),
    ]


def test_shoe_wear_counts_all_runs_since_each_start_date(spark, source):
    shoes = [
        {"name": "old"},
        None,
        {"start_date": day(-4), "max_km": 20},
        {"start_date": day(-1), "max_km": 10},
        {"start_date": day(9), "max_km": 0},
    ]
    samples = [
        *make_run("early", at(-9), 1, distance=50_000),
        *make_run("midnight", at(-5, 23.99), 2, distance=[9_000, 11_000]),
        *make_run("reset", at(-2, 23.99), 2, distance=[8_000, 7_000]),
    ]
    source_dir = source(
        athletes=[athlete(shoes=shoes), athlete(2)], run_samples=samples * 2
    )
    assert values(
        planning.shoe_wear(spark, source_dir),
        "shoe_no",
        "max_km",
        "km_used",
        "status",
        "color",
    ) == [
        (1, 600, 69, "ok", "green"),
        (3, 20, 19, "replace soon", "red"),
        (4, 10, 7, "ok", "orange"),
        (5, 0, 0, "ok", "green"),
    ]
    assert values(
        planning.distance_since(spark, source_dir, day(-4)), "athlete_id", "km"
    ) == [(1, 19), (2, 0)]


def test_strength_sessions_list_exercises_in_order(spark, source):
    sets = [
        make_exercise_set(("ROW", "b"), ("SQUAT", "a")),
        make_exercise_set(("SQUAT", "a"), ("ROW", None), (None, "x"), reps=0, kg=60),
    ]
    source_dir = source(
        activity_list=[
            listing("a", "strength_training", -1),
            listing("unlogged", "strength_training", 0),
        ],
        strength_logs=[make_strength_log("a", -1, sets)],
    )
    sessions_df = Reports(Feeds(spark, source_dir), TODAY).strength_sessions()
    assert [
        [tuple(exercise) for exercise in exercises]
        for _, exercises in values(sessions_df, "recency", "exercises")
    ] == [
        [],
        [
            ("SQUAT", "a", 2, 10, 60),
            ("ROW", None, 1, None, 60),
            ("ROW", "b", 1, 10, 40),
        ],
    ]
    assert values(
        planning.strength_snapshot(spark, source_dir), "recency", "exercise_no"
    ) == [
        (1, 0),
        (2, 1),
        (2, 2),
        (2, 3),
    ]


def test_personal_record_must_exceed_all_previous_sessions(spark, source):
    lifts = [("a", -3, None), ("b", -2, 50), ("c", -2, 60), ("d", -1, 60), ("e", 0, 61)]
    logs = [
        make_strength_log(
            activity_id, offset, [make_exercise_set(("SQUAT", None), kg=kg)]
        )
        for activity_id, offset, kg in lifts
    ]
    progression_df = planning.strength_progression(spark, source(strength_logs=logs))
    assert values(
        progression_df, "session_no", "volume_kg", "previous_best_kg", "is_record"
    ) == [
        (1, 0, None, False),
        (2, 500, None, False),
        (3, 600, 50, True),
        (4, 600, 60, False),
        (5, 610, 60, True),
    ]
