import pytest

from pacelake.plans import recovery
from pacelake.plans.feeds import Feeds
from pacelake.plans.reports import Reports
from tests.builders import (
    TODAY,
    at,
    make_checkin,
    day,
    make_health_doc,
    make_hydration_doc,
    get_single_row,
    make_run,
    make_sleep_doc,
    values,
    make_weight_doc,
)


def test_health_trend_uses_health_dates_and_readiness_uses_sleep_dates(spark, source):
    checkins = [
        make_checkin(-1, 3, mood="fine"),
        make_checkin(-1, 11, hour=9),
        make_checkin(-1, None, hour=10),
    ]
    source_dir = source(
        daily_docs=[
            make_health_doc(-31),
            make_health_doc(-30),
            make_health_doc(0),
            make_sleep_doc(0, seconds=0),
            make_sleep_doc(-1),
        ],
        checkins=checkins,
    )
    assert values(
        recovery.health_trend(spark, source_dir),
        "date",
        "sleep_hours",
        "hrv_color",
        "sleep_band",
    ) == [
        (day(-30), None, "green", "OTHER"),
        (day(0), 0, "green", "GOOD"),
    ]
    columns = (
        "readiness_date",
        "sleep_time_hours",
        "hrv_last_night_avg",
        "soreness",
        "mood",
    )
    expected = [(day(-1), 8, None, 3, "fine"), (day(0), None, 50, None, None)]
    assert values(recovery.daily_readiness(spark, source_dir), *columns) == expected
    assert (
        values(recovery.daily_readiness(spark, source_dir, on=day(-1)), *columns)
        == expected[:1]
    )


def test_hrv_baseline_excludes_latest_day_in_snapshot_but_not_in_sidebar(spark, source):
    source_dir = source(
        daily_docs=[
            make_health_doc(-9, hrv=100),
            make_health_doc(-8, hrv=60),
            make_health_doc(-3, hrv=None),
            make_health_doc(-1, hrv=44),
            make_health_doc(1),
        ]
    )
    snapshot_df = recovery.readiness_snapshot(spark, source_dir)
    assert values(
        snapshot_df, "data_date", "data_freshness", "hrv_7d_avg_ms", "hrv_delta_ms"
    ) == [(day(-1), "latest_available", 60, -16)]
    assert values(
        recovery.readiness_sidebar(spark, source_dir),
        "hrv_delta",
        "soreness",
        "soreness_flag",
    ) == [(-24, 1, None)]


def test_baseline_includes_eighth_prior_day_only_when_a_day_is_missing(spark, source):
    complete_docs = [
        make_health_doc(offset, hrv=120 if offset == -8 else 50)
        for offset in range(-8, 1)
    ]
    docs_with_gap = [
        row | {"athlete_id": 2} for row in complete_docs if row["doc_date"] != day(-4)
    ]
    today_df = recovery.readiness_backfill(
        spark, source(daily_docs=complete_docs + docs_with_gap)
    ).where(f"date = '{TODAY}'")
    assert values(
        today_df, "athlete_id", "baseline_days", "hrv_delta_ms", "needs_rest"
    ) == [
        (1, 7, 0, False),
        (2, 7, -10, False),
    ]


def test_both_rest_rules_use_exclusive_thresholds(spark, source):
    today_metrics = {
        1: {"hrv": 40},
        2: {"hrv": 39},
        3: {"rhr": 55, "battery": 40},
        4: {"rhr": 56},
        5: {"battery": 39},
    }
    docs = [
        make_health_doc(-1, athlete_id=athlete_id) for athlete_id in today_metrics
    ] + [
        make_health_doc(0, athlete_id=athlete_id, **metrics)
        for athlete_id, metrics in today_metrics.items()
    ]
    source_dir = source(
        daily_docs=docs,
        checkins=[make_checkin(0, 5, athlete_id=3), make_checkin(0, 6, athlete_id=6)],
    )
    assert values(
        recovery.recovery_override(spark, source_dir),
        "athlete_id",
        "physiologist_rest",
        "planner_rest",
    ) == [
        (1, False, True),
        (2, True, True),
        (3, False, False),
        (4, True, False),
        (5, True, True),
        (6, False, True),
    ]


def test_asof_join_matches_latest_recovery_state_within_eight_days(spark, source):
    samples = [
        s
        for offset, heart_rate in {-11: 170, -10: 145, -2: 144, -1: 170}.items()
        for s in make_run(str(offset), at(offset), 1, heart_rate=heart_rate)
    ]
    joined_df = recovery.run_recovery_asof(
        spark,
        source(run_samples=samples, daily_docs=[make_health_doc(-10, battery=20)]),
    )
    assert [
        row[1:]
        for row in values(
            joined_df, "run_date", "data_date", "needs_rest", "against_advice"
        )
    ] == [
        (None, None, False),
        (day(-10), True, True),
        (day(-10), True, False),
        (None, None, False),
    ]


def test_correlation_requires_three_days_and_nonzero_variance(spark, source):
    docs = [
        row
        for i in range(3)
        for row in (
            make_sleep_doc(-i, score=60 + 10 * i),
            make_health_doc(-i, hrv=50 - i, battery=[-1, 5, 6][i]),
        )
    ]
    correlations_df = recovery.sleep_recovery_correlation(
        spark, source(daily_docs=docs)
    )
    assert values(correlations_df, "metric", "day_count", "correlation") == [
        ("body_battery_end", 2, None),
        ("hrv_last_night_avg", 3, -1),
        ("resting_heart_rate", 3, None),
    ]


def test_lagged_correlation_pairs_load_with_later_hrv(spark, source):
    source_dir = source(
        run_samples=make_run("a", at(-1), 61),
        daily_docs=[
            make_health_doc(-2),
            make_health_doc(-1),
            make_health_doc(0, hrv=30),
        ],
    )
    assert values(
        recovery.load_recovery_correlation(spark, source_dir),
        "lag_days",
        "loaded_days",
        "correlation",
    ) == [
        (1, 1, -1),
        (2, 0, None),
        (3, 0, None),
    ]


def test_hydration_status_uses_rounded_percentage(spark, source):
    docs = [
        make_hydration_doc(-3, 1599),
        make_hydration_doc(-2, 998.5),
        make_hydration_doc(-1, 500, goal=0),
        make_hydration_doc(0, None),
    ]
    trend = values(
        recovery.hydration_trend(spark, source(daily_docs=docs)),
        "date",
        "intake_ml",
        "pct_of_goal",
        "status",
        "is_latest",
    )
    assert [row[1:] for row in trend] == [
        (1599, 80, "green", False),
        (999, 49.9, "red", False),
        (500, None, "red", True),
    ]


def test_weight_change_entries_and_trend(spark, source):
    weight_loss_doc = make_weight_doc(
        0, [(0, 70000), (-10, 72000), (-5, None), (-31, 90000)]
    )
    source_dir = source(
        snapshot_docs=[weight_loss_doc, make_weight_doc(0, [(0, 60000)], athlete_id=2)]
    )
    assert values(
        recovery.weight_snapshot(spark, source_dir),
        "athlete_id",
        "delta_kg_over_period",
    ) == [(1, -2), (2, None)]
    entries = get_single_row(
        Reports(Feeds(spark, source_dir), TODAY).weight().where("athlete_id = 1")
    )["entries"]
    assert entries == [
        {"date": day(-10), "weight_kg": 72},
        {"date": day(0), "weight_kg": 70},
    ]
    assert values(
        recovery.weight_trend(spark, source_dir),
        "athlete_id",
        "day_no",
        "slope_kg_per_day",
        "fitted_kg",
    ) == [
        (1, 0, -0.2, pytest.approx(72)),
        (1, 10, -0.2, pytest.approx(70)),
        (2, 0, None, None),
    ]
