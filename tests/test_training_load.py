import random
from fractions import Fraction

import pytest

from pacelake.operators import load
from pacelake.plans import training_load
from tests.builders import (
    TODAY,
    at,
    athlete,
    day,
    make_easy_run,
    make_df,
    make_hard_run,
    listing,
    get_single_row,
    make_run,
    values,
)

SCORES_SCHEMA = "athlete_id bigint, run_date date, tss double"
SERIES_SCHEMA = (
    "athlete_id bigint, date date, tss double, atl double, ctl double, tsb double"
)


@pytest.fixture
def two_runs(source):
    return source(
        run_samples=make_easy_run(at(-7)) + make_hard_run(at(0)),
        athletes=[athlete(lthr=165)],
    )


def test_runs_are_scored_from_power(spark, two_runs):
    scores_df = training_load.run_training_stress(spark, two_runs)
    assert values(
        scores_df,
        "activity_id",
        "duration_sec",
        "ftp_proxy_w",
        "hr_tss_numerator",
        "tss",
    ) == [
        ("easy", 3540, 220, 64_516_500, 98.3),
        ("hard", 2820, 310, 76_774_500, 78.3),
    ]


def test_tss_falls_back_to_heart_rate_without_power_and_is_null_without_lthr(
    spark, source
):
    samples = (
        make_easy_run(at(-7), power=None)
        + make_hard_run(at(0), power=0)
        + make_hard_run(at(0), athlete_id=2)
    )
    folder = source(
        run_samples=samples, athletes=[athlete(lthr=165), athlete(2, lthr=0)]
    )
    assert values(
        training_load.run_training_stress(spark, folder), "athlete_id", "tss"
    ) == [
        (1, 65.8),
        (1, 78.3),
        (2, None),
    ]
    assert values(
        training_load.training_load_snapshot(spark, folder), "athlete_id"
    ) == [1]


def test_threshold_power_is_interpolated_and_runs_are_truncated_at_window_boundary(
    spark, source
):
    samples = make_run(
        "edge",
        at(-43, 23.95),
        8,
        heart_rate=150,
        power=[900, 900, 900, 100, 100, None, 200, 300],
    )
    score = get_single_row(
        training_load.run_training_stress(spark, source(run_samples=samples))
    )
    assert (score["run_date"], score["duration_sec"], score["ftp_proxy_w"]) == (
        day(-42),
        240,
        pytest.approx(285),
    )


def test_rest_days_are_filled_with_zero_tss(spark, two_runs):
    assert [
        row[1:]
        for row in values(
            training_load.training_load_daily(spark, two_runs),
            "date",
            "tss",
            "atl",
            "ctl",
            "tsb",
        )
    ] == [
        (98.3, 98.3, 98.3, 0.0),
        (0.0, 73.7, 49.2, -24.5),
        (0.0, 55.3, 32.8, -22.5),
        (0.0, 41.5, 24.6, -16.9),
        (0.0, 31.1, 19.7, -11.4),
        (0.0, 23.3, 16.4, -6.9),
        (0.0, 17.5, 14.0, -3.5),
        (78.3, 32.7, 22.1, -10.6),
    ]


def test_snapshot_respects_as_of_date(spark, two_runs):
    columns = "tsb_form", "form_label", "injury_risk", "acr_ratio", "acr_status"
    assert values(training_load.training_load_snapshot(spark, two_runs), *columns) == [
        (-10.6, "High Fatigue", "high", 1.48, "amber — monitor closely")
    ]
    assert values(
        training_load.training_load_snapshot(spark, two_runs, as_of=day(-1)), *columns
    ) == [(-3.5, "Productive Overreach", "moderate", 1.25, "green — safe range")]


def test_long_series_match_exact_arithmetic(spark):
    """Cover sparse and dense training histories, plus a long gap after which residual ATL breaks a rounding tie."""
    rng = random.Random(1)
    histories = {0: {-400: 500, -2: 978}}
    for athlete_id in range(1, 25):
        histories[athlete_id] = {
            -rng.randrange(700): rng.randrange(2000)
            for _ in range(rng.choice([3, 12, 300]))
        }
    expected = []
    for athlete_id, tss_tenths in histories.items():
        daily_tss = []
        for offset in range(min(tss_tenths), 1):
            daily_tss.append(Fraction(tss_tenths.get(offset, 0)))
            exact_atl = (
                daily_tss[0]
                if len(daily_tss) == 1
                else (3 * exact_atl + daily_tss[-1]) / 4
            )
            atl = round(exact_atl)
            ctl = round(sum(daily_tss[-42:]) / len(daily_tss[-42:]))
            expected.append(
                (athlete_id, day(offset), atl / 10, ctl / 10, (ctl - atl) / 10)
            )
    scores = [
        (athlete_id, day(offset), value / 10)
        for athlete_id, tss_tenths in histories.items()
        for offset, value in tss_tenths.items()
    ]
    series_df = load.daily_load_series(make_df(spark, SCORES_SCHEMA, scores), TODAY)
    assert values(series_df, "athlete_id", "date", "atl", "ctl", "tsb") == expected


def test_form_and_ratio_boundary_values_fall_in_lower_band(spark):
    cases = {
        (10.1, 13.0, 10.0): ("Fresh / Race-ready", "green"),
        (10.0, 13.1, 10.0): ("Neutral / Maintaining", "amber"),
        (0.0, 30.1, 20.0): ("Productive Overreach", "amber"),
        (-10.0, 15.1, 10.0): ("High Fatigue", "red"),
        (-25.0, 1.0, 0.0): ("Overtraining Risk", "unknown"),
    }
    series_df = make_df(
        spark,
        SERIES_SCHEMA,
        [
            (athlete_id, TODAY, 0, atl, ctl, tsb)
            for athlete_id, (tsb, atl, ctl) in enumerate(cases)
        ],
    )
    actual = values(
        load.training_load_snapshot(series_df, TODAY),
        "athlete_id",
        "form_label",
        "acr_status",
    )
    assert [(label, status.split()[0]) for _, label, status in actual] == list(
        cases.values()
    )


def test_overreach_episodes_group_consecutive_days(spark):
    tsb_values = [-10.0, -25.0, -25.0, -9.9, -11.0]
    series_df = make_df(
        spark,
        SERIES_SCHEMA,
        [(1, day(i - 4), 0.1, 0, 0, tsb) for i, tsb in enumerate(tsb_values)],
    )
    episodes_df = load.overreach_episodes(series_df, TODAY)
    assert values(
        episodes_df,
        "start_date",
        "days",
        "worst_date",
        "critical_days",
        "total_tss",
        "ongoing",
    ) == [
        (day(-4), 3, day(-3), 2, 0.3, False),
        (day(0), 1, day(0), 0, 0.1, True),
    ]


def test_acute_chronic_ratio_starts_on_day_28(spark, source):
    activities = [
        listing("a", "running", -29, activity_training_load=28),
        listing("b", "strength_training", 0, activity_training_load=7),
    ]
    ratios = values(
        training_load.acute_chronic_ratio(spark, source(activity_list=activities)),
        "date",
        "chronic_load",
        "ratio",
    )
    assert [row[1:] for row in ratios[-4:]] == [(1, None), (1, 0), (0, None), (0.25, 4)]


def test_weekly_volume_compares_with_previous_calendar_week(spark, source):
    samples = [
        sample
        for offset, km in {-28: 9, -7: 4, 0: 6}.items()
        for sample in make_run(str(offset), at(offset), 2, distance=km * 1000)
    ]
    folder = source(
        run_samples=samples,
        activity_list=[listing("gym", "strength_training", -21, duration=600)],
    )
    weekly_rows = values(
        training_load.weekly_training_volume(spark, folder),
        "week_start",
        "strength_min",
        "previous_km",
        "km_ratio",
    )
    assert [row[1:] for row in weekly_rows] == [
        (0, 0, None),
        (10, 9, 0),
        (0, 0, None),
        (0, 4, 1.5),
    ]
