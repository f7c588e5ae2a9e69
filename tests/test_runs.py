import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pacelake.operators.planning import RACE_METRES
from pacelake.plans import intensity, runs
from pacelake.sources.run_files import read_run_files
from tests.builders import (
    at,
    athlete,
    day,
    make_easy_run,
    make_hard_run,
    get_single_row,
    make_run,
    values,
    make_zone_report,
)

MONDAY = day(-4)
MOVING_SIGNALS = {"cadence": 85, "enhanced_speed": 3.0}


def test_run_summary_matches_exact_activity_id(spark, source):
    source_dir = source(
        run_samples=make_run(
            "123", at(0), 2, distance=[21097.5, 5], enhanced_speed=2.78
        )
        + make_run("1234", at(0), 1)
    )
    assert values(
        runs.run_summary(spark, source_dir, "123"),
        "total_distance_km",
        "avg_pace_per_km",
    ) == [(21.098, "5:59")]
    assert values(
        runs.run_summary(spark, source_dir, "1234"),
        "total_distance_km",
        "avg_pace_per_km",
    ) == [(0, "0:00")]
    assert runs.run_summary(spark, source_dir, "23").isEmpty()


def test_recent_runs_use_per_athlete_ranking_and_zones(spark, source):
    samples = (
        make_easy_run(at(-7))
        + make_hard_run(at(0))
        + make_easy_run(at(0), athlete_id=2)
        + make_hard_run(at(0), athlete_id=2)
    )
    recent_df = runs.recent_runs(
        spark, source(run_samples=samples, athletes=[athlete(lthr=165)]), limit=1
    )
    assert values(
        recent_df,
        "athlete_id",
        "activity_id",
        "duration_minutes",
        "avg_cadence_spm",
        "pct_z2",
        "pct_z5",
    ) == [
        (1, "hard", 47, 176, 0, 100),
        (2, "easy", 59, 160, 100, 0),
    ]


def test_planner_run_list_has_no_nulls(spark, source):
    row = get_single_row(
        runs.planner_run_list(spark, source(run_samples=make_run("bare", at(0), 1)))
    )
    assert None not in row.values() and row["avg_pace"] == "N/A"


def test_zone_shares_prefer_device_zones_per_run(spark, source):
    samples = make_run("a", at(0), 3, heart_rate=[100, None, 180]) + make_run(
        "b", at(0), 1, heart_rate=100
    )
    source_dir = source(
        run_samples=samples,
        zone_reports=[
            make_zone_report("b", [(5, 60)]),
            make_zone_report("unrecorded", [(1, 9)]),
        ],
    )
    assert values(
        runs.run_zone_shares(spark, source_dir),
        "activity_id",
        "pct_z1",
        "pct_z5",
        "source",
    ) == [
        ("a", 33.3, 33.3, "friel_fallback"),
        ("b", 0, 100, "garmin"),
    ]


@pytest.mark.parametrize(
    ("count", "first", "last"),
    [(1, None, 1), (2, None, 2), (3, 1, 3), (10, 2, 8.5), (200, 33.5, 167)],
)
def test_fatigue_thirds_split_moving_samples_across_hour_boundaries(
    spark, source, count, first, last
):
    stationary_samples = make_run(
        "a", at(0, 6), 5, heart_rate=999, cadence=0, enhanced_speed=3.0
    )
    moving_samples = make_run(
        "a", at(0), count, step=90, heart_rate=lambda i: i + 1, **MOVING_SIGNALS
    )
    thirds_df = runs.run_fatigue_thirds(
        spark, source(run_samples=moving_samples[::-1] + stationary_samples)
    )
    assert values(thirds_df, "moving_samples", "hr_first_third", "hr_last_third") == [
        (count, first, last)
    ]


def test_timestamp_ties_are_broken_by_signal_values(spark, source):
    samples = make_run(
        "a",
        at(0),
        3,
        step=0,
        distance=[5, None, 5],
        heart_rate=[130, 150, 120],
        **MOVING_SIGNALS,
    )
    thirds_df = runs.run_fatigue_thirds(spark, source(run_samples=samples))
    assert values(thirds_df, "hr_first_third", "hr_last_third") == [(150, 130)]


def test_latest_runs_keep_all_samples_when_runs_overlap(spark, source):
    samples = [
        *make_run(
            "older but longer", at(0, 6), 9, step=1700, heart_rate=99, **MOVING_SIGNALS
        ),
        *make_run("newest", at(0, 7), 3, heart_rate=[120, 125, 130], **MOVING_SIGNALS),
        *make_run("standing", at(0, 20), 3, cadence=0, enhanced_speed=0),
        *make_run(
            "long ago",
            at(-90),
            3,
            athlete_id=2,
            heart_rate=[0, 140, 140],
            **MOVING_SIGNALS,
        ),
    ]
    snapshot_df = runs.biomechanics_snapshot(
        spark, source(run_samples=samples), limit=1
    )
    assert values(snapshot_df, "activity_id", "duration_min", "hr_drift_bpm") == [
        ("long ago", 2, None),
        ("newest", 2, 10),
    ]


def test_fatigue_trigger_thresholds(spark, source):
    drifts = {"a": (4, -2.5), "b": (15, 0), "c": (16, 0), "d": (None, -3)}
    samples = [
        sample
        for activity_id, (gct_drift, cadence_drift) in drifts.items()
        for sample in make_run(
            activity_id,
            at(0),
            3,
            enhanced_speed=3,
            cadence=[85, 85, 85 + cadence_drift],
            stance_time=[
                250,
                250,
                gct_drift and 250 + gct_drift,
            ],
        )
    ]
    assert values(
        runs.fatigue_trigger(spark, source(run_samples=samples)),
        "activity_id",
        "gct_state",
        "needs_drills",
    ) == [
        ("a", "stable", False),
        ("b", "moderate", False),
        ("c", "cns_fatigue", True),
        ("d", None, True),
    ]


def test_quality_audit_detects_duplicates_gaps_and_overlaps(spark, source):
    base_samples = make_run("messy", at(-5, 7.99), 2, heart_rate=120)
    samples = [
        *base_samples,
        base_samples[0] | {"synced_at": at(9)},
        base_samples[1] | {"heart_rate": None},
        *make_run("overnight", at(-3, 22), 2, step=30 * 3600),
        *make_run("inside", at(-2, 12), 1),
        *make_run("touching", at(-1, 4), 2, step=61),
        *make_run("elsewhere", at(-2, 12), 1, athlete_id=2),
    ]
    audit_df = runs.sample_quality_audit(spark, source(run_samples=samples))
    columns = (
        "activity_id",
        "repeated_rows",
        "clashing_rows",
        "longest_gap_sec",
        "long_gaps",
        "overlaps_other_run",
    )
    assert values(audit_df, *columns) == [
        ("elsewhere", 0, 0, None, 0, False),
        ("inside", 0, 0, None, 0, True),
        ("messy", 1, 1, 60, 0, False),
        ("overnight", 0, 0, 30 * 3600, 1, True),
        ("touching", 0, 0, 61, 1, True),
    ]


def test_quality_audit_compares_signals_by_value_and_column_position(spark, source):
    samples = make_run(
        "a", at(0), 3, step=0, power=[None, None, 0.0], temperature=[0.0, -0.0, None]
    )
    audit_df = runs.sample_quality_audit(spark, source(run_samples=samples))
    assert values(audit_df, "repeated_rows", "clashing_rows") == [(1, 1)]


def test_best_efforts_match_brute_force_search(spark, source):
    """Cover distance jumps, decreases and plateaus, duplicate timestamps and multi-day runs."""
    rng = random.Random(2)
    samples, candidates = [], {}
    for run_index in range(120):
        timestamp, metres, track = at(-rng.randrange(2)), 0.0, []
        for _ in range(rng.choice([1, 2, 15, 16, 17, 90])):
            timestamp += timedelta(seconds=rng.choice([0, 0.5, 300, 300, 600, 40_000]))
            metres = max(
                0, metres + rng.choice([0, 999.5, 1000, 2500, 2500, 5000, 11000, -9000])
            )
            track.append((timestamp, math.floor(metres + 0.5)))
            samples += make_run(
                str(run_index),
                timestamp,
                2,
                athlete_id=run_index % 60,
                distance=[metres, None],
            )
        for race, race_metres in RACE_METRES.items():
            segments = [
                ((end - start).total_seconds(), start, str(run_index))
                for start, start_metres in track
                for end, end_metres in track
                if end > start and end_metres - start_metres >= race_metres
            ]
            candidates.setdefault((run_index % 60, race), []).extend(segments)
    actual = values(
        runs.best_efforts(spark, source(run_samples=samples)),
        "athlete_id",
        "distance",
        "seconds",
        "start_ts",
        "activity_id",
    )
    assert actual == sorted(
        (*key, *min(segments)) for key, segments in candidates.items() if segments
    )


def test_read_run_files_unifies_differing_schemas(spark, tmp_path):
    timestamp = datetime(2025, 3, 14, 7)
    files = {
        "a.parquet": {
            "heart_rate": [140],
            "unknown_87": [1],
            "ts": pa.array([timestamp], pa.timestamp("ns")),
        },
        "b.parquet": {
            "power": pa.array([250], pa.int32()),
            "ts": [timestamp],
            "heart_rate": [150.5],
        },
    }
    for name, columns in files.items():
        pq.write_table(
            pa.table(columns | {"activity_id": [name[0]], "athlete_id": [1]}),
            tmp_path / name,
        )
    samples_df = read_run_files(spark, tmp_path)
    assert "unknown_87" not in samples_df.columns
    assert [
        (*row[:-1], row[-1].rpartition("/")[2])
        for row in values(samples_df, "heart_rate", "power", "ts", "source_file")
    ] == [
        (140, None, timestamp, "a.parquet"),
        (150.5, 250, timestamp, "b.parquet"),
    ]
    coverage_df = runs.sensor_coverage(spark, tmp_path).where(
        "signal IN ('cadence', 'power')"
    )
    assert values(
        coverage_df, "signal", "run_count", "runs_with_signal", "max_value"
    ) == [
        ("cadence", 2, 0, None),
        ("power", 2, 1, 250),
    ]


@pytest.mark.parametrize(("odd_one", "converted"), [(9, False), (9.5, True)])
def test_read_run_files_keeps_all_rows_when_folder_limit_is_exceeded(
    spark, tmp_path, monkeypatch, odd_one, converted
):
    monkeypatch.setattr("pacelake.sources.run_files.MAX_NAMED_FOLDERS", 2)
    powers = list(enumerate([1, 2, 3, 4, 5, odd_one]))
    for athlete_id, power in powers:
        (tmp_path / f"athlete_id={athlete_id}").mkdir()
        pq.write_table(
            pa.table({"power": [power]}),
            tmp_path / f"athlete_id={athlete_id}/run_1.parquet",
        )
    samples_df = read_run_files(spark, tmp_path)
    assert values(samples_df, "athlete_id", "power") == powers
    assert (
        "MapInArrow" in samples_df._jdf.queryExecution().analyzed().toString()
    ) == converted


def test_read_run_files_handles_uniform_and_mixed_schema_folders(spark, tmp_path):
    files = {
        "who[le]/a": [1],
        "who[le]/b": [2],
        "who[le]/within/c": [3.5],
        "mixed up/d": [4],
        "mixed up/e": [5.5],
    }
    for name, power in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table({"power": power}), tmp_path / f"{name}.parquet")
    assert values(read_run_files(spark, tmp_path), "power") == [1, 2, 3.5, 4, 5.5]


def test_km_splits_interpolate_boundaries_and_assign_boundary_pause_to_next_split(
    spark, source
):
    distances = [500, 500, 1000, 1000, 900, None, -1, 4000, 4250, 4250]
    samples = make_run(
        "a", at(0, 7.95), 10, distance=distances, heart_rate=lambda i: 100 + i
    )
    stationary_samples = make_run("b", at(0), 2, distance=7)
    splits_df = runs.run_km_splits(
        spark, source(run_samples=[*samples[::-1], samples[2], *stationary_samples])
    )
    assert values(
        splits_df,
        "km_no",
        "distance_m",
        "seconds",
        "pace_sec_km",
        "sample_count",
        "avg_hr",
    ) == [
        (1, 500, 120, 240, 4, 102.75),
        (2, 1000, 180, 180, 0, None),
        (3, 1000, 60, 60, 0, None),
        (4, 1000, 60, 60, 1, 107),
        (5, 250, 60, 240, 2, 108.5),
    ]


def test_read_run_files_infers_missing_ids_from_path(spark, tmp_path):
    (tmp_path / "athlete_id=7").mkdir()
    pq.write_table(
        pa.table({"timestamp": [at(0)]}),
        tmp_path / "athlete_id=7/morning_run_12345.parquet",
    )
    assert values(
        read_run_files(spark, tmp_path), "athlete_id", "activity_id", "ts"
    ) == [(7, "12345", at(0))]


def test_run_crossing_week_boundary_spans_two_computed_weeks_but_one_device_week(
    spark, source
):
    samples = make_run("a", at(-5, 23.5), 4, step=1200, heart_rate=[100, 100, 180, 180])
    source_dir = source(
        run_samples=samples, zone_reports=[make_zone_report("a", [(1, 1), (5, 3)])]
    )
    columns = ("week_start", "z1_min", "z5_min")
    previous_week = MONDAY - timedelta(7)
    assert values(intensity.weekly_zones_computed(spark, source_dir), *columns) == [
        (previous_week, 30, 0),
        (MONDAY, 0, 30),
    ]
    assert values(intensity.weekly_zones_device(spark, source_dir), *columns) == [
        (previous_week, 15, 45)
    ]


def test_single_device_report_sets_zone_source_for_all_weeks(spark, source):
    samples = (
        make_easy_run(at(0))
        + make_easy_run(at(-70), athlete_id=2)
        + make_run("blip", at(0), 1, athlete_id=2, heart_rate=99)
    )
    source_dir = source(
        run_samples=samples, zone_reports=[make_zone_report("unrecorded", [(1, 1)])]
    )
    assert values(
        intensity.intensity_balance(spark, source_dir),
        "athlete_id",
        "is_latest",
        "balance_status",
    ) == [
        (2, False, "green"),
        (2, True, None),
    ]


def test_efficiency_compares_early_with_late_easy_weeks(spark, source):
    speeds = {-70: 2.0, -35: 2.0, -28: 9.0, -14: 2.5, -7: 2.5}
    samples = [
        s
        for offset, speed in speeds.items()
        for s in make_run(
            str(offset), at(offset), 2, enhanced_speed=speed, heart_rate=144
        )
    ]
    samples += make_run("not easy", at(0), 2, enhanced_speed=4, heart_rate=145)
    change_df = intensity.efficiency_change(spark, source(run_samples=samples))
    assert values(
        change_df,
        "weeks",
        "compared_weeks",
        "pace_delta_sec_km",
        "pace_direction",
        "hr_direction",
    ) == [(5, 2, -100, "faster", "higher")]


def test_equal_effort_gives_equal_adjusted_pace_on_any_gradient(spark, source):
    cost_by_gradient = {0.1: 1.6578, 0.0: 1.0, -0.1: 0.5977}
    samples = make_run("no altimeter", at(0), 30, heart_rate=130, enhanced_speed=3.0)
    for week, (gradient, cost) in enumerate(cost_by_gradient.items(), 1):
        distances = [3.0 / cost * 10 * i for i in range(90)]
        altitudes = [500 + gradient * metres for metres in distances]
        samples += make_run(
            str(week),
            at(-7 * week),
            90,
            step=10,
            heart_rate=130,
            enhanced_speed=3.0 / cost,
            distance=distances,
            enhanced_altitude=altitudes,
        )
    weekly_df = intensity.grade_adjusted_efficiency(spark, source(run_samples=samples))
    assert (
        values(weekly_df, "adjusted_pace_sec_km")
        == [pytest.approx(1000 / 3, rel=1e-3)] * 4
    )
    assert values(weekly_df, "graded_pct") == [0, 100, 100, 100]
    assert max(values(weekly_df, "avg_pace_sec_km")) > 550


def test_heart_rate_profile_includes_athletes_from_either_table(spark, source):
    source_dir = source(
        run_samples=make_run("a", at(0), 2, athlete_id=2, heart_rate=[120, 187.9]),
        athletes=[athlete(lthr=165)],
    )
    columns = (
        "max_hr_observed_bpm",
        "aerobic_ceiling_80pct_bpm",
        "z1_recovery",
        "z2_aerobic_base",
        "z5_vo2max",
    )
    assert values(
        intensity.heart_rate_profile(spark, source_dir), "athlete_id", *columns
    ) == [
        (1, None, None, "< 140 bpm", "140–147 bpm", ">= 165 bpm"),
        (2, 187, 150, None, None, None),
    ]


def test_fatigue_thirds_sort_null_timestamps_first(spark, source):
    samples = make_run(
        "a", at(0), 9, heart_rate=[100] * 3 + [150] * 6, cadence=80, enhanced_speed=3
    )
    source_dir = source(
        run_samples=[sample | {"ts": None} for sample in samples[:3]] + samples[3:]
    )
    assert values(
        runs.run_fatigue_thirds(spark, source_dir), "moving_samples", "hr_first_third"
    ) == [(9, 100)]
    assert values(runs.biomechanics_snapshot(spark, source_dir), "hr_drift_bpm") == [50]


def test_heart_rate_drift_controls_for_speed(spark, source):
    def make_run_with_drift(
        activity_id: str, speeds: list[float], drift_per_hour: float, step: float = 1800
    ) -> list[dict]:
        heart_rates = [
            90 + 20 * speed + drift_per_hour * index * step / 3600
            for index, speed in enumerate(speeds)
        ]
        return make_run(
            activity_id,
            at(0, 23.5),
            len(speeds),
            step=step,
            cadence=80,
            enhanced_speed=speeds,
            heart_rate=heart_rates,
        )

    samples = [
        *make_run_with_drift("drifting", [3, 2.5, 3.5, 3.4, 4], 7),
        *make_run_with_drift("faster only", [3, 3.1, 3.5, 4], 0),
        *make_run_with_drift("short", [3, 2.5, 3.5, 3.4], 12, step=0.25),
        *make_run_with_drift("steady", [2.9] * 3, -4),
        *make_run_with_drift("unclear", [2, 3, 4], 5),
        *make_run_with_drift("without time", [2, 3, 5], 5, step=0),
        *make_run_with_drift("standing", [0.5] * 3, 5),
    ]
    drifts = values(
        runs.aerobic_decoupling(spark, source(run_samples=samples)),
        "activity_id",
        "drift_bpm_per_hour",
    )
    assert [drift for _, drift in drifts] == [7, 0, 12, -4, None, None]
