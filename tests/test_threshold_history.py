"""Tests for threshold history and for zones and percentiles derived from value counts. All rows are synthetic."""

import numpy as np
import pytest

from pacelake.functions.zones import COUNT_COLUMNS
from pacelake.plans import intensity, profiles, syncing
from pacelake.plans.feeds import Feeds
from tests.builders import at, athlete, day, make_document, make_run, values
from tests.comparison import assert_same_rows


def make_threshold_estimate(offset: int, heart_rate: object, **fields) -> dict:
    return make_document(
        "lactate_threshold",
        offset,
        {"speed_and_heart_rate": {"heartRate": heart_rate}},
        **fields
    )


def test_history_records_latest_valid_daily_estimate_only_when_changed(spark, source):
    estimates = [
        make_threshold_estimate(-30, 150),
        make_threshold_estimate(-25, 150.9),
        make_threshold_estimate(-20, 199, fetched=1),
        make_threshold_estimate(-20, 160, fetched=2),
        make_threshold_estimate(-20, 0, fetched=3),
        make_threshold_estimate(-15, "170"),
        make_threshold_estimate(-12, None),
        make_threshold_estimate(-10, 150),
    ]
    history_df = profiles.threshold_history(
        spark, source(snapshot_docs=[*estimates[::-1], estimates[3]])
    )
    assert values(history_df, "valid_from", "valid_to", "lthr", "old_lthr") == [
        (day(-30), day(-21), 150, None),
        (day(-20), day(-11), 160, 150),
        (day(-10), None, 150, 160),
    ]


def test_zones_use_point_in_time_threshold_before_and_after_sync(spark, source):
    samples = [
        row
        for offset in (-21, -10, -9, 0)
        for row in make_run(str(offset), at(offset), 2, heart_rate=155)
    ]
    folder = source(
        run_samples=samples
        + make_run("x", at(0), 2, athlete_id=2, heart_rate=[130, None]),
        athletes=[athlete(lthr=150)],
        snapshot_docs=[
            make_threshold_estimate(-14, 160),
            make_threshold_estimate(-9, 200),
        ],
    )
    pre_sync_df = intensity.weekly_zones_as_trained(spark, folder)
    actual = values(
        pre_sync_df,
        "athlete_id",
        "week_start",
        "lthr",
        *COUNT_COLUMNS,
        "easy_pct",
        "restated_easy_pct"
    )
    assert actual == [
        (1, day(-25), 150, 0, 0, 0, 0, 2, 0, 100),
        (1, day(-11), 200, 2, 0, 0, 2, 0, 50, 100),
        (1, day(-4), 200, 2, 0, 0, 0, 0, 100, 100),
        (2, day(-4), None, 0, 1, 0, 0, 0, 100, 100),
    ]

    feeds = Feeds(spark, folder)
    syncing.append_new_samples(feeds, feeds.lake)
    feeds.lake.runs.tidy()
    profiles.lthr_update(spark, folder, folder)
    post_sync_df = intensity.weekly_zones_as_trained(spark, folder)
    assert not [
        file
        for file in post_sync_df.inputFiles()
        if "/silver/runs/" in file or "run_samples" in file
    ]
    assert_same_rows(post_sync_df, pre_sync_df)


def test_percentiles_use_only_samples_with_heart_rate_in_window(spark, source):
    heart_rates = [*range(120, 170), *[150] * 149, 250]
    samples = make_run("a", at(-1), len(heart_rates), heart_rate=heart_rates)
    samples += make_run("b", at(0), 2, power=[300, 900], heart_rate=[99, None])
    folder = source(
        run_samples=samples
        + make_run("old", at(-8), 1, heart_rate=60)
        + make_run("later", at(1), 1, heart_rate=60)
    )
    heart_rate_row, power_row = values(
        intensity.effort_percentiles(spark, folder, days=7),
        "signal",
        "p5",
        "p99",
        "max_value",
    )
    assert (
        heart_rate_row[1:]
        == pytest.approx(np.percentile([*heart_rates, 99], [5, 99, 100]))
        and heart_rate_row[2] < 170
    )
    assert power_row == ("power", 300, 300, 300)
