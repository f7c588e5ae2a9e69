"""Tests for the streaming jobs, restarted for each batch of input files. Corrupt payloads and archives are synthetic."""

import itertools
import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pacelake.plans import streams, training_load
from pacelake.plans.feeds import Feeds
from pacelake.schemas import RAW_SCHEMAS
from pacelake.sources import tables
from pacelake.sources.lake import Lake
from pacelake.streaming import live, runner, runs, weeks, wellness
from tests.builders import (
    TODAY,
    make_arrow_table,
    at,
    athlete,
    day,
    make_document,
    make_download,
    make_easy_run,
    make_hard_run,
    make_health_doc,
    make_hydration_doc,
    get_single_row,
    make_run,
    make_sleep_doc,
    values,
    make_zone_report,
)
from tests.comparison import assert_same_rows
from tests.fit_files import make_recording


class LandingZone:
    """A landing directory for one raw table, with a streaming DataFrame that reads from it."""

    def __init__(self, spark, root: Path, table: str):
        self._folder = root / table
        self._table = table
        self._numbers = itertools.count()
        self._folder.mkdir()
        self.stream = runner.read_landing_stream(
            spark, self._folder, RAW_SCHEMAS[table]
        )

    def add(self, rows: list[dict]) -> Path:
        file = self._folder / f"{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(RAW_SCHEMAS[self._table], rows), file)
        return file


@pytest.fixture
def landing(spark, tmp_path):
    return lambda table: LandingZone(spark, tmp_path, table)


@pytest.fixture
def lake(spark, lake_dir):
    return Lake(spark, lake_dir)


@pytest.fixture
def athletes(spark, source):
    return Feeds(spark, source(athletes=[athlete(lthr=165)])).athletes


def run_with_crash_and_restart(job: runner.StreamingJob):
    """Crash the job between a batch's write and its checkpoint commit, restart to replay it, and return the result."""

    def write_then_crash(batch_df, batch_id):
        job.handle(batch_df, batch_id)
        raise InterruptedError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replace(job, handle=write_then_crash).catch_up()
    job.catch_up()
    return job.read()


def test_daily_tables_upsert_by_fetch_time_not_arrival_order(landing, lake):
    docs = landing("daily_docs")
    job = wellness.daily_sync(docs.stream, lake)
    docs.add(
        [
            make_sleep_doc(0, 70, fetched=1),
            make_sleep_doc(-1, 50),
            make_hydration_doc(-1, 300),
            make_document("hydration", 0, {}, fetched=1),
        ]
    )
    assert values(run_with_crash_and_restart(job), "value") == [50, 70, 300]
    docs.add(
        [
            make_sleep_doc(0, 60),
            make_sleep_doc(-1, 55, fetched=90),
            make_hydration_doc(0, 900),
            make_document("hydration", -1, {}, fetched=1),
        ]
    )
    docs.add([make_document("sleep_data", 0, "{", fetched=9)])
    assert values(run_with_crash_and_restart(job), "value") == [55, 70]
    assert values(lake.read_silver("sleep"), "sleep_score") == [55, 70]
    assert lake.quarantine("sleep").read().count() == 1


def test_alerts_are_raised_and_retracted(landing, lake):
    docs = landing("daily_docs")
    job = wellness.recovery_alerts(docs.stream, lake)
    docs.add([make_sleep_doc(0), make_document("health_telemetry", 0, "{")])
    assert run_with_crash_and_restart(job).isEmpty()
    docs.add([make_health_doc(-20, battery=10), make_health_doc(0, hrv=40)])
    assert values(run_with_crash_and_restart(job), "date", "reasons") == [
        (day(-20), "battery")
    ]
    docs.add([make_health_doc(-8, hrv=70, rhr=40), make_health_doc(-20, fetched=1)])
    assert values(run_with_crash_and_restart(job), "date", "reasons") == [
        (day(0), "hrv,rhr")
    ]
    docs.add([make_health_doc(-1, hrv=30, rhr=50)])
    assert values(run_with_crash_and_restart(job), "date", "reasons") == [
        (day(-1), "hrv,rhr")
    ]
    assert values(lake.live("recovery_alerts").read(), "date") == [day(-1)]


def test_recordings_are_appended_exactly_once(landing, lake):
    downloads = landing("run_archives")
    job = runs.archive_ingest(downloads.stream, lake)
    downloads.add(
        [
            make_download("a", make_recording(1, 2)),
            make_download("b", b"junk"),
            make_download("hollow", make_recording()),
        ]
    )
    assert values(run_with_crash_and_restart(job), "heart_rate") == [1, 2]
    downloads.add(
        [
            make_download(activity_id, make_recording(9), fetched=1)
            for activity_id in ("a", "b", "hollow")
        ]
    )
    assert values(run_with_crash_and_restart(job), "activity_id", "heart_rate") == [
        ("a", 1),
        ("a", 2),
        ("b", 9),
    ]
    assert lake.quarantine("run_archives").read().count() == 1


def test_run_summary_includes_out_of_order_samples(landing, lake):
    samples = landing("run_samples")
    run_rows = make_run("a", at(-99), 3, heart_rate=[100, 130, 130])
    job = runs.run_summaries(samples.stream, lake)
    columns = "sample_count", "duration_minutes", "avg_heart_rate"
    samples.add(run_rows[1:])
    assert values(run_with_crash_and_restart(job), *columns) == [(2, 1, 130)]
    old_file_times = (1_000_000_000, 1_000_000_000)
    os.utime(samples.add(run_rows[:1]), old_file_times)
    assert values(run_with_crash_and_restart(job), *columns) == [(3, 2, 120)]


def test_polling_job_maintains_and_compacts_weekly_counts(
    landing, lake, athletes, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_WRITES", 2)
    samples = landing("run_samples")
    job = runs.weekly_zones(samples.stream, athletes, lake)
    query = job.start(every="50 milliseconds")
    try:
        for count in range(1, 5):
            samples.add(make_run("a", at(-5, 23.99), 2, heart_rate=[147, 148]))
            query.processAllAvailable()
            weekly_rows = values(job.read(), "week_start", "sample_count", "easy_pct")
            assert weekly_rows == [(day(-11), count, 100), (day(-4), count, 0)]
    finally:
        query.stop()
    assert len(lake.live("weekly_zone_samples").commits()) == 2


def test_device_zones_override_computed_zones_regardless_of_arrival_order(
    landing, lake, athletes
):
    samples = landing("run_samples")
    reports = landing("zone_reports")
    job = runs.late_zones(samples.stream, reports.stream, athletes, lake)
    columns = "activity_id", "pct_z1", "source"
    samples.add(make_run("a", at(0), 2, heart_rate=100))
    reports.add(
        [
            make_zone_report("a", []),
            make_zone_report("b", [(1, 1), (2, 3)], fetched=1),
            make_zone_report("never run", [(1, 1)]),
        ]
    )
    assert values(run_with_crash_and_restart(job), *columns) == [
        ("a", 100, "friel_fallback")
    ]
    samples.add(make_run("b", at(0), 2, heart_rate=100))
    reports.add(
        [
            make_zone_report("a", [(1, 1), (2, 1)], fetched=30),
            make_zone_report("b", [(1, 1)], fetched=2),
        ]
    )
    assert values(run_with_crash_and_restart(job), *columns) == [
        ("a", 50, "garmin"),
        ("b", 25, "garmin"),
    ]


def test_late_arriving_run_updates_entire_load_series(
    spark, source, landing, lake, athletes
):
    samples = landing("run_samples")
    job = runs.training_load(samples.stream, athletes, lake, TODAY)
    variable_power_run = make_hard_run(at(-3, 23.7), power=lambda i: 200 + i * i % 90)
    ingested_rows = []
    for new_rows in (
        variable_power_run[30:],
        make_run("too old", at(-99), 9, heart_rate=150),
        variable_power_run[:30] + make_easy_run(at(-9)),
    ):
        samples.add(new_rows)
        ingested_rows += new_rows
        expected_df = training_load.training_load_daily(
            spark, source(run_samples=ingested_rows, athletes=[athlete(lthr=165)])
        )
        assert_same_rows(run_with_crash_and_restart(job), expected_df)


def test_replay_runs_in_micro_batches_and_is_idempotent(spark, source, lake_dir):
    folder = source(
        run_samples=[
            sample for offset in range(9) for sample in make_run("a", at(offset), 1)
        ]
    )
    for _ in range(2):
        assert values(
            streams.stream_run_summaries(spark, folder, lake_dir), "sample_count"
        ) == [9]
    table = Lake(spark, lake_dir).live("run_summaries")
    assert [
        values(table.read_commits([commit]), "sample_count")
        for commit in table.commits()
    ] == [[3], [6], [9]]


def make_threshold_estimate(offset: int, heart_rate: object, **fields) -> dict:
    return make_document(
        "lactate_threshold",
        offset,
        {"speed_and_heart_rate": {"heartRate": heart_rate}},
        **fields,
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_weekly_zones,
        streams.stream_late_zones,
        streams.stream_training_load,
    ],
)
def test_restart_with_changed_thresholds_recomputes_stored_rows(
    spark, source, lake_dir, job
):
    samples = [
        row
        for athlete_id in (1, 2, 3)
        for row in make_run(
            "a", at(-1), 20, athlete_id=athlete_id, heart_rate=[120, 151] * 10
        )
    ]
    initial_df = job(
        spark,
        source(run_samples=samples, athletes=[athlete(lthr=150), athlete(2, lthr=150)]),
        lake_dir,
    )
    updated_source = source(
        run_samples=samples, athletes=[athlete(lthr=180), athlete(3, lthr=140)]
    )
    expected = job(spark, updated_source).toArrow()
    assert_same_rows(job(spark, updated_source, lake_dir), expected)
    assert initial_df.toArrow() != expected


def test_interrupted_refresh_is_undone_when_threshold_reverts(
    spark, source, lake, athletes
):
    live_tables = live.LiveTables(lake, lake.stream_folder("test"), live.WEEKLY_ZONES)
    with live_tables.threshold_changes(athletes):
        live_tables.refresh(
            athletes,
            live_tables.store(
                0, Feeds(spark, source(run_samples=make_hard_run(at(0)))).samples
            ),
        )
    higher_lthr_df = athletes.withColumn("lthr", athletes["lthr"] + 50)
    with pytest.raises(InterruptedError), live_tables.threshold_changes(
        higher_lthr_df
    ) as changed:
        live_tables.refresh(higher_lthr_df, changed=changed)
        raise InterruptedError
    with live_tables.threshold_changes(athletes) as changed:
        live_tables.refresh(athletes, changed=changed)
    assert values(live_tables.read(live.WEEKLY_ZONES), "z1_samples", "z5_samples") == [
        (0, 48)
    ]


def test_streamed_estimate_recomputes_only_affected_athletes_without_new_samples(
    spark, source, landing, lake
):
    samples, reports, snapshots = map(
        landing, ("run_samples", "zone_reports", "snapshot_docs")
    )
    profiles_df = Feeds(
        spark, source(athletes=[athlete(lthr=150, age=30), athlete(3, lthr=150)])
    ).profiles
    job = runs.threshold_changes(
        samples.stream, reports.stream, snapshots.stream, profiles_df, lake, TODAY
    )
    columns = "athlete_id", "lthr", "z2_samples", "z5_samples", "avg_pct_z2", "tss"
    unchanged_row = (3, 150, 0, 61, 0, 100)

    samples.add(
        [
            row
            for athlete_id in (1, 2, 3)
            for row in make_run("a", at(0), 61, athlete_id=athlete_id, heart_rate=150)
        ]
    )
    job.catch_up()
    assert values(job.read(), *columns) == [
        (1, *unchanged_row[1:]),
        (2, None, 0, 0, 0, None),
        unchanged_row,
    ]

    snapshots.add(
        [
            make_threshold_estimate(-2, 170.9),
            make_threshold_estimate(-5, 120, fetched=9),
            make_threshold_estimate(0, "200"),
        ]
    )
    snapshots.add([make_threshold_estimate(0, 150, athlete_id=2)])
    expected = [(1, 170, 61, 0, 100, 77.9), (2, *unchanged_row[1:]), unchanged_row]
    assert values(run_with_crash_and_restart(job), *columns) == expected
    assert values(lake.profiles.read(), "athlete_id", "lthr", "age") == [
        (1, 170, 30),
        (2, 150, None),
        (3, 150, None),
    ]
    table = lake.live("weekly_zone_samples")
    assert set(values(table.read_commits(table.commits()[1:]), "athlete_id")) == {1, 2}


def test_weekly_state_stays_bounded_over_a_year_without_dropping_late_samples(
    landing, lake
):
    samples = landing("run_samples")
    job = weeks.weekly_totals(samples.stream, lake, "7 days")
    state_row_counts = []
    for start_offset in range(-364, 0, 91):
        samples.add(
            [
                row
                for offset in range(start_offset, start_offset + 91)
                for row in make_run("a", at(offset), 1, heart_rate=100)
            ]
        )
        query = job.start()
        query.awaitTermination()
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert state_row_counts == [2] * 4

    for _ in range(2):
        samples.add(
            [
                row
                for offset in (-700, -210, 0)
                for row in make_run("late", at(offset), 1, heart_rate=190)
            ]
        )
        totals_df = run_with_crash_and_restart(job)
    assert sum(values(totals_df, "sample_count")) == 364 + 6
    week = get_single_row(totals_df.where(totals_df["week_start"] == day(-214)))
    assert (week["sample_count"], week["avg_heart_rate"], week["max_heart_rate"]) == (
        9,
        120,
        190,
    )
