"""Tests for the silver tables and the bronze-to-silver sync. Malformed payloads and archives are synthetic."""

import itertools
import json
from datetime import date, datetime
from pathlib import Path

import pytest

from pacelake.lakehouse import Lakehouse
from pacelake.operators.wellness import HEALTH
from pacelake.plans import profiles, runs, silver, sql
from pacelake.schemas import SILVER_SCHEMAS
from pacelake.sources.folders import Folder
from pacelake.sources.lake import Lake
from tests.builders import (
    at,
    day,
    make_document,
    make_download,
    make_exercise_set,
    make_health_doc,
    make_hydration_doc,
    listing,
    get_single_row,
    make_run,
    make_sleep_doc,
    make_strength_log,
    values,
    make_weight_doc,
    write_tables,
    make_zone_report,
)
from tests.comparison import assert_same_rows, run_sql
from tests.fit_files import make_recording


def test_rebuild_overwrites_table_and_quarantines_each_malformed_document_once(
    spark, source, lake_dir
):
    malformed_doc = make_document("sleep_data", 0, "[]")
    silver.silver_sleep(
        spark,
        source(daily_docs=[make_sleep_doc(-1), malformed_doc, malformed_doc]),
        lake_dir,
    )
    sleep_df = silver.silver_sleep(
        spark,
        source(daily_docs=[make_document("sleep_data", -2, {}), malformed_doc]),
        lake_dir,
    )
    assert values(sleep_df, "doc_date", "date") == [(day(-2), None)]
    quarantined_df = Lake(spark, lake_dir).quarantine("sleep").read()
    assert values(quarantined_df, "doc_id", "payload", "fault") == [
        (malformed_doc["doc_id"], "[]", "not_an_object")
    ]


def test_hydration_drops_day_when_latest_document_has_no_date(spark, source):
    docs = [
        make_hydration_doc(0, 900),
        make_document("hydration", 0, {"valueInML": 1}, fetched=1),
        make_hydration_doc(-1, None),
    ]
    assert values(
        silver.silver_hydration(spark, source(daily_docs=docs)), "date", "intake_ml"
    ) == [(day(-1), None)]


def test_weight_uses_latest_snapshot_and_history_merges_all_snapshots(spark, source):
    source_dir = source(
        snapshot_docs=[
            make_weight_doc(-5, [(-9, 71000), (-6, 70000)]),
            make_weight_doc(0, [(-6, 72345), (-6, 0)]),
        ]
    )
    assert values(silver.silver_weight(spark, source_dir), "entry_no", "weight_kg") == [
        (1, 72.34),
        (2, None),
    ]
    assert values(
        silver.weight_history_merge(spark, source_dir),
        "date",
        "snapshot_date",
        "weight_kg",
        "snapshots",
    ) == [
        (day(-9), day(-5), 71.0, 1),
        (day(-6), day(0), None, 2),
    ]


def test_zone_shares_use_first_non_empty_report(spark, source):
    reports = [
        make_zone_report("a", [None, (None, 50)]),
        make_zone_report("a", [(1, 999), (2, None), (1, 1), (6, 15), None], fetched=1),
        make_zone_report("a", [(5, 100)], fetched=2),
        make_zone_report("timeless", [(1, 0)]),
        make_zone_report("timeless", [(1, 10)], fetched=1),
    ]
    zones_df = silver.silver_hr_zones(spark, source(zone_reports=reports))
    assert values(
        zones_df, "activity_id", "pct_z1", "pct_z2", "pct_z5", "total_seconds_in_zones"
    ) == [("a", 6.2, 0, 0, 16)]


def test_strength_sessions_use_first_valid_listing(spark, source, lake_dir):
    entries = [
        listing("a", "strength_training", 0, start_time_local="2025-02-30 07:00:00"),
        listing("a", "strength_training", 0, fetched=1, duration=1515),
        listing("a", "strength_training", 0, fetched=2, duration=9),
        listing("b", "strength_training ", 0),
    ]
    session = get_single_row(
        silver.silver_strength_sessions(spark, source(activity_list=entries), lake_dir)
    )
    assert (session["duration_min"], session["active_min"], session["pct_z1"]) == (
        25.2,
        0,
        None,
    )
    assert values(
        Lake(spark, lake_dir).quarantine("strength_sessions").read(), "fault"
    ) == ["no_start_date"]


def test_strength_sets_deduplicate_exercises_and_preserve_order(spark, source):
    sets = [
        make_exercise_set(("ROW", "a"), set_type="REST"),
        None,
        make_exercise_set(
            ("SQUAT", None),
            None,
            (None, None),
            ("SQUAT", None),
            start_time="2025-03-14T07:00:00.5",
        ),
        make_exercise_set(),
    ]
    logs = [
        make_strength_log("a", 0, sets),
        make_strength_log("b", 0, []),
        make_strength_log("b", 0, sets, fetched=1),
    ]
    sets_df = silver.silver_strength_sets(spark, source(strength_logs=logs))
    start_time = datetime(2025, 3, 14, 7, 0, 0, 500000)
    assert values(
        sets_df,
        "activity_id",
        "set_no",
        "exercise_no",
        "exercise_category",
        "reps",
        "set_start_time",
    ) == [
        ("a", 3, 1, "SQUAT", 10, start_time),
        ("a", 3, 2, None, 10, start_time),
    ]


def test_late_corrections_are_upserted_without_original_documents(
    spark, source, lake_dir
):
    silver.silver_health(
        spark,
        source(daily_docs=[make_health_doc(-9, hrv=40), make_health_doc(-8, hrv=41)]),
        lake_dir,
    )
    corrections_dir = source(
        daily_docs=[
            make_health_doc(-8, hrv=None, fetched=7),
            make_health_doc(0, hrv=42),
        ]
    )
    expected = [
        (day(-9), 40, "kept"),
        (day(-8), None, "updated"),
        (day(0), 42, "inserted"),
    ]
    stale_dir = source(daily_docs=[make_health_doc(-8, hrv=99, fetched=6)])
    for source_dir in (corrections_dir, corrections_dir, stale_dir):
        merged_df = silver.merge_late_corrections(spark, source_dir, lake_dir)
        assert values(merged_df, "doc_date", "hrv_last_night_avg", "action") == expected
    table = Lake(spark, lake_dir).daily(HEALTH)
    assert table.read_commits(table.commits()[1:2]).count() == 2


def test_sync_output_matches_individual_jobs(spark, sample_dir, lake_dir):
    counts_df = silver.sync_bronze_to_silver(spark, sample_dir, lake_dir)
    row_counts = dict(counts_df.groupBy("table_name").sum("row_count").collect())
    for name in SILVER_SCHEMAS.keys() - {"runs"}:
        expected = run_sql(sample_dir, sql.load_statement(f"silver_{name}"))
        assert_same_rows(spark.table(f"gold_{name}"), expected)
        assert row_counts[name] == expected.num_rows
    raw_samples = run_sql(sample_dir, "SELECT * FROM run_samples")
    assert_same_rows(
        spark.table("gold_runs")
        .where("archive_id IS NULL")
        .select(raw_samples.column_names),
        raw_samples,
    )
    assert (
        row_counts["runs"]
        == raw_samples.num_rows + silver.silver_run_samples(spark, sample_dir).count()
    )


@pytest.mark.parametrize("commits_before_stop", [0, 9, 15, 28])
def test_interrupted_sync_completes_on_rerun(
    spark, source, lake_dir, monkeypatch, commits_before_stop
):
    source_dir = source(
        daily_docs=[
            make_sleep_doc(-1),
            make_sleep_doc(0),
            make_document("sleep_data", -2, "{"),
            make_document("health_telemetry", 0, {}),
        ],
        run_samples=make_run("stored", at(-20, 23.99), 2) * 2,
        run_archives=[
            make_download("stored", make_recording(1)),
            make_download("new", b"junk"),
            make_download("new", make_recording(1, 2, 3)),
        ],
    )
    original_publish = Folder.publish
    commit_counter = itertools.count()

    def publish_until_interrupted(self, name, text):
        if next(commit_counter) >= commits_before_stop:
            raise InterruptedError
        original_publish(self, name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", publish_until_interrupted)
        silver.sync_bronze_to_silver(spark, source_dir, lake_dir)
    counts_df = silver.sync_bronze_to_silver(spark, source_dir, lake_dir)
    assert values(counts_df, "table_name", "row_count", "first_date", "last_date") == [
        ("health", 1, None, None),
        ("runs", 7, day(-20), day(0)),
        ("sleep", 2, day(-1), day(0)),
    ]
    lake = Lake(spark, lake_dir)
    assert (
        lake.quarantine("sleep").read().count()
        == lake.quarantine("run_archives").read().count()
        == 1
    )


def test_incremental_sync_appends_only_new_runs(spark, source, lake_dir):
    first_run = make_run("first", at(-1), 2)
    second_run = make_run("second", at(0), 3)
    silver.sync_bronze_to_silver(spark, source(run_samples=first_run), lake_dir)
    assert (
        get_single_row(
            silver.sync_bronze_to_silver(
                spark, source(run_samples=first_run + second_run), lake_dir
            )
        )["row_count"]
        == 5
    )


def test_reports_on_synced_dir_use_stored_runs_and_aggregates(spark, source):
    source_dir = source(
        run_samples=make_run("delivered", at(-1), 2),
        run_archives=[make_download("decoded", make_recording(140, 150))],
    )
    assert values(runs.run_summary(spark, source_dir), "activity_id") == ["delivered"]
    silver.silver_run_samples(spark, source_dir, source_dir)
    assert values(runs.run_summary(spark, source_dir), "activity_id") == [
        "decoded",
        "delivered",
    ]
    silver.sync_bronze_to_silver(spark, source_dir, source_dir)
    assert values(runs.run_zone_shares(spark, source_dir), "activity_id", "pct_z2") == [
        ("decoded", 50),
        ("delivered", 0),
    ]
    for file in Path(source_dir, "silver/runs").rglob("*.parquet"):
        file.write_bytes(b"unreadable on purpose")
    silver.silver_run_samples(
        spark,
        source(run_archives=[make_download("later", make_recording(99))]),
        source_dir,
    )
    assert values(
        runs.run_summary(spark, source_dir), "activity_id", "avg_heart_rate"
    ) == [
        ("decoded", 145),
        ("delivered", None),
        ("later", 99),
    ]


def test_in_place_sync_rebuilds_from_raw_tables(spark, source):
    source_dir = source(zone_reports=[make_zone_report("old", [(1, 1)])])
    silver.sync_bronze_to_silver(spark, source_dir, source_dir)
    write_tables(Path(source_dir), zone_reports=[make_zone_report("new", [(1, 1)])])
    silver.sync_bronze_to_silver(spark, source_dir, source_dir)
    assert values(spark.table("gold_hr_zones"), "activity_id") == ["new"]


def test_raw_export_files_populate_all_silver_tables(spark, tmp_path, lake_dir):
    today = day(0)
    active_set = {
        "setType": "ACTIVE",
        "repetitionCount": 8.0,
        "exercises": [{"category": "SQUAT"}],
    }
    zones = {"1": {"seconds_in_zone": 30}, "other": {"seconds_in_zone": 10}}
    strength_activity = {"activity_id": 88, "date": str(today)}
    files = {
        **{
            f"{row['kind']}_{today}.json": row["payload"]
            for row in (make_sleep_doc(0), make_health_doc(0), make_hydration_doc(0, 9))
        },
        f"weight_history_{today}.json": make_weight_doc(0, [(0, 70000)])["payload"],
        f"hr_zones_{today}_77.json": {
            "activity_id": "77",
            "date": str(today),
            "zones": zones,
        },
        f"strength_training_{today}_88.json": strength_activity
        | {"name": "Legs", "duration_sec": 600, "total_reps": 8},
        f"strength_training_{today}_89.json": '{"name": "cut o',
        f"strength_sets_{today}_88.json": strength_activity
        | {"exercise_sets": [active_set]},
        "athlete_config.json": {
            "lthr": 165,
            "shoes": [{"name": "Tempo", "start_date": "2025-01-01"}],
        },
        "daily_inputs.json": {str(today): {"soreness": 4}},
    }
    athlete_dir = tmp_path / "raw/athlete_id=1"
    athlete_dir.mkdir(parents=True)
    for name, content in files.items():
        (athlete_dir / name).write_text(
            content if isinstance(content, str) else json.dumps(content, indent=4)
        )
    (athlete_dir / f"run_{today}_77.zip").write_bytes(make_recording(*[165] * 61))

    counts_df = silver.sync_bronze_to_silver(spark, str(tmp_path), lake_dir)
    assert dict(values(counts_df, "table_name", "row_count")) == dict.fromkeys(
        SILVER_SCHEMAS, 1
    ) | {"runs": 61}
    assert set(values(counts_df, "last_date")) == {today}
    assert values(
        Lake(spark, lake_dir).quarantine("strength_sessions").read(), "activity_id"
    ) == ["89"]
    reports = Lakehouse(spark, lake_dir, str(tmp_path)).reports(today)
    assert get_single_row(reports.training_load())["tss_today"] == 100
    session = get_single_row(reports.strength_sessions())
    assert (
        session["name"],
        session["duration_min"],
        session["exercises"][0]["total_reps"],
    ) == ("Legs", 10, 8)
    assert get_single_row(reports.context())["profile"]["shoes"][0][
        "start_date"
    ] == date(2025, 1, 1)
    assert values(
        profiles.soreness_upsert(spark, str(tmp_path)), "date", "soreness"
    ) == [(today, 4)]


def test_missing_source_dir_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        silver.silver_sleep(spark, str(tmp_path / "nowhere"))
