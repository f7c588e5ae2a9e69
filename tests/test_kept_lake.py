"""Incremental runs against an existing lake must match a full rebuild. All test data is synthetic."""

import itertools
import json

import pytest

from pacelake.operators.wellness import HEALTH, HEALTH_SECTIONS
from pacelake.plans import intensity, landing, overview, profiles, runs, silver, streams
from pacelake.schemas import SILVER_SCHEMAS
from pacelake.sources import tables
from pacelake.sources.lake import Lake
from tests.builders import (
    at,
    athlete,
    make_checkin,
    day,
    make_document,
    make_download,
    make_easy_run,
    make_hard_run,
    make_health_doc,
    get_single_row,
    make_run,
    make_sleep_doc,
    values,
    make_zone_report,
)
from tests.comparison import assert_same_rows
from tests.fit_files import make_recording


@pytest.mark.parametrize(
    "cumulative", [True, False], ids=["growing source", "only new rows"]
)
def test_run_split_across_batches_is_complete_and_keeps_source_duplicates(
    spark, source, lake_dir, monkeypatch, cumulative
):
    monkeypatch.setattr(tables, "MAX_WRITES", 3)
    samples = make_run(
        "a", at(-14, 23.9), 10, heart_rate=lambda i: 120 + i, distance=lambda i: 200 * i
    )
    chunks = [samples[6:], samples[:3] * 2 + make_easy_run(at(0)), samples[3:6]]
    batches = list(itertools.accumulate(chunks)) if cumulative else chunks
    for batch in (*batches, batches[-1]):
        counts_df = silver.sync_bronze_to_silver(
            spark, source(run_samples=batch), lake_dir
        )
    full_source_dir = source(run_samples=sum(chunks, []))
    assert get_single_row(counts_df)["row_count"] == 73
    for report in (runs.run_summary, runs.recent_runs):
        assert_same_rows(report(spark, lake_dir), report(spark, full_source_dir))


def test_incremental_refresh_matches_full_rebuild(spark, source, lake_dir, tmp_path):
    hard_run = make_hard_run(at(-4))
    late_samples = [
        sample | {"synced_at": at(-1)}
        for sample in hard_run[:20] + make_run("watch", at(-3), 5, heart_rate=100)
    ]
    source_dir = source(
        athletes=[athlete(lthr=160), athlete(2)],
        run_samples=hard_run[20:] + late_samples,
        run_archives=[
            make_download(name, make_recording(150, 150), fetched=-3)
            for name in ("watch", "only decoded")
        ],
        daily_docs=[
            make_health_doc(-4, hrv=60),
            make_health_doc(-3, hrv=40),
            make_health_doc(0, hrv=45),
            make_sleep_doc(0),
        ],
        snapshot_docs=[
            make_document(
                "lactate_threshold", -3, {"speed_and_heart_rate": {"heartRate": 170}}
            ),
            make_document("lactate_threshold", 0, {}),
            make_document(
                "lactate_threshold",
                -3,
                {"speed_and_heart_rate": {"heartRate": 150}},
                athlete_id=3,
            ),
        ],
    )
    columns = (
        "athlete_id",
        "lthr",
        "run_count",
        "sample_count",
        "data_date",
        "hrv_delta_ms",
    )
    first_report_df = overview.refresh_lake(
        spark, source_dir, lake_dir, day(-2), arrived_before=at(-1, 0)
    )
    assert values(first_report_df, *columns) == [
        (1, 170, 3, 32, day(-3), -20),
        (2, None, 0, 0, None, None),
    ]
    for _ in range(2):
        second_report_df = overview.refresh_lake(spark, source_dir, lake_dir)
        assert values(second_report_df, *columns) == [
            (1, 170, 3, 55, day(0), -5),
            (2, None, 0, 0, None, None),
        ]
    assert spark.table("gold_runs").count() == 55

    silver.sync_bronze_to_silver(spark, source_dir, str(tmp_path / "fresh"))
    incremental_lake = Lake(spark, lake_dir)
    rebuilt_lake = Lake(spark, str(tmp_path / "fresh"))
    for name in SILVER_SCHEMAS:
        assert_same_rows(
            incremental_lake.read_silver(name), rebuilt_lake.read_silver(name)
        )
    assert_same_rows(
        incremental_lake.gold(f"daily_report/{day(-2)}").read(), first_report_df
    )


@pytest.mark.parametrize(
    "job", [job for name, job in vars(streams).items() if name.startswith("stream_")]
)
def test_stream_ingests_data_landed_since_last_run(spark, source, lake_dir, job):
    hard_run = make_hard_run(at(-3))
    initial_rows = {
        "athletes": [athlete(lthr=165)],
        "run_samples": hard_run[30:],
        "daily_docs": [make_health_doc(-1, battery=10)],
        "run_archives": [
            make_download("decoded", make_recording(1)),
            make_download("easy", make_recording(2)),
        ],
        "zone_reports": [],
    }
    new_rows = {
        "run_samples": hard_run[:31] + make_easy_run(at(-3)),
        "daily_docs": [make_health_doc(-1, battery=20, fetched=1)],
        "run_archives": [make_download("later", make_recording(3))],
        "zone_reports": [make_zone_report("hard", [(1, 1)])],
    }
    full_source_dir = source(
        **{name: rows + new_rows.get(name, []) for name, rows in initial_rows.items()}
    )
    initial = job(spark, source(**initial_rows), lake_dir).toArrow()
    expected = job(spark, full_source_dir).toArrow()
    assert initial != expected
    for _ in range(2):
        assert_same_rows(job(spark, full_source_dir, lake_dir), expected)


@pytest.mark.parametrize(
    "earlier_job",
    [silver.merge_late_corrections, silver.silver_health, streams.stream_daily_sync],
)
def test_merge_is_independent_of_how_target_table_was_built(
    spark, source, lake_dir, earlier_job
):
    initial_docs = [
        make_health_doc(-9, hrv=1),
        make_health_doc(-8, hrv=2),
        make_health_doc(-8, hrv=3, fetched=7),
        make_health_doc(-7, hrv=4, fetched=7),
    ]
    backfilled_docs = [
        make_health_doc(-20, hrv=5),
        make_health_doc(-9, hrv=6, fetched=1),
        make_health_doc(-7, hrv=7),
    ]
    earlier_job(spark, source(daily_docs=initial_docs), lake_dir)
    source_dir = source(
        daily_docs=[*initial_docs, *backfilled_docs, make_health_doc(0, hrv=8)]
    )
    for _ in range(2):
        assert values(
            silver.merge_late_corrections(spark, source_dir, lake_dir),
            "hrv_last_night_avg",
            "action",
        ) == [
            (3, "updated"),
            (4, "updated"),
            (5, "kept"),
            (6, "kept"),
            (8, "inserted"),
        ]
        Lake(spark, lake_dir).daily(HEALTH).compact(above=1)
        source_dir = source()


def test_late_and_corrected_sections_update_health_document(spark, source, lake_dir):
    def make_response(response_id: int, section: str, hour: int, payload: str) -> dict:
        metadata = {"response_id": response_id, "fetched_at": at(0, hour)}
        return metadata | {
            "athlete_id": 1,
            "doc_date": day(0),
            "section": section,
            "payload": payload,
        }

    def land_and_read_summaries(*responses: dict) -> list:
        landing.land_health_bundles(
            spark, source(health_responses=list(responses)), lake_dir
        )
        return [
            json.loads(payload)["summary"]
            for payload in values(Lake(spark, lake_dir).documents.read(), "payload")
        ]

    assert (
        land_and_read_summaries(
            *(
                make_response(50 + i, section, 20, "0")
                for i, section in enumerate(HEALTH_SECTIONS[1:])
            )
        )
        == []
    )
    assert land_and_read_summaries(make_response(99, "summary", 8, "1")) == [1]
    assert land_and_read_summaries(make_response(2, "summary", 9, "2")) == [2]
    assert land_and_read_summaries(make_response(3, "summary", 7, "3")) == [2]


def test_source_profile_changes_propagate_to_stored_profile(spark, source):
    estimate = make_document(
        "lactate_threshold",
        0,
        {"speed_and_heart_rate": {"heartRate": 150}},
        athlete_id=2,
    )
    initial_dir = source(
        athletes=[athlete(lthr=160), athlete(2, lthr=160, age=30)],
        snapshot_docs=[estimate],
    )
    updated_dir = source(athletes=[athlete(lthr=175), athlete(2, lthr=160, age=31)])
    profiles.lthr_update(spark, initial_dir, updated_dir)
    assert values(
        intensity.heart_rate_profile(spark, updated_dir), "athlete_id", "lthr_bpm"
    ) == [(1, 175), (2, 150)]
    assert values(
        profiles.lthr_update(spark, updated_dir, updated_dir), "old_lthr", "lthr"
    ) == [(150, 150), (175, 175)]
    assert values(Lake(spark, updated_dir).profiles.read(), "lthr", "age") == [
        (150, 31),
        (175, None),
    ]


def test_checkin_upsert_preserves_other_dates_and_newer_records(
    spark, source, lake_dir
):
    snapshots = [make_document("daily_inputs", 0, {str(day(-9)): {"soreness": 2}})]
    first_batch = [make_checkin(-2, 3), make_checkin(-1, 4, hour=9)]
    second_batch = [make_checkin(-1, 9, hour=8), make_checkin(0, 5)]
    profiles.soreness_upsert(
        spark, source(snapshot_docs=snapshots, checkins=first_batch), lake_dir
    )
    stored_df = profiles.soreness_upsert(spark, source(checkins=second_batch), lake_dir)
    assert values(stored_df, "soreness") == [2, 3, 4, 5]
    assert_same_rows(
        stored_df,
        profiles.soreness_upsert(
            spark, source(snapshot_docs=snapshots, checkins=first_batch + second_batch)
        ),
    )
