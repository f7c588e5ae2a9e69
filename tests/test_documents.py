"""Tests for parsing and landing JSON documents. The malformed payloads are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from pacelake.operators import documents
from pacelake.plans import landing, silver
from pacelake.plans.feeds import Feeds
from pacelake.sources import raw_files
from pacelake.sources.lake import Lake
from tests.builders import (
    at,
    athlete,
    day,
    make_document,
    make_download,
    make_health_doc,
    make_hydration_doc,
    listing,
    get_single_row,
    make_run,
    make_sleep_doc,
    make_strength_log,
    values,
    make_zone_report,
)
from tests.comparison import assert_same_rows

FAULT_BY_PAYLOAD = {
    "{}": None,
    ' \n{"a": {"b": 1, "b": 2}, "雲": "\\u00e9"}\n': None,
    None: "empty",
    "": "empty",
    "null": "not_an_object",
    "[{}]": "not_an_object",
    '"{}"': "not_an_object",
    '{"a": 1': "invalid_json",
    '{"a": 1,}': "invalid_json",
    "{'a': 1}": "invalid_json",
    '{"a": NaN}': "invalid_json",
    "{} trailing": "invalid_json",
    "{}, {}": "invalid_json",
    "{}] trailing": "invalid_json",
    "{}]} trailing": "invalid_json",
    '{}], "items": [{}, {}': "invalid_json",
    '{"skipped": [01]}': "invalid_json",
    '{"skipped": "a\tb"}': "invalid_json",
    '{"skipped": "\\x"}': "invalid_json",
    "<html>busy</html>": "invalid_json",
}


def test_payload_must_be_exactly_one_json_object(spark, source):
    feeds = Feeds(
        spark,
        source(
            daily_docs=[
                make_document("hydration", 0, payload) for payload in FAULT_BY_PAYLOAD
            ]
        ),
    )
    assert (
        dict(values(documents.check(feeds.raw("daily_docs")), "payload", "fault"))
        == FAULT_BY_PAYLOAD
    )


def test_type_mismatch_nulls_only_the_affected_field(spark, source):
    payload = {
        "date": 20250314,
        "summary": {
            "restingHeartRate": 52.9,
            "averageStressLevel": -1,
            "totalSteps": "900",
            "activeKilocalories": True,
        },
        "hrv": {"hrvSummary": {"weeklyAvg": [40], "lastNightAvg": 38, "status": 7}},
        "body_battery": [
            {"bodyBatteryValuesArray": ["junk", [9, 70], [1, 85.0]]},
            {"bodyBatteryValuesArray": [[2, 5]]},
        ],
        "training_status": {
            "trainingStatusPhrase": " Peaking ",
            "mostRecentVO2Max": {"generic": None},
        },
    }
    row = get_single_row(
        Feeds(
            spark, source(daily_docs=[make_document("health_telemetry", 0, payload)])
        ).silver("health")
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "athlete_id": 1,
        "doc_date": day(0),
        "resting_heart_rate": 52,
        "avg_stress_level": -1,
        "hrv_last_night_avg": 38,
        "body_battery_end": 85,
        "training_status_phrase": " Peaking ",
    }


def test_detects_single_type_mismatch_in_document(spark, source):
    string_cases = {'"7"': "7", '"[x"': "[x", '"雲 👟"': "雲 👟"} | dict.fromkeys(
        ["7", "-1.5e30", "1e999", "true", "[]", '{"a": 1}']
    )
    numeric_cases = {"0": 0, "1e2": 100} | dict.fromkeys(
        ['"7"', '"NaN"', '"Infinity"', '""', "false", "[7]"]
    )
    for field, expected in {
        "lastEntryTimestampLocal": string_cases,
        "valueInML": numeric_cases,
    }.items():
        fetches = [
            make_document("hydration", 0, f'{{"{field}": 1, "{field}": {value}}}')
            for value in expected
        ]
        parsed_df = documents.read(
            Feeds(spark, source(daily_docs=fetches)).raw("daily_docs"), "hydration"
        )
        assert [doc[field] for _, doc in values(parsed_df, "doc_id", "doc")] == list(
            expected.values()
        )


def test_latest_valid_fetch_replaces_entire_document(spark, source):
    fetches = [
        make_health_doc(0, hrv=None, battery=None, fetched=2),
        make_health_doc(0, fetched=1),
        make_document("health_telemetry", 0, "{", fetched=3),
    ]
    health_df = Feeds(spark, source(daily_docs=fetches * 2)).silver("health")
    assert values(
        health_df, "resting_heart_rate", "hrv_last_night_avg", "body_battery_end"
    ) == [(50, None, None)]


def test_landing_upserts_refetches_and_preserves_other_documents(
    spark, source, lake_dir
):
    older = make_sleep_doc(0, 60)
    newer = make_sleep_doc(0, 70, fetched=1)
    other = make_health_doc(-40)
    malformed = make_document("sleep_data", 0, "{", fetched=5)
    landing.land_documents(
        spark, source(daily_docs=[newer, other, malformed]), lake_dir
    )
    second_batch_dir = source(daily_docs=[older, older, malformed])
    landed_df = landing.land_documents(spark, second_batch_dir, lake_dir)
    assert values(landed_df, "file_name", "payload", "versions") == [
        (f"health_telemetry_{day(-40)}.json", other["payload"], 1),
        (f"sleep_data_{day(0)}.json", newer["payload"], 2),
    ]
    assert_same_rows(
        landing.land_documents(spark, second_batch_dir, lake_dir), landed_df
    )
    assert values(Lake(spark, lake_dir).quarantine("documents").read(), "doc_id") == [
        malformed["doc_id"]
    ]


def test_bronze_read_prunes_partitions_by_kind_and_date_range(spark, source, lake_dir):
    landing.land_documents(
        spark,
        source(
            daily_docs=[
                make_sleep_doc(0),
                make_sleep_doc(-5),
                make_sleep_doc(-40),
                make_health_doc(0),
            ]
        ),
        lake_dir,
    )
    for file in Path(lake_dir, "bronze/documents").rglob("*.parquet"):
        if "kind=sleep_data/doc_month=2025-03-01" not in str(file):
            file.write_bytes(b"unreadable on purpose")
    assert values(
        Lake(spark, lake_dir).documents_between("sleep_data", day(-1), day(0)),
        "doc_date",
    ) == [day(0)]


def test_bronze_files_are_sorted_by_date(spark, sample_dir, lake_dir):
    landing.land_documents(spark, sample_dir, lake_dir)
    files = Path(lake_dir, "bronze/documents").rglob("*.parquet")
    dates_by_file = [
        pq.ParquetFile(file).read()["doc_date"].to_pylist() for file in files
    ]
    assert dates_by_file and all(dates == sorted(dates) for dates in dates_by_file)


def test_complete_health_bundles_land_as_documents_readable_by_silver(
    spark, source, lake_dir
):
    sections = {
        "summary": '{"totalSteps": 9}',
        "body_battery": "[]",
        "hrv": "null",
        "stress": "{}",
        "training_status": "3",
    }
    section_payloads = [(0, name, text) for name, text in sections.items()]
    section_payloads += [
        (0, "summary", '{"totalSt'),
        (0, "spo2", "{}"),
        (-1, "summary", "{}"),
        (-1, "hrv", ""),
    ]
    responses = [
        {
            "response_id": i,
            "athlete_id": 1,
            "doc_date": day(offset),
            "section": name,
            "fetched_at": at(1),
            "payload": text,
        }
        for i, (offset, name, text) in enumerate(section_payloads)
    ]
    bundles_df = landing.land_health_bundles(
        spark, source(health_responses=responses * 2), lake_dir
    )
    assert values(bundles_df, "doc_date", "hrv", "complete") == [
        (day(-1), None, False),
        (day(0), "null", True),
    ]
    lake = Lake(spark, lake_dir)
    expected = {"date": str(day(0))} | {
        name: json.loads(text) for name, text in sections.items()
    }
    assert json.loads(get_single_row(lake.documents.read())["payload"]) == expected
    assert values(lake.quarantine("health_responses").read(), "fault") == [
        "empty",
        "invalid_json",
        "unknown_section",
    ]
    assert values(silver.silver_health(spark, lake_dir, lake_dir), "date", "steps") == [
        (day(0), 9)
    ]


def test_raw_files_are_selected_by_name_pattern(spark, tmp_path):
    files = {
        "athlete_id=7/race_predictions_2025-03-01.json": json.dumps(
            {"time5K": 1265, "time10K": "fast"}, indent=4
        ),
        "athlete_id=7/race_predictions_2025-03-02.json": "{}",
        "athlete_id=8/race_predictions_2025-01-01.json": '{"time5K": 0}',
        "athlete_id=8/hydration_2025-01-01.json": '{"valueInML": 500}',
        "athlete_id=8/race_predictions_2025-01-02.json.tmp": "{}",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    assert values(
        landing.prediction_files(spark, tmp_path),
        "athlete_id",
        "is_latest",
        "time_5k",
        "time_10k",
    ) == [
        (7, False, 1265.0, None),
        (7, True, None, None),
        (8, True, 0.0, None),
    ]
    files_df = raw_files.read_binary_files(spark, tmp_path)
    hydration_df = documents.read(
        raw_files.read_documents(files_df, ["hydration"]), "hydration"
    )
    assert values(
        hydration_df.select("athlete_id", "doc.valueInML"), "athlete_id", "valueInML"
    ) == [(8, 500.0)]
    assert raw_files.read_documents(files_df, ["sleep_data"]).isEmpty()


def test_due_days_look_back_to_last_sleep_date_or_refresh_start(spark, source):
    landed_docs = [
        make_document("sleep_data", -3, None),
        make_sleep_doc(1),
        make_health_doc(-2),
        make_health_doc(-1),
        make_hydration_doc(-7, 1),
        make_hydration_doc(-8, 1),
    ]
    due_rows = landing.sync_due_days(
        spark, source(daily_docs=landed_docs, athletes=[athlete(2)])
    ).collect()
    reasons = {
        (row.athlete_id, row.kind, (row.date - day(0)).days): row.reason
        for row in due_rows
    }
    assert [key for key, reason in sorted(reasons.items()) if reason == "refresh"] == [
        (1, "health_telemetry", -1),
        (1, "hydration", -7),
    ]
    assert sorted(
        offset
        for athlete_id, kind, offset in reasons
        if (athlete_id, kind) == (1, "health_telemetry")
    ) == [-3, -1, 0]
    assert sum(athlete_id == 2 for athlete_id, *_ in reasons) == 2 + 2 + 8


def test_due_activities_match_exact_ids(spark, source, lake_dir):
    source_dir = source(
        activity_list=[
            *(
                listing(activity_id, "running", -1)
                for activity_id in ("12", "123", "1234")
            ),
            listing("5", "strength_training", -9),
            listing("6", "strength_training", 0),
            listing("future", "running", 1),
            listing("ride", "cycling", 0),
            listing(None, "running", 0),
        ],
        run_samples=make_run("123", at(-1), 1),
        run_archives=[
            make_download("1234", None),
            make_download("12", None, name="ride_{}.zip"),
        ],
        zone_reports=[
            make_zone_report("123", [(1, 0)]),
            make_zone_report("1234", [None, (None, 5)]),
        ],
        strength_logs=[make_strength_log("6", 0, [])],
    )
    missing_items = [
        ("12", "hr_zones"),
        ("12", "run_archive"),
        ("1234", "hr_zones"),
        ("5", "strength_sets"),
    ]
    assert (
        values(
            landing.sync_due_activities(spark, source_dir, lake_dir),
            "activity_id",
            "item",
        )
        == missing_items
    )
    assert (
        values(
            landing.sync_due_activities(spark, source_dir, lake_dir, since=day(-1)),
            "activity_id",
            "item",
        )
        == missing_items[:3]
    )
    assert values(
        Lake(spark, lake_dir).quarantine("activity_list").read(), "fault"
    ) == ["no_activity_id"]
