"""Tests for syncing from a raw folder. All files, valid or malformed, are synthetic."""

import json
from datetime import date, timedelta
from pathlib import Path

from pacelake.plans.exports import CONTROL_COLUMNS, run_extra_fields, sync_raw_folder
from pacelake.schemas import SILVER_SCHEMAS
from pacelake.sources.fit import read_records
from pacelake.sources.lake import Lake
from tests.builders import (
    TODAY,
    at,
    day,
    make_health_doc,
    make_hydration_doc,
    get_single_row,
    make_sleep_doc,
    values,
    make_weight_doc,
)
from tests.comparison import assert_same_rows
from tests.fit_files import (
    FIT_EPOCH,
    make_fit_file,
    encode_messages,
    make_recording,
    make_zip,
)


def write_export(root: Path, files: dict[str, dict | str | bytes]) -> str:
    partition_dir = root / "athlete_id=1"
    partition_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        text = json.dumps(content, indent=2) if isinstance(content, dict) else content
        (partition_dir / name).write_bytes(
            text.encode() if isinstance(text, str) else text
        )
    return str(root)


def make_activity(activity_id: object, **fields) -> dict:
    return {"activity_id": activity_id, "date": str(TODAY)} | fields


def make_zone_file(activity_id: object, *seconds: int) -> dict:
    return make_activity(
        activity_id,
        zones={
            zone: {"seconds_in_zone": duration}
            for zone, duration in enumerate(seconds, 1)
        },
    )


FILES = {
    **{
        f"{row['kind']}_{TODAY}.json": row["payload"]
        for row in (
            make_sleep_doc(0, 71),
            make_health_doc(0),
            make_hydration_doc(0, 900),
        )
    },
    f"weight_history_{day(-1)}.json": make_weight_doc(0, [(0, 70000)])["payload"],
    f"weight_history_{TODAY}.json": '{"cut": ',
    f"hr_zones_{day(-2)}_7.json": make_zone_file(7),
    f"hr_zones_{day(-1)}_a.json": make_zone_file(7.0, 3, 1),
    f"hr_zones_{day(-1)}_b.json": make_zone_file("7", 1, 1),
    f"hr_zones_{TODAY}_9.json": make_zone_file(None, 1),
    f"strength_training_{TODAY}_8.json": make_activity(8, duration_sec=600),
    f"strength_training_{TODAY}_9.json": make_activity(9, date="2025-02-30"),
    f"strength_sets_{TODAY}_8.json": make_activity(
        "8",
        exercise_sets=[
            {
                "setType": "ACTIVE",
                "repetitionCount": 12,
                "exercises": [{"category": "ROW"}],
            }
        ],
    ),
    f"run_{day(-2)}_7.zip": b"junk",
    f"run_{day(-1)}_7.zip": make_recording(140, 150),
    f"run_{TODAY}_7.zip": make_recording(1, 2, 3),
    "athlete_config.json": {
        "lthr": 165,
        "shoes": [{"name": "Tempo", "start_date": "2025-01-01"}],
    },
    f"sleep_data_{day(-1)}.json": "",
    **dict.fromkeys(
        [
            f"sleep_data_{TODAY}.json.bak",
            "sleep_data_2025-02-30.json",
            f"Hydration_{TODAY}.json",
        ],
        "{",
    ),
}


def test_loads_valid_files_and_quarantines_invalid_files(spark, tmp_path, lake_dir):
    totals_df = sync_raw_folder(spark, write_export(tmp_path / "raw", FILES), lake_dir)
    assert {
        name: metrics
        for name, *metrics in values(totals_df, "table_name", "row_count", "total")
    } == {
        "sleep": [1, 71],
        "health": [1, None],
        "hydration": [1, 900],
        "weight": [1, 70],
        "hr_zones": [1, 25],
        "strength_sessions": [1, 10],
        "strength_sets": [1, 12],
        "runs": [2, None],
        "profile": [1, 165],
        "quarantine": [4, None],
    }
    lake = Lake(spark, lake_dir)
    assert get_single_row(lake.profiles.read())["shoes"] == [
        {"name": "Tempo", "start_date": date(2025, 1, 1), "max_km": None}
    ]
    quarantined = values(
        lake.unsound_files.read().where("file_name LIKE 'hr_zones%'"),
        "file_name",
        "fault",
    )
    assert quarantined == [(f"hr_zones_{TODAY}_9.json", "no_activity_id")]
    assert values(spark.table("gold_runs"), "heart_rate") == [140, 150]


def test_second_sync_loads_changed_and_new_files(spark, tmp_path, lake_dir):
    raw_dir = write_export(tmp_path / "raw", FILES)
    sync_raw_folder(spark, raw_dir, lake_dir)
    changes = {
        f"sleep_data_{TODAY}.json": "[",
        f"hr_zones_{TODAY}_9.json": make_zone_file(9, 1),
        "athlete_config.json": {},
    }
    write_export(
        tmp_path / "raw", changes | {f"run_{TODAY}_10.zip": make_recording(99)}
    )
    assert_same_rows(
        sync_raw_folder(spark, raw_dir, lake_dir), sync_raw_folder(spark, raw_dir)
    )


def test_empty_folder_produces_empty_tables_with_schema(spark, tmp_path):
    assert sync_raw_folder(spark, str(tmp_path)).isEmpty()
    assert all(
        CONTROL_COLUMNS[name][1] in spark.table(f"gold_{name}").columns
        for name in SILVER_SCHEMAS
    )


def test_decodes_legacy_16_bit_fields_and_compressed_timestamps():
    start = at(0) + timedelta(seconds=30 - (at(0) - FIT_EPOCH).total_seconds() % 32)
    legacy_definition = bytes([0x41, 0, 0, 20, 0, 2, 6, 2, 0, 2, 2, 0])

    def encode_record(time_bits: int) -> bytes:
        return (
            bytes([0x80 | 1 << 5 | time_bits])
            + (3250).to_bytes(2, "little")
            + (2600).to_bytes(2, "little")
        )

    events = [
        encode_messages([{"ts": ts}], ">", number=21)
        for ts in (start, None, start + timedelta(seconds=320))
    ]
    body = (
        legacy_definition
        + encode_record(5)
        + events[0]
        + encode_record(30)
        + encode_record(1)
    )
    body += events[1] + encode_record(0) + events[2] + encode_record(31)
    (columns,) = read_records(make_zip(make_fit_file(body)))
    assert columns["ts"].tolist() == [
        None,
        *(start + timedelta(seconds=offset) for offset in (0, 3, 34, 321)),
    ]
    assert set(zip(columns["enhanced_speed"], columns["enhanced_altitude"])) == {
        (3.25, 20)
    }


def test_stores_only_documented_extra_fields_for_both_byte_orders(spark, tmp_path):
    record = {
        "ts": at(0),
        "position_lat": -5,
        "speed": 3.25,
        "enhanced_altitude": 20,
        "grade": None,
    }
    body = b"".join(
        encode_messages([record], byte_order, extras=True) for byte_order in "<>"
    ) + encode_messages([{"heart_rate": 99}])
    raw_dir = write_export(
        tmp_path,
        {
            f"run_{TODAY}_7.zip": make_zip(
                make_fit_file(body + encode_messages([record], number=21))
            )
        },
    )
    assert values(
        run_extra_fields(spark, raw_dir), "record_no", "field", "ts", "value"
    ) == [
        (record_no, field, at(0), record[field])
        for record_no in (1, 2)
        for field in ("position_lat", "speed")
    ]
    stored_df = spark.sql(
        "SELECT record_no, enhanced_speed, extra.position_lat AS lat, size(extra) AS n FROM gold_runs"
    )
    assert values(stored_df, *stored_df.columns) == [
        (1, 3.25, -5, 2),
        (2, 3.25, -5, 2),
        (3, None, None, 0),
    ]
