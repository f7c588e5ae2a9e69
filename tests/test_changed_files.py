"""Tests for incremental and streaming syncs of a changing raw folder. All files, valid or malformed, are synthetic."""

import json
import os
import time
from pathlib import Path

import pytest

from pacelake.plans.exports import (
    stream_raw_folder,
    sync_changed_files,
    sync_raw_folder,
)
from pacelake.sources import exported, task_files
from pacelake.sources.folders import Folder
from pacelake.sources.lake import Lake
from pacelake.sources.ledger import begin_sync
from pacelake.streaming.exports import land_fetches, raw_folder_sync
from pacelake.streaming.found_files import DiscoveredFiles
from pacelake.streaming.runner import StreamingJob
from tests.builders import (
    TODAY,
    at,
    day,
    make_df,
    make_sleep_doc,
    values,
    make_weight_doc,
)
from tests.comparison import assert_same_rows
from tests.fit_files import make_recording
from tests.test_exports import FILES, write_export, make_zone_file

FETCHES_SCHEMA = "file_id long, athlete_id long, file_name string, fetched_at timestamp_ntz, content binary"
COUNT_COLUMNS = (
    "new_files",
    "changed_files",
    "removed_files",
    "unchanged_files",
    "row_count",
    "total",
)


@pytest.fixture
def opened(monkeypatch) -> set[str]:
    """Record the names of the files opened by syncs."""
    file_names = set()
    original_with_content = task_files.with_content

    def spy_with_content(folder, files_df, *args):
        file_names.update(values(files_df.where("path IS NOT NULL"), "file_name"))
        return original_with_content(folder, files_df, *args)

    monkeypatch.setattr(task_files, "with_content", spy_with_content)
    return file_names


def get_counts_by_table(report_df) -> dict[str, list]:
    return {
        name: counts
        for name, *counts in values(report_df, "table_name", *COUNT_COLUMNS)
    }


def remove_files(raw_dir: str, *names: str) -> None:
    for name in names:
        Path(raw_dir, "athlete_id=1", name).unlink()


def test_sync_reads_only_changed_files_and_handles_deletions(
    spark, tmp_path, lake_dir, opened
):
    files = {
        name: FILES[name]
        for name in FILES
        if name.startswith(("hr_zones", "run", "sleep", "weight"))
    }
    raw_dir = write_export(
        tmp_path / "raw",
        files
        | {
            f"weight_history_{day(-5)}.json": make_weight_doc(0, [(0, 68000)])[
                "payload"
            ]
        },
    )
    assert get_counts_by_table(sync_changed_files(spark, raw_dir, lake_dir))[
        "runs"
    ] == [3, 0, 0, 0, 2, None]

    expected_reads = {
        f"hr_zones_{TODAY}_9.json": make_zone_file(9, 0, 1),
        f"run_{TODAY}_10.zip": make_recording(99),
    }
    write_export(
        tmp_path / "raw",
        expected_reads
        | {
            f"run_{day(-1)}_7.zip": b"spoilt",
            f"run_{day(-9)}_7.zip": make_recording(5),
        },
    )
    write_export(tmp_path / "raw", {f"sleep_data_{TODAY}.json": ""})
    remove_files(
        raw_dir,
        f"hr_zones_{day(-1)}_a.json",
        f"weight_history_{day(-1)}.json",
        f"run_{day(-2)}_7.zip",
    )
    opened.clear()
    assert get_counts_by_table(sync_changed_files(spark, raw_dir, lake_dir)) == {
        "hr_zones": [0, 1, 1, 2, 2, 150],
        "runs": [2, 1, 1, 1, 3, None],
        "sleep": [0, 0, 1, 0, 0, None],
        "weight": [0, 0, 1, 2, 1, 68],
    }
    assert opened == expected_reads.keys()
    assert values(Lake(spark, lake_dir).unsound_files.read(), "file_name") == [
        f"weight_history_{TODAY}.json"
    ]

    opened.clear()
    paths_before = set(Path(lake_dir, "silver").rglob("*"))
    report_df = sync_changed_files(spark, raw_dir, lake_dir)
    assert set(values(report_df, "sync_no", *COUNT_COLUMNS[:3])) == {(3, 0, 0, 0)}
    assert get_counts_by_table(report_df)["sleep"][3:] == [0, 0, None]
    assert not opened and set(Path(lake_dir, "silver").rglob("*")) == paths_before
    assert values(spark.table("gold_runs"), "heart_rate") == [99, 140, 150]


def test_interrupted_sync_recovers_after_source_files_change(
    spark, tmp_path, lake_dir, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    zones_file = f"hr_zones_{TODAY}_1.json"
    sleep_file = f"sleep_data_{TODAY}.json"
    empty_run_file = f"run_{day(-1)}_8.zip"
    recordings = {
        f"run_{day(-1)}_7.zip": b"junk",
        f"run_{TODAY}_7.zip": make_recording(1),
    }
    recordings |= {
        empty_run_file: make_recording(),
        f"run_{TODAY}_8.zip": make_recording(2),
    }
    raw_dir = write_export(
        tmp_path / "raw",
        recordings | {zones_file: make_zone_file(1, 1), sleep_file: FILES[sleep_file]},
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exported, "update_quarantine", interrupt)
        sync_changed_files(spark, raw_dir, lake_dir)

    write_export(tmp_path / "raw", {zones_file: make_zone_file("another", 1)})
    remove_files(raw_dir, sleep_file, empty_run_file)
    assert get_counts_by_table(sync_changed_files(spark, raw_dir, lake_dir))[
        "hr_zones"
    ] == [1, 0, 0, 0, 1, 0]
    assert (
        values(spark.table("gold_hr_zones"), "activity_id") == ["another"]
        and spark.table("gold_sleep").isEmpty()
    )
    assert values(spark.table("gold_runs"), "heart_rate") == [1, 2]
    assert values(Lake(spark, lake_dir).unsound_files.read(), "file_name") == [
        f"run_{day(-1)}_7.zip"
    ]


def test_moving_raw_folder_preserves_rows(spark, tmp_path, lake_dir):
    sleep_file = f"sleep_data_{TODAY}.json"
    for dir_name in ("here", "there", "here"):
        report_df = sync_changed_files(
            spark,
            write_export(tmp_path / dir_name, {sleep_file: FILES[sleep_file]}),
            lake_dir,
        )
        assert values(report_df, "row_count", "total") == [(1, 71)]


def test_ledger_detects_older_mtime_skips_hidden_files_and_requires_source_folder(
    spark, tmp_path
):
    def sync_changes() -> list[str]:
        listing_df = task_files.list_files(Folder(spark, tmp_path / "ré w")).selectExpr(
            "*", "'any' AS kind"
        )
        sync = begin_sync(Folder(spark, tmp_path / "ledger"), listing_df)
        sync.finish()
        return values(sync.pending, "change")

    with pytest.raises(FileNotFoundError):
        sync_changes()
    write_export(tmp_path / "ré w/.trash", {"a": "1"})
    write_export(tmp_path / "ré w", {"a": "1", "_b": "2"})
    assert sync_changes() == ["new"]
    os.utime(tmp_path / "ré w/athlete_id=1/a", (1000, 1000))
    assert sync_changes() == ["changed"] and sync_changes() == []


def test_stream_handles_out_of_order_refetches_across_restarts(
    spark, tmp_path, lake_dir
):
    def land_files(hour: int, files: dict) -> None:
        texts = (
            json.dumps(content) if isinstance(content, dict) else content
            for content in files.values()
        )
        contents = (text.encode() if isinstance(text, str) else text for text in texts)
        rows = [
            (100 * hour + n, 1, name, at(0, hour), payload)
            for n, (name, payload) in enumerate(zip(files, contents))
        ]
        land_fetches(make_df(spark, FETCHES_SCHEMA, rows * 2), str(tmp_path / "raw"))

    sleep_file = f"sleep_data_{TODAY}.json"
    hydration_file = f"hydration_{TODAY}.json"
    land_files(5, FILES)
    stream_raw_folder(spark, str(tmp_path / "raw"), lake_dir)
    refetched = {
        sleep_file: "[",
        hydration_file: b"",
        f"hr_zones_{TODAY}_9.json": make_zone_file(9, 1),
    }
    land_files(9, refetched | {f"run_{day(-1)}_7.zip": make_recording(7, 7, 7)})
    land_files(7, {sleep_file: make_sleep_doc(0, 5)["payload"]})
    totals_df = stream_raw_folder(
        spark, str(tmp_path / "raw"), lake_dir, files_per_batch=4
    )

    assert (
        len(
            list(Path(lake_dir, "streams/raw_folder/checkpoint/commits").glob("[0-9]*"))
        )
        == 3
    )
    assert (
        values(spark.table("gold_runs"), "heart_rate") == [140, 150]
        and spark.table("gold_hydration").isEmpty()
    )
    assert_same_rows(
        totals_df,
        sync_raw_folder(spark, write_export(tmp_path / "final", FILES | refetched)),
    )


def test_run_uses_earliest_fetch_regardless_of_batch_boundaries(
    spark, tmp_path, lake_dir
):
    rows = [
        (
            10 * run + hour,
            1,
            f"run_{day(-hour)}_{run}.zip",
            at(0, hour),
            make_recording(100 + hour),
        )
        for hour in (3, 1, 2)
        for run in range(15)
    ]
    land_fetches(make_df(spark, FETCHES_SCHEMA, rows), str(tmp_path / "raw"))
    stream_raw_folder(spark, str(tmp_path / "raw"), lake_dir, files_per_batch=23)
    assert values(spark.table("gold_runs"), "heart_rate") == [101] * 15


def test_stream_does_not_track_raw_file_paths_on_driver(spark, tmp_path, lake_dir):
    raw_dir = write_export(
        tmp_path / "raw",
        {
            f"sleep_data_{day(-n)}.json": make_sleep_doc(-n, 70)["payload"]
            for n in range(40)
        },
    )
    assert values(
        stream_raw_folder(spark, raw_dir, lake_dir), "table_name", "row_count"
    ) == [("sleep", 40)]
    _, *log_entries = (
        Path(lake_dir, "streams/raw_folder/checkpoint/sources/0/0")
        .read_text()
        .splitlines()
    )
    assert len(log_entries) == 1 and "sleep_data" not in log_entries[0]


def test_files_are_streamed_once_oldest_first_after_interrupted_discovery(
    spark, tmp_path, monkeypatch
):
    def publish_and_interrupt(*args):
        original_publish(*args)
        raise InterruptedError

    def record_file_names(batch_df, _):
        batches.append("".join(path[-1] for path in values(batch_df, "path")))

    raw_dir = write_export(tmp_path / "raw", dict.fromkeys("abcde", "1"))
    batches = []
    original_publish = DiscoveredFiles._publish
    for mtime, name in enumerate("ebdac", 1000):
        os.utime(Path(raw_dir, "athlete_id=1", name), (mtime, mtime))
    discovered = DiscoveredFiles(
        Folder(spark, raw_dir), Folder(spark, tmp_path / "found"), files_per_batch=2
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DiscoveredFiles, "_publish", publish_and_interrupt)
        discovered.discover()
    StreamingJob(
        discovered.stream(),
        record_file_names,
        list,
        Folder(spark, tmp_path / "kept"),
        discover=discovered.discover,
    ).catch_up()
    assert batches == ["be", "ad", "c"]


def test_polling_stream_discovers_new_files_while_running(spark, tmp_path, lake_dir):
    lake = Lake(spark, lake_dir)
    deadline = time.monotonic() + 180
    job = raw_folder_sync(write_export(tmp_path / "raw", {"notes.txt": ""}), lake)
    query = job.start("1 second")
    try:
        write_export(tmp_path / "raw", {f"sleep_data_{TODAY}.json": "["})
        while not lake.unsound_files.commits() and time.monotonic() < deadline:
            assert not query.awaitTermination(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "file_name", "fault") == [
        (f"sleep_data_{TODAY}.json", "invalid_json")
    ]
