"""Tests for decoding zipped FIT recordings and deduplicating runs. The corrupt archives are synthetic."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacelake.plans import silver, streams
from pacelake.sources import fit
from pacelake.sources.fit import CorruptArchiveError, count_records, read_records
from pacelake.sources.lake import Lake
from tests.builders import at, day, make_download, make_run, values
from tests.comparison import assert_same_rows, run_sql
from tests.fit_files import (
    ALL_FIELDS,
    FIT_EPOCH,
    INVALID_VALUES,
    make_fit_file,
    encode_messages,
    reference_read_records,
    make_recording,
    make_zip,
)


def decode_archive(archive: bytes) -> list[dict]:
    chunks = (
        {name: pa.array(column, from_pandas=True) for name, column in chunk.items()}
        for chunk in read_records(archive)
    )
    return [record for chunk in chunks for record in pa.table(chunk).to_pylist()]


def _field_values(name: str) -> st.SearchStrategy:
    _, code, scale, offset = ALL_FIELDS[name]
    raw_values = st.integers(
        -INVALID_VALUES[code] - 1 if code.islower() else 0, INVALID_VALUES[code] - 1
    )
    return st.none() | raw_values.map(
        lambda n: (
            FIT_EPOCH + timedelta(seconds=n) if name == "ts" else n / scale - offset
        )
    )


@st.composite
def _segments(draw) -> tuple[list[dict], bytes]:
    names = draw(st.lists(st.sampled_from(list(ALL_FIELDS)), min_size=1, unique=True))
    records = [
        {name: draw(_field_values(name)) for name in names}
        for _ in range(draw(st.integers(1, 4)))
    ]
    message_number = draw(st.sampled_from([20, 20, 21]))
    body = encode_messages(
        records,
        draw(st.sampled_from("<>")),
        draw(st.integers(0, 2)),
        message_number,
        draw(st.booleans()),
    )
    return records if message_number == 20 else [], body


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    segments=st.lists(_segments(), max_size=5), header_length=st.sampled_from([12, 14])
)
def test_records_round_trip_for_any_layout(segments, header_length):
    archive = make_zip(
        make_fit_file(b"".join(body for _, body in segments), header_length),
        b"another member",
    )
    rows = [row for records, _ in segments for row in records]
    enhanced_rows = [
        {"enhanced_speed": row.get("speed"), "enhanced_altitude": row.get("altitude")}
        | row
        for row in rows
    ]
    assert decode_archive(archive) == [
        dict.fromkeys(ALL_FIELDS) | row for row in enhanced_rows
    ]


def test_large_file_is_validated_and_decoded_in_chunks(monkeypatch):
    timestamped = [
        encode_messages([{"ts": at(0, hour), "power": hour}] * 2000, "<>"[hour % 2])
        for hour in range(16)
    ]
    compressed = encode_messages([{"heart_rate": 1}], local=1) + b"".join(
        bytes([0xA0 | n % 32, n % 200]) for n in range(6000)
    )
    valid_fit = make_fit_file(compressed.join(timestamped))
    expected = decode_archive(make_zip(valid_fit))
    monkeypatch.setattr(fit, "CHUNK_BYTES", 20_011)
    assert (
        len(list(read_records(make_zip(valid_fit)))) > 10
        and decode_archive(make_zip(valid_fit)) == expected
    )
    assert count_records(make_zip(valid_fit)) == len(expected) == 16 * 2000 + 15 * 6001
    with pytest.raises(CorruptArchiveError, match="checksum"):
        count_records(
            make_zip(valid_fit[:27] + bytes([valid_fit[27] ^ 1]) + valid_fit[28:])
        )


BODY = encode_messages([{"heart_rate": 140, "power": 200}] * 3)


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (None, "no content"),
        (b"", "no content"),
        (b"<html>busy</html>", "unreadable ZIP"),
        (make_zip(make_fit_file(BODY))[:-30], "unreadable ZIP"),
        (make_zip(), "no member"),
        (make_zip(b"notes", make_fit_file(BODY)), "no FIT file"),
        (make_zip(make_fit_file(BODY)[:-1]), "file is cut off"),
        (make_zip(make_fit_file(BODY[:-1])), "message is cut off"),
        (make_zip(make_fit_file(BODY[:7])), "undefined or cut off"),
        (make_zip(make_fit_file(b"\x03\x00")), "undefined or cut off"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_archive_raises_with_reason(content, reason):
    with pytest.raises(CorruptArchiveError, match=reason):
        count_records(content)


def test_any_flipped_bit_fails_the_checksum():
    valid_fit = make_fit_file(BODY)
    for bit in range(14 * 8, len(valid_fit) * 8):
        corrupted = bytearray(valid_fit)
        corrupted[bit // 8] ^= 1 << bit % 8
        with pytest.raises(CorruptArchiveError, match="checksum"):
            count_records(make_zip(bytes(corrupted)))


def test_fuzzed_archives_decode_or_raise_corrupt_archive_error():
    rng = random.Random(4)
    body = (
        encode_messages(
            [{"ts": at(0), "distance": 5, "temperature": -3}] * 3, ">", extras=True
        )
        + BODY
    )

    def fuzz_bytes(data: bytes) -> bytes:
        return bytes(
            rng.randrange(256) if rng.random() < 0.02 else byte for byte in data
        )

    outcomes = Counter()
    for _ in range(3000):
        for content in (
            fuzz_bytes(make_zip(make_fit_file(body))),
            make_zip(make_fit_file(fuzz_bytes(body))),
        ):
            try:
                count = count_records(content)
            except CorruptArchiveError:
                outcomes["corrupt"] += 1
            else:
                outcomes["sound"] += 1
                assert sum(len(chunk["ts"]) for chunk in read_records(content)) == count
    assert min(outcomes["corrupt"], outcomes["sound"]) > 1000


@pytest.fixture
def downloads():
    return {
        "ignored": make_download("x", make_recording(1), name="run_{}.zip.tmp"),
        "already_stored": make_download("old", b"never opened"),
        "corrupt": make_download("new", b"junk"),
        "duplicate": make_download("new", make_recording(9), fetched=2),
        "decoded": make_download(
            "new",
            make_recording(140, 140, start=datetime(2025, 2, 28, 23, 59)),
            fetched=1,
        ),
        "no_records": make_download("hollow", make_recording()),
    }


def test_audit_assigns_first_matching_status(spark, source, lake_dir, downloads):
    source_dir = source(
        run_archives=[*downloads.values()] * 2, run_samples=make_run("old", at(0), 1)
    )
    audit_df = silver.run_archive_audit(spark, source_dir, lake_dir)
    assert values(audit_df, "archive_id", "status", "record_count") == [
        (row["archive_id"], status, 2 if status == "decoded" else 0)
        for status, row in downloads.items()
    ]
    assert values(
        Lake(spark, lake_dir).quarantine("run_archives").read(), "content"
    ) == [b"junk"]


def test_new_runs_are_appended_once_and_partitioned_by_month(
    spark, source, lake_dir, downloads
):
    existing_run = make_run("old", at(0), 1)
    refetches = [
        make_download("hollow", make_recording(5), fetched=3),
        make_download("new", make_recording(6), fetched=3),
    ]
    columns = ("activity_id", "record_no", "heart_rate")
    expected = [("new", 1, 140), ("new", 2, 140)]
    for batch_index, batch in enumerate(
        ([*downloads.values()] * 2, [*downloads.values(), *refetches], refetches)
    ):
        samples_df = silver.silver_run_samples(
            spark, source(run_archives=batch, run_samples=existing_run), lake_dir
        )
        assert values(samples_df, *columns) == ([] if batch_index else expected)
        assert values(Lake(spark, lake_dir).runs.read(), *columns) == expected
    partitions = {path.name for path in Path(lake_dir).rglob("run_month=*")}
    assert partitions == {"run_month=2025-02-01", "run_month=2025-03-01"}
    assert Lake(spark, lake_dir).runs.read(since=day(-13)).count() == 1


def test_reads_archives_from_directory(spark, source, tmp_path):
    (tmp_path / "athlete_id=3").mkdir()
    (tmp_path / "athlete_id=3/run_2025-03-14_77.zip").write_bytes(make_recording(150))
    (tmp_path / "athlete_id=3/ride_2025-03-14_78.zip").write_bytes(make_recording(99))
    samples_df = silver.silver_run_samples(spark, source(), archive_dir=str(tmp_path))
    assert values(samples_df, "athlete_id", "activity_id", "ts", "heart_rate") == [
        (3, "77", at(0), 150)
    ]


@pytest.fixture(scope="module")
def plainly_read(sample_dir):
    """Return each sample archive with its expected status and records, using the reference reader sequentially."""
    stored_keys = {
        tuple(row.values())
        for row in run_sql(
            sample_dir, "SELECT athlete_id, activity_id FROM run_samples"
        ).to_pylist()
    }
    archives = run_sql(
        sample_dir,
        "SELECT DISTINCT * FROM run_archives ORDER BY fetched_at, archive_id",
    ).to_pylist()
    seen_keys = set()
    for archive in archives:
        name = archive["file_name"]
        records = reference_read_records(archive["content"])
        key = archive["athlete_id"], name.removesuffix(".zip").rpartition("_")[2]
        checks = {
            "ignored": not (name.startswith("run_") and name.endswith(".zip")),
            "already_stored": key in stored_keys,
            "corrupt": records is None,
            "duplicate": key in seen_keys,
            "no_records": not records,
            "decoded": True,
        }
        status = next(status for status, applies in checks.items() if applies)
        if status in ("no_records", "decoded"):
            seen_keys.add(key)
        archive |= {
            "activity_id": key[1],
            "status": status,
            "records": records if status == "decoded" else [],
        }
    return archives


def test_sample_archive_audit_matches_reference_reader(spark, sample_dir, plainly_read):
    expected = sorted(
        (row["archive_id"], row["status"], len(row["records"])) for row in plainly_read
    )
    assert len(Counter(row["status"] for row in plainly_read)) >= 4
    assert (
        values(
            silver.run_archive_audit(spark, sample_dir),
            "archive_id",
            "status",
            "record_count",
        )
        == expected
    )


def test_decoded_sample_archives_match_reference_reader(
    spark, sample_dir, plainly_read
):
    samples = silver.silver_run_samples(spark, sample_dir).toArrow()
    expected = [
        row | record | {"record_no": n}
        for row in plainly_read
        for n, record in enumerate(row["records"], 1)
    ]
    assert_same_rows(samples, pa.Table.from_pylist(expected, samples.schema))


def test_streamed_sample_archives_match_reference_reader(
    spark, sample_dir, plainly_read
):
    appended = {
        row.archive_id: row
        for row in streams.stream_archive_ingest(spark, sample_dir).collect()
    }
    expected = {
        row["archive_id"]: row["records"] for row in plainly_read if row["records"]
    }
    assert appended.keys() == expected.keys()
    for archive_id, records in expected.items():
        summary = appended[archive_id]
        timestamps = [record["ts"] for record in records if record["ts"]]
        heart_rates = [
            record["heart_rate"]
            for record in records
            if record["heart_rate"] is not None
        ]
        assert (summary.sample_count, summary.first_ts, summary.last_ts) == (
            len(records),
            min(timestamps),
            max(timestamps),
        )
        assert math.isclose(
            (summary.avg_heart_rate or 0) * len(heart_rates), sum(heart_rates)
        )
