"""Tests for the run table, its summaries, and what syncs and reports scan. All rows and corrupt files are synthetic."""

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.operators import joins
from pacelake.operators.deliveries import digest
from pacelake.plans import (
    intensity,
    overview,
    runs,
    silver,
    streams,
    syncing,
    training_load,
)
from pacelake.plans.arrivals import RawTableChanges
from pacelake.plans.feeds import Feeds
from pacelake.schemas import RAW_SCHEMAS, RUN_KEY, SILVER_SCHEMAS
from pacelake.session import new_work_dir, temporary_settings
from pacelake.sources import raw_files, run_store
from pacelake.sources.lake import Lake
from pacelake.sources.run_store import RunStore
from pacelake.sources.tables import Table
from tests.builders import (
    make_arrow_table,
    at,
    athlete,
    make_download,
    make_df,
    make_run,
    make_sleep_doc,
    values,
    make_weight_doc,
    make_zone_report,
)
from tests.comparison import assert_same_rows
from tests.fit_files import make_recording

KEYS_SCHEMA = "athlete_id long, activity_id string"


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its scan nodes."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


@pytest.fixture(scope="module")
def synced_dir(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("synced"))
    feeds = Feeds(spark, sample_dir, output_dir)
    spark.conf.set("parquet.block.size", str(32 * 1024))
    try:
        syncing.append_new_samples(feeds, feeds.lake)
        feeds.lake.runs.tidy()
    finally:
        spark.conf.unset("parquet.block.size")
    feeds.lake.profiles.replace(feeds.profiles)
    return output_dir


@pytest.mark.parametrize(
    "report",
    [
        training_load.run_training_stress,
        training_load.training_load_snapshot,
        intensity.weekly_zones_computed,
        intensity.heart_rate_profile,
        intensity.effort_percentiles,
        runs.recent_runs,
        runs.planner_run_list,
    ],
)
def test_load_and_zone_reports_do_not_scan_stored_samples(
    spark, sample_dir, synced_dir, report
):
    report_df = report(spark, synced_dir)
    assert report_df.inputFiles() and not [
        file for file in report_df.inputFiles() if "/silver/runs/" in file
    ]
    assert_same_rows(report_df, report(spark, sample_dir))


def test_single_run_lookup_prunes_most_row_groups(spark, synced_dir):
    feeds = Feeds(spark, synced_dir)
    athlete_id, activity_id = values(
        feeds.run_totals.where("striding_count > 0"), *RUN_KEY
    )[0]
    assert (
        0
        < count_scanned_rows(runs.run_summary(spark, synced_dir, activity_id))
        < feeds.day_sums.count() / 2
    )
    assert (
        0
        < count_scanned_rows(feeds.newest_samples(1, athlete_id))
        < feeds.samples.count() / 10
    )


@pytest.mark.parametrize("pushed_keys", [1000, 3], ids=["pushed keys", "Bloom filter"])
def test_scan_is_filtered_to_latest_runs(
    spark, sample_dir, synced_dir, monkeypatch, pushed_keys
):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", pushed_keys)
    expected_df = runs.run_form_report(spark, sample_dir, limit=1)
    assert values(
        Feeds(spark, synced_dir).newest_samples(1).select(RUN_KEY).distinct(), *RUN_KEY
    ) == values(expected_df, *RUN_KEY)
    assert_same_rows(runs.run_form_report(spark, synced_dir, limit=1), expected_df)


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "160"}):
        matched_ids, unmatched_ids = (
            set(
                values(
                    joins.bloom_filtered(spark.range(2000), spark.range(100), how), "id"
                )
            )
            for how in ("left_semi", "left_anti")
        )
    assert (
        set(range(100)) < matched_ids
        and len(matched_ids) < 500
        and unmatched_ids == set(range(2000)) - matched_ids
    )


def test_run_key_lookup_prunes_buckets_and_is_exact(spark, synced_dir):
    store = Lake(spark, synced_dir).runs
    stored_keys = values(store.read().select(RUN_KEY).distinct(), *RUN_KEY)
    bucket_df = store.stored_runs(make_df(spark, KEYS_SCHEMA, stored_keys[:1]))
    assert (
        len(bucket_df.inputFiles()) == 1
        and stored_keys[0] in values(bucket_df, *RUN_KEY)
        and bucket_df.count() < len(stored_keys) / 4
    )
    lookup_df = make_df(spark, KEYS_SCHEMA, [*stored_keys[::9], (1, "absent")])
    assert values(
        lookup_df.join(store.known_runs(lookup_df), RUN_KEY, "left_anti"), *RUN_KEY
    ) == [(1, "absent")]


@pytest.mark.parametrize(
    "job", [silver.silver_run_samples, streams.stream_archive_ingest]
)
@pytest.mark.parametrize("large", [0, 2**30])
def test_decoded_run_is_retained_until_atomically_replaced(
    spark, source, lake_dir, monkeypatch, job, large
):
    downloads = [make_download("x", make_recording(1, 2))]
    store = Lake(spark, lake_dir).runs
    silver.silver_run_samples(spark, source(run_archives=downloads), lake_dir)
    source_dir = source(
        run_archives=downloads, run_samples=make_run("x", at(0), 1, heart_rate=9)
    )
    job(spark, source_dir, lake_dir)
    assert values(store.read(), "heart_rate") == [1, 2]
    assert values(Feeds(spark, source_dir, lake_dir).samples, "heart_rate") == [9]

    snapshots, original_rewrite = [], Table.rewrite

    def rewrite_and_capture_snapshot(*args, **kwargs):
        commit = original_rewrite(*args, **kwargs)
        snapshots.append(values(store.read(), "heart_rate"))
        return commit

    monkeypatch.setattr("pacelake.sources.tables.LARGE_WRITE_BYTES", large)
    monkeypatch.setattr(Table, "rewrite", rewrite_and_capture_snapshot)
    store.add_delivered(Feeds(spark, source_dir).samples)
    assert snapshots == [[9]]


def test_incremental_refresh_reads_only_new_files(spark, source, tmp_path, lake_dir):
    def write_batch(name: str, tables: dict[str, list]) -> None:
        for table, rows in tables.items():
            (tmp_path / f"source/{table}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(RAW_SCHEMAS[table], rows),
                tmp_path / f"source/{table}.parquet/{name}.parquet",
            )

    def corrupt_batch(name: str) -> None:
        """Zero out the batch's files so any read fails, preserving their sizes and timestamps."""
        for file in Path(tmp_path, "source").rglob(f"{name}.parquet"):
            original_stat = file.stat()
            file.write_bytes(bytes(original_stat.st_size))
            os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    first_batch = {
        "run_samples": make_run("a", at(-1), 2, heart_rate=150),
        "run_archives": [
            make_download("b", make_recording(1)),
            make_download("c", make_recording(2)),
        ],
        "daily_docs": [make_sleep_doc(0, 60, fetched=1), make_sleep_doc(-1, 50)],
        "snapshot_docs": [make_weight_doc(0, [(0, 70000)])],
        "zone_reports": [
            make_zone_report("a", [(1, 1)], fetched=2),
            make_zone_report("b", [(1, 1)]),
        ],
    }
    second_batch = {
        "run_samples": first_batch["run_samples"][:1]
        + make_run("b", at(0), 3, heart_rate=160),
        "run_archives": [
            make_download("c", make_recording(3)),
            make_download("d", make_recording(4)),
        ],
        "daily_docs": [make_sleep_doc(0, 10), make_sleep_doc(-1, 55, fetched=1)],
        "snapshot_docs": [make_weight_doc(-3, [(0, 99000)])],
        "zone_reports": [
            make_zone_report("a", [(2, 1)], fetched=1),
            make_zone_report("b", [(2, 1)], fetched=1),
        ],
    }
    write_batch("profiles", {"athletes": [athlete(lthr=160)]})
    for name, tables in {
        "first file": first_batch,
        "second file": second_batch,
        "nothing": {},
    }.items():
        write_batch(name, tables)
        report_df = overview.refresh_lake(spark, str(tmp_path / "source"), lake_dir)
        corrupt_batch(name)

    full_source_dir = source(
        athletes=[athlete(lthr=160)],
        **{name: first_batch[name] + second_batch[name] for name in first_batch},
    )
    assert_same_rows(
        report_df,
        overview.refresh_lake(spark, full_source_dir, str(tmp_path / "fresh")),
    )
    assert values(report_df, "run_count", "sample_count") == [(4, 8)]
    for name in SILVER_SCHEMAS:
        assert_same_rows(
            *(
                Lake(spark, output_dir).read_silver(name)
                for output_dir in (lake_dir, str(tmp_path / "fresh"))
            )
        )


@pytest.mark.parametrize("few", [1000, 1])
def test_read_input_files_excludes_files_added_after_table_is_loaded(
    spark, tmp_path, monkeypatch, few
):
    monkeypatch.setattr(raw_files, "MAX_PUSHED_KEYS", few)
    table_dir = str(tmp_path / "a table")
    spark.range(2, numPartitions=2).write.parquet(table_dir)
    df = spark.read.parquet(table_dir)
    spark.range(1, numPartitions=1).write.parquet(table_dir, mode="append")
    assert (
        raw_files.read_input_files(df, table_dir).select("_metadata.file_path").count()
        == 2
    )


def test_samples_are_appended_exactly_once_across_interruptions_and_cutoff_changes(
    spark, source, lake_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def sync_and_read_heart_rates(cutoff_day: int) -> list[float]:
        feeds = Feeds(spark, source_dir, lake_dir, at(cutoff_day, 0))
        syncing.append_new_samples(feeds, feeds.lake)
        return values(feeds.lake.runs.read(), "heart_rate")

    source_dir = source(
        run_samples=[
            row
            for offset in range(5)
            for row in make_run("a", at(offset - 1), 1, heart_rate=offset)
        ]
    )
    assert sync_and_read_heart_rates(1) == [0]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RawTableChanges, "finish", raise_interrupted)
        sync_and_read_heart_rates(3)
    assert sync_and_read_heart_rates(2) == [0, 1, 2] and sync_and_read_heart_rates(
        4
    ) == [0, 1, 2, 3]
    monkeypatch.setattr(RunStore, "add_delivered", raise_interrupted)
    assert sync_and_read_heart_rates(5) == [0, 1, 2, 3, 4]


def test_samples_removed_and_redelivered_in_new_file_are_not_reingested(
    spark, source, lake_dir
):
    samples = make_run("a", at(0), 2)
    for source_dir in (
        source(run_samples=samples),
        source(),
        source(run_samples=[*samples, samples[0]]),
    ):
        feeds = Feeds(spark, source_dir, lake_dir)
        syncing.append_new_samples(feeds, feeds.lake)
    assert feeds.lake.runs.read().count() == 3


def test_new_work_dir_raises_on_cluster_without_shared_storage():
    def make_fake_session(master: str, **settings: str) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master, applicationId="app", getCheckpointDir=lambda: None
        )
        default_conf = {"spark.sql.warehouse.dir": f"file:{Path.cwd()}/spark-warehouse"}
        return SimpleNamespace(sparkContext=context, conf=default_conf | settings)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(make_fake_session("yarn"))
    assert new_work_dir(make_fake_session("local[2]")).startswith("file:")
    assert new_work_dir(
        make_fake_session("yarn", **{"spark.sql.warehouse.dir": "hdfs:/tables"})
    ).startswith("hdfs:/tables/")


@pytest.mark.parametrize(
    ("dealt_by", "most_per_task", "is_shuffled"),
    [("activity_id", 60, False), ("activity_id", 9, True), ("ts", 60, True)],
)
def test_large_batch_is_shuffled_only_when_required(
    spark, source, tmp_path, lake_dir, monkeypatch, dealt_by, most_per_task, is_shuffled
):
    def capture_plan_and_append(table, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_append(table, df, *args)

    samples = [
        sample
        for activity_id in "abcdef"
        for sample in make_run(activity_id, at(0), 10, heart_rate=140)
    ]
    Feeds(spark, source(run_samples=samples)).samples.repartition(
        4, dealt_by
    ).write.parquet(str(tmp_path / "dealt"))
    batch_df = spark.read.parquet(str(tmp_path / "dealt"))
    plans = []
    original_append = Table.append
    monkeypatch.setattr(Table, "append", capture_plan_and_append)
    monkeypatch.setattr(run_store, "LARGE_DELIVERY_BYTES", 0)
    monkeypatch.setattr(run_store, "MIN_SAMPLES_PER_TASK", 1)
    monkeypatch.setattr(run_store, "MAX_SAMPLES_PER_TASK", most_per_task)
    store = Lake(spark, lake_dir).runs
    with temporary_settings(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        store.add_unseen(batch_df)
    assert ["Exchange" in plan for plan in plans] == [is_shuffled]
    assert_same_rows(store.read().select(batch_df.columns), batch_df)


def test_digest_equals_exact_hash_sum_without_decimal_aggregation(spark):
    df = spark.range(1000)
    digest_df = df.agg(digest(["id"]))
    assert digest_df.first()[0] == sum(
        row_hash
        for (row_hash,) in df.select(F.xxhash64("id", F.isnull("id"))).collect()
    )
    assert "sum(cast(" not in digest_df._jdf.queryExecution().optimizedPlan().toString()
