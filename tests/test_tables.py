from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pacelake.session import new_work_dir, temporary_settings
from pacelake.sources import tables
from pacelake.sources.folders import Folder, to_arrow_uri
from pacelake.sources.tables import KeyedTable, Table
from tests.builders import NO_BROADCAST, make_df, values

SCHEMA = "key int, version int, value string"


@pytest.fixture
def folder(spark, lake_dir):
    return Folder(spark, lake_dir)


def test_unwritten_table_reads_as_empty_with_declared_schema(folder):
    assert Table(folder, SCHEMA).read().dtypes == [
        ("key", "int"),
        ("version", "int"),
        ("value", "string"),
    ]
    assert Table(folder, SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(folder).read()


def test_replace_supersedes_earlier_commits_with_snapshot_isolation(spark, folder):
    table = Table(folder)
    snapshot_df = table.replace(spark.range(2))
    table.append(spark.range(5, 6))
    assert values(table.read(), "id") == [0, 1, 5]
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert values(Table(folder).read(), "id") == [10, 11, 15]
    assert values(snapshot_df, "id") == [0, 1]
    superseded = table.superseded_paths()
    assert len(superseded) == 2 and not any(
        path in file for path in superseded for file in table.read().inputFiles()
    )


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(folder, "id bigint")
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99).isNull()
    )
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert values(table.read(), "id") == [0, 1, 2]


def test_data_files_without_manifest_are_ignored(spark, folder):
    table = Table(folder, "id bigint")
    table.append(spark.range(3), tag="batch0")
    Path(folder.path, "_manifests/1.manifest").unlink()
    assert table.read().isEmpty()
    table.append(spark.range(3), tag="batch0")
    table.append(spark.range(3), tag="batch0")
    assert values(table.read(), "id") == [0, 1, 2]


def test_append_missing_adds_each_key_once(spark, folder):
    table = Table(folder, "id bigint")
    table.append_missing(spark.range(2).union(spark.range(2)), ["id"])
    table.append_missing(spark.range(3), ["id"])
    assert values(table.read(), "id") == [0, 1, 2]


def test_partitioned_table_reads_empty_and_non_empty_commits(spark, folder):
    table = Table(folder, SCHEMA, partition_by=["key"])
    assert table.replace(make_df(spark, SCHEMA, [])).isEmpty()
    table.append(make_df(spark, SCHEMA, [(1, 1, "a")]))
    assert [tuple(row) for row in table.read().collect()] == [(1, 1, "a")]


def test_upsert_keeps_highest_version_and_tombstones_survive_compaction(spark, folder):
    table = KeyedTable(
        folder, ["key"], SCHEMA, version=["version"], shown_when="value IS NOT NULL"
    )
    table.upsert(
        make_df(spark, SCHEMA, [(1, 5, "new"), (2, 1, "first"), (3, 1, "doomed")])
    )
    table.upsert(
        make_df(spark, SCHEMA, [(1, 4, "old"), (2, 1, "second"), (3, 3, None)])
    )
    assert values(table.read(), "key", "value") == [(1, "new"), (2, "second")]
    table.compact(above=1)
    assert len(table.commits()) == 1
    table.upsert(make_df(spark, SCHEMA, [(3, 2, "too late")]))
    assert values(table.read(), "key", "value") == [(1, "new"), (2, "second")]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_large_commit_is_deduplicated_only_for_overlapping_keys(
    spark, folder, monkeypatch, settings
):
    monkeypatch.setattr(tables, "LARGE_WRITE_BYTES", 0)
    table = KeyedTable(
        folder, ["key"], SCHEMA, version=["version"], shown_when="value IS NOT NULL"
    )
    table.upsert(
        make_df(
            spark,
            SCHEMA,
            [(None, 1, "old"), (1, 5, "new"), (2, 1, "alone"), (3, 1, "doomed")],
        )
    )
    table.upsert(
        make_df(spark, SCHEMA, [(None, 1, "again"), (1, 4, "old"), (4, 1, "old")])
    )
    table.upsert(make_df(spark, SCHEMA, [(3, 2, None), (4, 2, "added")]))
    with temporary_settings(spark, settings):
        df = table.read()
        assert values(df, "key", "value") == [
            (None, "again"),
            (1, "new"),
            (2, "alone"),
            (4, "added"),
        ]
        assert (
            "LeftAnti, BuildRight" in df._jdf.queryExecution().executedPlan().toString()
        ) == (not settings)


def test_compaction_skips_large_old_commit(spark, folder):
    table = KeyedTable(folder, ["id"])
    large_commit = table.append(spark.range(50_000).withColumn("value", F.lit(0)))
    for value in (1, 2, 3):
        table.upsert(
            spark.range(value, 5, numPartitions=1).withColumn("value", F.lit(value))
        )
    table.compact(above=2)
    retained_commit, compacted_commit = table.commits()
    assert (
        retained_commit == large_commit
        and table.read_commits([compacted_commit]).count() == 4
    )
    assert values(table.read().where("id < 6"), "id", "value") == list(
        enumerate([0, 1, 2, 3, 3, 0])
    )


def test_daily_updates_to_recent_rows_do_not_repeatedly_rewrite_history(
    spark, folder, monkeypatch
):
    table = Table(folder, "id bigint, value int")
    initial_commit = table.append(
        spark.range(50_000).withColumn("value", F.lit(0)), tag="history"
    )
    unrelated_commit = table.append(spark.range(-1, 0, numPartitions=1))
    monkeypatch.setattr(tables, "LARGE_WRITE_BYTES", initial_commit.size // 2)
    history_commit_names = []
    for day in (1, 2, 3):
        recent_df = spark.range(49_998 + day, 50_000 + day, numPartitions=1)
        new_commit = table.replace_keys(
            recent_df, recent_df.withColumn("value", F.lit(day))
        )
        history_commit, *later_commits = table.commits()
        assert (
            later_commits == [unrelated_commit, new_commit]
            and new_commit.size < initial_commit.size / 20
            and new_commit.tags == ["history"]
        )
        history_commit_names.append(history_commit.name)
    assert len(set(history_commit_names)) == 1 and table.read().count() == 50_004
    assert values(table.read().where("id >= 49998"), "id", "value") == list(
        enumerate([0, 1, 2, 3, 3], 49_998)
    )


def test_replace_keys_is_atomic_when_interrupted_between_writes(
    spark, folder, monkeypatch
):
    table = Table(folder, "id bigint, value int")
    table.append(spark.range(3).withColumn("value", F.lit(0)))
    monkeypatch.setattr(tables, "LARGE_WRITE_BYTES", 0)
    replace_args = spark.range(1), spark.range(1).withColumn("value", F.lit(1))
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            table,
            "_folded",
            lambda _: table.read().where(F.assert_true(F.col("id") < 2).isNull()),
        )
        table.replace_keys(*replace_args)
    assert values(table.read(), "id", "value") == [(0, 0), (1, 0), (2, 0)]
    table.replace_keys(*replace_args)
    assert values(table.read(), "id", "value") == [(0, 1), (1, 0), (2, 0)]


@pytest.mark.parametrize("writes", [2, 3, 1024, 3001])
def test_latest_manifest_lookup_is_logarithmic_and_avoids_directory_listing(
    spark, folder, monkeypatch, writes
):
    Table(folder).append(spark.range(3))
    manifest_dir = Path(folder.path, "_manifests")
    for version in range(2, writes):
        (manifest_dir / f"{version}.manifest").write_text("[]")
    (manifest_dir / f"{writes}.manifest").write_text(
        (manifest_dir / "1.manifest").read_text()
    )
    existence_checks, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda self, name: existence_checks.append(name) or original_has(self, name),
    )
    monkeypatch.delattr(Folder, "names")
    assert (
        Table(folder).read().count() == 3
        and len(existence_checks) <= 2 * writes.bit_length()
    )


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_work_dir(spark)
    second_dir = new_work_dir(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and second_dir.startswith(checkpoint_dir)


@pytest.mark.parametrize(
    ("uri", "for_arrow"),
    [
        ("s3a://bucket/athlete_id=7/a%20b", "s3://bucket/athlete_id=7/a%20b"),
        ("hdfs://host:8020/läufe", "hdfs://host:8020/l%C3%A4ufe"),
        ("/data/läufe 100%", "/data/läufe 100%"),
    ],
)
def test_uris_are_normalized_for_pyarrow(uri, for_arrow):
    """The bucket and host names are placeholders."""
    assert to_arrow_uri(uri) == for_arrow
