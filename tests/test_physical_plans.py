"""Tests for the physical plan properties that jobs need in order to scale."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame

from pacelake.cli import discover_jobs
from pacelake.plans import overview, recovery, runs, training_load
from pacelake.session import temporary_settings
from pacelake.sources.tables import Table
from tests.builders import NO_BROADCAST

REPORT_JOBS = sorted(
    name
    for name, job in discover_jobs().items()
    if {"source_dir", "output_dir"} & inspect.signature(job).parameters.keys()
    == {"source_dir"}
)


def get_physical_plan(df: DataFrame) -> str:
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_forced_broadcasts_single_partitions_and_python_udfs(
    spark, sample_dir, name
):
    with temporary_settings(spark, NO_BROADCAST):
        plan = get_physical_plan(discover_jobs()[name](spark, sample_dir))
    assert not re.findall(
        r"Broadcast|NestedLoop|CartesianProduct|SinglePartition|BatchEvalPython|InPandas|_salt",
        plan,
    )
    assert bool(re.findall("InArrow|ArrowEval", plan)) == (
        name in ("best_efforts", "fitness_fatigue_fit")
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("biomechanics_snapshot", 2),
        ("run_form_report", 2),
        ("recent_runs", 1),
        ("weekly_intensity", 1),
        ("aerobic_decoupling", 1),
    ],
)
def test_reports_avoid_redundant_sample_scans(spark, sample_dir, name, scans):
    with temporary_settings(spark, NO_BROADCAST):
        assert (
            get_physical_plan(discover_jobs()[name](spark, sample_dir)).count(
                "run_samples.parquet"
            )
            == scans
        )


def test_only_load_panel_scans_samples_outside_shared_aggregates(
    spark, sample_dir, monkeypatch
):
    scan_counts, original_replace = {}, Table.replace

    def count_scans_and_replace(table: Table, df: DataFrame) -> DataFrame:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        scans = [
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if leaf.nodeName() == "LogicalRelation"
        ]
        scan_counts[table.folder.path.rpartition("/")[2]] = sum(
            "stance_time" in scan.toString() for scan in scans
        )
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace", count_scans_and_replace)
    with temporary_settings(spark, NO_BROADCAST):
        overview.athlete_dashboard(spark, sample_dir)
    assert {panel: count for panel, count in scan_counts.items() if count} == {
        "load": 1
    }


def test_training_load_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(
        training_load.training_load_snapshot(spark, sample_dir).where("athlete_id = 7")
    )
    (scan,) = [line for line in plan.splitlines() if "run_samples.parquet" in line]
    assert (
        "GreaterThanOrEqual(ts,2025-01-31" in scan and "LessThan(ts,2025-03-15" in scan
    )
    assert "EqualTo(athlete_id,7)" in scan
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == [
        "athlete_id",
        "activity_id",
        "ts",
        "heart_rate",
        "power",
    ]


def test_health_trend_pushes_down_filters_and_parses_each_document_once(
    spark, sample_dir
):
    plan = get_physical_plan(recovery.health_trend(spark, sample_dir))
    scans = [line for line in plan.splitlines() if "daily_docs.parquet" in line]
    assert len(scans) == plan.count("from_json(") == 2
    assert all(
        "EqualTo(kind," in scan and "GreaterThanOrEqual(doc_date,2025-02-12)" in scan
        for scan in scans
    )


def test_samples_are_aggregated_before_joining_large_profile_table(spark, sample_dir):
    with temporary_settings(spark, NO_BROADCAST):
        lines = get_physical_plan(runs.run_zone_shares(spark, sample_dir)).splitlines()
    lines_above_scan = lines[
        : next(
            index for index, line in enumerate(lines) if "run_samples.parquet" in line
        )
    ]
    assert "partial_" in next(
        line
        for line in reversed(lines_above_scan)
        if "Aggregate" in line or "Exchange" in line
    )
