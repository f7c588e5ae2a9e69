"""Tests for the application API: gold views, read-only SQL, named queries, the dashboard and the coaching context."""

import json
from functools import partial
from pathlib import Path

import pytest

from pacelake import cli
from pacelake.lakehouse import Lakehouse
from pacelake.plans import overview, silver, sql
from pacelake.plans.feeds import Feeds
from pacelake.plans.reports import Reports
from pacelake.schemas import SILVER_SCHEMAS
from pacelake.session import run_concurrently
from pacelake.sources.lake import Lake
from tests.builders import (
    TODAY,
    at,
    athlete,
    day,
    make_document,
    make_easy_run,
    make_exercise_set,
    make_hard_run,
    make_health_doc,
    make_hydration_doc,
    listing,
    get_single_row,
    make_sleep_doc,
    make_strength_log,
    values,
    make_weight_doc,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("small"),
        athletes=[athlete(lthr=165)],
        run_samples=make_easy_run(at(-40)) + make_hard_run(at(0)),
        daily_docs=[make_health_doc(-1), make_health_doc(0), make_sleep_doc(0)],
        snapshot_docs=[
            make_weight_doc(0, [(0, 70000)]),
            make_document(
                "training_plan", 0, {"taskList": [{"calendarDate": str(TODAY)}]}
            ),
        ],
        activity_list=[listing("gym", "strength_training", 0)],
        strength_logs=[
            make_strength_log("gym", 0, [make_exercise_set(("SQUAT", None))])
        ],
    )


@pytest.fixture(scope="module")
def synced_dir(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("synced"))
    silver.sync_bronze_to_silver(spark, small_dir, output_dir)
    return output_dir


@pytest.fixture
def house(spark, synced_dir, small_dir):
    return Lakehouse(spark, synced_dir, small_dir)


def test_queries_return_at_most_100_rows(house):
    expected_counts = {
        " ;;select * FROM gold_runs ; ": 100,
        "WITH s AS (SELECT * FROM gold_sleep) SELECT * FROM s JOIN gold_health USING (athlete_id, date)": 1,
        "-- a comment\nSELECT 'DROP VIEW gold_runs; reflect(' AS harmless": 1,
        "SELECT intake_ml FROM gold_hydration": 0,
        "SELECT '; -- kept'; -- done\n/* really; */ ;": 1,
        "SELECT * FROM GOLD_SLEEP, range(3), (VALUES 1, 2) WHERE id < (SELECT count(*) FROM gold_health)": 4,
        "SELECT hour(timestamp), avg(heart_rate) FROM gold_runs GROUP BY 1": 1,
        "SELECT min(timestamp) FROM gold_runs GROUP BY source_file": 2,
    }
    assert {
        statement: len(house.ask(statement).rows) for statement in expected_counts
    } == expected_counts


def test_unsafe_statements_are_rejected_without_side_effects(house, tmp_path):
    """The malicious statements are synthetic and target only this test's temporary directory."""
    statements = [
        "",
        "DROP VIEW gold_runs",
        "SELECT 1; DROP VIEW gold_runs",
        "SET spark.sql.ansi.enabled = false",
        "EXECUTE IMMEDIATE 'DROP VIEW gold_runs'",
        f"WITH s AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING json SELECT * FROM s",
        f"SELECT TRANSFORM(athlete_id) USING 'touch {tmp_path}/ran' FROM gold_runs",
        "WITH s AS (SELECT (SELECT java_method('java.util.UUID', 'randomUUID'))) SELECT * FROM s",
        "SELECT try_reflect('java.util.UUID', 'randomUUID')",
    ]
    assert [house.ask(statement).status for statement in statements] == [
        "rejected"
    ] * len(statements)
    assert (
        not list(tmp_path.iterdir())
        and house.ask("SELECT count(*) FROM gold_runs").rows[0][0] == 108
    )


def test_only_gold_views_are_readable(spark, house, tmp_path):
    (tmp_path / "private.txt").write_text("made up for the test")
    spark.range(1).createOrReplaceTempView("private")
    file_relation = f"text.`{tmp_path}/private.txt`"
    statements = [
        f"SELECT * FROM {file_relation}",
        f"SELECT * FROM parquet.`{tmp_path}/absent`",
        f"WITH s AS (SELECT (SELECT max(value) FROM {file_relation})) SELECT * FROM s",
        f"SELECT * FROM IDENTIFIER('{file_relation}' || '')",
        "SELECT * FROM gold_runs WHERE EXISTS (SELECT * FROM private)",
        "SELECT * FROM private, (WITH private AS (SELECT 1) SELECT * FROM private)",
    ]
    assert [house.ask(statement).status for statement in statements] == [
        "rejected"
    ] * len(statements)


@pytest.mark.parametrize(
    "statement",
    ["SELECT nope FROM gold_health", "SELECT raise_error('nope') FROM gold_health"],
)
def test_failed_query_returns_error_message(house, statement):
    result = house.ask(statement)
    assert (result.status, result.rows) == ("error", None) and "nope" in result.message


def test_row_level_security_isolates_concurrent_athletes(spark, source, lake_dir):
    source_dir = source(
        run_samples=make_easy_run(at(0)) + make_hard_run(at(0), athlete_id=2),
        daily_docs=[
            make_sleep_doc(0, 60),
            make_sleep_doc(0, 90, athlete_id=2),
            make_health_doc(0),
            make_health_doc(0, athlete_id=2),
        ],
    )
    silver.sync_bronze_to_silver(spark, source_dir, lake_dir)
    lakehouse = Lakehouse(spark, lake_dir)
    statement = """SELECT avg(sleep_score), count(*), (SELECT max(heart_rate) FROM gold_runs)
        FROM gold_sleep JOIN gold_health USING (date)"""
    results = run_concurrently(
        spark,
        *(
            partial(lakehouse.athlete(athlete_id).ask, statement)
            for athlete_id in (1, 2, 3)
        ),
    )
    assert [result.rows for result in results] == [
        [(60, 1, 135)],
        [(90, 1, 165)],
        [(None, 0, None)],
    ]
    assert lakehouse.ask(statement).rows == [(75, 4, 165)]

    athlete_scope = lakehouse.athlete(2)
    assert (
        "EqualTo(athlete_id,2)"
        in athlete_scope.query("SELECT * FROM gold_runs")
        ._jdf.queryExecution()
        .toString()
    )
    assert athlete_scope.ask(
        "SELECT count(*) FROM gold_runs WHERE assert_true(heart_rate = 165) IS NULL"
    ).rows == [(48,)]
    assert (
        athlete_scope.ask(
            f"SELECT * FROM parquet.`{source_dir}/run_samples.parquet`"
        ).status
        == "rejected"
    )
    empty_scope = lakehouse.athlete(3)
    assert all(
        empty_scope.query(f"TABLE gold_{name}").dtypes
        == spark.table(f"gold_{name}").dtypes
        for name in SILVER_SCHEMAS
    )


def test_timeout_cancels_only_the_slow_query(spark, house):
    athlete_scope = house.athlete(1)
    slow_query = (
        "SELECT max(xxhash64(id, heart_rate)) FROM gold_runs, range(1000000000000)"
    )
    slow_result, fast_result = run_concurrently(
        spark,
        partial(athlete_scope.ask, slow_query, seconds=3),
        partial(athlete_scope.ask, "TABLE gold_sleep"),
    )
    assert (slow_result.status, fast_result.status) == (
        "error",
        "ok",
    ) and "time limit" in slow_result.message
    assert athlete_scope.ask("SELECT count(*) FROM gold_runs", seconds=120).rows == [
        (108,)
    ]
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    assert not spark.sparkContext.statusTracker().getActiveJobsIds()


def test_refresh_picks_up_newly_written_rows(spark, source, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path))
    silver.silver_hydration(
        spark, source(daily_docs=[make_hydration_doc(0, 500)]), str(tmp_path)
    )
    assert lakehouse.ask("SELECT intake_ml FROM gold_hydration").rows == []
    lakehouse.refresh()
    assert lakehouse.ask("SELECT intake_ml FROM gold_hydration").rows == [(500,)]


@pytest.mark.parametrize(
    "name",
    [
        "training_load",
        "recent_runs",
        "health_trend",
        "workouts",
        "strength_sessions",
        "readiness",
        "context",
    ],
)
def test_named_queries_match_on_stored_and_raw_tables(spark, house, small_dir, name):
    report_sources = house.reports(TODAY), Reports(Feeds(spark, small_dir), TODAY)
    stored_rows, raw_rows = (
        getattr(reports, name)().collect() for reports in report_sources
    )
    assert stored_rows and sorted(stored_rows, key=str) == sorted(raw_rows, key=str)


def test_dashboard_rerun_overwrites_only_panels_for_its_date(
    spark, source, small_dir, lake_dir
):
    overview.athlete_dashboard(spark, small_dir, lake_dir, as_of=day(-1))
    summary = get_single_row(overview.athlete_dashboard(spark, small_dir, lake_dir))
    assert [name for name, value in summary.items() if value is None] == [
        "pace_delta_sec_km",
        "pct_of_goal",
        "days_to_race",
    ]
    overview.athlete_dashboard(
        spark,
        source(athletes=[athlete(lthr=165)], run_samples=make_easy_run(at(-1))),
        lake_dir,
    )
    lake = Lake(spark, lake_dir)
    assert [
        lake.gold(f"dashboard/{day(offset)}/load").read().count() for offset in (-1, 0)
    ] == [30, 2]
    panels = {
        "runs",
        "load",
        "intensity",
        "efficiency",
        "health",
        "hydration",
        "weight",
        "race",
        "shoes",
    }
    assert {
        path.name for path in Path(lake_dir, f"gold/dashboard/{TODAY}").iterdir()
    } == panels


def test_context_json_matches_metric_columns(spark, sample_dir, lake_dir):
    context_df = overview.athlete_context(spark, sample_dir, lake_dir)
    assert_same_rows(
        context_df.drop("context_json"),
        run_sql(sample_dir, sql.load_statement("context_figures")),
    )
    records = [(row, json.loads(row.context_json)) for row in context_df.collect()]
    for row, record in records:
        assert (record["athlete_id"], record["date"]) == (row.athlete_id, str(TODAY))
        assert (record["recovery"] or {}).get("hrv_delta_ms") == row.hrv_delta_ms
        assert (record["weight"] or {}).get("latest_kg") == row.latest_kg
        dates = [workout["date"] for workout in record["workouts"]]
        assert dates == sorted(dates) and len(dates) == row.next_workouts
        assert len(record["race_predictions"] or {}) in (0, 4)
    assert (
        sum(len(record["profile"]["shoes"]) for _, record in records)
        == run_sql(sample_dir, sql.load_statement("shoe_wear")).num_rows
    )
    lines = [
        line
        for file in Path(lake_dir).rglob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(json.loads(line)["athlete_id"] for line in lines) == values(
        context_df, "athlete_id"
    )


def test_cli_passes_typed_options(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "health_trend",
            small_dir,
            "--as-of",
            str(day(-1)),
            "--days",
            "3",
            "--save-to",
            str(tmp_path / "trend"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "trend")), "date") == [day(-1)]
    cli.main(["run_summary", small_dir, "--activity-id", "hard"])
    assert "4:45" in capsys.readouterr().out
