"""Query plan checks that guard per-task memory usage during a sync. All files, including malformed ones, are synthetic."""

from collections.abc import Iterator

import pytest

from pacelake.plans.exports import sync_changed_files, sync_raw_folder
from pacelake.session import temporary_settings
from pacelake.sources.lake import Lake
from pacelake.sources.tables import Table
from tests.builders import NO_BROADCAST, TODAY, values
from tests.test_exports import write_export

FILE_NAMES = [
    f"{kind}_{TODAY}.json" for kind in ("health_telemetry", "hydration", "sleep_data")
]


def count_joins(plan) -> int:
    """Count the joins in a physical plan, excluding those inside cached relations."""
    children = plan.children()
    return ("Join" in plan.nodeName()) + sum(
        count_joins(children.apply(i)) for i in range(children.size())
    )


@pytest.fixture
def quarantine_joins(spark, monkeypatch) -> Iterator[list[int]]:
    """Record the join count of each sync's file quarantine query, simulating a change set too large to broadcast."""
    join_counts, replace_keys = [], Table.replace_keys

    def replace_keys_spy(table, keys, rows, *args):
        if table.folder.path.endswith("quarantine/files"):
            join_counts.append(count_joins(rows._jdf.queryExecution().sparkPlan()))
        return replace_keys(table, keys, rows, *args)

    monkeypatch.setattr(Table, "replace_keys", replace_keys_spy)
    with temporary_settings(spark, NO_BROADCAST):
        yield join_counts


def test_all_file_types_share_one_join_with_changed_files(
    spark, tmp_path, lake_dir, quarantine_joins
):
    sync_raw_folder(
        spark, write_export(tmp_path / "raw", dict.fromkeys(FILE_NAMES, "[")), lake_dir
    )
    assert values(Lake(spark, lake_dir).unsound_files.read(), "file_name") == FILE_NAMES
    assert quarantine_joins == [1]


def test_incremental_sync_joins_once_and_lists_only_current_errors(
    spark, tmp_path, lake_dir, quarantine_joins
):
    health_file, hydration_file, sleep_file = FILE_NAMES
    for files in (
        {health_file: "[", hydration_file: "[", sleep_file: "{}"},
        {health_file: "{}", hydration_file: "", sleep_file: "[1]"},
    ):
        sync_changed_files(spark, write_export(tmp_path / "raw", files), lake_dir)
    assert values(Lake(spark, lake_dir).unsound_files.read(), "file_name", "fault") == [
        (sleep_file, "not_an_object")
    ]
    assert quarantine_joins == [1, 1]
