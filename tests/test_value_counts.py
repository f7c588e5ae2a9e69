"""Tests for signal value counts per run and day."""

import pytest

from pacelake.operators import runs
from pacelake.plans.feeds import Feeds
from tests.builders import at, make_run


@pytest.mark.parametrize("signal", ["heart_rate", "power"])
def test_single_scan_counts_and_sums_match_two_scan_result(
    spark, sample_dir, source, signal
):
    missing_signal_rows = [
        *make_run("no pulse", at(0), 3, power=200),
        *make_run("no power", at(0), 3, heart_rate=140),
    ]
    samples_df = Feeds(spark, sample_dir).samples.unionByName(
        Feeds(spark, source(run_samples=missing_signal_rows * 2)).samples
    )
    columns = [
        *runs.RUN_DAY_KEYS,
        f"{signal}_counts",
        "sample_count",
        "start_ts",
        "pulse_end_ts",
        "avg_heart_rate_count",
    ]
    single_scan_df, two_scan_df = (
        df.select(columns)
        for df in (
            runs.sums_with_value_counts(samples_df, signal),
            runs.counted_sums(samples_df),
        )
    )
    assert single_scan_df.dtypes == two_scan_df.dtypes
    assert (
        single_scan_df.orderBy(*runs.RUN_DAY_KEYS).collect()
        == two_scan_df.orderBy(*runs.RUN_DAY_KEYS).collect()
    )
    assert "Join" not in single_scan_df._jdf.queryExecution().executedPlan().toString()
