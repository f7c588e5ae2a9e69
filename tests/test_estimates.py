"""Compare sketch-based estimates with exact results."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from pacelake.plans import population
from tests.builders import at, make_run
from tests.comparison import run_sql


@pytest.fixture(params=["sample tables", "crowd"])
def folder(request, sample_dir, source):
    """Return a source directory.

    The "crowd" dataset has too many athletes for exact sketch counts, plus single-value groups, gaps and duplicates.
    """
    if request.param == "sample tables":
        return sample_dir
    population_samples = [
        sample
        for athlete_id in range(40_000)
        for sample in make_run(
            "a",
            at(-(athlete_id % 25) * 2),
            1,
            athlete_id=athlete_id,
            cadence=athlete_id % 97,
            enhanced_speed=athlete_id % 7 / 2,
        )
    ]
    return source(
        run_samples=population_samples * 2
        + make_run("b", at(0), 3, heart_rate=[None, 140, 140], power=[999, 0, None])
    )


def assert_quantile(
    estimate: float, quantile: float, exact_values: list[float]
) -> None:
    exact_values = np.array(exact_values)
    assert np.mean(exact_values < estimate) <= quantile + 0.01
    assert np.mean(exact_values <= estimate) >= quantile - 0.01


def test_power_percentiles(spark, folder):
    query = "SELECT athlete_id, list(power) FROM run_samples WHERE heart_rate + power IS NOT NULL GROUP BY ALL"
    exact = dict(zip(*run_sql(folder, query).to_pydict().values()))
    estimates = population.approx_power_percentiles(spark, folder).collect()
    assert sorted(row.athlete_id for row in estimates) == sorted(exact)
    for row in estimates:
        powers = exact[row.athlete_id]
        assert (row.sample_count, row.max_power_w) == (len(powers), max(powers))
        assert_quantile(row.p50_power_w, 0.5, powers)
        assert_quantile(row.p95_power_w, 0.95, powers)


def test_form_benchmarks(spark, folder):
    exact = defaultdict(list)
    query = "SELECT *, 2 * cadence AS cadence_spm FROM run_samples WHERE cadence > 0 AND enhanced_speed > 0.5"
    for sample in run_sql(folder, query).to_pylist():
        for metric in (
            "cadence_spm",
            "stance_time",
            "vertical_oscillation",
            "vertical_ratio",
        ):
            if sample[metric] is not None:
                exact[sample["enhanced_speed"] // 0.5 * 0.5, metric].append(
                    sample[metric]
                )
    estimates = {
        (row.speed_band_m_s, row.metric): row
        for row in population.approx_form_benchmarks(spark, folder).collect()
    }
    assert {key: row.sample_count for key, row in estimates.items()} == {
        key: len(metric_values) for key, metric_values in exact.items()
    }
    for key, row in estimates.items():
        for percentile in (10, 50, 90):
            assert_quantile(row[f"p{percentile}"], percentile / 100, exact[key])


def test_active_athletes(spark, folder):
    query = "SELECT ts::DATE AS date, count(*) AS samples, list(DISTINCT athlete_id) AS who FROM run_samples GROUP BY 1"
    exact = {row["date"]: row for row in run_sql(folder, query).to_pylist()}
    estimates = population.approx_active_athletes(spark, folder).collect()
    assert {row.date: row.sample_count for row in estimates} == {
        date: row["samples"] for date, row in exact.items()
    }
    for row in estimates:
        for window_days in (1, 7, 42):
            dates = {
                row.date - timedelta(days_ago) for days_ago in range(window_days)
            } & exact.keys()
            active_ids = set().union(*(exact[date]["who"] for date in dates))
            assert row[f"athletes_{window_days}d"] == pytest.approx(
                len(active_ids), rel=0.05, abs=2
            )
