"""Model tests: held-out accuracy, data leakage, determinism and edge cases."""

import math
import random
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from pacelake.models import fitness_fatigue, race_time, run_types
from pacelake.plans import models, sql
from pacelake.plans.feeds import Feeds
from pacelake.schemas import RAW_SCHEMAS
from pacelake.session import temporary_settings
from pacelake.sources.lake import Lake
from tests.builders import (
    at,
    athlete,
    make_checkin,
    day,
    make_document,
    make_df,
    get_single_row,
    make_run,
    values,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def altered(sample_dir, tmp_path_factory):
    """Makes a copy of the sample tables in another row order, with some columns replaced by SQL expressions."""

    def copy_tables(**replacements: str) -> str:
        output_dir = tmp_path_factory.mktemp("altered")
        for table in RAW_SCHEMAS:
            columns = (
                f"* REPLACE ({replacements[table]})" if table in replacements else "*"
            )
            arrow_table = run_sql(
                sample_dir, f"SELECT {columns} FROM {table} t ORDER BY hash(t)"
            )
            pq.write_table(
                arrow_table, Path(output_dir, f"{table}.parquet"), row_group_size=5000
            )
        return str(output_dir)

    return copy_tables


@pytest.mark.parametrize(
    "job",
    [
        models.run_type_clusters,
        models.soreness_risk_model,
        models.race_time_model,
        models.fitness_fatigue_fit,
    ],
)
def test_results_are_independent_of_row_order_and_partitioning(
    spark, sample_dir, altered, job
):
    expected = job(spark, sample_dir).toArrow()
    with temporary_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.files.maxPartitionBytes": "200k",
        },
    ):
        assert_same_rows(job(spark, altered()), expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_run_type_clusters_are_compact_and_ordered_by_heart_rate(
    spark, data_dir, scale
):
    runs_pdf = models.run_type_clusters(spark, str(data_dir / scale)).toPandas()
    features = runs_pdf[run_types.FEATURES]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(runs_pdf.cluster).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.avg_hr.is_monotonic_increasing
    )
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert np.mean(squared_distances.argmin(axis=1) == runs_pdf.cluster - 1) >= 0.98
    assert (
        squared_distances[np.arange(len(runs_pdf)), runs_pdf.cluster - 1].sum()
        <= 0.6 * (scaled_features.values**2).sum()
    )


@pytest.mark.parametrize(
    "rates",
    [
        [140] * 3,
        [120, 120, 180],
        [100, 101, 102] + [250] * 40,
        [100] * 40 + [101, 102, 9000],
    ],
)
def test_up_to_k_distinct_runs_get_separate_clusters(spark, source, rates):
    samples = [
        s
        for i, rate in enumerate(rates)
        for s in make_run(str(i), at(0), 10, heart_rate=rate, enhanced_speed=3.1)
    ]
    samples += make_run("too short", at(0), 9, heart_rate=50, enhanced_speed=3)
    clusters_df = models.run_type_clusters(spark, source(run_samples=samples))
    assert values(clusters_df, "avg_hr", "cluster") == [
        (rate, sorted(set(rates)).index(rate) + 1) for rate in rates
    ]


def test_saved_run_type_model_assigns_clusters_to_new_runs(
    spark, sample_dir, source, lake_dir
):
    clusters_df = models.run_type_clusters(spark, sample_dir, lake_dir)
    model = run_types.RunTypeModel.load(Lake(spark, lake_dir).model("run_types"))
    assert_same_rows(model.assign(clusters_df.drop("cluster")), clusters_df)
    new_samples_df = Feeds(
        spark,
        source(
            run_samples=make_run(
                "all day", at(0), 600, heart_rate=140, enhanced_speed=2.5
            )
        ),
    ).samples
    assert (
        get_single_row(model.assign(run_types.features(new_samples_df)))["cluster"]
        == values(clusters_df, "duration_min", "cluster")[-1][1]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_soreness_risk_meets_auc_threshold_on_holdout(spark, data_dir, scale):
    source_dir = str(data_dir / scale)
    scored_df = models.soreness_risk_model(spark, source_dir)
    labels_sql = (
        "SELECT athlete_id, entry_date, soreness >= 5 AS sore FROM deciding_checkins"
    )
    assert_same_rows(
        scored_df.drop("risk"),
        run_sql(
            source_dir,
            sql.resolve_dependencies(f"{labels_sql} WHERE entry_date >= '2025-03-01'"),
        ),
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.sore].mean() - (scored_pdf.sore.sum() + 1) / 2
    ) / (~scored_pdf.sore).sum()
    assert auc >= 0.85


def test_soreness_risk_has_no_temporal_leakage(spark, sample_dir, altered):
    run_start = "min(ts) OVER (PARTITION BY athlete_id, activity_id)"
    altered_future_dir = altered(
        checkins="if(entry_date >= '2025-03-01', 11 - soreness, soreness) AS soreness",
        run_samples=f"if({run_start} >= '2025-03-05', ts + INTERVAL 9 DAY, ts) AS ts",
        daily_docs="if(doc_date > '2025-03-05', '{}', payload) AS payload",
    )
    baseline_df, altered_df = (
        models.soreness_risk_model(spark, source_dir)
        .where("entry_date <= '2025-03-05'")
        .drop("sore")
        for source_dir in (sample_dir, altered_future_dir)
    )
    assert_same_rows(altered_df, baseline_df)


@pytest.mark.parametrize(("past", "risk"), [([], 1 / 2), ([9, 9], 3 / 4)])
def test_soreness_risk_falls_back_to_base_rate_without_both_classes(
    spark, source, past, risk
):
    checkins = [make_checkin(-30 - i, soreness) for i, soreness in enumerate(past)] + [
        make_checkin(0, 2),
        make_checkin(-1, 77),
    ]
    assert values(
        models.soreness_risk_model(spark, source(checkins=checkins)), "sore", "risk"
    ) == [(False, pytest.approx(risk))]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_race_time_model_beats_mean_baseline(spark, data_dir, scale):
    predictions_pdf = models.race_time_model(spark, str(data_dir / scale)).toPandas()
    assert (
        np.isfinite(predictions_pdf.estimated_seconds).all()
        and (predictions_pdf.estimated_seconds > 0).all()
    )
    labels = predictions_pdf.label_seconds
    assert labels.count() >= 40 and labels.isna().any()
    assert (predictions_pdf.estimated_seconds - labels).abs().mean() <= 0.6 * (
        labels.mean() - labels
    ).abs().mean()


def test_race_time_model_is_robust_to_walking_speed_outlier(spark, source):
    speeds = {athlete_id: 2.4 + athlete_id / 40 for athlete_id in range(40)}
    labels = {athlete_id: round(20_000 / speed) for athlete_id, speed in speeds.items()}
    speeds[20] = 0.7
    source_dir = source(
        run_samples=[
            sample
            for athlete_id, speed in speeds.items()
            for sample in make_run(
                "a",
                at(0),
                2,
                athlete_id=athlete_id,
                enhanced_speed=speed,
                heart_rate=150,
            )
        ],
        snapshot_docs=[
            make_document(
                "race_predictions",
                0,
                {"timeHalfMarathon": label},
                athlete_id=athlete_id,
            )
            for athlete_id, label in labels.items()
        ],
    )
    estimates = dict(
        values(
            models.race_time_model(spark, source_dir), "athlete_id", "estimated_seconds"
        )
    )
    assert estimates == pytest.approx(labels, rel=0.05)


def test_athlete_label_does_not_leak_into_own_estimate(spark, sample_dir, altered):
    baseline_df = models.race_time_model(spark, sample_dir)
    athlete_id = values(baseline_df.where("label_seconds IS NOT NULL"), "athlete_id")[0]
    relabelled_dir = altered(
        snapshot_docs=f"""if(athlete_id = {athlete_id}, '{{"timeHalfMarathon": 20000}}', payload) AS payload"""
    )
    old_estimates, new_estimates = (
        dict(values(df, "athlete_id", "estimated_seconds"))
        for df in (baseline_df, models.race_time_model(spark, relabelled_dir))
    )
    assert (
        new_estimates[athlete_id] == old_estimates[athlete_id]
        and new_estimates != old_estimates
    )


def test_saved_race_time_model_scores_new_athletes_including_outliers(
    spark, sample_dir, source, lake_dir
):
    models.race_time_model(spark, sample_dir, lake_dir)
    efforts = {1: (2.4, 150), 2: (3.8, 150), 3: (1e9, 0)}
    samples = [
        s
        for athlete_id, (speed, rate) in efforts.items()
        for s in make_run(
            "a", at(0), 2, athlete_id=athlete_id, enhanced_speed=speed, heart_rate=rate
        )
    ]
    new_feeds = Feeds(spark, source(run_samples=samples))
    model = race_time.RaceTimeModel.load(Lake(spark, lake_dir).model("race_time"))
    estimates = dict(
        values(
            model.score(race_time.features(new_feeds.samples, new_feeds.athletes)),
            "athlete_id",
            "estimated_seconds",
        )
    )
    assert 10_800 > estimates[1] > estimates[2] > 3600 and estimates[3] > 0


def compute_relative_race_errors(
    spark, source, speeds: list[float], labels: list[int]
) -> np.ndarray:
    """Return each athlete's absolute error divided by the MAE of a baseline that always predicts the mean label."""
    source_dir = source(
        run_samples=[
            make_run(
                "a",
                at(0),
                1,
                athlete_id=athlete_id,
                enhanced_speed=speed,
                heart_rate=150,
            )[0]
            for athlete_id, speed in enumerate(speeds)
        ],
        snapshot_docs=[
            make_document(
                "race_predictions",
                0,
                {"timeHalfMarathon": label},
                athlete_id=athlete_id,
            )
            for athlete_id, label in enumerate(labels)
        ],
    )
    _, estimates = zip(
        *values(
            models.race_time_model(spark, source_dir), "athlete_id", "estimated_seconds"
        )
    )
    return (
        np.abs(np.subtract(estimates, labels)) / np.abs(labels - np.mean(labels)).mean()
    )


@pytest.mark.parametrize(
    "speeds",
    [
        np.linspace(1.0, 1.8, 60),
        np.append(np.linspace(0.6, 1.4, 20), np.linspace(2.5, 9, 40)),
    ],
    ids=["slow", "mixed"],
)
def test_race_time_model_is_accurate_across_speed_ranges(spark, source, speeds):
    labels = [round(25_000 / speed**1.2) for speed in speeds]
    assert (
        compute_relative_race_errors(spark, source, speeds.tolist(), labels).mean()
        < 0.15
    )


def test_race_time_model_is_robust_to_label_outliers(spark, source):
    speeds = np.linspace(2.2, 4, 60).tolist()
    labels = [round(20_000 / speed) for speed in speeds]
    labels[7], labels[50] = 1, 30
    assert (
        np.delete(
            compute_relative_race_errors(spark, source, speeds, labels), [7, 50]
        ).mean()
        < 0.05
    )


def test_regression_on_binned_aggregates_matches_row_level_fit(spark):
    rng = np.random.default_rng(5)
    features = np.column_stack(
        [np.ones(20_000), rng.normal(0, [0.15, 0.05, 0.04], (20_000, 3))]
    )
    targets = features @ [8.7, -1.2, 0.6, -0.8] + 0.05 * rng.standard_t(2, 20_000).clip(
        -100, 100
    )
    schema = f"athlete_id long, {' double, '.join(race_time.FEATURES)} double, label_seconds double"
    rows = [
        (athlete_id, *row)
        for athlete_id, row in enumerate(
            np.column_stack([features, np.exp(targets)]).tolist()
        )
    ]
    athletes_df = make_df(spark, schema, rows)
    train_ids = values(
        athletes_df.where(f"pmod(hash(athlete_id), {race_time.NUM_FOLDS}) != 3"),
        "athlete_id",
    )

    features, targets, sample_weights = (
        features[train_ids],
        targets[train_ids],
        np.ones(len(train_ids)),
    )
    for _ in range(20):
        coefficients = np.linalg.solve(
            (features.T * sample_weights) @ features,
            (features.T * sample_weights) @ targets,
        )
        sample_weights = 1 / (1 + ((targets - features @ coefficients) / 0.15) ** 2)
    assert race_time.fit(athletes_df).weights[3] == pytest.approx(
        coefficients, abs=0.01
    )


def simulate_training_response(
    time_constants: tuple[float, float], rng: random.Random
) -> list[tuple[int, int, float]]:
    """Return (day offset, minutes, efficiency) for each simulated run of an athlete who always runs at threshold."""
    minutes_by_offset = {
        offset: 3 * rng.randint(2, 30)
        for offset in range(-300, 0)
        if rng.random() < 0.5 + 0.4 * math.sin(offset / 20)
    }
    runs = []
    for offset, minutes in minutes_by_offset.items():
        prior_loads = [
            (offset - prior_offset, prior_minutes / 0.6)
            for prior_offset, prior_minutes in minutes_by_offset.items()
            if prior_offset < offset
        ]
        fitness, fatigue = (
            sum(
                tss * (1 - math.exp(-1 / tau)) * math.exp(-days_ago / tau)
                for days_ago, tss in prior_loads
            )
            for tau in time_constants
        )
        runs.append(
            (
                offset,
                minutes,
                1.1 + 0.004 * fitness - 0.002 * fatigue + rng.gauss(0, 0.0002),
            )
        )
    return runs


def test_time_constants_are_recovered_from_samples(spark, source):
    rng = random.Random(3)
    true_constants = {1: (17.3, 2.6), 2: (75.5, 11.4), 3: (42, 7)}
    samples = [
        sample
        for athlete_id, time_constants in true_constants.items()
        for offset, minutes, efficiency in simulate_training_response(
            time_constants, rng
        )
        for sample in make_run(
            str(offset),
            at(offset),
            2,
            athlete_id=athlete_id,
            step=60 * minutes,
            heart_rate=150,
            enhanced_speed=2.5 * efficiency,
        )
    ]
    source_dir = source(
        run_samples=samples,
        athletes=[athlete(athlete_id, lthr=150) for athlete_id in true_constants],
    )
    fits = {
        row.athlete_id: row
        for row in models.fitness_fatigue_fit(spark, source_dir).collect()
    }
    assert fits[1].is_personal and fits[2].is_personal
    for athlete_id, row in fits.items():
        assert (
            row.fitness_identified and row.fatigue_identified and row.r_squared > 0.99
        )
        assert (row.fitness_days, row.fatigue_days) == pytest.approx(
            true_constants[athlete_id], rel=0.02
        )
        coefficients = row.baseline_m_per_beat, row.fitness_gain, row.fatigue_gain
        assert coefficients == pytest.approx((1.1, 0.004, 0.002), rel=0.02)


def test_unidentifiable_time_constants_are_flagged_and_use_defaults(spark):
    rng = random.Random(1)
    daily_rows = [(4, day(-i), 50, 1.2, 30) for i in range(30)] + [
        (5, day(-i), 50, 1 + i, 30) for i in range(3)
    ]
    daily_rows += [(6, date(2025, 1, 1 + i), 0, 1 + i % 2, 30) for i in range(20)] + [
        (7, day(0), 50, None, None)
    ]
    daily_rows += [
        (8, day(-i), rng.uniform(20, 150), rng.gauss(1.2, 0.1), 30) for i in range(90)
    ]
    schema = (
        "athlete_id bigint, date date, tss double, efficiency double, minutes double"
    )
    fits_df = fitness_fatigue.fit(make_df(spark, schema, daily_rows))
    columns = (
        "fitness_days",
        "fatigue_days",
        "is_personal",
        "fitness_identified",
        "best_fatigue_days",
    )
    assert values(fits_df, *columns) == [(42, 7, False, False, None)] * 5
    fit_metrics = values(
        fits_df.where("athlete_id < 8"), "observed_days", "best_r_squared"
    )
    assert fit_metrics == [(0, None), (3, None), (20, 0), (30, None)]
