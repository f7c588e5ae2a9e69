"""Cluster unlabelled runs into session types, such as easy, long, tempo and intervals, with k-means."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.models.parameters import DECIMALS, StoredModel, round_parameters
from pacelake.operators.runs import is_moving_with_heart_rate, aggregate_per_run
from pacelake.schemas import RUN_KEY

FEATURES = ["duration_min", "avg_hr", "std_speed"]
NUM_CLUSTERS = 4
MIN_SAMPLES = 10

_SEED = 7
_RUNS_PER_TASK = 500_000


def features(samples: DataFrame) -> DataFrame:
    """Compute duration, mean heart rate and speed standard deviation for each run with enough moving samples."""
    runs = aggregate_per_run(
        samples.where(is_moving_with_heart_rate()),
        samples_used=F.count("*"),
        avg_hr=F.avg("heart_rate"),
        std_speed=F.stddev("enhanced_speed"),
    )
    eligible_runs = runs.where(F.col("samples_used") >= MIN_SAMPLES)
    return eligible_runs.withColumnRenamed("minutes", "duration_min").select(
        *RUN_KEY, *FEATURES
    )


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]


@dataclass(frozen=True)
class RunTypeModel(StoredModel):
    """Feature scaling parameters and standardized cluster centres, ordered by ascending heart rate."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def assign(self, runs: DataFrame) -> DataFrame:
        """Add `cluster`, the 1-based index of the nearest centre, to the output of `features`."""
        scaled = _standardize_features(self.means, self.deviations)
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled, centre))
                for centre in self.centres
            )
        )
        return runs.withColumn(
            "cluster", F.array_position(distances, F.array_min(distances))
        )


def fit(runs: DataFrame) -> RunTypeModel:
    """Fit k-means on the output of `features`.

    Rows are repartitioned and sorted by run key first, so the result does not depend on input order.
    """
    count, means, stddevs = runs.agg(
        F.count("*"),
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.stddev_pop, FEATURES)),
    ).first()
    if not count:
        zeros = [0.0] * len(FEATURES)
        return RunTypeModel(zeros, zeros, [zeros])
    means, stddevs = round_parameters(means), round_parameters(stddevs)
    vector = array_to_vector(
        F.array(
            *(
                F.round(value, DECIMALS)
                for value in _standardize_features(means, stddevs)
            )
        )
    )
    sorted_runs = runs.repartition(
        NUM_CLUSTERS + count // _RUNS_PER_TASK, *RUN_KEY
    ).sortWithinPartitions(RUN_KEY)
    kmeans = KMeans(
        k=NUM_CLUSTERS, seed=_SEED, initSteps=NUM_CLUSTERS, maxIter=100, tol=0.005
    )
    centres = [
        round_parameters(centre)
        for centre in kmeans.fit(
            sorted_runs.select(vector.alias("features"))
        ).clusterCenters()
    ]
    by_cluster = RunTypeModel(means, stddevs, centres).assign(runs).groupBy("cluster")
    clusters_by_hr = sorted(
        by_cluster.agg(F.round(F.avg("avg_hr"), 9)).collect(), key=lambda row: row[::-1]
    )
    return RunTypeModel(
        means, stddevs, [centres[cluster - 1] for cluster, _ in clusters_by_hr]
    )
