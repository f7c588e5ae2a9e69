"""Approximate aggregates over all samples, per athlete or across the population."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.operators import population
from pacelake.plans.feeds import Feeds


def approx_power_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each athlete's median power and long-run threshold power, with a relative rank error of up to 0.001."""
    return population.power_percentiles(Feeds(spark, source_dir).samples)


def approx_form_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate population benchmarks for cadence, ground contact time and vertical oscillation by running speed."""
    return population.form_benchmarks(Feeds(spark, source_dir).samples)


def approx_active_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct count of athletes who ran on each day, in its trailing week and its 42-day load window."""
    return population.active_athletes(Feeds(spark, source_dir).samples)
