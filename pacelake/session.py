"""Helpers for SparkSession setup, shared work directories and concurrent actions."""

import sys
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from urllib.parse import unquote

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of athletes, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A sync far exceeds the default codegen cache size of 100 classes, which would force recompilation on every batch.
    # Disabling artifact isolation keeps one class loader, so streaming and scoped SQL sessions also hit the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("pacelake").config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_work_dir(spark: SparkSession) -> str:
    """A fresh path that every executor can reach: under `spark.checkpoint.dir`, or else under the warehouse.

    Spark's default warehouse lies on one machine. A cluster would lose rows there without any error, so it gets one.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        base_dir = spark.conf.get("spark.sql.warehouse.dir")
        if (
            unquote(base_dir).rstrip("/") == f"file:{Path.cwd() / 'spark-warehouse'}"
            and sc.master[:5] != "local"
        ):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
    return f"{base_dir.rstrip('/')}/pacelake-work/{sc.applicationId}/{uuid.uuid4().hex}"


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config and executors as `spark`, but its own temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle task slots."""

    def run(action: Callable[[], T]) -> T:
        # Without an active session, a thread plans queries with the default config and misses cached DataFrames.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), action)
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def temporary_settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Override session config values within a `with` block and restore them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a `with` block. Lineage is preserved, so lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
