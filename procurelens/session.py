"""Spark session creation, temporary config overrides and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so callers can also supply their own session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_LONGEST_COMPILED_METHOD = 8000
_TASK_LIMIT = "spark.sql.files.maxPartitionBytes"
_SHORT_TASK_BYTES = 16 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("procurelens").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the whole-stage codegen method size to avoid methods too large for the JVM to JIT-compile."""
    return _temporary_conf(
        spark,
        _METHOD_LIMIT,
        min(int(spark.conf.get(_METHOD_LIMIT)), _LONGEST_COMPILED_METHOD),
    )


def small_input_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input partition size so that straggler tasks do not leave cores idle for long."""
    return _temporary_conf(
        spark,
        _TASK_LIMIT,
        min(spark._jconf.filesMaxPartitionBytes(), _SHORT_TASK_BYTES),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not underutilize the cluster.

    Waits for all actions to finish, then returns their results in input order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
