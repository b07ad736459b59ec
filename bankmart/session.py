"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Numeric overflow must fail the job rather than produce a null amount.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The jobs run many short queries, so reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Tune for batch throughput over short GC pauses, and for prompt JIT compilation of Spark's generated code.
LOCAL_JAVA_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:InitialRAMPercentage=12",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:CICompilerCount=8",
    # Send JVM warnings (e.g. huge pages unavailable) to stderr to keep them out of command output.
    "-Xlog:disable",
    "-Xlog:all=warning:stderr",
)

# In local mode, tables are often small and listing files on the driver is cheaper than launching a job.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": " ".join(LOCAL_JAVA_OPTIONS),
}

MAX_CONCURRENT_STEPS = 16


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("bankmart").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def settings_for(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files as each query ends instead of waiting for GC."""
    return settings_for(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def alongside(spark: SparkSession, *steps: Callable[[], Any]) -> Iterator[list[Future]]:
    """Run independent steps in background threads and wait for them when the block exits.

    Every step runs to completion even if another step or the block fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order."""
    with alongside(spark, *steps) as futures:
        return [future.result() for future in futures]
