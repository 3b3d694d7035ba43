"""Configure a Spark session and run independent jobs on it concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 8


def session_builder(app_name: str = "tallyhouse") -> SparkSession.Builder:
    """Return a builder with the settings the jobs are tuned for. They do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Recording the Python call site of every expression takes longer than building it.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A rebuild generates several hundred classes, and streams reuse theirs in every batch.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items concurrently so small Spark jobs don't leave the cluster idle.

    Results are returned in input order. Exceptions propagate only after all items have finished.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
