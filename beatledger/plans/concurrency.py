"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def attempt_concurrently(
    spark: SparkSession, *actions: Callable[[], object]
) -> list[Future]:
    """Run `actions` concurrently in the caller's job group and return their completed futures."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        return [pool.submit(inherit_properties(action)) for action in actions]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run `actions` concurrently, wait for all, and return the results or raise the first error."""
    return [future.result() for future in attempt_concurrently(spark, *actions)]
