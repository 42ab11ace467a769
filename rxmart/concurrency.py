"""Run independent Spark jobs concurrently, so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def submit(
    spark: SparkSession, pool: ThreadPoolExecutor, func: Callable[..., Result], *args
) -> Future[Result]:
    """Submit ``func`` to the pool under the caller's job group, so that cancellation propagates."""
    return pool.submit(inheritable_thread_target(spark)(func), *args)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to all items concurrently. The first error is raised once all calls finish."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [submit(spark, pool, func, item) for item in items]
    return [future.result() for future in futures]
