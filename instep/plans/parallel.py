"""Run independent Spark jobs for multiple tables or sources concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Most tables in a catalog are too small to saturate a cluster on their own.
PARALLEL_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = PARALLEL_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool. If any call fails, the first error is raised once all finish."""
    # Each thread inherits its own copy of the caller's job group, tags and scheduler pool.
    initializers = [
        inheritable_thread_target(spark)(lambda: None) for _ in range(max_workers)
    ]
    with ThreadPoolExecutor(
        max_workers, initializer=lambda: initializers.pop()()
    ) as pool:
        futures = [pool.submit(func, item) for item in items]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, with one thread per step."""
    return map_in_parallel(spark, lambda step: step(), steps, len(steps))
