"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, action: Callable, items: Sequence) -> list:
    """Run an action on a few items, one thread each, so that low-parallelism stages do not leave the cluster idle.

    The threads inherit the caller's job group, so cancelling the job cancels them all.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
